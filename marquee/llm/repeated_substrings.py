"""Removing byte strings that occur more than once in a corpus, by suffix arrays.

A suffix array over the whole corpus would be one long sort. Instead, the least hash of a short
string inside each window names the window's group: equal windows have the same least hash, wherever they are.
Stretches of text whose group occurs once cannot repeat. The others meet in the task of their group,
which sorts their suffixes and compares neighbours. A group that very many chunks of the corpus have, as a common
line makes it, would be too much for a task: its windows are compared by their own hashes, which spread evenly.

Suffixes are sorted in two stages. Those smaller than the suffix after them are sorted directly. The
others follow from them in one scan over the first letters: a suffix's rank is that of the suffix
after it, among all with its letter.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import shared_keys
from marquee.llm.shared_keys import RangeHashes, answered, bucket_bits, mixed, note, places_hit, read_answers, requests
from marquee.llm.texts import documents, in_chunks, in_order

#: A byte that UTF-8 text never holds; it ends each stretch in a suffix array.
END = b"\xff"
INNER = 64
LONGEST_STRETCH = 2048
BLOCK_BYTES = 1 << 18
#: Groups found in more chunks than this are not compared in one task.
MOST_CHUNKS = 16

STRETCHES = "bucket int, chunk long, n int, groups binary, sizes binary, copies binary, marks binary"
STRETCH_SCHEMA = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("n", pa.int32()), ("groups", pa.binary()), ("sizes", pa.binary()), ("copies", pa.binary()), ("marks", pa.binary())])


def suffix_array(text: bytes, depth: int, wanted: np.ndarray) -> np.ndarray:
    """Starts of suffixes in the order of their first ``depth`` bytes; at least the ``wanted`` ones, which ascend."""
    letters = np.frombuffer(text, np.uint8)
    last_of_run = np.flatnonzero(np.append(letters[1:] != letters[:-1], True))
    rises = np.append(letters[last_of_run[:-1]] < letters[last_of_run[1:]], False)
    smaller = np.repeat(rises, np.diff(last_of_run, prepend=-1))
    direct = np.append(np.flatnonzero(smaller), 0)
    # A suffix's rank follows from the next directly sorted one, so the others of these are not needed.
    needed = np.unique(np.searchsorted(direct[:-1], wanted))
    direct = np.array(sorted(direct[needed[needed < len(direct) - 1]].tolist(), key=lambda i: text[i : i + depth]), np.int64)
    direct_cuts = np.searchsorted(letters[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[letters[-1]].append(np.array([len(text) - 1]))
    buckets = []
    for letter in np.unique(letters).tolist():
        bucket, level = [], np.concatenate([np.zeros(0, np.int64), *waiting[letter]])
        while len(level):
            # Runs of one letter: each suffix places the one before it in the same bucket.
            bucket.append(level)
            before = level[level > 0] - 1
            level = before[(letters[before] == letter) & ~smaller[before]]
        bucket.append(direct[direct_cuts[letter] : direct_cuts[letter + 1]])
        buckets.append(np.concatenate(bucket))
        before = buckets[-1][buckets[-1] > 0] - 1
        before = before[(letters[before] != letter) & ~smaller[before]]
        before = before[np.argsort(letters[before], kind="stable")]
        found, cuts = np.unique(letters[before], return_index=True)
        for other, part in zip(found.tolist(), np.split(before, cuts[1:]), strict=False):
            waiting[other].append(part)
    return np.concatenate(buckets)


def repeated_starts(stretches: list[bytes], length: int) -> np.ndarray:
    """For all places of the joined stretches, an END after each, whether ``length`` bytes from there occur twice."""
    text = END.join([*stretches, b""])
    sizes = np.array([len(s) + 1 for s in stretches])
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text)) - 1
    order = suffix_array(text, length, np.flatnonzero(left >= length))
    order = order[left[order] >= length]
    same = np.array([text[a : a + length] == text[b : b + length] for a, b in zip(order.tolist(), order[1:].tolist(), strict=False)], bool)
    repeated = np.zeros(len(text), bool)
    repeated[order[:-1][same]] = repeated[order[1:][same]] = True
    return repeated


@dataclass
class Windows:
    """All windows of ``length`` bytes in a chunk of texts, as runs of neighbours of the same group."""

    texts: list[bytes]
    length: int

    def __post_init__(self):
        self.joined = b"".join(self.texts)
        self.ends = np.cumsum([len(t) for t in self.texts])
        inner = min(INNER, self.length)
        size = len(self.joined)
        self.hashes = RangeHashes(np.frombuffer(self.joined, np.uint8))
        self.first = self.last = np.zeros(0, np.int64)
        self.group = self.least = np.zeros(0, np.uint64)
        if size < self.length:
            return
        self.inner = least = self.hashes(slice(0, size - inner + 1), slice(inner, size + 1))
        wanted, have = self.length - inner + 1, 1
        while have < wanted:
            step = min(have, wanted - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        left = np.repeat(self.ends, np.diff(self.ends, prepend=0))[: len(least)] - np.arange(len(least))
        inside = left >= self.length
        new = np.append(True, (least[1:] != least[:-1]) | ~inside[:-1])
        starts = np.flatnonzero(new & inside)
        # Windows of one text follow each other without a gap, so a run ends where the next starts or its text's windows end.
        ends = np.flatnonzero(inside & np.append(new[1:] | ~inside[1:], True)) + 1
        pieces = -(-(ends - starts) // LONGEST_STRETCH)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        self.first = np.repeat(starts, pieces) + nth * LONGEST_STRETCH
        self.last = np.minimum(self.first + LONGEST_STRETCH, np.repeat(ends, pieces))
        self.least = least[self.first]
        # Least hashes are small numbers; buckets need even ones.
        self.group = mixed(self.least)

    def repeating(self) -> np.ndarray:
        """Groups of runs that hold their least hash twice, as windows may repeat within such a run."""
        if not len(self.group):
            return self.group
        groups, kind = np.unique(self.least, return_inverse=True)
        low = np.uint64((1 << 20) - 1)
        likely = np.zeros(1 << 20, bool)
        likely[groups & low] = True
        places = np.flatnonzero(likely[self.inner & low])
        at = np.searchsorted(groups, self.inner[places]).clip(max=len(groups) - 1)
        exact = groups[at] == self.inner[places]
        found = np.sort((at[exact] << 32) + places[exact])
        span = self.length - min(INNER, self.length)
        several = np.searchsorted(found, (kind << 32) + self.last + span) - np.searchsorted(found, (kind << 32) + self.first) > 1
        return self.group[several]

    def inside(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows in the runs."""
        each = (self.last - self.first)[runs]
        starts = np.repeat(self.first[runs] - np.cumsum(each) + each, each) + np.arange(each.sum())
        return starts, self.hashes(starts, starts + self.length)

    def distinct(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order of the runs by group and content, one of each kind, and the kind of each ordered run."""
        content = self.hashes(self.first[runs], self.last[runs] + self.length - 1)
        order = runs[np.lexsort((content, self.group[runs]))]
        content = self.hashes(self.first[order], self.last[order] + self.length - 1)
        new = np.append(True, (content[1:] != content[:-1]) | (self.group[order][1:] != self.group[order][:-1]))[: len(order)]
        return order, order[new], np.cumsum(new) - 1


def in_long_runs(texts: list[bytes], starts: np.ndarray, size: int, length: int, words: int) -> np.ndarray:
    """Of the ascending ``starts`` of ``size`` repeated bytes, those in a run of ``length`` bytes or ``words`` whole words.

    A run is what neighbouring starts cover; two repeated strings side by side are two runs.
    """
    edges = np.zeros(sum(map(len, texts)) + 1, bool)
    edges[np.cumsum([0, *map(len, texts)])] = True
    blank = np.isin(np.frombuffer(b"".join(texts), np.uint8), np.frombuffer(b" \t\n\r\v\f", np.uint8))
    word_starts = np.flatnonzero(~blank & (edges[:-1] | np.append(True, blank[:-1])[: len(blank)]))
    word_ends = np.flatnonzero(~blank & (edges[1:] | np.append(blank[1:], True)[: len(blank)])) + 1
    new = np.append(True, np.diff(starts) > 1)[: len(starts)]
    first, end = starts[new], starts[np.append(new[1:], True)[: len(starts)]] + size
    held = np.searchsorted(word_ends, end, side="right") - np.searchsorted(word_starts, first)
    return starts[((end - first >= length) | (held >= words))[np.cumsum(new) - 1]]


def _settle(length: int, bits: int):
    """Find the repeated windows among all stretches of a bucket of groups, or all hashes of a bucket of windows."""

    def settle(table: pa.Table) -> pa.Table:
        nothing = pa.nulls(table.num_rows, pa.binary())
        if table.column("bucket")[0].as_py() < 0:
            return pa.table([table.column("bucket"), table.column("chunk"), table.column("n"), nothing, table.column("marks")], schema=shared_keys.SCHEMA)
        if table.column("bucket")[0].as_py() >= 1 << bits:
            return shared_keys.settled()(table.select(["bucket", "chunk", "n", "groups", "marks"]).rename_columns(shared_keys.SCHEMA.names))
        rows = table.to_pylist()
        copies: dict[tuple[int, bytes], int] = {}
        keys = []
        for row in rows:
            at = 0
            for group, size, n in zip(np.frombuffer(row["groups"], np.uint64).tolist(), np.frombuffer(row["sizes"], np.int32).tolist(), row["copies"], strict=True):
                key = group, row["marks"][at : at + size]
                copies[key] = copies.get(key, 0) + n
                keys.append(key)
                at += size
            row["marks"] = None
        found: dict[tuple[int, bytes], np.ndarray] = {}
        block: list[tuple[int, bytes]] = []

        def close() -> None:
            repeated, at = repeated_starts([s for _, s in block], length), 0
            for key in block:
                found[key] = repeated[at : at + len(key[1]) - length + 1] | (copies[key] > 1)
                at += len(key[1]) + 1
            block.clear()

        held = 0
        # Copies of a stretch are neighbours in any order, so one of them is sorted, and none where
        # every stretch of a group has copies.
        for _, group in groupby(sorted(copies), key=lambda key: key[0]):
            stretches = list(group)
            if all(copies[key] > 1 for key in stretches):
                found.update((key, np.ones(len(key[1]) - length + 1, bool)) for key in stretches)
                continue
            block += stretches
            held += sum(len(s) for _, s in stretches)
            if held >= BLOCK_BYTES:
                close()
                held = 0
        if block:
            close()
        answers, counts, at = [], [], 0
        for row in rows:
            repeated = np.concatenate([found[key] for key in keys[at : at + row["n"]]])
            at += row["n"]
            answers.append(np.packbits(repeated).tobytes())
            counts.append(len(repeated))
        return pa.table([table.column("bucket"), table.column("chunk"), pa.array(counts, pa.int32()), nothing, pa.array(answers, pa.binary())], schema=shared_keys.SCHEMA)

    return settle


def _to_compare(chunks, size: int, bits: int) -> DataFrame:
    """What each bucket has to compare: stretches of the groups that occur again, and hashes of the windows of crowded ones."""

    def ask_groups(table: pa.Table) -> pa.Table:
        windows = Windows(in_order(table).column("text").to_pylist(), size)
        groups = np.concatenate([windows.group, windows.repeating()])
        asked = requests(table.column("chunk")[0].as_py(), groups, np.ones(len(groups), bool), bits)
        return pa.Table.from_pylist(asked, shared_keys.SCHEMA)

    def send_stretches(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows:
            return STRETCH_SCHEMA.empty_table()
        chunk, windows = table.column("chunk")[0].as_py(), Windows(in_order(table).column("text").to_pylist(), size)
        shared, crowded = (places_hit(windows.group, found, bits) for found in read_answers(answers)[0].reshape(-1, 2).T)
        _, kinds, kind = windows.distinct(np.flatnonzero(shared & ~crowded))
        copies = np.minimum(np.bincount(kind, minlength=len(kinds)), 2).astype(np.uint8)
        cuts = np.searchsorted((windows.group[kinds] >> np.uint64(64 - bits)).astype(np.int64), np.arange((1 << bits) + 1))
        sent = [note(chunk, np.concatenate([shared, crowded]), bits)]
        for bucket, (a, z) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if z > a:
                some = kinds[a:z]
                stretches = [windows.joined[i:j] for i, j in zip(windows.first[some], windows.last[some] + size - 1, strict=True)]
                sent.append({"bucket": bucket, "chunk": chunk, "n": int(z - a), "groups": windows.group[some].tobytes(), "sizes": np.array([len(s) for s in stretches], np.int32).tobytes(), "copies": copies[a:z].tobytes(), "marks": b"".join(stretches)})
        hashes = windows.inside(np.flatnonzero(crowded))[1]
        for row in requests(chunk, hashes, np.ones(len(hashes), bool), bits):
            sent.append({"bucket": row["bucket"] + (1 << bits), "chunk": chunk, "n": row["n"], "groups": row["hashes"], "marks": row["marks"]})
        return pa.Table.from_pylist(sent, STRETCH_SCHEMA)

    groups = answered(chunks.applyInArrow(ask_groups, shared_keys.COLUMNS), MOST_CHUNKS)
    return chunks.cogroup(groups.groupBy("chunk")).applyInArrow(send_stretches, STRETCHES)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text", chunk_bytes: int = 4 << 20, words: int | None = None
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes).

    Every byte is removed that lies in a string of ``length`` bytes that also starts elsewhere, in
    the same text or in another; overlapping places count, and matches never cross texts. ``n_spans``
    counts the gaps. Null and empty texts have no bytes; rows that repeat lose all they share.

    With ``words``, repeated runs of that many whole words go too, however short the words are. The search is
    then for the shortest string that can hold them, and a run is text in which every such string occurs again.
    """
    size = min(length, 2 * words - 1) if words else length
    rows, bits = in_chunks(docs, id_column, text_column, chunk_bytes), bucket_bits(docs)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        texts = table.column("text").to_pylist()
        steps = np.zeros(sum(map(len, texts)) + 1, np.int32)
        if answers.num_rows:
            windows = Windows(texts, size)
            repeated, notes = read_answers(answers)
            shared, crowded = np.split(notes, 2)
            order, kinds, kind = windows.distinct(np.flatnonzero(shared & ~crowded))
            sizes = (windows.last - windows.first)[kinds]
            begins = (np.cumsum(sizes) - sizes)[kind]
            each = sizes[kind]
            inner = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            starts = (np.repeat(windows.first[order], each) + inner)[repeated[np.repeat(begins, each) + inner]]
            places, hashes = windows.inside(np.flatnonzero(crowded))
            starts = np.concatenate([starts, places[places_hit(hashes, repeated[sizes.sum() :], bits)]])
            if size < length:
                starts = in_long_runs(texts, np.sort(starts), size, length, words)
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + size, -1)
        gone = np.cumsum(steps[:-1]) > 0
        removed, spans, kept, at = [], [], [], 0
        for text in texts:
            out = gone[at : at + len(text)]
            at += len(text)
            removed.append(int(out.sum()))
            spans.append(int(np.count_nonzero(out[1:] & ~out[:-1]) + out[:1].sum()))
            kept.append(np.frombuffer(text, np.uint8)[~out].tobytes() if removed[-1] else text)
        columns = [table.column("doc_id"), *(pa.array(c, pa.int64()) for c in (list(map(len, texts)), removed, spans)), pa.array(kept, pa.binary())]
        return pa.table(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    chunks = rows.groupBy("chunk")
    repeated = _to_compare(chunks, size, bits).groupBy("bucket").applyInArrow(_settle(size, bits), shared_keys.COLUMNS)
    key = rows.schema["doc_id"].dataType.simpleString()
    return chunks.cogroup(repeated.groupBy("chunk")).applyInArrow(
        remove, f"doc_id {key}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after removing strings of 400 bytes that occur again."""
    left = remove_repeated_substrings(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
