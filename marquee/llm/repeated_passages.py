"""Removing passages of words that occur more than once in a corpus.

Every text is cut into blocks of a fixed number of words, and every window of that many words, at
any offset, probes these blocks. As a passage of the full length holds a whole block wherever it
starts, both places of a repetition have an anchor: a block that is found again. From each anchor
the match is extended to all full-length windows around it, and those that are equal elsewhere are removed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import shared_keys
from marquee.llm.shared_keys import RangeHashes, answered, bucket_bits, places_hit, read_answers, requests
from marquee.llm.texts import documents, in_chunks, in_order


@dataclass
class Passages:
    """Word windows of a chunk of texts; ``length`` words are a passage."""

    texts: list[bytes]
    length: int

    def __post_init__(self):
        self.words = [t.split() for t in self.texts]
        counts = np.array([len(w) for w in self.words], np.int64)
        joined = b"".join(b" ".join(w) + b" " for w in self.words if w)
        letters = np.frombuffer(joined, np.uint8)
        self.starts = np.concatenate([[0], np.flatnonzero(letters == 32) + 1])
        self.hashes = RangeHashes(letters)
        self.firsts = np.cumsum(counts) - counts
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.place = np.arange(len(self.text)) - self.firsts[self.text]
        self.left = counts[self.text] - self.place
        self.block = (self.length + 1) // 2

    def _hashes(self, places: np.ndarray, words: int) -> np.ndarray:
        return self.hashes(self.starts[places], self.starts[places + words])

    def probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of a block's length, and which of them are blocks."""
        places = np.flatnonzero(self.left >= self.block)
        return self._hashes(places, self.block), self.place[places] % self.block == 0

    def around(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all passages that hold a block that was found again.

        ``found`` tells for each block, in order, whether it was.
        """
        blocks = np.flatnonzero((self.left >= self.block) & (self.place % self.block == 0))[found]
        starts = (blocks[:, None] - np.arange(self.block)).ravel()
        owner = np.repeat(self.text[blocks], self.block)
        starts = np.unique(starts[(starts >= self.firsts[owner])]) if len(starts) else starts
        places = starts[self.left[starts] >= self.length]
        return places, self._hashes(places, self.length)

    def covered(self, places: np.ndarray) -> np.ndarray:
        """Which words lie in a passage that starts at one of the places."""
        steps = np.zeros(len(self.text) + 1, np.int64)
        np.add.at(steps, places, 1)
        np.add.at(steps, places + self.length, -1)
        return np.cumsum(steps[:-1]) > 0


def remove_repeated_passages(
    docs: DataFrame, length: int = 35, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_removed and kept (remaining words joined by a space).

    Every word is removed that lies in ``length`` consecutive words found in more than one place, in
    the same text or in another. All places lose it, so the rows' order does not matter; a row that
    is there twice loses all its passages. Null and empty texts have no words.
    """
    rows, bits = in_chunks(docs, id_column, text_column, 4 << 20), bucket_bits(docs)

    def ask_blocks(table: pa.Table) -> pa.Table:
        passages = Passages(in_order(table).column("text").to_pylist(), length)
        asked = requests(table.column("chunk")[0].as_py(), *passages.probes(), bits, 4)
        return pa.Table.from_pylist(asked, shared_keys.SCHEMA)

    def blocks_found(passages: Passages, answers: np.ndarray) -> np.ndarray:
        hashes, block = passages.probes()
        return places_hit(hashes, answers, bits, 4)[block]

    def ask_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows:
            return shared_keys.SCHEMA.empty_table()
        chunk, passages = table.column("chunk")[0].as_py(), Passages(in_order(table).column("text").to_pylist(), length)
        found = blocks_found(passages, read_answers(answers)[0])
        _, hashes = passages.around(found)
        asked = requests(chunk, hashes, np.ones(len(hashes), bool), bits)
        return pa.Table.from_pylist([shared_keys.note(chunk, found, bits), *asked], shared_keys.SCHEMA)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        passages = Passages(table.column("text").to_pylist(), length)
        removed = np.zeros(len(passages.text), bool)
        if answers.num_rows:
            repeated, found = read_answers(answers)
            places, hashes = passages.around(found)
            removed = passages.covered(places[places_hit(hashes, repeated, bits)])
        ends = np.append(passages.firsts, len(removed))
        kept, gone = [], []
        for words, a, z in zip(passages.words, ends, ends[1:], strict=False):
            out = removed[a:z]
            gone.append(int(out.sum()))
            kept.append(b" ".join(words if not gone[-1] else [words[i] for i in np.flatnonzero(~out)]))
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "n_words": pa.array([len(w) for w in passages.words], pa.int64()),
                "n_removed": pa.array(gone, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
            }
        )

    chunks = rows.groupBy("chunk")
    blocks = answered(chunks.applyInArrow(ask_blocks, shared_keys.COLUMNS))
    asked = chunks.cogroup(blocks.groupBy("chunk")).applyInArrow(ask_passages, shared_keys.COLUMNS)
    key = rows.schema["doc_id"].dataType.simpleString()
    return chunks.cogroup(answered(asked).groupBy("chunk")).applyInArrow(
        remove, f"doc_id {key}, n_words long, n_removed long, kept binary"
    )


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after removing passages of 35 words that occur again."""
    left = remove_repeated_passages(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
