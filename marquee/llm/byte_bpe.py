"""Byte-level BPE: texts to token ids and back, with relational steps inside each task.

A task keeps one row per token and position of each distinct stretch of text in DuckDB. A
recursive query joins neighbouring tokens with the merge table and contracts, per stretch, the
leftmost pair of the lowest rank until no pair can merge. Decoding joins ids with the vocabulary
and concatenates the bytes in order.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import (
    SPLIT_PATTERN,
    Remembered,
    documents,
    keyed_bytes,
    slices,
    vocabulary_file,
)

#: The recursive query makes as many passes as a stretch has merges; longer ones use a heap.
LONGEST_IN_QUERY = 400
STRETCHES_PER_QUERY = 20_000

#: A pair is its left id times 2^20 plus its right id; a merge is its rank times 2^20 plus its position.
CONTRACT = """
WITH RECURSIVE steps(word, pos, id, merging) AS (
    SELECT word, pos, id, true FROM start
    UNION ALL (
        WITH neighbours AS (
            SELECT word, pos, id,
                   lead(id) OVER in_word AS next_id,
                   lag(pos) OVER in_word AS previous_pos
            FROM steps WHERE merging
            WINDOW in_word AS (PARTITION BY word ORDER BY pos)
        ), ranked AS (
            SELECT n.*, m.merged
            FROM neighbours n LEFT JOIN merges m ON m.pair = (n.id::BIGINT << 20) + n.next_id
        ), lowest AS (
            SELECT word, min((merged::BIGINT << 20) + pos) AS merge FROM ranked GROUP BY word
        )
        SELECT word, pos,
               CASE WHEN pos = merge % (1 << 20) THEN (merge >> 20)::INTEGER ELSE id END,
               merge IS NOT NULL
        FROM ranked JOIN lowest USING (word)
        WHERE merge IS NULL OR previous_pos IS NULL OR previous_pos <> merge % (1 << 20)
    )
)
SELECT word, list(id ORDER BY pos) AS ids FROM steps WHERE NOT merging GROUP BY word ORDER BY word
"""

CONCATENATE = """
SELECT t.text, string_agg(v.hex, '' ORDER BY t.pos) AS hex
FROM tokens t JOIN vocabulary v USING (id) GROUP BY t.text ORDER BY t.text
"""


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks of a .tiktoken file: per line a token in base64 and its rank, which is also its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines() if content else [])}


class ByteBpe:
    """Encoder and decoder of one vocabulary; remembers the ids of stretches seen in this process."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks = ranks
        self.split = regex.compile(pattern).findall
        self.stretches = Remembered(self._encode_stretches, 600_000)
        self.by_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = {
            (ranks[token[:cut]], ranks[token[cut:]]): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "150MB"})
        pairs = np.array(list(self.pairs), np.int64).reshape(-1, 2)
        self._table("merges", pair=(pairs[:, 0] << 20) + pairs[:, 1], merged=np.array(list(self.pairs.values()), np.int32))
        self._table("vocabulary", id=np.array(list(ranks.values()), np.int32), hex=[token.hex() for token in ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _rows(self, query: str, name: str, **columns) -> pa.Table:
        self.db.register(name, pa.table(columns))
        try:
            return self.db.sql(query).to_arrow_table()
        finally:
            self.db.unregister(name)

    def _contract(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of words after all merges, by the recursive query."""
        lengths = np.array([len(w) for w in words])
        ids = self.by_byte[np.frombuffer(b"".join(words), np.uint8)]
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        word, pos = np.repeat(np.arange(len(words), dtype=np.int32), lengths), (np.arange(len(ids)) - starts).astype(np.int32)
        merged = self._rows(CONTRACT, "start", word=word, pos=pos, id=ids).column("ids").combine_chunks()
        return np.split(merged.flatten().to_numpy(), merged.offsets.to_numpy()[1:-1] - merged.offsets[0].as_py())

    def _contract_long(self, word: bytes) -> np.ndarray:
        """The same merges for one long word: a heap of pairs over linked positions."""
        ids = self.by_byte[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and (right := after[left]) < len(ids) and (rank := self.pairs.get((ids[left], ids[right]))) is not None:
                heapq.heappush(waiting, (rank, left, ids[left], ids[right]))

        for position in range(len(ids) - 1):
            offer(position)
        while waiting:
            rank, left, left_id, right_id = heapq.heappop(waiting)
            right = after[left]
            if ids[left] != left_id or right >= len(ids) or ids[right] != right_id:
                continue
            ids[left], ids[right], after[left] = rank, -1, after[right]
            if after[left] < len(ids):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return np.array([i for i in ids if i >= 0], np.int32)

    def _encode_stretches(self, stretches: list[str]) -> list[bytes]:
        words = [s.encode() for s in stretches]
        known = {w: np.array([self.ranks[w]], np.int32) for w in words if w in self.ranks}
        known |= {w: self._contract_long(w) for w in words if len(w) > LONGEST_IN_QUERY and w not in known}
        rest = [w for w in words if w not in known]
        for at in range(0, len(rest), STRETCHES_PER_QUERY):
            some = rest[at : at + STRETCHES_PER_QUERY]
            known.update(zip(some, self._contract(some), strict=True))
        return [known[w].tobytes() for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers."""
        cut = [self.split(t) for t in texts]
        self.stretches.cover(cut)
        return [b"".join(map(self.stretches.__getitem__, c)) for c in cut]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Bytes of texts whose ids follow one another in ``ids``."""
        text = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        found = self._rows(CONCATENATE, "tokens", text=text, pos=np.arange(len(ids), dtype=np.int32), id=ids)
        decoded = [b""] * len(lengths)
        for at, digits in zip(found.column("text").to_pylist(), found.column("hex").to_pylist(), strict=True):
            decoded[at] = bytes.fromhex(digits)
        return decoded


@lru_cache(maxsize=1)
def _bpe(content: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(parse_ranks(content), pattern)


def encode_texts(
    docs: DataFrame,
    ranks: bytes,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
    decode: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: doc_id and ids (array of int).

    With ``decode``, the column ``decoded`` has the bytes that the ids decode to, from the same task.

    ``ranks`` is the content of a .tiktoken file. Null and empty texts give an empty array;
    repeated rows and null keys are kept; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, pattern))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(*shared.value)
        for batch in slices(batches):
            encoded = bpe.encode([t.decode("utf-8", "replace") for t in batch.column("text").to_pylist()])
            offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            columns = {"doc_id": batch.column("doc_id"), "ids": ids}
            if decode:
                columns["decoded"] = pa.array(bpe.decode(ids.values.to_numpy(), np.diff(offsets)), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    rows = keyed_bytes(docs, id_column, text_column)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>" + ", decoded binary" * decode)


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with the column ``decoded``: the bytes that the ids stand for (null ids: none)."""
    shared = encoded.sparkSession.sparkContext.broadcast((ranks, SPLIT_PATTERN))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(*shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                ids = batch.column("ids")
                lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                decoded = bpe.decode(ids.flatten().to_numpy(zero_copy_only=False), lengths)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {key}, ids array<int>, decoded binary")


def encoded_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode every text; per row the number of ids and digests of both results."""
    both = encode_texts(docs, ranks, decode=True)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    return encoded_digests(documents(spark, folder), vocabulary_file("byte_bpe_multi_50k.tiktoken"))
