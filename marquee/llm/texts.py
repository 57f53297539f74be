"""Reading texts in tasks: bounded slices of Arrow batches, splitting, remembered results."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

SLICE_BYTES = 2 << 20
LONGEST_REMEMBERED = 64

#: How byte-level vocabularies cut a text into the stretches that are merged separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def keyed_bytes(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Only the key and the UTF-8 bytes of the text (null: no bytes), whatever else ``docs`` holds."""
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    return docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))


def in_chunks(docs: DataFrame, id_column: str, text_column: str, chunk_bytes: int = 8 << 20) -> DataFrame:
    """``keyed_bytes`` with a chunk number; chunks hold about ``chunk_bytes`` of text.

    The chunk depends on the row alone, so several passes that group by it share one shuffle.
    """
    rows = keyed_bytes(docs, id_column, text_column)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // chunk_bytes
    return rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)))


def in_order(chunk: pa.Table) -> pa.Table:
    """A chunk's rows in the order of their texts, for a shuffle delivers them in any order."""
    return chunk.take(pc.sort_indices(chunk, [("text", "ascending")]))


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def slices(batches: Iterable[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with at most ``most`` bytes of text, or a single row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Remembered(dict):
    """Results of a function of one string, computed for many strings at a time.

    Holds ``most`` results at most: when full, it keeps those that the texts at hand need, which
    are the frequent ones. Strings over ``LONGEST_REMEMBERED`` are forgotten at the next call.
    """

    def __init__(self, compute: Callable[[list], Iterable], most: int = 1_000_000):
        super().__init__()
        self.compute, self.most, self.long = compute, most, []

    def cover(self, groups: Iterable[Iterable]) -> None:
        """Make sure that every string of every group has its result."""
        for key in self.long:
            self.pop(key, None)
        needed = set().union(*groups)
        missing = list(needed.difference(self))
        if len(self) + len(missing) > self.most:
            kept = {key: self[key] for key in needed.intersection(self)}
            self.clear()
            self.update(kept)
        self.update(zip(missing, self.compute(missing), strict=True))
        self.long = [key for key in missing if len(key) > LONGEST_REMEMBERED]


class StretchModel:
    """Applies a tokenizers file's merges to single stretches of text, without its other steps."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.merge = tokenizer, tokenizer.model.tokenize
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.byte_letters = {code: in_bytes(chr(code))[0][0] for code in range(256)}

    def ids(self, stretch: str) -> list[int]:
        """Ids of a stretch that the tokenizer would neither change nor cut."""
        if stretch.isascii() or max(stretch) < "\u0100":
            return [t.id for t in self.merge(stretch.translate(self.byte_letters))]
        return self.tokenizer.encode(stretch, add_special_tokens=False).ids
