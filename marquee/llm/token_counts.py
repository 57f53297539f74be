"""Token counts per document without encoding every word.

Vocabulary strings that are known to encode alone as one token count as one wherever the
splitting pattern yields them; only the other stretches of text go through merging.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.texts import (
    SPLIT_PATTERN,
    Remembered,
    StretchModel,
    documents,
    keyed_bytes,
    slices,
    vocabulary_file,
)


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings that the split pattern keeps whole and merging turns into one token."""
    split = regex.compile(SPLIT_PATTERN)
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    alone = [s for s in strings if split.fullmatch(s) and split.findall(s) == [s]]
    encoded = tokenizer.encode_batch_fast(alone, add_special_tokens=False)
    return frozenset(s for s, e in zip(alone, encoded, strict=True) if len(e.ids) == 1)


class TokenCounter:
    """Counts tokens of texts; remembers the counts of stretches that had to be merged."""

    def __init__(self, vocabulary: bytes, whole: frozenset[str]):
        tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)").splititer
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.whole = whole
        model = StretchModel(tokenizer)
        self.merged = Remembered(lambda stretches: [len(model.ids(s)) for s in stretches])

    def __call__(self, texts: list[str]) -> list[int]:
        counts, rest = [], []
        for text in texts:
            # Special strings are cut out before the text is split, and are a token each.
            parts = list(self.cut(text)) if any(s in text for s in self.special) else [text]
            stretches = [s for part in parts for s in self.split(part)]
            merging = [s for s in stretches if s not in self.whole]
            counts.append(len(parts) - 1 + len(stretches) - len(merging))
            rest.append(merging)
        self.merged.cover(rest)
        return [n + sum(map(self.merged.__getitem__, merging)) for n, merging in zip(counts, rest, strict=True)]


@lru_cache(maxsize=1)
def _counter(vocabulary: bytes, whole: frozenset[str]) -> TokenCounter:
    return TokenCounter(vocabulary, whole)


def count_tokens(
    docs: DataFrame, vocabulary: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens.

    ``vocabulary`` is the content of a byte-level BPE file of the tokenizers library. Special
    strings inside texts count as their single token. Null and empty texts have 0 tokens;
    repeated rows and null keys are kept as they are; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, whole_tokens(Tokenizer.from_str(vocabulary.decode())))
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(*shared.value)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            n_tokens = count([t.decode("utf-8", "replace") for t in texts])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    rows = keyed_bytes(docs, id_column, text_column)
    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {key}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    counts = count_tokens(documents(spark, folder), vocabulary_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
