"""Quality rules: statistics of a text, two fixed limits, and an isolation forest for the rest.

Random splits separate unusual texts from the others after few steps, so a short mean path
through the forest's trees marks an anomaly. Labelled documents set how short is too short.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import documents, keyed_bytes, slices

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"!?;:()[]{}\"/\\=+_~^@`"
#: Share of bad texts among those that fit the forest.
BAD_SHARE = 0.02
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def text_statistics(text: bytes) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS``, and the shares that the forest looks at.

    These are symbols, capitals, marks such as exclamation points, and the most frequent word.
    """
    words = text.split()
    n = len(words)
    code_points = len(text) - _count(text, CONTINUATION_BYTES)
    word_chars, n_symbols = code_points - _count(text, SPACES), _count(text, SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    n_dup_lines = len(lines) - len(set(lines))
    numbers: dict[bytes, int] = {}
    order = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    n_repeat_words = 0
    if n > 3:
        pairs = np.unique(order[:-1] * len(numbers) + order[1:], return_inverse=True)[1]
        _, window, found = np.unique(pairs[:-1] * len(numbers) + order[2:], return_inverse=True, return_counts=True)
        starts = np.flatnonzero(found[window] > 1)
        repeated = np.zeros(n, bool)
        for shift in range(3):
            repeated[starts + shift] = True
        n_repeat_words = int(repeated.sum())
    some, in_words = max(n, 1), max(word_chars, 1)
    shares = [
        n_symbols / some,
        _count(text, CAPITALS) / in_words,
        _count(text, MARKS) / some,
        float(np.bincount(order).max()) / some if n else 0.0,
    ]
    return [n, word_chars, n_symbols, n_dup_lines, n_repeat_words], shares


@dataclass
class IsolationForest:
    """Trees in heap order: node i has the children 2i + 1 and 2i + 2; ``lengths`` belong to the last level."""

    features: np.ndarray
    splits: np.ndarray
    lengths: np.ndarray
    usual: float

    @staticmethod
    def _expected(size: int) -> float:
        """Mean path length of an unsuccessful search in a binary tree over ``size`` values."""
        return 0.0 if size < 2 else 2 * (np.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 200, sample: int = 256, seed: int = 7) -> IsolationForest:
        random = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        features = np.zeros((trees, 2**depth - 1), np.int32)
        splits = np.full((trees, 2**depth - 1), np.inf)
        lengths = np.zeros((trees, 2**depth))
        for tree in range(trees):
            waiting = [(0, 0, rows[random.choice(len(rows), sample, replace=False)], 0)]
            while waiting:
                node, level, inside, steps = waiting.pop()
                if level == depth:
                    lengths[tree, node - (2**depth - 1)] = steps + cls._expected(len(inside))
                    continue
                varying = np.flatnonzero(inside.max(0) > inside.min(0)) if len(inside) > 1 else []
                if not len(varying):
                    # Nothing left to split: the infinite split passes everything on to the left.
                    waiting.append((2 * node + 1, level + 1, inside, steps))
                    continue
                feature = random.choice(varying)
                split = random.uniform(inside[:, feature].min(), inside[:, feature].max())
                features[tree, node], splits[tree, node] = feature, split
                above = inside[:, feature] > split
                waiting.append((2 * node + 1, level + 1, inside[~above], steps + 1))
                waiting.append((2 * node + 2, level + 1, inside[above], steps + 1))
        return cls(features, splits, lengths, cls._expected(sample) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row between 0 and 1; a short mean path gives a high value."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for features, splits, lengths in zip(self.features, self.splits, self.lengths, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(splits):
                node = 2 * node + 1 + (rows[every, features[node]] > splits[node])
            total += lengths[node - len(splits)]
        return 2.0 ** -(total / len(self.lengths) / self.usual)


def best_threshold(scores: np.ndarray, good: np.ndarray, cost: float) -> float:
    """The limit that rejects the most bad rows, where losing a share of the good ones costs ``cost`` times as much.

    It lies midway between the last score that it lets pass and the first that it rejects, for new texts score a little apart.
    """
    limits = np.unique(np.append(scores, 1.0))
    beyond = [1 - np.searchsorted(np.sort(scores[kind]), limits, side="right") / max(kind.sum(), 1) for kind in (good, ~good)]
    best = int(np.argmax(beyond[1] - cost * beyond[0]))
    return float(limits[best : best + 2].mean())


def _statistics(docs: DataFrame, judge=None) -> DataFrame:
    """Counts per row, then ``anomaly`` from ``judge`` or else the shares themselves."""
    key = docs.schema["doc_id"].dataType.simpleString()
    last = "shares array<double>" if judge is None else "anomaly double"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [text_statistics(t) for t in batch.column("text").to_pylist()]
            counts = np.array([c for c, _ in found], np.int64).T
            shares = [s for _, s in found]
            result = pa.array(shares) if judge is None else pa.array(judge.value.score(np.array(shares)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts), result], ["doc_id", *COUNTS, last.split()[0]]
            )

    return docs.mapInArrow(run, f"doc_id {key}, {', '.join(f'{c} long' for c in COUNTS)}, {last}")


@dataclass
class QualityModel:
    """Forest and the anomaly above which it rejects; without a forest only the fixed limits decide."""

    forest: IsolationForest | None
    limit: float

    def score(self, shares: np.ndarray) -> np.ndarray:
        return self.forest.score(shares) if self.forest else np.zeros(len(shares))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 20_000,
    cost: float = 20.0,
) -> QualityModel:
    """Learn from labelled documents what is unusual.

    ``labels`` (doc_id, quality: 1 for good) is read for ``sample_rows`` labelled documents at
    most, chosen by a hash of their ids. Half of them fit the forest and the others set the threshold, for which
    losing a share of good documents is ``cost`` times as bad as keeping that share of bad ones.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality")
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    rows = keyed_bytes(docs, id_column, text_column).join(chosen.select("doc_id").distinct(), "doc_id", "left_semi")
    # Keys that repeat bring more rows than labels; the bound then holds for the rows.
    known = _statistics(rows).join(chosen, "doc_id").where("n_words >= 50").select("shares", "quality").limit(sample_rows).collect()
    if not known:
        return QualityModel(None, 1.0)
    known = sorted((tuple(k.shares), k.quality) for k in known)
    shares, good = np.array([s for s, _ in known]), np.array([q == 1 for _, q in known], bool)
    fitting, judged = np.array_split(np.random.default_rng(3).permutation(len(shares)), 2)
    # Bad texts are much alike; were there many, no single split could part them from the rest.
    bad = fitting[~good[fitting]]
    forest = IsolationForest.fit(shares[np.setdiff1d(fitting, bad[1 + int(BAD_SHARE * len(fitting)) :])])
    judged = judged if len(judged) else fitting
    return QualityModel(forest, best_threshold(forest.score(shares[judged]), good[judged], cost))


def quality_verdicts(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the counts, base_failed, anomaly and kept.

    Texts under 50 words, null and empty ones included, fail the fixed limits, as do texts with over
    half of their words in repeated three-word windows. Repeated rows and null keys are judged like others.
    """
    judged = _statistics(keyed_bytes(docs, id_column, text_column), docs.sparkSession.sparkContext.broadcast(model))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("anomaly") <= model.limit))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = documents(spark, folder)
    return quality_verdicts(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
