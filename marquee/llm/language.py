"""Language identification: nearest of several centroids per language.

Texts become TF-IDF vectors of hashed three-byte sequences of their lower-cased letters and
spaces. Document frequencies come from all training documents; the centroids are spherical
k-means clusters of a bounded sample per language.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.texts import documents, slices

FEATURES = 2048
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
NOT_LETTERS = re.compile(r"[\W\d_]+")


def _sequence_counts(texts: list[str | None]) -> np.ndarray:
    """How often each text has each feature; a row per text."""
    counts = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(counts, texts, strict=True):
        letters = np.frombuffer(f" {NOT_LETTERS.sub(' ', (text or '').lower())} ".encode(), np.uint8).astype(np.uint32)
        code = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(2654435761)
        row += np.bincount(code >> np.uint32(21), minlength=FEATURES)
    return counts


def _has_letter(text: str | None) -> bool:
    return bool(text and LETTER.search(text))


@dataclass
class Centroids:
    """Unit vectors with their languages, and the cosine below which each one is too far away."""

    weights: np.ndarray
    vectors: np.ndarray
    languages: list[str]
    nearest: np.ndarray

    @staticmethod
    def vectorise(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        vectors = np.log1p(counts) * weights
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    @staticmethod
    def cluster(vectors: np.ndarray, clusters: int, passes: int = 10) -> tuple[np.ndarray, float]:
        """Centroids of one language's vectors, and the cosine that 99 % of them reach."""
        centre = vectors[np.linspace(0, len(vectors) - 1, min(clusters, len(vectors))).astype(int)]
        for _ in range(passes):
            at = (vectors @ centre.T).argmax(1)
            sums = np.array([vectors[at == k].sum(0) if (at == k).any() else centre[k] for k in range(len(centre))])
            centre = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        return centre.astype(np.float32), float(np.quantile((vectors @ centre.T).max(1), 0.01))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to its nearest centroid, and whether that is too far for the language."""
        cosines = self.vectorise(_sequence_counts(texts), self.weights) @ self.vectors.T
        best = cosines.argmax(1)
        score, lettered = cosines.max(1).clip(0, 1).astype(float), np.array([_has_letter(t) for t in texts])
        found = [self.languages[b] if some else UNKNOWN for b, some in zip(best, lettered, strict=True)]
        return found, np.where(lettered, score, 0.0), ~lettered | (score < self.nearest[best])


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many of all the texts each feature occurs, the number of texts last."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FEATURES + 1, np.int64)
        for batch in slices(batches):
            counts = _sequence_counts(batch.column("text").to_pylist())
            total[:-1] += np.count_nonzero(counts, axis=0)
            total[-1] += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], ["feature", "n"])

    summed = docs.mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(FEATURES + 1)
    for row in summed:
        totals[row.feature] = row.n
    return totals


def fit_languages(training: DataFrame, clusters: int = 4, rows_per_language: int = 800) -> Centroids | None:
    """Learn from ``training`` (text, lang); null languages and texts without a letter are left out.

    At most ``rows_per_language`` documents of each language are clustered, each language in a task. None if nothing is left to learn from.
    A hash of all columns of ``training`` chooses them; with a key among these, copies of a text don't go together.
    """
    usable = training.where("lang IS NOT NULL AND text IS NOT NULL")
    totals = _document_frequencies(usable.select("text"))
    weights = (np.log((totals[-1] + 1) / (totals[:-1] + 1)) + 1).astype(np.float32)
    # Eight times as many rows as needed reach the language's task, however many there are: some texts may be null.
    # The broadcast holds a number per language; the centroids, which every task gets later, hold vectors for each.
    sizes = training.groupBy("lang").agg((8.0 * rows_per_language / F.count("*")).alias("share"))
    drawn = usable.withColumn("draw", F.xxhash64(*training.columns)).join(F.broadcast(sizes), "lang").where(F.col("draw") / 2.0**64 + 0.5 <= F.col("share"))
    order = Window.partitionBy("lang").orderBy("draw")
    sample = drawn.select("lang", "text", F.row_number().over(order).alias("place")).where(F.col("place") <= rows_per_language)

    def fit(table: pa.Table) -> pa.Table:
        texts = sorted(t for t in table.column("text").to_pylist() if _has_letter(t))
        found = []
        if texts:
            centres, nearest = Centroids.cluster(Centroids.vectorise(_sequence_counts(texts), weights), clusters)
            found = [{"lang": table.column("lang")[0].as_py(), "centres": centres.tobytes(), "nearest": nearest}]
        return pa.Table.from_pylist(found, pa.schema([("lang", pa.string()), ("centres", pa.binary()), ("nearest", pa.float64())]))

    fitted = sorted(sample.groupBy("lang").applyInArrow(fit, "lang string, centres binary, nearest double").collect())
    if not fitted:
        return None
    centres = [np.frombuffer(f.centres, np.float32).reshape(-1, FEATURES) for f in fitted]
    sizes = [len(c) for c in centres]
    languages = [f.lang for f, size in zip(fitted, sizes, strict=True) for _ in range(size)]
    return Centroids(weights, np.concatenate(centres), languages, np.repeat([f.nearest for f in fitted], sizes))


def predict_languages(docs: DataFrame, centroids: Centroids | None) -> DataFrame:
    """``docs`` (doc_id, text, any others) as doc_id, lang_pred, score and rejected, row by row.

    Null texts and texts without a letter are ``und`` with score 0. A rejected text is further from
    its language's centroids than 99 % of what was clustered.
    """
    shared = docs.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            if shared.value is None:
                found = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            else:
                found = shared.value.predict(texts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found)], ["doc_id", "lang_pred", "score", "rejected"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, chosen by id, is held out of learning."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    centroids = fit_languages(docs.where(~held_out).select("doc_id", "text", "lang"))
    return predict_languages(docs, centroids).withColumn("held_out", held_out)
