"""Scoring documents with a recurrent language model over an open vocabulary.

A gated recurrent network reads the document word by word and gives the next one's probability as that
of its class times that within the class. The most frequent words are known to the network one by one,
in classes of similar frequency. All others are known by how often they occur: words with about the same
count form a class, of which each has the share that its count gives. Counts come from all training documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import shared_keys
from marquee.llm.gated_network import GatedNetwork
from marquee.llm.near_duplicates import stored
from marquee.llm.shared_keys import RangeHashes, bucket_bits
from marquee.llm.texts import documents, in_chunks, in_order

#: Counts are put in bands, this many for each doubling.
BANDS = 12
#: The network knows so many words, the most frequent ones, one by one.
KNOWN_WORDS = 4096
END, UNSEEN = 0, 1
#: Training documents whose tokens one task learns from at a time.
SHARD_TOKENS = 1_500_000


def _band(counts: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(np.maximum(counts, 1)) * BANDS + 1e-9).astype(np.int64)


@dataclass
class Vocabulary:
    """What all counts together say, and the token by which the network knows each word.

    Tokens are the end, unseen words, words of each doubling of counts, and the known words by falling count.
    """

    tokens: int
    distinct: int
    ends: int
    #: Hashes of the known words in ascending order, their tokens, and their counts by falling count.
    words: np.ndarray
    numbers: np.ndarray
    counts: np.ndarray
    #: Token of each doubling of counts, and the weight of all words that share a token.
    doublings: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, bands: dict[int, tuple[int, int]], known: list[tuple[int, int]], ends: int) -> Vocabulary:
        """``bands``: words and their total count in each band; ``known``: hash and count by falling count; ``ends``: training documents."""
        tokens, distinct = ends + sum(n for _, n in bands.values()), bool(ends) + sum(w for w, _ in bands.values())
        hashes, counts = np.array([h for h, _ in known], np.int64).view(np.uint64), np.array([c for _, c in known], np.int64)
        others = np.zeros((2, 64), np.int64)
        for band, sizes in bands.items():
            others[:, band // BANDS] += sizes
        np.subtract.at(others, (slice(None), _band(counts) // BANDS), np.array([np.ones_like(counts), counts]))
        some = np.flatnonzero(others[0])
        doublings = np.full(64, UNSEEN)
        doublings[some] = 2 + np.arange(len(some))
        weights = np.concatenate([[ends + 0.5, 0.5], others[1, some] + 0.5 * others[0, some]])
        order = np.argsort(hashes)
        return cls(tokens, distinct, ends, hashes[order], len(weights) + order, counts, doublings, weights)

    def network(self) -> GatedNetwork:
        """A network that starts from the frequencies."""
        total = self.weights.sum() + self.counts.sum()
        return GatedNetwork.new(self.weights / total, self.counts / total)

    def look_up(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of words with these hashes and counts, log10 of their share of it, and of their share of all tokens."""
        tokens = np.where(counts > 0, self.doublings[_band(counts) // BANDS], UNSEEN)
        inside = (counts + 0.5) / self.weights[tokens]
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = self.words[at] == hashes
            tokens[known], inside[known] = self.numbers[at[known]], 1
        every = self.tokens + 0.5 * (self.distinct + 1)
        return tokens.astype(np.uint16), np.log10(inside), np.log10((counts + 0.5) / every)


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words in order, and the number of words of each text."""
    split = [t.lower().split() for t in texts]
    letters = np.frombuffer(b"".join(b" ".join(s) + b" " for s in split if s), np.uint8)
    starts = np.append(0, np.flatnonzero(letters == 32) + 1)
    return RangeHashes(letters)(starts[:-1], starts[1:]), np.array([len(s) for s in split], np.int64)


def _count_words(chunks, bits: int) -> DataFrame:
    """How often each chunk's words occur in all training texts: a row per chunk and bucket of words.

    Buckets also give a row with a null chunk: the bands of their counts, then their most frequent words with their counts.
    """
    summed = "bucket int, chunk long, n int, hashes binary, marks binary"

    def ask(table: pa.Table) -> pa.Table:
        table = in_order(table)
        hashes, lengths = _words(table.column("text").to_pylist())
        distinct, at = np.unique(hashes, return_inverse=True)
        learned = np.repeat(~table.column("held_out").to_numpy(), lengths)
        counts = np.bincount(at[learned], minlength=len(distinct)).astype(np.int64)
        cuts = np.searchsorted((distinct >> np.uint64(64 - bits)).astype(np.int64), np.arange((1 << bits) + 1))
        chunk = table.column("chunk")[0].as_py()
        rows = [
            {"bucket": b, "chunk": chunk, "n": int(z - a), "hashes": distinct[a:z].tobytes(), "marks": counts[a:z].tobytes()}
            for b, (a, z) in enumerate(zip(cuts, cuts[1:], strict=False))
            if z > a
        ]
        return pa.Table.from_pylist(rows, shared_keys.SCHEMA)

    def add(table: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint64)
        counts = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.int64)
        distinct, at = np.unique(hashes, return_inverse=True)
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, at, counts)
        bands = _band(totals[totals > 0])
        histogram = np.array([np.bincount(bands, minlength=64 * BANDS), np.bincount(bands, totals[totals > 0], 64 * BANDS)]).astype(np.int64)
        sizes, bucket = table.column("n").to_pylist(), table.column("bucket")[0].as_py()
        answers = [part.tobytes() for part in np.split(totals[at], np.cumsum(sizes)[:-1])]
        rows = [{"bucket": bucket, "chunk": c, "n": n, "marks": a} for c, n, a in zip(table.column("chunk").to_pylist(), sizes, answers, strict=True)]
        top = np.argsort(-totals, kind="stable")[:KNOWN_WORDS]
        top = top[totals[top] > 0]
        summary = {"bucket": bucket, "n": len(top), "hashes": distinct[top].tobytes(), "marks": histogram.tobytes() + totals[top].tobytes()}
        return pa.Table.from_pylist([*rows, summary], shared_keys.SCHEMA)

    return chunks.applyInArrow(ask, summed).groupBy("bucket").applyInArrow(add, summed)


def _all_bands(counted: DataFrame) -> dict[int, tuple[int, int]]:
    """Words and total count of each band over all buckets; at most a few hundred bands."""

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 64 * BANDS), np.int64)
        for batch in batches:
            for marks in batch.column("marks").to_pylist():
                total += np.frombuffer(marks, np.int64, total.size).reshape(2, -1)
        some = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, total[:, some])], ["band", "words", "total"])

    rows = counted.where("chunk IS NULL").select("marks").mapInArrow(spread, "band long, words long, total long")
    return {r.band: (r.words, r.total) for r in rows.groupBy("band").agg(F.sum("words").alias("words"), F.sum("total").alias("total")).collect()}


def _known_words(counted: DataFrame, bands: dict[int, tuple[int, int]]) -> list[tuple[int, int]]:
    """Hash and count of the KNOWN_WORDS most frequent words, by falling count; ties by hash."""
    least, words = 0, 0
    for band in sorted(bands, reverse=True):
        least, words = band, words + bands[band][0]
        if words >= KNOWN_WORDS:
            break

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, marks in zip(*(batch.column(n).to_pylist() for n in ("hashes", "marks")), strict=True):
                counts = np.frombuffer(marks, np.int64)[2 * 64 * BANDS :]
                frequent = _band(counts) >= least
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(hashes, np.int64)[frequent]), pa.array(counts[frequent])], ["hash", "n"])

    rows = counted.where("chunk IS NULL").select("hashes", "marks").mapInArrow(spread, "hash long, n long")
    return [(r.hash, r.n) for r in rows.orderBy(F.desc("n"), "hash").limit(KNOWN_WORDS).collect()]


def _encode(chunks, counted: DataFrame, vocabulary: Vocabulary, key: str) -> DataFrame:
    """Per document its tokens, and the sums that need no network."""

    def encode(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        hashes, lengths = _words(table.column("text").to_pylist())
        rows = sorted(answers.select(["bucket", "marks"]).to_pylist(), key=lambda r: r["bucket"])
        totals = np.frombuffer(b"".join(r["marks"] for r in rows), np.int64)
        distinct, at = np.unique(hashes, return_inverse=True)
        tokens, inside, base = (found[at] for found in vocabulary.look_up(distinct, totals))
        end = np.log10((vocabulary.ends + 0.5) / (vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
        cuts = np.cumsum(lengths)[:-1]
        sums = [np.array([part.sum() for part in np.split(values, cuts)]) for values in (totals[at] > 0, base, inside)]
        # A text's end is a token of its own, so its share of that token is 1.
        sequences = [np.append(part, np.uint16(END)).tobytes() for part in np.split(tokens, cuts)]
        columns = [table.column("doc_id"), table.column("held_out"), lengths + 1, sums[0].astype(np.int64) + bool(vocabulary.ends), sums[1] + end, sums[2], sequences]
        return pa.table(dict(zip(["doc_id", "held_out", "n_tokens", "n_known", "base_score", "in_tokens", "tokens"], columns, strict=True)))

    schema = f"doc_id {key}, held_out boolean, n_tokens long, n_known long, base_score double, in_tokens double, tokens binary"
    return chunks.cogroup(counted.where("chunk IS NOT NULL").groupBy("chunk")).applyInArrow(encode, schema)


def _in_shards(encoded: DataFrame) -> tuple[DataFrame, int]:
    """All training documents (shard, tokens) and the number of shards; the key spreads copies of a text over them."""
    training = encoded.where(~F.col("held_out"))
    shards = 1 + (training.agg(F.sum("n_tokens")).first()[0] or 0) // SHARD_TOKENS
    return training.select(F.pmod(F.xxhash64("doc_id", "tokens"), F.lit(shards)).alias("shard"), "tokens"), shards


def _train(encoded: DataFrame, vocabulary: Vocabulary) -> GatedNetwork:
    """Learn from all training documents.

    One shard of them gives a first network. All shards go on from there side by side, and the mean
    of their weights is the result.
    """
    dealt, shards = _in_shards(encoded)
    first = vocabulary.network()

    def mean_weights(rows: DataFrame, start: GatedNetwork, rate: float) -> GatedNetwork:
        def learn(table: pa.Table) -> pa.Table:
            sequences = [np.frombuffer(c, np.uint16) for c in sorted(table.column("tokens").to_pylist())]
            weights = start.trained(sequences, rate).flat().astype(np.float64)
            return pa.table({"place": np.arange(len(weights)), "weight": weights})

        learned = rows.groupBy("shard").applyInArrow(learn, "place long, weight double")
        means = learned.groupBy("place").agg(F.avg("weight").alias("weight")).toArrow()
        return start.like(means.sort_by("place").column("weight").to_numpy()) if means.num_rows else start

    started = mean_weights(dealt.where("shard = 0"), first, 0.01)
    return mean_weights(dealt, started, 0.003) if shards > 1 else started


def score_documents(docs: DataFrame, held_out: str = "held_out", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Rows where the boolean column ``held_out`` is true teach nothing; counts and the network's weights
    are learned from all others. Scores are log10 probabilities of the whole lower-cased text with its end: ``base_score`` from word frequencies,
    ``score`` from the model. A null or empty text is just its end; repeated rows and null keys are kept.
    """
    bits = bucket_bits(docs)
    keyed = docs.withColumn("_row", F.struct(F.col(id_column).alias("id"), F.coalesce(F.col(held_out), F.lit(False)).alias("held_out")))
    rows = in_chunks(keyed, "_row", text_column, 4 << 20)
    chunks = rows.select(F.col("doc_id.id").alias("doc_id"), F.col("doc_id.held_out").alias("held_out"), "text", "chunk").groupBy("chunk")
    counted = stored(_count_words(chunks, bits), "word-counts")
    bands = _all_bands(counted)
    vocabulary = Vocabulary.of(bands, _known_words(counted, bands), docs.where(~F.coalesce(F.col(held_out), F.lit(False))).count())
    encoded = stored(_encode(chunks, counted, vocabulary, docs.schema[id_column].dataType.simpleString()), "word-classes")
    model = _train(encoded, vocabulary)
    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                found = model.log_likelihoods([np.frombuffer(c, np.uint16) for c in batch.column("tokens").to_pylist()])
                total = batch.column("in_tokens").to_numpy() + found / np.log(10)
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(total)], [*names, "score"])

    key = encoded.schema["doc_id"].dataType.simpleString()
    scored = encoded.mapInArrow(score, f"doc_id {key}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(vocabulary.tokens).cast("long")).select(*names[:4], "train_tokens", "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a fifth of them, chosen by id, is held out of learning."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 1
    return score_documents(docs.select("doc_id", "text", held_out.alias("held_out")))
