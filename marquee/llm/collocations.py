"""Phrases whose words occur together more often than apart.

Each task counts phrases in hash tables under a trie of first words; a full table bursts into several.
When the trie is full, whole subtrees leave it as a sorted run. The leading bits of a phrase's hash name
the partition in which the runs are merged, so neither a phrase that is everywhere nor a frequent first
word makes one partition larger than others.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.near_duplicates import stored
from marquee.llm.shared_keys import bucket_bits, mixed
from marquee.llm.texts import documents, slices

#: Characters that end a piece of text, and the tab, which parts words as a space does.
ENDS = bytes.maketrans(b".,;:!?\v\f\r\t", b"\n" * 9 + b" ")
FULL_TABLE = 200_000
FULL_TRIE = 1_500_000
UNKNOWN = "und"


class PhraseTrie:
    """Counts of phrases, each given as one number that begins with the number of its first word.

    All phrases share a hash table at first. When it is full it bursts: words that begin many phrases get tables
    of their own, and the other words go on sharing one.
    """

    def __init__(self, shift: int):
        self.shift = shift
        self.shared: Counter = Counter()
        self.tables: dict[int, Counter] = {}

    def __len__(self) -> int:
        return len(self.shared) + sum(map(len, self.tables.values()))

    def add(self, phrases: np.ndarray) -> None:
        if self.tables:
            first = phrases >> self.shift
            own = np.isin(first, np.fromiter(self.tables, np.int64))
            apart = phrases[own][np.argsort(first[own], kind="stable")]
            starts = np.flatnonzero(np.diff(apart >> self.shift, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(apart)], strict=False):
                self.tables[int(apart[start]) >> self.shift].update(apart[start:end].tolist())
            phrases = phrases[~own]
        self.shared.update(phrases.tolist())
        if len(self.shared) > FULL_TABLE:
            self._burst()

    def _burst(self) -> None:
        phrases = np.fromiter(self.shared, np.int64, len(self.shared))
        words, where, found = np.unique(phrases >> self.shift, return_inverse=True, return_counts=True)
        for phrase in phrases[(found > FULL_TABLE // 100)[where]].tolist():
            self.tables.setdefault(phrase >> self.shift, Counter())[phrase] = self.shared.pop(phrase)

    def take(self, most_left: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Remove the shared table and then the largest others until ``most_left`` phrases are left."""
        left, taken = len(self) - len(self.shared), [self.shared]
        self.shared = Counter()
        for word in sorted(self.tables, key=lambda w: len(self.tables[w]), reverse=True):
            if left <= most_left:
                break
            taken.append(self.tables.pop(word))
            left -= len(taken[-1])
        size = sum(map(len, taken))
        phrases, counts = chain.from_iterable(taken), chain.from_iterable(t.values() for t in taken)
        return np.fromiter(phrases, np.int64, size), np.fromiter(counts, np.int64, size)


class PhraseCounter:
    """Counts the phrases of many texts by language, in bounded memory, and gives them back in runs."""

    def __init__(self, longest: int, bucket_bits: int):
        self.longest, self.bucket_bits = longest, bucket_bits
        self.word_bits = 63 // longest
        self.totals: Counter = Counter()
        self._restart()

    def _restart(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"\n"]  # has number 0
        self.tries: dict[str, PhraseTrie] = {}

    def add(self, language: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Count the phrases of ``texts``; yields runs when memory is full."""
        tokens = b"\n".join(texts).lower().translate(ENDS).replace(b"\n", b" \n ").split(b" ")
        # All new words get their numbers here, so there must be room for them.
        if len(self.numbers) + len(tokens) >= 1 << self.word_bits and len(self.numbers) > 1:
            yield from self.rest()
        tokens = [t for t in tokens if t]
        words = np.fromiter(map(self.numbers.__getitem__, tokens), np.int64, len(tokens))
        if len(self.numbers) > 1 << self.word_bits:
            raise ValueError("a text has too many different words for phrases of this length")
        self.totals[language] += int(np.count_nonzero(words))
        starts, phrases, found = np.flatnonzero(words), np.zeros(len(words), np.int64), []
        for length in range(1, self.longest + 1):
            starts = starts[starts + length <= len(words)]
            starts = starts[words[starts + length - 1] > 0]
            phrases[starts] |= words[starts + length - 1] << self.word_bits * (self.longest - length)
            found.append(phrases[starts])
        self.tries.setdefault(language, PhraseTrie(self.word_bits * (self.longest - 1))).add(np.concatenate(found))
        if sum(map(len, self.tries.values())) > FULL_TRIE:
            for name, full in self.tries.items():
                yield from self._run(name, *full.take(len(full) // 4))

    def rest(self) -> Iterator[pa.RecordBatch]:
        """Runs of all that is left, after which counting starts anew."""
        for name, trie in self.tries.items():
            yield from self._run(name, *trie.take())
        self._restart()

    def _run(self, language: str, phrases: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """A run as one row for each partition, with its phrases in the order of their words' numbers."""
        order = np.argsort(phrases)
        phrases, counts = phrases[order], counts[order]
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.numbers), np.uint64, len(self.numbers))
        mask = (1 << self.word_bits) - 1
        places = [phrases >> self.word_bits * (self.longest - 1 - k) & mask for k in range(self.longest)]
        buckets = np.zeros(len(phrases), np.uint64)
        for words in places:
            buckets = np.where(words > 0, mixed(buckets * np.uint64(65_599) + hashes[words]), buckets)
        buckets = (buckets >> np.uint64(64 - self.bucket_bits)).astype(np.int16 if self.bucket_bits < 16 else np.int32)
        order = np.argsort(buckets, kind="stable")
        vocabulary = pa.array(self.numbers, pa.binary())
        columns = [vocabulary.take(pa.array(words[order], mask=words[order] == 0)) for words in places]
        texts = pc.binary_join_element_wise(*columns, pa.scalar(b" ", pa.binary()), null_handling="skip")
        yield from _rows(language, buckets[order], texts, counts[order])


RUNS = "bucket int, lang string, phrases binary, counts binary"


def _rows(language: str, buckets: np.ndarray, phrases: pa.Array, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with its phrases as compressed lines."""
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    if len(starts):
        ends = [*starts[1:].tolist(), len(buckets)]
        lines = pc.binary_join(pa.ListArray.from_arrays(pa.array([*starts.tolist(), len(buckets)], pa.int32()), phrases), b"\n")
        packed = [zstandard.compress(line.as_buffer(), 1) for line in lines]
        numbers = [zstandard.compress(counts[a:z].astype("<i8").tobytes(), 1) for a, z in zip(starts.tolist(), ends, strict=True)]
        columns = [pa.array(buckets[starts].astype(np.int32)), pa.array([language] * len(starts), pa.string()), pa.array(packed, pa.binary()), pa.array(numbers, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["bucket", "lang", "phrases", "counts"])


def read_rows(runs: pa.Table) -> pa.Table:
    """The phrases of the given rows, one to a row: lang, phrase, count."""
    lines = pa.array([zstandard.decompress(x) for x in runs["phrases"].to_pylist()], pa.binary())
    split = pc.split_pattern(lines, pattern=b"\n")
    counts = np.frombuffer(b"".join(zstandard.decompress(x) for x in runs["counts"].to_pylist()), "<i8")
    languages = runs["lang"].combine_chunks().take(pc.list_parent_indices(split))
    return pa.table([languages, pc.list_flatten(split), pa.array(counts)], ["lang", "phrase", "count"])


def count_phrases(docs: DataFrame, longest: int, least: int, language_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Occurrences of all phrases of up to ``longest`` words found ``least`` times or more: lang, phrase, a.

    The empty phrase has the number of all words of its language.
    """
    bits = bucket_bits(docs)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(longest, bits)
        for batch in slices(batches):
            languages = batch.column("lang")
            for language in languages.unique():
                yield from counter.add(language.as_py(), batch.column("text").filter(pc.equal(languages, language)).to_pylist())
        yield from counter.rest()
        for language, total in counter.totals.items():
            yield from _rows(language, np.zeros(1, np.int32), pa.array([b""], pa.binary()), np.array([total]))

    def merge(runs: pa.Table) -> pa.Table:
        merged = read_rows(runs).group_by(["lang", "phrase"]).aggregate([("count", "sum")])
        merged = merged.filter(pc.or_(pc.greater_equal(merged["count_sum"], least), pc.equal(merged["phrase"], b"")))
        return pa.table([merged["lang"], merged["phrase"].cast(pa.string()), merged["count_sum"]], ["lang", "phrase", "a"])

    language = F.coalesce(F.col(language_column).cast("string"), F.lit(UNKNOWN)).alias("lang")
    rows = docs.where(F.col(text_column).isNotNull()).select(language, F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(count, RUNS).groupBy("bucket").applyInArrow(merge, "lang string, phrase string, a bigint")


def find_collocations(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    best: int = 2000,
    covered_percent: int = 50,
    language_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut and ``n`` all words. The score is
    a * a / (l * r) in millionths. A phrase that mostly occurs inside a longer candidate is left out. Phrases never
    cross punctuation or line ends. Null languages are counted as ``und``; null and empty texts hold no phrase,
    repeated texts count as often as they occur, and equal scores are ordered by count, then by phrase.
    """
    counted = stored(count_phrases(docs, longest, least, language_column, text_column), "phrases")
    known = counted.where("phrase <> ''")
    candidates = known.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")

    def part(start: str, length: str) -> F.Column:
        return F.expr(f"array_join(slice(words, {start}, {length}), ' ')")

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", part("1", "k").alias("head"), part("k + 1", "size(words) - k").alias("tail"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"])
    exact = {name: f"CAST({name} AS DECIMAL(19, 0))" for name in "alr"}
    score = F.expr(f"CAST(1000000 * ({exact['a']} * {exact['a']}) AS DECIMAL(38, 0)) div ({exact['l']} * {exact['r']})")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where("size(words) > 2").withColumn("length", F.explode(F.expr("sequence(2, size(words) - 1)")))
    inner = inner.withColumn("start", F.explode(F.expr("sequence(1, size(words) - length + 1)")))
    inner = inner.groupBy("lang", part("start", "length").alias("phrase")).agg(F.max("a").alias("longer"))
    alone = weakest.join(inner, ["lang", "phrase"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {covered_percent} * a"))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    totals = counted.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language of the documents."""
    return find_collocations(documents(spark, folder))
