"""Finding benchmark items in documents, also where their numbers, names or units were changed.

Texts become templates: numbers, units after numbers, and capitalised words within a sentence turn
into typed slots, other words are lower-cased without their punctuation. Windows of templates are
joined by hash; a match counts if its slots map one value to one value in both directions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.near_duplicates import stored
from marquee.llm.texts import Remembered, documents, keyed_bytes, slices

NUMBER = re.compile(r"[-+]?\d[\d.,:/]*")
UNITS = frozenset("% $ € £ mm cm m km g kg mg t l ml s ms min h w kw kwh v a hz mhz ghz j kj n pa mb gb tb °c °f mph km/h dollars euros pounds cents meters metres miles feet inches grams kilograms litres liters seconds minutes hours days weeks months years degrees percent".split())
OUTER_MARKS = ".,;:!?\"'()[]{}|«»“”„‘’…*"

#: Low bits of a word's code; the rest is the hash of its template form.
CAPITAL, ENDS_SENTENCE, IS_NUMBER, IS_UNIT, FLAGS = 1, 2, 4, 8, 15
SLOTS = {kind: np.uint64(xxhash.xxh3_64_intdigest(f"<{kind}>") & ~FLAGS) for kind in ("number", "name", "unit")}
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _codes(words: list[bytes]) -> list[int]:
    found = []
    for word in words:
        text = word.decode("utf-8", "replace")
        core = text.strip(OUTER_MARKS)
        flags = CAPITAL * core[:1].isupper() | ENDS_SENTENCE * text.endswith((".", "!", "?"))
        flags |= IS_NUMBER * bool(NUMBER.fullmatch(core)) | IS_UNIT * (core.lower() in UNITS)
        found.append(xxhash.xxh3_64_intdigest(core.lower()) & ~FLAGS | flags)
    return found


#: Kinds of windows: templates, templates of whole short items, and the words themselves.
TEMPLATE, WHOLE, LITERAL = range(3)
WINDOWS = "hash long, at long, slots array<string>, words int, kind int"


class Templates:
    """Windows of many texts at a time."""

    def __init__(self):
        self.codes = Remembered(_codes)

    def read(self, texts: list[bytes]) -> None:
        """Take these texts: for all their words in order, number of the text, literal and template form, whether it is a slot."""
        self.words = [t.split() for t in texts]
        self.codes.cover(self.words)
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.text = text = np.repeat(np.arange(len(texts)), self.lengths)
        code = np.fromiter((c for w in self.words for c in map(self.codes.__getitem__, w)), np.uint64, len(text))
        has = {flag: code & np.uint64(flag) > 0 for flag in (CAPITAL, ENDS_SENTENCE, IS_NUMBER, IS_UNIT)}
        first = np.ones(len(text), bool)
        first[1:] = has[ENDS_SENTENCE][:-1] | (text[1:] != text[:-1])
        self.number = number = has[IS_NUMBER]
        unit = has[IS_UNIT] & np.concatenate([[False], number[:-1]])[: len(text)]
        name = has[CAPITAL] & ~first & ~number & ~unit
        self.literal = code & ~np.uint64(FLAGS)
        self.token = self.literal.copy()
        for kind, places in (("number", number), ("unit", unit), ("name", name)):
            self.token[places] = SLOTS[kind]
        self.slot = number | unit | name

    def hashes(self, width: int, kind: int) -> np.ndarray:
        """Hash of the window that starts at each place.

        It is 0 for windows that leave their text and for templates with slots in more than half of their
        places. What stands before a whole item must not matter, so its first word is a slot only as a number.
        """
        size = max(0, len(self.text) - width + 1)
        hashes, filled = np.zeros(size, np.uint64), np.zeros(size, np.uint8)
        for shift in range(width):
            token, slot = (self.literal if kind == LITERAL else self.token)[shift : shift + size], self.slot[shift : shift + size]
            if kind == WHOLE and shift == 0:
                slot = self.number[:size]
                token = np.where(slot, token, self.literal[:size])
            hashes = hashes * FACTOR + (token ^ (token >> np.uint64(29)))
            filled += slot
        hashes[(self.text[:size] != self.text[width - 1 :]) | ((kind != LITERAL) & (2 * filled > width))] = 0
        return hashes

    def rows(self, keys: pa.Array, starts: np.ndarray, hashes: np.ndarray, width: int, kind: int) -> pa.RecordBatch:
        """The windows at ``starts`` with their texts' keys and their slots' values."""
        text = self.text[starts]
        at = starts - (np.cumsum(self.lengths) - self.lengths)[text]
        values = []
        for s, t, a in zip(starts, text, at, strict=True):
            slot = self.slot[s : s + width] & (kind != LITERAL)
            if kind == WHOLE:
                slot[0] = self.number[s]
            values.append([self.words[t][a + k].decode("utf-8", "replace").strip(OUTER_MARKS).lower() for k in np.flatnonzero(slot)])
        same = [pa.array(np.full(len(starts), x, np.int32)) for x in (width, kind)]
        columns = [keys.take(pa.array(text)), pa.array(hashes[starts].view(np.int64)), pa.array(at, pa.int64()), pa.array(values, pa.list_(pa.string())), *same]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "hash", "at", "slots", "words", "kind"])


def _item_windows(rows: DataFrame, width: int) -> DataFrame:
    """Windows by which items are found: templates, or the words themselves where an item has no template.

    An item under ``width`` words is a single window.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in slices(batches):
            templates.read(batch.column("text").to_pylist())
            widths = np.minimum(templates.lengths, width)
            for words in np.unique(widths[widths > 0]).tolist():
                left = widths == words
                for kind in (TEMPLATE if words == width else WHOLE, LITERAL):
                    hashes = templates.hashes(words, kind)
                    starts = np.flatnonzero((hashes > 0) & left[templates.text[: len(hashes)]])
                    left[templates.text[starts]] = False
                    yield templates.rows(batch.column("doc_id"), starts, hashes, words, kind)

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {WINDOWS}")


def _windows_in(rows: DataFrame, forms: list[tuple[int, int]], wanted) -> DataFrame:
    """All windows of these widths and kinds that have a ``wanted`` hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        # A small table of the low bits settles most windows before the exact search.
        known, low = wanted.value, np.uint64((1 << 20) - 1)
        likely = np.zeros(1 << 20, bool)
        likely[known & low] = True
        for batch in slices(batches):
            templates.read(batch.column("text").to_pylist())
            for width, kind in forms:
                hashes = templates.hashes(width, kind)
                starts = np.flatnonzero(likely[hashes & low] & (hashes > 0))
                starts = starts[np.isin(hashes[starts], known)]
                yield templates.rows(batch.column("doc_id"), starts, hashes, width, kind)

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {WINDOWS}").drop("words", "kind")


def _telling_windows(items: DataFrame, sizes: DataFrame, least_share: float) -> DataFrame:
    """The rarest windows (item_id, hash) of each item, so many that a text with ``least_share`` of all has one of them.

    A prompt that many items share is left out, unless it makes up most of an item.
    """
    holders = items.groupBy("hash").agg(F.count_distinct("item_id").alias("holders"))
    windows = items.select("item_id", "hash", "item_at").distinct().join(holders, "hash").join(sizes, "item_id")
    rarest = F.row_number().over(Window.partitionBy("item_id").orderBy("holders", "hash", "item_at"))
    needed = F.greatest(F.lit(1), F.ceil(F.lit(least_share) * F.col("item_windows") - 1e-9))
    return windows.withColumn("place", rarest).where(F.col("place") <= F.col("item_windows") - needed + 1).select("item_id", "hash").distinct()


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 8,
    least_share: float = 0.5,
    most_hashes: int = 1_000_000,
) -> DataFrame:
    """Pairs of a document and a benchmark item (item_id, text) that it holds.

    Columns: doc_id, item_id, n_windows (of the item, found in the document), item_windows, share, item_words.
    A pair is returned if the share of the item's windows is at least ``least_share``. An item under
    ``width`` words is one window of its own length. Items that are mostly slots are only found word for
    word. A very short item can stand in any text by chance, so its number of words tells how much a match
    proves. Null and empty texts match nothing; rows with equal keys are taken together, and repeated rows count once.
    Texts and items meet only in an item's rarest windows; all its windows are then compared in the pairs so found.
    Tasks get the hashes of ``most_hashes`` windows at most; a larger benchmark takes several passes.
    """
    spark, rows = docs.sparkSession, keyed_bytes(docs, id_column, text_column)
    items = _item_windows(keyed_bytes(benchmark, "item_id", "text"), width).withColumnsRenamed({"doc_id": "item_id", "at": "item_at", "slots": "item_slots"})
    items = stored(items.distinct(), "item-windows")
    forms = items.groupBy("words", "kind").count().collect()
    passes = 1 + sum(f["count"] for f in forms) // most_hashes
    found = None
    for k in range(passes):
        some = items.where(F.pmod("hash", F.lit(passes)) == k)
        hashes = np.array([r.hash for r in some.select("hash").distinct().toLocalIterator()], np.int64).view(np.uint64)
        hits = _windows_in(rows, [(f.words, f.kind) for f in forms], spark.sparkContext.broadcast(np.sort(hashes)))
        found = hits if found is None else found.unionAll(hits)
    found = stored(found.select("doc_id", "hash", "slots").distinct(), "found-windows")
    windows = F.count_distinct("hash", "item_at")
    sizes = items.groupBy("item_id").agg(windows.alias("item_windows"), F.max(F.col("item_at") + F.col("words")).alias("item_words"))
    pairs = found.join(_telling_windows(items, sizes, least_share), "hash").select(F.col("doc_id").alias("holder"), "item_id").distinct()
    both = pairs.join(items, "item_id").join(found, "hash").where(F.col("holder").eqNullSafe(F.col("doc_id")))
    values = F.size(F.array_distinct(F.arrays_zip("item_slots", "slots")))
    consistent = (values == F.size(F.array_distinct("item_slots"))) & (values == F.size(F.array_distinct("slots")))
    matched = both.where(consistent).groupBy("doc_id", "item_id").agg(windows.alias("n_windows"))
    share = F.col("n_windows") / F.col("item_windows")
    return matched.join(sizes, "item_id").withColumn("share", share).where(share >= least_share).select("doc_id", "item_id", "n_windows", "item_windows", "share", "item_words")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return find_benchmark_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
