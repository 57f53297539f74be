"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

The vectors lie in chunks. A task packs each chunk into an R-tree by sorting and tiling, so that every
box holds the least and greatest value of each coordinate, and with them an interval for its inner
products with an anchor. The search takes the box with the highest possible score first. It leaves out
boxes outside the wanted scores and ends when no box can reach the last row found. Each chunk gives its
best rows, and the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.near_duplicates import stored

LEAF_ROWS, FANOUT = 128, 8
MOST_CHUNK_ROWS = 250_000
#: Sums of products below this are exact in double precision.
EXACT = 2.0**53
ANY_LOW, ANY_HIGH = -(2**62), 2**62


def tiled(points: np.ndarray, leaves: int, axes: list[int]) -> list[np.ndarray]:
    """Row numbers cut into about ``leaves`` tiles: sorted by the first axis into slabs, each tiled by the next ones."""
    if leaves <= 1 or not axes:
        return [np.arange(len(points))]
    slabs = ceil(leaves ** (1 / len(axes)))
    order = np.argsort(points[:, axes[0]], kind="stable")
    cut = np.array_split(order, slabs)
    return [slab[tile] for slab in cut for tile in tiled(points[slab], ceil(leaves / slabs), axes[1:])]


class BoxTree:
    """An R-tree over integer vectors; its boxes lie in one array, the leaves first and the root last."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, points: np.ndarray):
        axes = np.argsort(-points.var(axis=0), kind="stable").tolist()
        tiles = tiled(points, ceil(len(points) / LEAF_ROWS), axes)
        order = np.concatenate(tiles)
        self.keys, self.labels, self.points = keys[order], labels[order], points[order]
        ends = np.cumsum([len(t) for t in tiles])
        self.inside = [slice(end - len(t), end) for t, end in zip(tiles, ends, strict=True)]
        self.leaves = len(tiles)
        low = [self.points[s].min(axis=0) for s in self.inside]
        high = [self.points[s].max(axis=0) for s in self.inside]
        level = range(self.leaves)
        while len(level) > 1:
            for at in range(level.start, level.stop, FANOUT):
                below = slice(at, min(at + FANOUT, level.stop))
                self.inside.append(below)
                low.append(np.min(low[below], axis=0))
                high.append(np.max(high[below], axis=0))
            level = range(level.stop, len(self.inside))
        self.low, self.high = np.array(low), np.array(high)

    def search(self, anchor: np.ndarray, key: int, label: int, same: bool, wanted: list[tuple[int, int]], most: int) -> list[list[tuple[int, int]]]:
        """For each range of scores (in hundredths), the ``most`` best rows as (score, key)."""
        up, down = np.maximum(anchor, 0), np.minimum(anchor, 0)
        least, greatest = self.low @ up + self.high @ down, self.high @ up + self.low @ down
        scored: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        return [self._best(anchor, key, label, same, low, high, most, least, greatest, scored) for low, high in wanted]

    def _best(self, anchor, key, label, same, low, high, most, least, greatest, scored) -> list[tuple[int, int]]:
        possible = (100 * greatest >= low) & (100 * least <= high)
        root, found = len(self.inside) - 1, []  # a heap of (score, -key), the worst row first
        queue = [(-greatest[root], root)] if possible[root] else []
        while queue:
            bound, box = heappop(queue)
            if len(found) == most and -bound < found[0][0]:
                break
            if box >= self.leaves:
                for below in range(self.inside[box].start, self.inside[box].stop):
                    if possible[below]:
                        heappush(queue, (-greatest[below], below))
                continue
            if box not in scored:
                rows = self.inside[box]
                fits = np.flatnonzero((self.labels[rows] == label) == same) + rows.start
                fits = fits[self.keys[fits] != key]
                scored[box] = (self.points[fits] @ anchor).astype(np.int64), self.keys[fits]
            scores, keys = scored[box]
            fits = (100 * scores >= low) & (100 * scores <= high)
            if len(found) == most:
                fits &= scores >= found[0][0]
            if fits.any():
                found = sorted([*found, *zip(scores[fits].tolist(), (-keys[fits]).tolist(), strict=True)])[-most:]
        return [(score, -key) for score, key in reversed(found)]


def _whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).reshape(len(vectors), -1)


def _search(rows: DataFrame, anchors: DataFrame, same: bool, most: int, scale: int) -> DataFrame:
    """For each anchor (with its ``wanted`` ranges of scores) the best rows of every chunk: anchor, place, score, key."""
    count = rows.count()
    chunks = max(1, ceil(count / min(MOST_CHUNK_ROWS, 32 * isqrt(count) + 1)))
    # All anchors come by every chunk after its rows, so a task holds one chunk and one batch of anchors.
    length = F.size("vector").alias("length")
    none = F.lit(None).cast("long").alias("anchor"), F.lit(None).cast("array<struct<low:long,high:long>>").alias("wanted")
    packed = rows.select(F.pmod(F.xxhash64("key", "vector"), F.lit(chunks)).alias("chunk"), length, "key", "label", "vector", *none)
    every = F.explode(F.expr(f"sequence(0L, {chunks - 1}L)"))
    asked = anchors.select(every.alias("chunk"), length, "anchor", "key", "label", "vector", "wanted")
    dealt = packed.unionByName(asked).repartition(chunks, "chunk", "length").sortWithinPartitions("chunk", "length", F.col("anchor").asc_nulls_first())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, parts, tree = None, [], None
        for batch in batches:
            places = list(zip(batch.column("chunk").to_pylist(), batch.column("length").to_pylist(), batch.column("anchor").is_null().to_pylist(), strict=True))
            cuts = [0, *(i for i in range(1, len(places)) if places[i] != places[i - 1]), len(places)]
            result = []
            for start, end in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(start, end - start)
                if not len(places):
                    continue
                if places[start][:2] != place:
                    place, parts, tree = places[start][:2], [], None
                points = _whole_numbers(part.column("vector"), scale)
                keys, labels = part.column("key").to_numpy(), part.column("label").to_numpy()
                if places[start][2]:
                    parts.append((keys, labels, points))
                    continue
                if parts:
                    tree, parts = BoxTree(*map(np.concatenate, zip(*parts, strict=True))), []
                if tree is None:
                    continue
                largest = np.abs(np.stack([tree.low, tree.high])).max(axis=(0, 1))
                for anchor, key, label, point, wanted in zip(part.column("anchor").to_pylist(), keys.tolist(), labels.tolist(), points, part.column("wanted").to_pylist(), strict=True):
                    if np.abs(point) @ largest >= EXACT / 100:
                        raise ValueError("vectors are too long for exact scores; choose a smaller scale")
                    ranges = [(w["low"], w["high"]) for w in wanted]
                    for number, best in enumerate(tree.search(point, key, label, same, ranges, most)):
                        result += [(anchor, number, *row) for row in best]
            columns = np.array(result, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "place", "score", "key"])

    return dealt.mapInArrow(run, "anchor long, place long, score long, key long")


def _first(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "key")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score less by a margin.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Scores are inner products of
    components times ``scale``, rounded down. A negative scores between ``percent`` of its positive's score. Higher
    scores come first, then smaller keys. Rows with a null key, label or vector, an empty vector, or null or
    non-finite components take no part; nor do rows of another length than the anchor's. Equal rows count once, and
    rows that share a key are never each other's positive or negative.
    """

    def usable(table: DataFrame) -> DataFrame:
        finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        rows = table.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & (F.size(vector_column) > 0) & finite)
        return rows.select(F.col(id_column).cast("long").alias("key"), F.col(label_column).cast("long").alias("label"), F.col(vector_column).alias("vector")).distinct()

    rows = stored(usable(vectors), "vectors")
    asked = stored(usable(anchors).withColumn("anchor", F.xxhash64("key", "label", "vector")), "anchors")
    everything = F.array(F.struct(F.lit(ANY_LOW).cast("long").alias("low"), F.lit(ANY_HIGH).cast("long").alias("high")))
    best = _first(_search(rows, asked.withColumn("wanted", everything), True, positives, scale), positives)
    best = best.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", F.col("key").alias("positive_id"), F.col("score").alias("positive_score")))).alias("positives"))
    best = stored(best.join(asked, "anchor"), "positives")

    low, high = percent
    ranges = F.transform("positives", lambda p: F.struct((low * p["positive_score"]).alias("low"), (high * p["positive_score"]).alias("high")))
    found = _first(_search(rows, best.withColumn("wanted", ranges), False, negatives, scale), negatives)
    named = found.join(best.select("anchor", F.col("key").alias("anchor_id"), "positives"), "anchor")
    return named.withColumn("positive", F.get("positives", F.col("place").cast("int"))).select(
        "anchor_id", "positive.positive_id", F.col("rank").cast("int").alias("rank"), F.col("key").alias("negative_id"), "positive.positive_score", F.col("score").alias("negative_score")
    )
