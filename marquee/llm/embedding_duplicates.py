"""Near-duplicate vectors: k-means cells, cosine products of blocks within a cell, one vector kept per group.

Equal vectors are compared once. A vector belongs to the cell of its nearest centre and also visits the
cells of lower number that could hold a vector similar to it: those whose border it is near enough to.
No similar pair is lost that way. Large cells are cut into blocks, and each pair of blocks is one group of
rows. What leaves a group is a row per vector, with its number of links and the group it is linked to, so
vectors that are all alike cost no more rows than others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.near_duplicates import connected, linked_parts, stored

#: Centres are fitted to at most so many components of distinct vectors, drawn by their hash.
SAMPLE_COMPONENTS = 4_000_000
MOST_CELLS = 1024
CELL_VECTORS = 4096
BLOCK_VECTORS = 4096
ROUNDS = 8


def usable(vector: str) -> F.Column:
    """Whether a vector can be compared: neither null nor zero, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length 1 in double precision."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(nodes: DataFrame) -> np.ndarray:
    """Centres by spherical k-means, one for each ``CELL_VECTORS`` vectors, for the most frequent length."""
    sizes = nodes.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    if sizes is None:
        return np.ones((1, 1))
    length, count = sizes
    drawn = nodes.where(F.col("length") == length).orderBy("node").limit(max(1, SAMPLE_COMPONENTS // length))
    rows = unit_rows(drawn.select("vector").toArrow()["vector"])
    cells = min(MOST_CELLS, -(-count // CELL_VECTORS), len(rows))
    centres = rows[np.random.default_rng(5).choice(len(rows), cells, replace=False)]
    for _ in range(ROUNDS):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _placed(nodes: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """Each vector in its own cell and in those that it visits: length, cell, home, node, copies, vector."""
    # The sine of the widest angle between linked vectors; a border further away is never crossed.
    reach = sqrt(max(0.0, 1 - cosine * cosine)) + 1e-9
    apart = np.linalg.norm(centres[:, None] - centres[None], axis=2) if len(centres) > 1 else np.zeros((1, 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2048):
                batch = whole.slice(at, 2048)
                row, cell = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
                home = np.ones(batch.num_rows, bool)
                known = np.flatnonzero(batch.column("length").to_numpy() == centres.shape[1])
                if len(known) and len(centres) > 1:
                    near = unit_rows(batch.column("vector").take(pa.array(known))) @ centres.T
                    cell[known] = own = np.argmax(near, axis=1)
                    visits = near.max(axis=1)[:, None] - near <= reach * apart[own]
                    visits &= np.arange(len(centres)) < own[:, None]
                    visitor, visited = np.nonzero(visits)
                    row, cell = np.append(row, known[visitor]), np.append(cell, visited)
                    home = np.append(home, np.zeros(len(visitor), bool))
                there = batch.select(["length", "node", "copies", "vector"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(home), *there.columns], ["cell", "home", *there.schema.names])

    return nodes.mapInArrow(run, f"cell long, home boolean, length int, node long, copies long, vector {nodes.schema['vector'].dataType.simpleString()}")


def _in_blocks(placed: DataFrame) -> DataFrame:
    """The rows once for each pair of blocks that they take part in; visitors meet a cell's own vectors only."""
    sizes = placed.groupBy("length", "cell").agg(F.count_if("home").alias("own"), F.count_if(~F.col("home")).alias("visitors"))
    own, visitors = (F.ceil(F.col(name) / BLOCK_VECTORS).cast("int") for name in ("own", "visitors"))
    sizes = sizes.where("own > 0").select("length", "cell", own.alias("own"), visitors.alias("visitors"))
    deal = F.xxhash64("node", F.lit(1))
    block = F.when(F.col("home"), F.pmod(deal, "own")).otherwise(F.col("own") + F.pmod(deal, F.greatest("visitors", F.lit(1)))).cast("int")
    met = F.when(F.col("home"), F.sequence(F.lit(0), F.col("own") + F.col("visitors") - 1)).otherwise(F.sequence(F.lit(0), F.col("own") - 1))
    rows = placed.join(sizes, ["length", "cell"]).withColumn("block", block).withColumn("other", F.explode(met))
    return rows.select("length", "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "copies", "vector")


def _linked(blocks: DataFrame, cosine: float) -> DataFrame:
    """Links within each pair of blocks: node, links (to copies of other vectors), first (a node of its part)."""

    def run(table: pa.Table) -> pa.Table:
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        block, node, copies = (table[name].to_numpy() for name in ("block", "node", "copies"))
        unit = unit_rows(table["vector"])
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links = np.zeros((len(left), len(right)), bool)
        for at in range(0, len(left), 512):
            links[at : at + 512] = unit[left[at : at + 512]] @ unit[right].T >= cosine
        if low == high:
            np.fill_diagonal(links, True)  # a vector is like itself, whatever is lost in rounding
        counts = [np.zeros(len(left), np.int64), copies[left] @ links if low != high else np.zeros(len(right), np.int64)]
        for at in range(0, len(left), 512):
            counts[0][at : at + 512] = links[at : at + 512] @ copies[right]
        if low == high:
            counts[0] -= copies[left]
        parts = linked_parts(links)
        result = []
        for rows, number, part in zip((left, right), counts, parts, strict=True):
            some = number > 0
            result.append((node[rows[some]], number[some], node[left[part[some]]]))
        return pa.table([pa.array(np.concatenate(x), pa.int64()) for x in zip(*result, strict=True)], ["node", "links", "first"])

    return blocks.groupBy("length", "cell", "low", "high").applyInArrow(run, "node long, links long, first long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    Vectors are linked if their cosine is ``cosine`` or more; ``component_id`` is the smallest key that links
    lead to, and ``kept`` is true for the row with that key. Vectors that are null, zero, or hold null or
    non-finite components are linked with nothing, nor are vectors of different lengths with each other.
    Repeated rows are linked like any equal vectors. A row with a null key is kept only if it is alone.
    """
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    rows = rows.withColumn("node", F.when(usable("vector"), F.xxhash64("vector")))
    copies = rows.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("vec_id"), F.first("vector").alias("vector"))
    nodes = stored(copies.withColumn("length", F.size("vector")), "vectors")
    links = stored(_linked(_in_blocks(_placed(nodes, fit_centres(nodes), cosine)), cosine), "vector-links")
    groups = connected(links.select(F.col("node").alias("a"), F.col("first").alias("b")))

    counted = nodes.select("node", "copies", "vec_id").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    grouped = counted.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    first = grouped.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    known = grouped.join(first, "group").select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    result = rows.select("vec_id", "node").join(known, "node", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
    kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id", kept.alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; one of each is kept."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
