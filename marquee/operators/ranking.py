"""Ranks and tiles that do not funnel a whole group through one task.

A window partitioned by snapshot date sorts every row of a date in a single task, and an
unpartitioned ``ntile`` sorts the whole table in one. Both are replaced here by counting:

1. rows are first counted per distinct value, so any number of ties is one counted entry;
2. approximate quantiles split the distinct values into ``buckets`` ranges, and running sums
   over the counts inside each (group, range) cell are spread over many tasks;
3. a small table of cell sizes gives the number of rows in the earlier cells of the same group;
4. the number of rows before each value is joined back to the rows.

Tiles also number the rows of one value. Ranges of the tie breaker split them in the same way.
The cell-size table holds at most ``groups x buckets`` rows, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32
QUANTILE_ACCURACY = 10000


def _range_index(value: Column, bounds: Column) -> Column:
    """Index of the value range holding ``value`` (0 = smallest); equal values share one."""
    below = F.size(F.filter(bounds, lambda b: b < value))
    return F.coalesce(below, F.lit(0))


def _quantile_bounds(df: DataFrame, value: str, buckets: int) -> Column:
    fractions = [i / buckets for i in range(1, buckets)]
    return df.agg(F.percentile_approx(value, fractions, QUANTILE_ACCURACY)).scalar()


def _rows_before(df: DataFrame, groups: list[str], value: str, descending: bool, buckets: int) -> DataFrame:
    """Each distinct value of each group with ``_before``, the number of rows that sort before it.

    Nulls sort first in descending order and last in ascending order.
    """
    counted = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_rows"))
    place = _range_index(F.col(value), F.col("_bounds"))
    cell = F.when(F.col(value).isNull(), F.lit(-1 if descending else buckets)).otherwise(buckets - place if descending else place)
    cells = counted.withColumn("_bounds", _quantile_bounds(df, value, buckets)).withColumn("_cell", cell).drop("_bounds")
    earlier = (Window.unboundedPreceding, -1)
    # One row per cell: at most buckets + 1 rows a group, so a running sum over all of them is cheap.
    sizes = cells.groupBy(*groups, "_cell").agg(F.sum("_rows").alias("_size"))
    offset = F.coalesce(F.sum("_size").over(Window.partitionBy(*groups).orderBy("_cell").rowsBetween(*earlier)), F.lit(0))
    offsets = sizes.select(*groups, "_cell", offset.alias("_offset"))
    order = F.col(value).desc_nulls_first() if descending else F.col(value).asc_nulls_last()
    inside = F.coalesce(F.sum("_rows").over(Window.partitionBy(*groups, "_cell").orderBy(order).rowsBetween(*earlier)), F.lit(0))
    local = cells.withColumn("_inside", inside)
    return local.join(offsets, [*groups, "_cell"]).select(*groups, value, (F.col("_offset") + F.col("_inside")).alias("_before"))


def _joined(df: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Join on keys that may be null; the columns of ``df`` stay as they are."""
    renamed = table.withColumnsRenamed({key: f"_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys]
    return df.join(renamed, same).drop(*(f"_{key}" for key in keys))


def rank_desc_within(
    df: DataFrame,
    group: str,
    value: str,
    out: str = "rank",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``out``: SQL ``rank()`` of ``value`` descending within ``group``, nulls first.

    Ties share a rank and the next rank skips (1, 1, 3). Rows with a null value all rank 1.
    """
    ranks = _rows_before(df, [group], value, True, buckets)
    return _joined(df, ranks, [group, value]).withColumn(out, (F.col("_before") + 1).cast("bigint")).drop("_before")


def tile_of(position: Column, total: Column, tiles: int) -> Column:
    """``ntile(tiles)`` for a zero-based position among ``total`` rows.

    The first ``total % tiles`` tiles hold one row more than the others.
    """
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    first = F.floor(position / (q + 1)) + 1
    rest = r + F.floor((position - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(position < big, first).otherwise(rest).cast("int")


def exact_tiles(
    df: DataFrame,
    value: str,
    tie_breaker: str,
    tiles: int = 4,
    out: str = "tile",
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``out``: ``ntile(tiles)`` over all rows sorted by ``value`` ascending (nulls last),
    then ``tie_breaker`` ascending, without sorting the whole table in one task.
    """
    before = _rows_before(df, [], value, False, buckets)
    part = _range_index(F.col(tie_breaker), F.col("_bounds"))
    parts = df.withColumn("_bounds", _quantile_bounds(df, tie_breaker, buckets)).withColumn("_part", part).drop("_bounds")
    sizes = parts.groupBy(value, "_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(value).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ties = sizes.select(value, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_ties"))
    numbered = parts.withColumn("_local", F.row_number().over(Window.partitionBy(value, "_part").orderBy(tie_breaker)) - 1)
    placed = _joined(_joined(numbered, ties, [value, "_part"]), before, [value])
    position = F.col("_before") + F.col("_ties") + F.col("_local")
    total = df.agg(F.count(F.lit(1))).scalar()
    return placed.withColumn(out, tile_of(position, total, tiles)).drop("_part", "_local", "_ties", "_before")
