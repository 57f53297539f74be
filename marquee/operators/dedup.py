"""Keeping the newest row per key.

``row_number() == 1`` over a window partitioned by the key is planned by Spark as a
group limit on both sides of the shuffle: each map task keeps only its newest row per
key before anything is exchanged, so a key that holds a large share of the log (one
movie listed many times in every pull) sends at most one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEWEST_FIRST = ("pulled_at", "id")


def latest_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str] = NEWEST_FIRST
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (compared left to right)."""
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_newest", F.row_number().over(window)).filter("_newest = 1").drop("_newest")


def newest_value(value: str | Column, order: Sequence[str] = NEWEST_FIRST) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order`` tuple in the group."""
    return F.max_by(value, F.struct(*[F.col(c) for c in order]))
