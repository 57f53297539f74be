"""Ranks and tiles over dates that are mostly null or tied, against plain windows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators.ranking import exact_tiles, rank_desc_within


@pytest.fixture(scope="module")
def rows(spark):
    value = F.expr("CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN 7 ELSE (id * 37) % 101 END").alias("value")
    return spark.range(900).select("id", (F.col("id") % 4).alias("day"), value)


def test_ranks_equal_a_window(rows):
    plain = F.rank().over(Window.partitionBy("day").orderBy(F.col("value").desc_nulls_first()))
    assert rank_desc_within(rows, "day", "value", buckets=5).withColumn("plain", plain).where("rank <> plain").count() == 0
    assert rank_desc_within(rows, "day", "value", buckets=5).count() == 900


@pytest.mark.parametrize("tiles", [4, 7])
def test_tiles_equal_ntile(rows, tiles):
    plain = F.ntile(tiles).over(Window.orderBy(F.col("value").asc_nulls_last(), "id"))
    found = exact_tiles(rows, "value", "id", tiles, buckets=5)
    assert found.withColumn("plain", plain).where("tile <> plain").count() == 0 and found.count() == 900


def test_ties_meet_as_one_counted_entry(rows):
    """No window sorts rows: they are counted per value before any is ranked."""
    plan = rank_desc_within(rows, "day", "value")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("sum(" in line for line in windows)
