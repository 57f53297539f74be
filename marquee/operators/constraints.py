"""Key, not-null and foreign-key checks for tables without database constraints.

The checks of a table's own columns share one aggregation; each foreign key is one anti join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def own_violations(df: DataFrame, table: str, keys: Sequence[str], required: Sequence[str] = ()) -> DataFrame:
    """Key and not-null checks of one table in one pass: a row per check with table_name, check_name and violations.

    A row breaks the key if a part of it is null or another row shares it.
    """
    nulls = [F.count_if(F.col(column).isNull()).alias(f"_{column}") for column in required]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *nulls)
    bad = F.when(_any_null(keys) | (F.col("_rows") > 1), F.col("_rows")).otherwise(F.lit(0))
    sums = {"primary_key": F.sum(bad)} | {f"not_null_{column}": F.sum(f"_{column}") for column in required}
    totals = counted.agg(*(F.coalesce(total, F.lit(0)).cast("bigint").alias(name) for name, total in sums.items()))
    checks = F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(name).alias("violations")) for name in sums))
    return totals.select(F.lit(table).alias("table_name"), F.inline(checks))


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """One row, ``violations``: child rows with a non-null key that has no parent row."""
    present = child.filter(~_any_null(keys))
    orphans = present.join(parent.select(*keys), list(keys), "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def labelled(check: DataFrame, table: str, name: str) -> DataFrame:
    return check.select(F.lit(table).alias("table_name"), F.lit(name).alias("check_name"), "violations")
