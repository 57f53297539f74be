"""Key-based merges for tables stored as plain Parquet.

Parquet has no ``MERGE``; a merge is computed as a new version of the table from the
current version and the incoming rows, and then published as a whole (see
``marquee.plans.warehouse``). Each merge is one anti or outer join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from marquee.operators.dedup import latest_per_key


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite every column of matching keys, nulls included.

    ``source`` must hold each key at most once. Target rows without a match stay.
    """
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source rows whose key is not in the target; never update or remove a row."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new)


def newer_wins(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert in which a row replaces the stored one only if its ``order`` tuple is greater.

    Used when batches may arrive out of order: a late, older row never overwrites a
    newer one.
    """
    return latest_per_key(target.unionByName(source), keys, order)
