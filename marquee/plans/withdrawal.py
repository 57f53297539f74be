"""Taking a faulty load out of the stored warehouse, and telling beforehand what that changes.

A load is all raw movie rows with the same ``pulled_at``. Without it, a movie or movie day whose newest payload came
from that load falls back to the newest payload of the load before. So two payloads per key answer for every load
at once, and no refresh has to be tried.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.dedup import latest_per_key
from marquee.plans import warehouse as W
from marquee.schemas import DAILY_STAT_COLUMNS, MOVIE_COLUMNS

COUNTS = ["movies_removed", "movies_changed", "pairs_removed", "pairs_added", "stats_removed", "stats_changed"]
EFFECTS = "pulled_at timestamp_ntz, listed_rows bigint, allowed boolean, " + ", ".join(f"{name} bigint" for name in COUNTS)


def _last_two_loads(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of each key in its last load, and in the one before."""
    newest = latest_per_key(rows, [*keys, "src_pulled_at"], ["src_id"])
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("src_pulled_at").desc()))
    return newest.withColumn("place", place).where("place <= 2").drop("place")


def _with_fallback(values: DataFrame, keys: list[str], columns: list[str], bad: Column) -> DataFrame:
    """One row per key: ``now`` and ``then``, what it holds with and without its last load; ``then`` may be null."""
    held = values.select(*keys, "src_pulled_at", F.struct(F.struct(*columns).alias("row"), bad.alias("bad"), *(
        ["genre_ids"] if "genre_ids" in values.columns else [])).alias("now"))
    newest_first = Window.partitionBy(*keys).orderBy(F.col("src_pulled_at").desc())
    both = held.withColumns({"then": F.lead("now").over(newest_first), "place": F.row_number().over(newest_first)})
    return both.where("place = 1")


def _effects(keyed: DataFrame, table: str, **more: Column) -> DataFrame:
    """Per load: rows that vanish or change without it, and unfit rows with and without it."""
    gone = F.col("then").isNull()
    return keyed.groupBy(F.col("src_pulled_at").alias("pulled_at")).agg(
        F.count_if(gone).alias(f"{table}_removed"),
        F.count_if(~gone & ~F.col("now.row").eqNullSafe(F.col("then.row"))).alias(f"{table}_changed"),
        F.count_if("now.bad").alias("bad_now"),
        F.count_if("then.bad").alias("bad_then"),
        *(F.sum(count).alias(name) for name, count in more.items()),
    )


def withdrawal_effects(movie_raw: DataFrame, genre_ids: list[int] | None) -> DataFrame:
    """One row per load: what the tables of a full refresh lose or change without it, or that the checks forbid it.

    ``genre_ids`` are the known genres, None if the genre documents themselves cannot be stored. Loads are few, a
    handful a day, so their counts are put together in the driver.
    """
    raw = movie_raw.select(F.col("tmdb_id").alias("movie_id"), F.col("pulled_at").alias("src_pulled_at"), F.col("id").alias("src_id"), "raw_payload")
    movies = W.movie_values(_last_two_loads(raw, ["movie_id"]))
    unknown = F.size(F.array_except("genre_ids", F.array(*map(F.lit, genre_ids or [])).cast("array<int>"))) > 0
    movies = _with_fallback(movies, ["movie_id"], MOVIE_COLUMNS, (F.size("problems") > 0) | unknown)
    before, after = F.col("now.genre_ids"), F.coalesce("then.genre_ids", F.array().cast("array<int>"))
    lost, gained = F.size(F.array_except(before, after)), F.size(F.array_except(after, before))

    day = ["movie_id", "snapshot_date"]
    stats = W.stat_values(_last_two_loads(W.stat_metrics(movie_raw), day))
    stats = _with_fallback(stats, day, DAILY_STAT_COLUMNS, F.col("problems").isNotNull())

    parts = _effects(movies, "movies", pairs_removed=lost, pairs_added=gained).unionByName(_effects(stats, "stats"), allowMissingColumns=True)
    parts = parts.unionByName(movie_raw.groupBy("pulled_at").agg(F.count("*").alias("listed_rows")), allowMissingColumns=True)
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("listed_rows", "bad_now", "bad_then", *COUNTS)]
    loads = parts.groupBy("pulled_at").agg(*sums).collect()

    bad = sum(load.bad_now for load in loads)
    result = []
    for load in loads:
        allowed = genre_ids is not None and bad - load.bad_now + load.bad_then == 0
        counts = [load[name] if allowed and not bad else None for name in COUNTS]
        result.append((load.pulled_at, load.listed_rows, allowed, *counts))
    return movie_raw.sparkSession.createDataFrame(result, EFFECTS)


def withdraw_load(warehouse: W.Warehouse, pulled_at: dt.datetime | None = None) -> DataFrame:
    """Report what withdrawing each load would change, then withdraw the one pulled at ``pulled_at``, if given.

    The withdrawal builds the tables again from the remaining log. One published file names both the new tables and
    the withdrawn load, so log and tables change together. Raises :class:`ConstraintViolation`, with both unchanged,
    if the remaining log cannot be stored, and ``ValueError`` if the log has no such load.
    """
    try:
        genre_ids = list(W.merged_genres(warehouse, {})[1])
    except W.ConstraintViolation:
        genre_ids = None
    report = withdrawal_effects(warehouse.movie_raw(), genre_ids)
    if pulled_at is not None:
        if report.where(F.col("pulled_at") == F.lit(pulled_at).cast("timestamp_ntz")).isEmpty():
            raise ValueError(f"no load was pulled at {pulled_at}")
        W.apply_log(warehouse, withdraw=pulled_at)
    return report
