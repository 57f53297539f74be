"""Loading a landed batch and refreshing only what it touches.

* ``ingest_landed``: appends a batch of landed responses to bronze exactly once. The
  appended rows carry their response id, so the bronze table itself is the ledger of
  loaded responses: a rerun or a restart after a crash finds them and appends nothing.
* ``movies_after_batch``: a movie whose newest payload is now a batch row takes every
  column from it; other movies keep their row. Only touched movies are compared.
* ``daily_stats_after_batch``: only the (movie, date) keys of dates the batch touches are
  recomputed, from the stored rows of those dates plus the batch rows; the table is
  partitioned by date and only those partitions are rewritten.
* ``changed_ranks``: a changed date moves the ranks of that date and the rank change of each
  of its movies' next observation; only those rows are computed again.
* ``bridge_after_batch``: new pairs are added unless one of them names a genre the
  merged genre table lacks; pairs are never removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators import merge as M
from marquee.operators.dedup import latest_per_key
from marquee.plans import analytics as A
from marquee.plans import silver as S
from marquee.plans.warehouse import Warehouse, changed_movies, stat_metrics, stat_values
from marquee.schemas import GENRE_RAW_COLUMNS, MOVIE_RAW_COLUMNS, SOURCE_ORDER
from marquee.sources import landed


def ingest_landed(
    warehouse: Warehouse, page_response: DataFrame, quarantine: str = "quarantine"
) -> tuple[DataFrame, DataFrame]:
    """Append not-yet-loaded responses to bronze and rewrite the quarantine table.

    Returns the movie and genre rows this call appended, read back from storage.
    """
    batch = warehouse.next_batch_number()
    fresh = page_response.join(warehouse.loaded_responses(), "response_id", "left_anti")
    movie_rows = landed.landed_movie_rows(fresh, warehouse.movie_raw())
    genre_rows = landed.landed_genre_rows(fresh, warehouse.genre_raw())
    warehouse.append_bronze("movie_raw", movie_rows, batch)
    warehouse.append_bronze("genre_raw", genre_rows, batch)
    warehouse.write_table(quarantine, landed.landed_quarantine(page_response))
    movies = warehouse.bronze_batch("movie_raw", batch).select(*MOVIE_RAW_COLUMNS)
    genres = warehouse.bronze_batch("genre_raw", batch).select(*GENRE_RAW_COLUMNS)
    return movies, genres


def movies_after_batch(stored: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Movie table (with lineage) after merging the batch; equals a full recompute.

    A payload that the table cannot take fails the job if it would replace the stored row, not if it is older.
    """
    refused = F.raise_error(F.array_join("problems", ", ")).cast("string")
    # Not in the key: a filter on the key would be evaluated before older payloads are left out.
    title = F.when(F.size("problems") > 0, refused).otherwise(F.col("title"))
    winners = changed_movies(batch_raw, stored).withColumn("title", title).select(*stored.columns)
    return M.upsert(stored, winners, ["movie_id"])


def daily_stats_for_touched_dates(stored: DataFrame, batch_raw: DataFrame, strict: bool = True) -> DataFrame:
    """All rows of the dates the batch touches, recomputed (greatest pulled_at, then id).

    Without ``strict``, a metric that is not a number becomes null and is named in ``problems``.
    """
    keys = ["movie_id", "snapshot_date"]
    incoming = S.silver_daily_stat(batch_raw) if strict else stat_values(latest_per_key(stat_metrics(batch_raw), keys, SOURCE_ORDER))
    dates = incoming.select("snapshot_date").distinct()
    stored_rows = stored.join(dates, "snapshot_date", "left_semi")
    return latest_per_key(stored_rows.unionByName(incoming), keys, SOURCE_ORDER)


def rewrite_touched_dates(rows: DataFrame, path: str) -> None:
    """Overwrite only the date partitions present in ``rows``.

    ``rows`` is checkpointed first: it was computed from the table being rewritten.
    """
    frozen = rows.checkpoint()
    frozen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "snapshot_date"
    ).parquet(path)


def changed_ranks(ranks: DataFrame, facts: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Rows of the rank table that follow from changes on ``dates``, computed again.

    ``ranks`` (movie_id, snapshot_date, daily_rank, previous_day_rank, rank_change) is the table before the
    change, ``facts`` the daily stats after it. Only ``dates`` are ranked. Of other dates, the stored ranks of
    movies listed on ``dates`` are read, to find the observations next to the changed ones.
    """
    changed = F.col("snapshot_date").isin(dates)
    ranked = A.daily_ranks(facts.where(changed).select("movie_id", "snapshot_date", "popularity")).drop("popularity")
    listed = facts.where(changed).select("movie_id").distinct()
    others = ranks.where(~changed).select("movie_id", "snapshot_date", "daily_rank").join(listed, "movie_id", "left_semi")
    history = A.with_rank_change(ranked.unionByName(others))
    previous_date = F.lag("snapshot_date").over(Window.partitionBy("movie_id").orderBy("snapshot_date"))
    return history.withColumn("_previous", previous_date).where(changed | F.col("_previous").isin(dates)).drop("_previous")


def dates_with_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """All rows of the dates in ``changes``: the changed ones, and the stored ones whose key has no change."""
    kept = stored.join(changes.select("snapshot_date").distinct(), "snapshot_date", "left_semi")
    return kept.join(changes, ["movie_id", "snapshot_date"], "left_anti").unionByName(changes)


def genre_state_after_batch(genre: DataFrame, batch_genre_raw: DataFrame) -> DataFrame:
    """Genre table merged with the genres of the newest batch genre document."""
    newest = S.genre_pairs(S.latest_genre_document(batch_genre_raw))
    return M.upsert(genre, newest.filter(F.col("genre_id").isNotNull()), ["genre_id"])


def bridge_after_batch(
    stored: DataFrame, all_raw: DataFrame, batch_raw: DataFrame, genre_state: DataFrame
) -> DataFrame:
    """Stored pairs plus the new pairs of touched movies, all or none.

    The new pairs are added only if every one of them names a genre in ``genre_state``;
    the check is a scalar subquery, so nothing is collected to the driver.
    """
    touched = batch_raw.select(F.col("tmdb_id").alias("movie_id")).distinct()
    latest = S.latest_payload_per_movie(all_raw.join(touched.withColumnRenamed("movie_id", "tmdb_id"), "tmdb_id", "left_semi"))
    pairs = S.bridge_from_latest(latest)
    new = pairs.join(stored, ["movie_id", "genre_id"], "left_anti")
    unknown = new.join(genre_state.select("genre_id"), "genre_id", "left_anti")
    allowed = new.filter(unknown.agg(F.count(F.lit(1))).scalar() == 0)
    return stored.unionByName(allowed.select("movie_id", "genre_id"))


__all__ = [
    "ingest_landed",
    "movies_after_batch",
    "daily_stats_for_touched_dates",
    "rewrite_touched_dates",
    "changed_ranks",
    "dates_with_changes",
    "genre_state_after_batch",
    "bridge_after_batch",
    "MOVIE_RAW_COLUMNS",
    "GENRE_RAW_COLUMNS",
]
