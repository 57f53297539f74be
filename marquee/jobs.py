"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables
(``movie_raw.parquet``, ``genre_raw.parquet``, ``page_response.parquet``) and returns
the job's result as a DataFrame. Jobs over the normalized tables also take the root of a
stored warehouse as folder; they then read its current tables instead of the raw logs.

Read-only jobs are lazy: nothing runs until the caller acts on the DataFrame. Jobs that
write (refresh, ingest, outbox, replays, streams) do their writing under a fresh folder
of ``spark.checkpoint.dir`` and return what they wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import analytics as A
from marquee.plans import approx as X
from marquee.plans import comparison as C
from marquee.plans import digest as D
from marquee.plans import gold as G
from marquee.plans import history as H
from marquee.plans import incremental as I
from marquee.plans import outlook as O
from marquee.plans import replay as R
from marquee.plans import runs as U
from marquee.plans import silver as S
from marquee.plans import warehouse as W
from marquee.plans import withdrawal as L
from marquee.schemas import DAILY_STAT_COLUMNS
from marquee.session import fresh_folder
from marquee.sources import landed, raw

logger = logging.getLogger(__name__)


def _silver(spark: SparkSession, folder: str) -> S.Silver:
    """The stored tables, if ``folder`` is the root of a warehouse, else tables computed from the raw logs in it."""
    stored = W.Warehouse(spark, folder).silver()
    if stored is not None:
        return stored
    return S.build_silver(raw.movie_raw(spark, folder), raw.genre_raw(spark, folder))


# --- silver -----------------------------------------------------------------------------


def latest_genre_document(spark: SparkSession, folder: str) -> DataFrame:
    """Genres of the newest raw genre-list document."""
    return S.silver_genre(raw.genre_raw(spark, folder), strict=False)


def silver_genre(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder).genre


def latest_payload_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest_payload_per_movie(raw.movie_raw(spark, folder))


def latest_payload_per_movie_day(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest_payload_per_movie_day(raw.movie_raw(spark, folder))


def silver_movie(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder).movies


def silver_movie_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The bridge table; an id that no genre has fails the job, as it fails a refresh."""
    stored = W.Warehouse(spark, folder).silver()
    if stored is not None:
        return stored.movie_genre
    return S.silver_movie_genre(raw.movie_raw(spark, folder), S.silver_genre(raw.genre_raw(spark, folder)))


def silver_daily_stat(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder).facts


# --- gold -------------------------------------------------------------------------------


def dim_movie(spark: SparkSession, folder: str) -> DataFrame:
    return G.view(spark, _silver(spark, folder), "dim_movie")


def dim_genre(spark: SparkSession, folder: str) -> DataFrame:
    return G.view(spark, _silver(spark, folder), "dim_genre")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return G.view(spark, _silver(spark, folder), "dim_date")


def fact_movie_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return G.view(spark, _silver(spark, folder), "fact_movie_snapshot")


def movie_with_genres(spark: SparkSession, folder: str) -> DataFrame:
    return G.view(spark, _silver(spark, folder), "movie_with_genres")


# --- analytics --------------------------------------------------------------------------


def rolling_average(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return A.rolling_average(s.facts, s.movies)


def rank_change(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return A.rank_change(s.facts, s.movies)


def genre_trend(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return A.genre_trend(s.facts, s.movie_genre, s.genre)


def genre_trend_weekly(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return A.genre_trend_weekly(s.facts, s.movie_genre, s.genre)


def genre_share_by_date(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return A.genre_share_by_date(s.facts, s.movie_genre, s.genre)


def movie_rank_streaks(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return A.movie_rank_streaks(s.facts, s.movies)


def vote_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return A.vote_correlation(_silver(spark, folder).facts)


def popularity_volatility(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return A.popularity_volatility(s.facts, s.movies)


def new_entrants(spark: SparkSession, folder: str) -> DataFrame:
    return A.new_entrants(_silver(spark, folder).facts)


def entrant_retention(spark: SparkSession, folder: str) -> DataFrame:
    return A.entrant_retention(_silver(spark, folder).facts)


def rating_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return A.rating_by_decade(s.facts, s.movies)


def vote_count_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.vote_count_tiles(_silver(spark, folder).facts)


def hidden_gems(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return A.hidden_gems(s.facts, s.movies)


def popularity_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return A.popularity_by_weekday(_silver(spark, folder).facts)


def movie_profile(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return A.movie_profile(s.facts, s.movies)


def movie_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return A.movie_daily_report(s.facts, s.movies, s.movie_genre, s.genre)


def popularity_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Popularity expected of each listed movie on the next day, and what was expected of the last four weeks."""
    return O.popularity_forecast(_silver(spark, folder).facts)


# --- digest -----------------------------------------------------------------------------


def top_trending(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return D.top_trending(s.facts, s.movies)


def biggest_movers(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return D.biggest_movers(s.facts, s.movies)


def top_genre(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return D.top_genre(s.facts, s.movie_genre, s.genre)


def overview_snippets(spark: SparkSession, folder: str) -> DataFrame:
    return D.overview_snippets(_silver(spark, folder).movies)


def top_trending_by_date(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return D.top_trending_by_date(s.facts, s.movies)


def biggest_movers_by_date(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return D.biggest_movers_by_date(A.rank_change(s.facts, s.movies))


def top_genre_by_date(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return D.top_genre_by_date(s.facts, s.movie_genre, s.genre)


def digest_caption_by_date(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return D.digest_caption_by_date(s.facts, s.movies, s.movie_genre, s.genre)


def digest_caption_escaped(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return D.digest_caption_by_date(s.facts, s.movies, s.movie_genre, s.genre, escape=True, signed=True)


def daily_digest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Compose the latest date's digest message and append it to the outbox of the warehouse at ``root``."""
    s = _silver(spark, folder)
    return _queued(spark, root, D.daily_digest(s.facts, s.movies, s.movie_genre, s.genre))


def digest_outbox_by_date(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append one digest message per snapshot date to the outbox of the warehouse at ``root``."""
    s = _silver(spark, folder)
    return _queued(spark, root, D.digest_outbox_by_date(s.facts, s.movies, s.movie_genre, s.genre))


def _queued(spark: SparkSession, root: str | None, messages: DataFrame) -> DataFrame:
    """Append messages to the outbox; returns all that it holds."""
    warehouse = W.Warehouse(spark, root or fresh_folder(spark, "warehouse"))
    warehouse.write_table("outbox", messages, mode="append")
    return warehouse.read_table("outbox")


def featured_movie_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The most popular movie of each date that no earlier date featured."""
    s = _silver(spark, folder)
    return O.featured_movie_by_date(s.facts, s.movies)


# --- history and audit ------------------------------------------------------------------


def movie_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.movie_attribute_history(raw.movie_raw(spark, folder))


def genre_name_history(spark: SparkSession, folder: str) -> DataFrame:
    return H.genre_name_history(raw.genre_raw(spark, folder))


def pull_audit(spark: SparkSession, folder: str) -> DataFrame:
    return H.pull_audit(raw.movie_raw(spark, folder))


def bronze_payload_problems(spark: SparkSession, folder: str) -> DataFrame:
    return H.bronze_payload_problems(raw.movie_raw(spark, folder), raw.genre_raw(spark, folder))


def payload_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and value types of the raw movie payloads of both collectors, with first and last sighting."""
    return C.payload_field_drift({"movie_raw": raw.movie_raw(spark, folder), "movie_backlog": raw.movie_backlog(spark, folder)})


def reconcile_collectors(spark: SparkSession, folder: str) -> DataFrame:
    """Where the two collectors disagree about the movies of a day."""
    return C.reconcile_collectors(raw.movie_raw(spark, folder), raw.movie_backlog(spark, folder))


def silver_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    built = S.build_silver(raw.movie_raw(spark, folder), raw.genre_raw(spark, folder), strict=False)
    return H.silver_constraint_violations(built)


# --- ingest, refresh and incremental loads ----------------------------------------------


def _warehouse(spark: SparkSession, folder: str, root: str | None = None) -> W.Warehouse:
    """The warehouse at ``root``, or a fresh one, whose bronze starts from the raw tables in ``folder``."""
    return W.Warehouse(
        spark,
        root or fresh_folder(spark, "warehouse"),
        external_movie_raw=[raw.table_path(folder, "movie_raw")],
        external_genre_raw=[raw.table_path(folder, "genre_raw")],
    )


def ingest_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed popular-list pages to the raw movie log; returns the appended rows."""
    movies, _ = I.ingest_landed(_warehouse(spark, folder), raw.page_response(spark, folder))
    return movies


def ingest_genre_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Append landed genre-list responses to the raw genre log; returns the appended rows."""
    _, genres = I.ingest_landed(_warehouse(spark, folder), raw.page_response(spark, folder))
    return genres


def landed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = _warehouse(spark, folder)
    warehouse.write_table("quarantine", landed.landed_quarantine(raw.page_response(spark, folder)))
    return warehouse.read_table("quarantine")


def refresh_silver(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Full refresh of the four silver tables, merged into the warehouse at ``root``; source row counts."""
    return W.refresh_silver(_warehouse(spark, folder, root))


def create_warehouse(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Create what the warehouse at ``root`` lacks, load the raw logs, refresh, and list all tables and views.

    If the raw logs hold values that the refresh refuses, they stay loaded and the other tables stay as they were.
    """
    warehouse = W.Warehouse(spark, root or fresh_folder(spark, "warehouse"))
    warehouse.create()
    warehouse.load(raw.movie_raw(spark, folder), raw.genre_raw(spark, folder))
    try:
        W.refresh_silver(warehouse)
    except W.ConstraintViolation as refused:
        logger.warning("%s", refused)
    return warehouse.catalog()


def rebuild_silver(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the tables that daily merges left by ones built from the whole logs; the keys this removes.

    Without rows if the refresh is refused, for then nothing is replaced.
    """
    genre, movie_genre = replayed_genre(spark, folder), replayed_movie_genre(spark, folder)
    warehouse = _warehouse(spark, folder, root)
    try:
        W.refresh_silver(warehouse, rebuild=True)
    except W.ConstraintViolation as refused:
        logger.warning("%s", refused)
        return W.stale_keys(genre, movie_genre, W.Silver(genre, None, movie_genre, None)).limit(0)
    return W.stale_keys(genre, movie_genre, warehouse.silver())


def load_backlog(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load a second collector's waiting rows into the warehouse, each load wholly or not at all; one row per load."""
    return U.load_backlog(_warehouse(spark, folder, root), raw.movie_backlog(spark, folder))


def withdraw_load(spark: SparkSession, folder: str, root: str | None = None, withdraw: dt.datetime | None = None) -> DataFrame:
    """What withdrawing each load would change; then withdraw the load pulled at ``withdraw``, if the checks allow it."""
    return L.withdraw_load(_warehouse(spark, folder, root), withdraw)


def daily_runs(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Ingest, refresh and digest for each day on which responses landed, on one warehouse; one row per day."""
    return U.daily_runs(_warehouse(spark, folder, root), raw.page_response(spark, folder))


def _after_batch(spark: SparkSession, folder: str, with_genres: bool = False) -> tuple[W.Warehouse, S.Silver, DataFrame, DataFrame]:
    """A warehouse with the landed batch in its log, the tables from before it, and the rows of the batch.

    Without ``with_genres``, a log that is refused only for an unknown genre still gives the tables that hold no genres.
    """
    warehouse = _warehouse(spark, folder)
    try:
        W.refresh_silver(warehouse)
        stored = warehouse.silver()
    except W.ConstraintViolation as refused:
        if with_genres or refused.problems != ["unknown_genre"]:
            raise
        logger.warning("%s", refused)
        stored = S.build_silver(warehouse.movie_raw(), warehouse.genre_raw())
    batch_movies, batch_genres = I.ingest_landed(warehouse, raw.page_response(spark, folder))
    return warehouse, stored, batch_movies, batch_genres


def refreshed_movie_after_batch(spark: SparkSession, folder: str) -> DataFrame:
    warehouse, stored, batch_movies, _ = _after_batch(spark, folder)
    merged = I.movies_after_batch(stored.movie.drop("genre_ids"), batch_movies)
    warehouse.write_table("movie_after_batch", merged)
    return S.public(warehouse.read_table("movie_after_batch"))


def refreshed_daily_stat_after_batch(spark: SparkSession, folder: str) -> DataFrame:
    warehouse, stored, batch_movies, _ = _after_batch(spark, folder)
    path = warehouse.write_table("daily_stat", stored.daily_stat, partition_by="snapshot_date")
    current = warehouse.read_table("daily_stat")
    I.rewrite_touched_dates(I.daily_stats_for_touched_dates(current, batch_movies), path)
    return warehouse.read_table("daily_stat").select(*DAILY_STAT_COLUMNS)


def refreshed_movie_genre_after_batch(spark: SparkSession, folder: str) -> DataFrame:
    warehouse, stored, batch_movies, batch_genres = _after_batch(spark, folder, with_genres=True)
    state = I.genre_state_after_batch(stored.genre, batch_genres)
    merged = I.bridge_after_batch(stored.movie_genre, warehouse.movie_raw(), batch_movies, state)
    warehouse.write_table("movie_genre_after_batch", merged)
    return warehouse.read_table("movie_genre_after_batch")


# --- replays ----------------------------------------------------------------------------


def replayed_genre(spark: SparkSession, folder: str) -> DataFrame:
    return R.replayed_genre(raw.genre_raw(spark, folder))


def replayed_movie_genre(spark: SparkSession, folder: str) -> DataFrame:
    return R.replayed_movie_genre(raw.movie_raw(spark, folder), raw.genre_raw(spark, folder))


def genre_trend_after_daily_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    movie_raw, genre_raw = raw.movie_raw(spark, folder), raw.genre_raw(spark, folder)
    facts = S.public(S.silver_daily_stat(movie_raw))
    return A.genre_trend(facts, R.replayed_movie_genre(movie_raw, genre_raw), R.replayed_genre(genre_raw))


# --- approximate ------------------------------------------------------------------------


def approx_distinct_movies_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_movies_per_day(raw.movie_raw(spark, folder))


def approx_genre_movie_count(spark: SparkSession, folder: str) -> DataFrame:
    s = _silver(spark, folder)
    return X.approx_genre_movie_count(s.facts, s.movie_genre, s.genre)


def approx_popularity_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_popularity_percentiles(_silver(spark, folder).facts)


def approx_vote_count_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_vote_count_tiles(_silver(spark, folder).facts)
