"""Normalizing the raw logs into the four silver tables.

* genre: the genres of the newest genre-list document;
* movie: one row per movie from its newest payload (a later payload wins whole, so a field
  it lacks becomes null);
* movie_genre: distinct (movie, genre) pairs of each movie's newest payload;
* movie_daily_stat: one row per movie and calendar day of ``pulled_at``, from that day's
  newest payload.

"Newest" means the greatest ``pulled_at`` and, among equal times, the greatest load id.
Metrics are parsed before the per-day deduplication so the shuffle carries three small
values instead of the whole payload; descriptive fields are parsed after the per-movie
deduplication, once per movie.

The movie and daily-stat frames carry ``src_pulled_at`` and ``src_id``, the order of the
payload each row came from, so incremental merges can tell which row is newer;
:func:`public` drops them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import payload as P
from marquee.operators.dedup import latest_per_key, newest_value
from marquee.schemas import DAILY_STAT_COLUMNS, MOVIE_COLUMNS, SOURCE_ORDER


def with_snapshot_date(movie_raw: DataFrame) -> DataFrame:
    """Add the calendar date of ``pulled_at`` (a zone-free timestamp, so no zone shifts it)."""
    return movie_raw.withColumn("snapshot_date", F.col("pulled_at").cast("date"))


def latest_payload_per_movie(movie_raw: DataFrame) -> DataFrame:
    """Each movie's newest whole raw payload: movie_id, id, pulled_at, raw_payload."""
    rows = movie_raw.select(F.col("tmdb_id").alias("movie_id"), "id", "pulled_at", "raw_payload")
    return latest_per_key(rows, ["movie_id"])


def latest_payload_per_movie_day(movie_raw: DataFrame) -> DataFrame:
    """Each movie's newest raw payload per calendar day of pull time."""
    rows = with_snapshot_date(movie_raw).select(
        F.col("tmdb_id").alias("movie_id"), "snapshot_date", "id", "pulled_at", "raw_payload"
    )
    return latest_per_key(rows, ["movie_id", "snapshot_date"])


def latest_genre_document(genre_raw: DataFrame) -> DataFrame:
    """The newest genre document (one row, null payload on an empty log): raw_payload, pulled_at, id."""
    return genre_raw.agg(
        newest_value("raw_payload").alias("raw_payload"),
        F.max_by(F.col("pulled_at"), F.struct("pulled_at", "id")).alias("pulled_at"),
        F.max_by(F.col("id"), F.struct("pulled_at", "id")).alias("id"),
    )


def genre_pairs(documents: DataFrame) -> DataFrame:
    """Flatten the ``genres`` list of each document row to genre_id, genre_name."""
    listed = documents.select(F.explode(P.genre_list(F.col("raw_payload"))).alias("g"))
    return listed.select(F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name"))


def silver_genre(genre_raw: DataFrame, strict: bool = True) -> DataFrame:
    """Genre table of a refresh from empty state: the newest document's genres as listed."""
    pairs = genre_pairs(latest_genre_document(genre_raw))
    if not strict:
        return pairs
    fail = F.raise_error(F.lit("genre document lists a genre without id or name"))
    bad = F.col("genre_id").isNull() | F.col("genre_name").isNull()
    return pairs.select(
        F.when(bad, fail.cast("int")).otherwise(F.col("genre_id")).alias("genre_id"), "genre_name"
    )


def _movie_from_payload(latest: DataFrame, strict: bool) -> DataFrame:
    attrs = latest.select(
        "movie_id",
        F.col("pulled_at").alias("src_pulled_at"),
        F.col("id").alias("src_id"),
        P.movie_attributes(F.col("raw_payload")).alias("a"),
    )
    title = F.col("a.title")
    if strict:
        title = F.when(title.isNull(), F.raise_error(F.lit("movie payload without title")).cast("string")).otherwise(title)
    return attrs.select(
        "movie_id",
        title.alias("title"),
        F.col("a.original_title").alias("original_title"),
        F.col("a.original_language").alias("original_language"),
        P.release_date(F.col("a.release_date"), strict=strict).alias("release_date"),
        F.col("a.overview").alias("overview"),
        F.col("a.poster_path").alias("poster_path"),
        *SOURCE_ORDER,
    )


def silver_movie(movie_raw: DataFrame, strict: bool = True) -> DataFrame:
    """Movie master table with lineage columns: one row per movie from its newest payload."""
    return _movie_from_payload(latest_payload_per_movie(movie_raw), strict)


def bridge_from_latest(latest: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre_id) pairs of each movie's newest payload."""
    ids = latest.select("movie_id", F.array_distinct(P.movie_genre_ids(F.col("raw_payload"))).alias("ids"))
    pairs = ids.select("movie_id", F.explode("ids").alias("genre_id"))
    return pairs.filter(F.col("genre_id").isNotNull())


def silver_movie_genre(movie_raw: DataFrame, genre: DataFrame | None = None) -> DataFrame:
    """Bridge table; with ``genre`` given, an unknown genre id fails the job.

    The genre table is one document's list.
    """
    pairs = bridge_from_latest(latest_payload_per_movie(movie_raw))
    if genre is None:
        return pairs
    known = genre.select(F.col("genre_id").alias("_known")).distinct()
    checked = pairs.join(known, pairs["genre_id"] == known["_known"], "left")
    fail = F.raise_error(F.lit("movie_genre references a genre that the genre table lacks"))
    return checked.select(
        "movie_id",
        F.when(F.col("_known").isNull(), fail.cast("int")).otherwise(F.col("genre_id")).alias("genre_id"),
    )


def silver_daily_stat(movie_raw: DataFrame, strict: bool = True) -> DataFrame:
    """Daily stats with lineage: one row per movie per calendar day it was seen."""
    rows = with_snapshot_date(movie_raw).select(
        F.col("tmdb_id").alias("movie_id"),
        "snapshot_date",
        "pulled_at",
        "id",
        P.movie_metrics(F.col("raw_payload")).alias("m"),
    )
    latest = latest_per_key(rows, ["movie_id", "snapshot_date"])
    if strict:
        pop = P.strict_metric(F.col("m.popularity"), "popularity")
        avg = P.strict_metric(F.col("m.vote_average"), "vote_average")
        cnt = P.strict_metric(F.col("m.vote_count"), "vote_count", integral=True)
    else:
        pop = P.metric_decimal(F.col("m.popularity"))
        avg = P.metric_decimal(F.col("m.vote_average"))
        cnt = P.metric_decimal(F.col("m.vote_count")).cast("int")
    return latest.select(
        "movie_id",
        "snapshot_date",
        pop.alias("popularity"),
        avg.alias("vote_average"),
        cnt.alias("vote_count"),
        F.col("pulled_at").alias("src_pulled_at"),
        F.col("id").alias("src_id"),
    )


def public(table: DataFrame) -> DataFrame:
    """Drop the lineage columns."""
    return table.drop("genre_ids", *SOURCE_ORDER)


@dataclass
class Silver:
    """The four normalized tables (movie and daily_stat keep their lineage columns)."""

    genre: DataFrame
    movie: DataFrame
    movie_genre: DataFrame
    daily_stat: DataFrame

    @property
    def movies(self) -> DataFrame:
        return self.movie.select(*MOVIE_COLUMNS)

    @property
    def facts(self) -> DataFrame:
        return self.daily_stat.select(*DAILY_STAT_COLUMNS)


def build_silver(movie_raw: DataFrame, genre_raw: DataFrame, strict: bool = True) -> Silver:
    """All four silver tables computed from the whole raw logs (from empty state), to be read but not stored.

    The bridge keeps pairs whose genre no document lists: analyses leave them out or show them without a name, and
    one such id in the log need not fail them. :func:`silver_movie_genre` refuses them if given the genres.
    """
    genre = silver_genre(genre_raw, strict)
    return Silver(
        genre=genre,
        movie=silver_movie(movie_raw, strict),
        movie_genre=silver_movie_genre(movie_raw),
        daily_stat=silver_daily_stat(movie_raw, strict),
    )
