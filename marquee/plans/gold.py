"""Star schema over the silver tables.

``dim_movie``, ``dim_genre`` and ``fact_movie_snapshot`` pass their silver table through;
``dim_date`` holds only the observed snapshot dates; ``movie_with_genres`` flattens each
movie with its sorted genre names. :func:`register_star_schema` publishes them as views over
views of the silver tables. A warehouse that has ``views`` set replaces the latter whenever it publishes,
so a star-schema view made before a refresh shows the refreshed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.silver import Silver


def date_parts(date: str = "snapshot_date") -> list:
    """day_of_week (Monday 1 .. Sunday 7), month, year and is_weekend of a date column."""
    dow = (F.weekday(F.col(date)) + 1).cast("int")
    return [
        dow.alias("day_of_week"),
        F.month(date).cast("int").alias("month"),
        F.year(date).cast("int").alias("year"),
        dow.isin(6, 7).alias("is_weekend"),
    ]


def dim_date(facts: DataFrame) -> DataFrame:
    """One row per distinct snapshot date that has a snapshot (not a full calendar)."""
    dates = facts.select("snapshot_date").distinct()
    return dates.select(F.col("snapshot_date").alias("date"), *date_parts())


def movie_with_genres(movies: DataFrame, bridge: DataFrame, genre: DataFrame) -> DataFrame:
    """Each movie with its genre names sorted by code point, nulls last.

    A pair whose genre is unknown contributes null; a movie without pairs gets ``[null]``.
    Names are collected inside a struct so that nulls survive ``collect_list``.
    """
    names = bridge.join(genre, "genre_id", "left").select("movie_id", "genre_name")
    joined = movies.select("movie_id", "title", "release_date").join(names, "movie_id", "left")
    grouped = joined.groupBy("movie_id", "title", "release_date").agg(
        F.collect_list(F.struct("genre_name")).alias("_names")
    )
    genres = F.array_sort(F.transform("_names", lambda s: s["genre_name"]))
    return grouped.select("movie_id", "title", "release_date", genres.alias("genres"))


#: The view of current tables that each star-schema view reads.
READS = {"dim_movie": "movie", "dim_genre": "genre", "dim_date": "date", "fact_movie_snapshot": "movie_daily_stat", "movie_with_genres": "movie_with_genres"}


def register_star_schema(spark: SparkSession, silver: Silver, prefix: str = "") -> dict[str, str]:
    """Create or replace the five star-schema views; returns view name by table name."""
    tables = {
        "genre": silver.genre.select("genre_id", "genre_name"),
        "movie": silver.movies,
        "date": dim_date(silver.facts),
        "movie_daily_stat": silver.facts,
        "movie_with_genres": movie_with_genres(silver.movies, silver.movie_genre, silver.genre),
    }
    for name, table in tables.items():
        table.createOrReplaceTempView(f"{prefix}silver_{name}")
    for name, table in READS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {prefix}{name} AS SELECT * FROM {prefix}silver_{table}")
    return {name: f"{prefix}{name}" for name in READS}


def view(spark: SparkSession, silver: Silver, name: str, prefix: str = "") -> DataFrame:
    """Register the star schema and read one of its views back."""
    return spark.table(register_star_schema(spark, silver, prefix)[name])
