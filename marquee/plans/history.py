"""History and audit jobs over the raw logs.

* ``movie_attribute_history``: every version of a movie's descriptive attributes;
* ``genre_name_history``: every name a genre id carried, with first and last sighting;
* ``pull_audit``: size, repeats and lateness of each load;
* ``bronze_payload_problems``: raw rows whose payload would break normalization;
* ``silver_constraint_violations``: key, not-null and foreign-key counts of a refresh.

The attribute history never sorts a movie's whole log in one task. Copies of a movie
within one pull are first collapsed to runs of equal attributes (a window per movie and
pull); only the runs, about one per pull, are then ordered per movie. A movie that fills
a third of every pull therefore costs one small window per pull, not one huge sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import payload as P
from marquee.operators import constraints as C
from marquee.plans.silver import Silver, genre_pairs, latest_genre_document, with_snapshot_date
from marquee.schemas import MOVIE_ATTRIBUTE_FIELDS


def _differs(columns: list[str], window: Window) -> Column:
    """True when any column differs (null-safe) from the previous row of ``window``."""
    changes = [~F.col(c).eqNullSafe(F.lag(c).over(window)) for c in columns]
    return reduce(lambda a, b: a | b, changes)


def parsed_attributes(movie_raw: DataFrame) -> DataFrame:
    """movie_id, pulled_at, id and the six descriptive fields of every raw row."""
    rows = movie_raw.select(
        F.col("tmdb_id").alias("movie_id"), "pulled_at", "id", P.movie_attributes(F.col("raw_payload")).alias("a")
    )
    fields = [F.col(f"a.{name}").alias(name) for name in MOVIE_ATTRIBUTE_FIELDS]
    parsed = rows.select("movie_id", "pulled_at", "id", *fields)
    return parsed.withColumn("release_date", P.release_date(F.col("release_date"), strict=False))


def movie_attribute_history(movie_raw: DataFrame) -> DataFrame:
    """One row per version of a movie's six attributes, with valid_from and valid_to."""
    attrs = list(MOVIE_ATTRIBUTE_FIELDS)
    rows = parsed_attributes(movie_raw)
    in_pull = Window.partitionBy("movie_id", "pulled_at").orderBy("id")
    runs = rows.withColumn("_first", F.row_number().over(in_pull) == 1).withColumn("_diff", _differs(attrs, in_pull))
    runs = runs.filter(F.col("_first") | F.col("_diff")).drop("_first", "_diff")
    across = Window.partitionBy("movie_id").orderBy("pulled_at", "id")
    versions = runs.withColumn("_first", F.row_number().over(across) == 1).withColumn("_diff", _differs(attrs, across))
    versions = versions.filter(F.col("_first") | F.col("_diff"))
    ordered = Window.partitionBy("movie_id").orderBy("pulled_at", "id")
    return versions.select(
        "movie_id",
        F.col("pulled_at").alias("valid_from"),
        F.lead("pulled_at").over(ordered).alias("valid_to"),
        *attrs,
    )


def genre_name_history(genre_raw: DataFrame) -> DataFrame:
    """Every (genre_id, genre_name) listed by any document, with first/last sighting and count."""
    listed = genre_raw.select(
        "id", "pulled_at", F.explode(P.genre_list(F.col("raw_payload"))).alias("g")
    ).select("id", "pulled_at", F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name"))
    per_doc = listed.groupBy("genre_id", "genre_name", "id").agg(F.max("pulled_at").alias("pulled_at"))
    return per_doc.groupBy("genre_id", "genre_name").agg(
        F.min("pulled_at").alias("first_seen"),
        F.max("pulled_at").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("documents"),
    )


def pull_audit(movie_raw: DataFrame) -> DataFrame:
    """One row per load (distinct pulled_at): size, distinct movies, pages, and lateness.

    A load is late when some load with a later pull time has a smaller first load id.
    The running minimum runs over one row per load, not per listing.
    """
    loads = with_snapshot_date(movie_raw).groupBy("pulled_at", "snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("listed_rows"),
        F.count_distinct("tmdb_id").cast("bigint").alias("distinct_movies"),
        F.count_distinct("page_number").cast("bigint").alias("pages"),
        F.min("id").alias("_first_id"),
    )
    later = Window.orderBy("pulled_at").rowsBetween(1, Window.unboundedFollowing)
    return loads.select(
        "pulled_at",
        "snapshot_date",
        "listed_rows",
        "distinct_movies",
        (F.col("listed_rows") - F.col("distinct_movies")).alias("repeated_listings"),
        "pages",
        F.coalesce(F.min("_first_id").over(later) < F.col("_first_id"), F.lit(False)).alias("loaded_late"),
    )


def bronze_payload_problems(movie_raw: DataFrame, genre_raw: DataFrame) -> DataFrame:
    """One row per (raw row, problem) for rows that would break or pollute normalization."""
    rows = movie_raw.select(
        "id",
        "tmdb_id",
        "pulled_at",
        P.movie_attributes(F.col("raw_payload")).alias("a"),
        P.movie_metrics(F.col("raw_payload")).alias("m"),
        P.movie_genre_ids(F.col("raw_payload")).alias("genre_ids"),
    )
    keys = ["id", "tmdb_id", "pulled_at"]

    def flagged(condition: Column, problem: str) -> DataFrame:
        return rows.filter(condition).select(*keys, F.lit(problem).alias("problem"))

    bad_number = (
        P.is_bad_metric(F.col("m.popularity"))
        | P.is_bad_metric(F.col("m.vote_average"))
        | P.is_bad_metric(F.col("m.vote_count"), integral=True)
    )
    known = genre_pairs(latest_genre_document(genre_raw)).select(F.col("genre_id").alias("_known")).distinct()
    listed = rows.select(*keys, F.explode("genre_ids").alias("genre_id")).filter(F.col("genre_id").isNotNull())
    # The known ids are one document's list, so the broadcast is bounded.
    unknown = listed.join(F.broadcast(known), listed["genre_id"] == known["_known"], "left_anti")
    unknown = unknown.select(*keys).distinct().withColumn("problem", F.lit("unknown_genre"))
    return reduce(
        DataFrame.unionByName,
        [
            flagged(F.col("a.title").isNull(), "missing_title"),
            unknown,
            flagged(P.is_bad_release_date(F.col("a.release_date")), "bad_release_date"),
            flagged(bad_number, "bad_number"),
        ],
    )


def silver_constraint_violations(silver: Silver) -> DataFrame:
    """Nine rows (table_name, check_name, violations) over the tables a refresh built."""
    genre, movie, bridge, stats = silver.genre, silver.movies, silver.movie_genre, silver.facts
    checks = [
        C.own_violations(genre, "genre", ["genre_id"], ["genre_name"]),
        C.own_violations(movie, "movie", ["movie_id"], ["title"]),
        C.own_violations(bridge, "movie_genre", ["movie_id", "genre_id"]),
        C.own_violations(stats, "movie_daily_stat", ["movie_id", "snapshot_date"]),
        C.labelled(C.foreign_key_violations(bridge, movie, ["movie_id"]), "movie_genre", "foreign_key_movie"),
        C.labelled(C.foreign_key_violations(bridge, genre, ["genre_id"]), "movie_genre", "foreign_key_genre"),
        C.labelled(C.foreign_key_violations(stats, movie, ["movie_id"]), "movie_daily_stat", "foreign_key_movie"),
    ]
    return reduce(DataFrame.unionByName, checks)
