"""Approximate variants that trade exactness at the edges for fewer shuffles.

* distinct counts use HyperLogLog++ (``approx_count_distinct``) with 1% relative error,
  which merges partial sketches instead of shuffling every distinct key;
* percentiles use ``percentile_approx`` per date, a mergeable quantile sketch;
* vote-count quartiles compare each movie with three approximate boundary keys instead
  of numbering movies in one global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans.analytics import genre_trend, latest_snapshot
from marquee.plans.silver import with_snapshot_date

RELATIVE_ERROR = 0.01
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_movies_per_day(movie_raw: DataFrame) -> DataFrame:
    """Listed rows and estimated distinct movies per calendar day of the raw log."""
    return with_snapshot_date(movie_raw).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("listed_rows"),
        F.approx_count_distinct("tmdb_id", RELATIVE_ERROR).cast("double").alias("distinct_movies_estimate"),
    )


def approx_genre_movie_count(facts: DataFrame, bridge: DataFrame, genre: DataFrame) -> DataFrame:
    """Genre trend whose number of distinct movies may be an estimate.

    The trend holds one row per movie, date and name before it counts, so an exact count costs no more
    than a sketch, which would be far off for groups of a few movies.
    """
    trend = genre_trend(facts, bridge, genre)
    return trend.select(
        "genre_name", "snapshot_date", "avg_popularity", F.col("movie_count").cast("double").alias("movie_count_estimate")
    )


def approx_popularity_percentiles(facts: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of popularity per date."""
    grouped = facts.groupBy("snapshot_date").agg(
        F.count("popularity").cast("bigint").alias("non_null"),
        F.percentile_approx("popularity", list(QUANTILES), QUANTILE_ACCURACY).alias("_p"),
    )
    return grouped.select(
        "snapshot_date",
        "non_null",
        *[F.col("_p")[i].cast("decimal(18,6)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def _boundary_positions(n: int, tiles: int) -> list[int]:
    """Zero-based first position of tiles 2..tiles; the first n % tiles tiles hold one more."""
    q, r = divmod(n, tiles)
    return [k * q + min(k, r) for k in range(1, tiles)]


def approx_vote_count_tiles(facts: DataFrame, tiles: int = 4) -> DataFrame:
    """Quartile tiles by latest vote count (nulls last, then movie id), without a global sort.

    Each boundary is a (vote_count, movie_id) key found with approximate quantiles: first of
    the vote counts, then, when the boundary falls inside a run of equal counts, of the movie
    ids in that run. Only a handful of scalars reach the driver.
    """
    latest = latest_snapshot(facts.select("movie_id", "snapshot_date", "vote_count")).select("movie_id", "vote_count")
    sizes = latest.agg(F.count(F.lit(1)).alias("n"), F.count("vote_count").alias("nn")).first()
    n, nn = int(sizes["n"]), int(sizes["nn"])
    above = F.lit(0)
    for position in _boundary_positions(n, tiles):
        if position >= n:
            break  # fewer movies than tiles: no movie reaches this tile or a later one
        if position < nn:
            value = latest.agg(
                F.percentile_approx("vote_count", (position + 0.5) / nn, QUANTILE_ACCURACY)
            ).first()[0]
            counts = latest.agg(
                F.count_if(F.col("vote_count") < value).alias("lt"),
                F.count_if(F.col("vote_count") == value).alias("eq"),
            ).first()
            lt, eq = int(counts["lt"]), int(counts["eq"])
            if position < lt:
                at_or_after = F.col("vote_count").isNull() | (F.col("vote_count") >= value)
            elif position >= lt + eq:
                at_or_after = F.col("vote_count").isNull() | (F.col("vote_count") > value)
            else:
                run = latest.filter(F.col("vote_count") == value)
                movie = run.agg(
                    F.percentile_approx("movie_id", (position - lt + 0.5) / eq, QUANTILE_ACCURACY)
                ).first()[0]
                at_or_after = (
                    F.col("vote_count").isNull()
                    | (F.col("vote_count") > value)
                    | ((F.col("vote_count") == value) & (F.col("movie_id") >= movie))
                )
        else:
            run = latest.filter(F.col("vote_count").isNull())
            movie = run.agg(
                F.percentile_approx("movie_id", (position - nn + 0.5) / (n - nn), QUANTILE_ACCURACY)
            ).first()[0]
            at_or_after = F.col("vote_count").isNull() & (F.col("movie_id") >= movie)
        above = above + F.when(at_or_after, 1).otherwise(0)
    return latest.select("movie_id", "vote_count", (above + 1).cast("int").alias("tile"))
