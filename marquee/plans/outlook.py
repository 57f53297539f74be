"""Choosing movies to feature, and forecasting the next day's popularity, from the daily stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.plans.digest import latest_date

PICKS = "snapshot_date date, movie_id bigint, popularity decimal(18,6)"
DATES_PER_STEP = 100
FORECAST_DAYS = 28
SMOOTHED_OBSERVATIONS = 14
SMOOTHING = 0.3


def featured_movie_by_date(facts: DataFrame, movies: DataFrame, dates_per_step: int = DATES_PER_STEP) -> DataFrame:
    """A movie for each date, none twice: the most popular one (then the least id) that no earlier date took.

    ``passed_over`` counts the movies of the date that were more popular but already taken. A date all of whose
    movies were taken, or have no popularity, gets no row.

    Picks depend on all earlier ones, so dates are decided in steps. Without the movies of earlier steps, a pick is
    among the first ``dates_per_step`` movies of its date; only these, at most the square of that number, leave Spark.
    """
    order = [F.col("popularity").desc(), F.col("movie_id")]
    known = facts.select("snapshot_date", "movie_id", "popularity").where("popularity is not null")
    dates = sorted(row[0] for row in known.select("snapshot_date").distinct().collect())
    # A date can only lose movies to other dates, so no date needs more candidates than there are dates.
    place = F.row_number().over(Window.partitionBy("snapshot_date").orderBy(*order))
    candidates = known.withColumn("place", place).where(F.col("place") <= len(dates)).checkpoint()
    spark, picks, taken = facts.sparkSession, [], set()
    for start in range(0, len(dates), dates_per_step):
        step = candidates.where(F.col("snapshot_date").isin(dates[start : start + dates_per_step]))
        if taken:
            step = step.join(spark.createDataFrame([(movie,) for movie in taken], "movie_id bigint"), "movie_id", "left_anti")
        left = F.row_number().over(Window.partitionBy("snapshot_date").orderBy("place"))
        decided = None
        for row in sorted(step.withColumn("left", left).where(F.col("left") <= dates_per_step).drop("left").collect(),
                          key=lambda row: (row.snapshot_date, row.place)):
            if row.snapshot_date != decided and row.movie_id not in taken:
                decided = row.snapshot_date
                taken.add(row.movie_id)
                picks.append((row.snapshot_date, row.movie_id, row.popularity, row.place - 1))
    picked = spark.createDataFrame(picks, f"{PICKS}, passed_over bigint")
    return picked.join(movies.select("movie_id", "title"), "movie_id").select(
        "snapshot_date", "movie_id", "title", "popularity", "passed_over"
    )


def popularity_forecast(facts: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecasts for the day after the latest date, and for the last ``days`` days to compare with what came.

    A forecast smooths the movie's last observations before that day exponentially, on a logarithmic scale, for
    popularity moves by factors. Movies without an earlier popularity get none.
    """
    last = latest_date(facts)
    seen = facts.select("movie_id", "snapshot_date", "popularity")
    upcoming = seen.where(F.col("snapshot_date") == last).select(
        "movie_id", F.date_add("snapshot_date", 1).alias("snapshot_date"), F.lit(None).cast("decimal(18,6)").alias("popularity")
    )
    history = Window.partitionBy("movie_id").orderBy("snapshot_date")
    level = F.log1p(F.greatest(F.col("popularity").cast("double"), F.lit(0.0)))
    level = F.when(F.col("popularity").isNotNull(), level)
    before = seen.unionByName(upcoming).withColumns({
        "recent": F.collect_list(level).over(history.rowsBetween(-SMOOTHED_OBSERVATIONS, -1)),
        "latest": F.last(level, ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1)),
    })
    oldest = F.coalesce(F.get("recent", F.lit(0)), F.col("latest"))
    smoothed = F.aggregate("recent", oldest, lambda mean, value: mean + SMOOTHING * (value - mean))
    recent = before.where((F.col("snapshot_date") > F.date_sub(last, days)) & F.col("latest").isNotNull())
    return recent.select("movie_id", "snapshot_date", "popularity", F.expm1(smoothed).alias("forecast"))
