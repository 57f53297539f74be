"""Runs of the stored warehouse, one after another: daily ingests with their digest, and loads that are tried first.

Both jobs loop over pulls or days, of which there are a few a day however many movies are listed; the rows of each
step stay in Spark. Each step starts from the tables and logs that the one before it left.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.plans import digest as D
from marquee.plans import incremental as I
from marquee.plans.warehouse import ConstraintViolation, Version, Warehouse, apply_log

logger = logging.getLogger(__name__)

LOADS = (
    "pulled_at timestamp_ntz, listed_rows bigint, accepted boolean, problems array<string>, "
    "movies bigint, movie_genres bigint, daily_stats bigint"
)
RUNS = "run_date date, movies_appended bigint, refreshed boolean, snapshot_date date, method string, caption string"


def start(warehouse: Warehouse) -> None:
    """Bring the tables up to date with the log; if they cannot take it, they stay as they were (empty at first)."""
    try:
        apply_log(warehouse)
    except ConstraintViolation as refused:
        logger.warning("%s", refused)


class TableSizes:
    """Rows of the stored movie, movie_genre and daily-stat tables; only what a new version changed is counted again."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.known = warehouse, {}

    def now(self) -> tuple[int, int, int]:
        version = self.warehouse.version() or Version()
        parts = {(name, version.tables[name]) for name in ("movie", "movie_genre") if name in version.tables}
        new = [self.warehouse._stored(version, name).select(F.lit(name).alias("part")) for name, _ in parts - self.known.keys()]
        if dates := [date for date in version.dates.items() if date not in self.known]:
            new.append(self.warehouse.daily_stats(version, dict(dates)).select(F.col("snapshot_date").cast("string").alias("part")))
        if new:
            current = version.tables | version.dates
            counted = reduce(DataFrame.unionAll, new).groupBy("part").count().collect()
            self.known |= dict.fromkeys(parts - self.known.keys(), 0) | {(row.part, current[row.part]): row["count"] for row in counted}
        of = [self.known.get((name, version.tables.get(name)), 0) for name in ("movie", "movie_genre")]
        return *of, sum(self.known[date] for date in version.dates.items())


def load_backlog(warehouse: Warehouse, backlog: DataFrame) -> DataFrame:
    """Append waiting raw rows load by load (a load shares its ``pulled_at``), each wholly or not at all.

    A load is tried on the current tables before anything is written. If they cannot take it, it is refused: the
    log and the tables stay as they were, and ``problems`` says why. Accepted rows get new ids above all others.
    """
    start(warehouse)
    loads = backlog.groupBy("pulled_at").agg(F.count("*").alias("rows"), F.min("id").alias("first"), F.max("id").alias("last"))
    top = warehouse.movie_raw().agg(F.max("id")).first()[0] or 0
    sizes, result = TableSizes(warehouse), []
    for load in sorted(loads.collect()):
        rows = backlog.where(F.col("pulled_at") == F.lit(load.pulled_at).cast("timestamp_ntz"))
        rows = rows.withColumn("id", F.col("id") - F.lit(load.first) + F.lit(top + 1))
        problems = []
        try:
            apply_log(warehouse, candidate=rows)
            top += load.last - load.first + 1
        except ConstraintViolation as refused:
            problems = refused.problems
        result.append((load.pulled_at, load.rows, not problems, problems, *sizes.now()))
    return warehouse.spark.createDataFrame(result, LOADS)


def queue_digest(warehouse: Warehouse, version: Version, run_date: object, **options: str) -> DataFrame:
    """Compose the digest of the latest stored date and put it in the outbox; a repeated run replaces its message."""
    silver = warehouse.silver(version.number)
    outbox = warehouse._path("outbox")
    message = D.daily_digest(silver.facts, silver.movies, silver.movie_genre, silver.genre, date=max(version.dates), **options)
    dated = message.withColumn("run_date", F.lit(run_date).cast("date")).coalesce(1)
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(outbox)
    return warehouse.spark.read.parquet(outbox).where(F.col("run_date") == F.lit(run_date))


def daily_runs(warehouse: Warehouse, page_response: DataFrame, **options: str) -> DataFrame:
    """One run for each day on which responses landed: ingest them, refresh the tables, queue the day's digest.

    A failed ingest appends nothing and skips the refresh; a failed refresh changes no table, and the appended rows
    wait for the next one. Either way no message is queued, and the next day's run follows.
    """
    start(warehouse)
    landed = F.to_date("landed_at")
    days = sorted(row[0] for row in page_response.select(landed).distinct().collect())
    result = []
    for day in days:
        appended, refreshed, message = 0, False, None
        try:
            movies, _ = I.ingest_landed(warehouse, page_response.where(landed == F.lit(day)), f"quarantine/landed={day}")
            appended = movies.count()
            version, _ = apply_log(warehouse)
            refreshed = True
            if version.dates:
                message = queue_digest(warehouse, version, day, **options).select("snapshot_date", "method", "caption").first()
        except ConstraintViolation as refused:
            logger.warning("run of %s: %s", day, refused)
        except PySparkException as failed:
            if "USER_RAISED_EXCEPTION" not in str(failed):
                raise
            logger.warning("run of %s: responses not loaded: %s", day, failed)
        result.append((day, appended, refreshed, *(message or (None, None, None))))
    return warehouse.spark.createDataFrame(result, RUNS)
