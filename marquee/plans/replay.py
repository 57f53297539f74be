"""What a warehouse refreshed after every pull day would hold, computed in one pass.

A daily refresh merges: genre names are overwritten by newer documents but never
deleted, and bridge pairs are only added. Replaying day by day on the driver would take
one job per day; instead the final state is derived with joins and running sums:

* ``replayed_genre``: each day's newest genre document is merged in date order, so a genre
  ends with the name from the latest day whose newest document lists it.
* ``replayed_movie_genre``: a movie's newest payload as of day d is the newest payload of
  its latest day with rows up to d, so each payload's pairs are active over an interval of
  refresh days. A day adds nothing when some active pair names a genre not yet known on
  that day; a pair survives if its interval holds at least one day that was not blocked.
  Blocked days come from a +1/-1 count per day over one row per refresh day.

The per-day tables hold one row per calendar day, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import payload as P
from marquee.operators.dedup import latest_per_key
from marquee.plans.silver import latest_payload_per_movie_day


def daily_genre_documents(genre_raw: DataFrame) -> DataFrame:
    """The newest genre document of each calendar day of ``pulled_at``."""
    dated = genre_raw.withColumn("day", F.col("pulled_at").cast("date"))
    return latest_per_key(dated, ["day"])


def daily_genre_listings(genre_raw: DataFrame) -> DataFrame:
    """day, pulled_at, id, genre_id, genre_name for every genre of each day's newest document."""
    docs = daily_genre_documents(genre_raw)
    listed = docs.select("day", "pulled_at", "id", F.explode(P.genre_list(F.col("raw_payload"))).alias("g"))
    return listed.select(
        "day", "pulled_at", "id", F.col("g.id").alias("genre_id"), F.col("g.name").alias("genre_name")
    ).filter(F.col("genre_id").isNotNull())


def replayed_genre(genre_raw: DataFrame) -> DataFrame:
    """Genre table after merging each day's newest document in date order."""
    listings = daily_genre_listings(genre_raw)
    return latest_per_key(listings, ["genre_id"]).select("genre_id", "genre_name")


def replayed_movie_genre(movie_raw: DataFrame, genre_raw: DataFrame) -> DataFrame:
    """Bridge after one all-or-nothing refresh per movie-log day, in date order."""
    day_rows = latest_payload_per_movie_day(movie_raw)
    days = day_rows.select(F.col("snapshot_date").alias("day")).distinct()
    numbered = days.withColumn("k", (F.row_number().over(Window.orderBy("day")) - 1).cast("int"))
    day_count = numbered.agg(F.count(F.lit(1))).scalar()

    # First refresh day on which each genre is known: index of the first movie-log day on
    # or after the first genre-log day that lists it.
    first_listed = daily_genre_listings(genre_raw).groupBy("genre_id").agg(F.min("day").alias("g_day"))
    all_days = numbered.agg(F.sort_array(F.collect_list("day")).alias("_days")).scalar()
    known_from = (
        first_listed.withColumn("_days", all_days)
        .select("genre_id", F.size(F.filter("_days", lambda d: d < F.col("g_day"))).alias("g_k"))
    )

    # Each day-winner payload is a movie's newest payload from its day until its next day.
    order = Window.partitionBy("movie_id").orderBy("snapshot_date")
    spans = day_rows.select(
        "movie_id",
        "snapshot_date",
        F.lead("snapshot_date").over(order).alias("next_day"),
        F.array_distinct(P.movie_genre_ids(F.col("raw_payload"))).alias("ids"),
    )
    spans = spans.join(numbered.select(F.col("day").alias("snapshot_date"), F.col("k").alias("a_k")), "snapshot_date")
    spans = spans.join(
        numbered.select(F.col("day").alias("next_day"), F.col("k").alias("b_k")), "next_day", "left"
    ).withColumn("b_k", F.coalesce(F.col("b_k"), day_count.cast("int")))
    pairs = spans.select("movie_id", "a_k", "b_k", F.explode("ids").alias("genre_id")).filter(
        F.col("genre_id").isNotNull()
    )
    pairs = pairs.join(known_from, "genre_id", "left").withColumn(
        "g_k", F.coalesce(F.col("g_k"), day_count.cast("int"))
    )

    # Days on which an active pair names a not-yet-known genre are blocked.
    blocked_to = F.least(F.col("b_k"), F.col("g_k"))
    blocking = pairs.filter(F.col("a_k") < blocked_to)
    marks = blocking.select(F.col("a_k").alias("k"), F.lit(1).alias("d")).unionByName(
        blocking.select(blocked_to.alias("k"), F.lit(-1).alias("d"))
    )
    per_day = marks.groupBy("k").agg(F.sum("d").alias("d"))
    all_k = numbered.select("k")
    running = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    status = all_k.join(per_day, "k", "left").select(
        "k", (F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running) > 0).alias("blocked")
    )
    before = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    open_before = status.select(
        "k",
        F.coalesce(F.sum(F.when(~F.col("blocked"), 1).otherwise(0)).over(before), F.lit(0)).alias("open_before"),
    )
    total_open = status.agg(F.sum(F.when(~F.col("blocked"), 1).otherwise(0))).scalar()
    at_a = open_before.select(F.col("k").alias("a_k"), F.col("open_before").alias("open_a"))
    at_b = open_before.select(F.col("k").alias("b_k"), F.col("open_before").alias("open_b"))
    judged = pairs.join(at_a, "a_k").join(at_b, "b_k", "left").withColumn(
        "open_b", F.coalesce(F.col("open_b"), total_open)
    )
    added = judged.filter(F.col("open_b") - F.col("open_a") > 0)
    return added.select(F.col("movie_id").cast("bigint"), F.col("genre_id").cast("int")).distinct()
