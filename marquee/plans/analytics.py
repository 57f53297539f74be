"""Analytical queries over the star schema.

All take DataFrames with the silver schemas: ``facts`` (movie_id, snapshot_date,
popularity, vote_average, vote_count), ``movies`` (movie_id, title, ...), ``bridge``
(movie_id, genre_id) and ``genre`` (genre_id, genre_name). Means are exact and rounded
half away from zero; a null popularity sorts above every value in rankings.

Scale notes. Aggregates are pre-combined per movie (or per movie and genre) before they
meet a dimension, so joins see one row per movie rather than one per snapshot. Per-date
ranks and the global vote-count tiles use :mod:`marquee.operators.ranking`, which spreads
each date (or the whole table) over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import exact_mean, rounded_mean
from marquee.operators.dedup import latest_per_key
from marquee.operators.ranking import exact_tiles, rank_desc_within
from marquee.plans.gold import date_parts, movie_with_genres

ROLLING_FRAME = 7
MIN_OBSERVATIONS = 2
DECADE = 10
TOP_RANKS = 10
GEM_TILE = 1
GEM_RATING = 7.0


def _titles(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id", "title")


def _history(order_col: str = "snapshot_date") -> Window:
    return Window.partitionBy("movie_id").orderBy(order_col)


def rolling_popularity(facts: DataFrame, frame: int = ROLLING_FRAME) -> DataFrame:
    """Add rolling_7day_avg_popularity: exact mean over the movie's last ``frame`` observations."""
    w = _history().rowsBetween(-(frame - 1), 0)
    total = F.sum(F.col("popularity").cast("decimal(38,6)")).over(w)
    count = F.count("popularity").over(w)
    return facts.withColumn("rolling_7day_avg_popularity", rounded_mean(total, count, 2))


def rolling_average(facts: DataFrame, movies: DataFrame, frame: int = ROLLING_FRAME) -> DataFrame:
    """Popularity smoothed over each movie's last seven observations (gaps skipped)."""
    rolled = rolling_popularity(facts.select("movie_id", "snapshot_date", "popularity"), frame)
    return rolled.join(_titles(movies), "movie_id").select(
        "movie_id", "title", "snapshot_date", "popularity", "rolling_7day_avg_popularity"
    )


def daily_ranks(facts: DataFrame) -> DataFrame:
    """Add daily_rank: rank of popularity descending within the date, nulls first."""
    return rank_desc_within(facts, "snapshot_date", "popularity", "daily_rank")


def with_rank_change(ranked: DataFrame) -> DataFrame:
    """Add previous_day_rank (rank at the movie's previous observation) and rank_change."""
    previous = F.lag("daily_rank").over(_history())
    return ranked.withColumn("previous_day_rank", previous).withColumn(
        "rank_change", F.col("previous_day_rank") - F.col("daily_rank")
    )


def rank_change(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Daily popularity rank and its change since the movie's previous observation."""
    ranked = daily_ranks(facts.select("movie_id", "snapshot_date", "popularity"))
    changed = with_rank_change(ranked)
    return changed.join(_titles(movies), "movie_id").select(
        "movie_id", "title", "snapshot_date", "daily_rank", "previous_day_rank", "rank_change"
    )


def named_genres(bridge: DataFrame, genre: DataFrame) -> DataFrame:
    """One row per movie and genre name; _times counts the movie's genre ids with that name.

    Facts that meet these rows hold a movie once per name, so that counting rows counts movies,
    and a movie with two ids of one name can still weigh twice in a mean.
    """
    named = bridge.join(genre.select("genre_id", "genre_name"), "genre_id")
    return named.groupBy("movie_id", "genre_name").agg(F.count(F.lit(1)).cast("int").alias("_times"))


def genre_trend(facts: DataFrame, bridge: DataFrame, genre: DataFrame) -> DataFrame:
    """Mean popularity and distinct movie count per genre name and day."""
    daily = facts.select(
        "movie_id", "snapshot_date", F.col("popularity").alias("_total"), F.col("popularity").isNotNull().cast("int").alias("_count")
    )
    return _genre_means(daily, bridge, genre, "snapshot_date")


def genre_trend_weekly(facts: DataFrame, bridge: DataFrame, genre: DataFrame) -> DataFrame:
    """Mean popularity and distinct movie count per genre name and week, named by its Monday."""
    weekly = facts.groupBy("movie_id", F.date_trunc("week", "snapshot_date").cast("date").alias("week_start")).agg(
        F.sum("popularity").alias("_total"), F.count("popularity").alias("_count")
    )
    return _genre_means(weekly, bridge, genre, "week_start")


def _genre_means(per_movie: DataFrame, bridge: DataFrame, genre: DataFrame, period: str) -> DataFrame:
    """Genre means from one row per movie and period with its popularity _total and _count."""
    grouped = per_movie.join(named_genres(bridge, genre), "movie_id").groupBy("genre_name", period).agg(
        F.sum((F.col("_total") * F.col("_times")).cast("decimal(38,6)")).alias("_total"),
        F.sum(F.col("_count") * F.col("_times")).alias("_count"),
        F.count(F.lit(1)).cast("bigint").alias("movie_count"),
    )
    mean = rounded_mean(F.col("_total"), F.col("_count"), 2)
    return grouped.select("genre_name", period, mean.alias("avg_popularity"), "movie_count")


def genre_share_by_date(facts: DataFrame, bridge: DataFrame, genre: DataFrame) -> DataFrame:
    """Share of each day's listed movies that have a genre of that name.

    Movies without genres count among the listed ones only; the shares of a day can exceed 1 in sum.
    """
    seen = facts.select("movie_id", "snapshot_date")
    listed = seen.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("listed_movies"))
    counted = seen.join(named_genres(bridge, genre), "movie_id").groupBy("snapshot_date", "genre_name").agg(
        F.count(F.lit(1)).alias("movie_count")
    )
    share = F.col("movie_count") / F.col("listed_movies")
    return counted.join(listed, "snapshot_date").select(
        "snapshot_date", "genre_name", "movie_count", "listed_movies", share.alias("share")
    )


def movie_rank_streaks(facts: DataFrame, movies: DataFrame, best: int = TOP_RANKS) -> DataFrame:
    """Each movie's longest run of consecutive observations among the day's ``best`` ranks.

    Days on which a movie was not seen neither end nor lengthen a run; of equally long runs the
    earliest counts.
    """
    ranked = daily_ranks(facts.select("movie_id", "snapshot_date", "popularity"))
    in_top = F.col("daily_rank") <= best
    misses = F.count_if(~in_top).over(_history())
    runs = ranked.select("movie_id", "snapshot_date", in_top.alias("_in_top"), misses.alias("_misses")).filter("_in_top")
    streaks = runs.groupBy("movie_id", "_misses").agg(
        F.count(F.lit(1)).alias("longest_streak"),
        F.min("snapshot_date").alias("streak_start"),
        F.max("snapshot_date").alias("streak_end"),
    )
    order = F.struct("longest_streak", -F.unix_date("streak_start"))
    longest = streaks.groupBy("movie_id").agg(F.max_by(F.struct("longest_streak", "streak_start", "streak_end"), order).alias("s"))
    return longest.join(_titles(movies), "movie_id").select("movie_id", "title", "s.*")


def vote_correlation(facts: DataFrame) -> DataFrame:
    """Pearson correlation of vote count and vote average over all snapshot rows.

    Null (never an error) with fewer than two pairs or a constant side.
    """
    y = F.col("vote_average").cast("double")
    x = F.col("vote_count").cast("double")
    corr = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return facts.agg(F.round(corr, 4).alias("vote_count_vs_avg_correlation"))


def popularity_volatility(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Days tracked, mean and sample deviation of popularity for movies seen more than once."""
    stats = facts.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("days_tracked"),
        exact_mean(F.col("popularity"), 2).alias("avg_popularity"),
        F.round(F.stddev_samp(F.col("popularity").cast("double")), 2).alias("popularity_stddev"),
    )
    kept = stats.filter(F.col("days_tracked") >= MIN_OBSERVATIONS)
    return kept.join(_titles(movies), "movie_id").select(
        "movie_id",
        "title",
        F.col("days_tracked").cast("bigint"),
        "avg_popularity",
        "popularity_stddev",
    )


def first_seen(facts: DataFrame) -> DataFrame:
    return facts.groupBy("movie_id").agg(F.min("snapshot_date").alias("first_seen"))


def new_entrants(facts: DataFrame) -> DataFrame:
    """Number of movies whose first snapshot falls on each date."""
    firsts = first_seen(facts)
    return firsts.groupBy(F.col("first_seen").alias("snapshot_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_movies_today")
    )


def entrant_retention(facts: DataFrame) -> DataFrame:
    """Share of each week's new movies that are listed in each later week, up to the latest week of the table."""
    weeks = facts.select("movie_id", F.date_trunc("week", "snapshot_date").cast("date").alias("week")).distinct()
    cohorts = weeks.groupBy("movie_id").agg(F.min("week").alias("cohort_week"))
    since = F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    listed = weeks.join(cohorts, "movie_id").groupBy("cohort_week", since).agg(F.count("*").alias("_listed"))
    last = weeks.agg(F.max("week")).scalar()
    sizes = cohorts.groupBy("cohort_week").agg(F.count("*").alias("cohort_size")).withColumn("_last", last)
    every = sizes.withColumn("weeks_since", F.explode(F.sequence(F.lit(0), (F.datediff("_last", "cohort_week") / 7).cast("int"))))
    listed_movies = F.coalesce("_listed", F.lit(0)).cast("bigint")
    return every.join(listed, ["cohort_week", "weeks_since"], "left").select(
        "cohort_week", "weeks_since", "cohort_size", listed_movies.alias("listed_movies"), (listed_movies / F.col("cohort_size")).alias("retention")
    )


def rating_by_decade(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies and mean rating (weighted by days tracked) per release decade."""
    per_movie = facts.groupBy("movie_id").agg(
        F.sum(F.col("vote_average").cast("decimal(38,6)")).alias("_total"),
        F.count("vote_average").alias("_count"),
    )
    dated = movies.filter(F.col("release_date").isNotNull()).select(
        "movie_id", ((F.year("release_date") / DECADE).cast("int") * DECADE).alias("decade")
    )
    joined = dated.join(per_movie, "movie_id")
    grouped = joined.groupBy("decade").agg(
        F.count(F.lit(1)).cast("bigint").alias("movie_count"),
        F.sum("_total").alias("_total"),
        F.sum("_count").alias("_count"),
    )
    return grouped.select(
        F.col("decade").cast("int"),
        "movie_count",
        rounded_mean(F.col("_total"), F.col("_count"), 2).alias("avg_rating"),
    )


def latest_snapshot(facts: DataFrame) -> DataFrame:
    """Each movie's own latest fact row."""
    return latest_per_key(facts, ["movie_id"], ["snapshot_date"])


def vote_count_tiles(facts: DataFrame, tiles: int = 4) -> DataFrame:
    """Equal-sized tiles of movies by the vote count of their latest snapshot (nulls last)."""
    latest = latest_snapshot(facts.select("movie_id", "snapshot_date", "vote_count", "vote_average"))
    tiled = exact_tiles(latest, "vote_count", "movie_id", tiles)
    return tiled.select("movie_id", "snapshot_date", "vote_count", "vote_average", "tile")


def hidden_gems(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Lowest vote-count tile (tiled over all movies first) with rating of at least 7.0."""
    tiles = vote_count_tiles(facts)
    gems = tiles.filter((F.col("tile") == GEM_TILE) & (F.col("vote_average") >= GEM_RATING))
    return gems.join(_titles(movies), "movie_id").select("movie_id", "title", "vote_average", "vote_count")


def popularity_by_weekday(facts: DataFrame) -> DataFrame:
    """Dates, snapshots and mean popularity per day of week over the history."""
    per_date = facts.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("popularity").cast("decimal(38,6)")).alias("_total"),
        F.count("popularity").alias("_count"),
    )
    dated = per_date.select("*", *date_parts())
    grouped = dated.groupBy("day_of_week", "is_weekend").agg(
        F.count(F.lit(1)).cast("bigint").alias("dates"),
        F.sum("_rows").cast("bigint").alias("snapshots"),
        F.sum("_total").alias("_total"),
        F.sum("_count").alias("_count"),
    )
    return grouped.select(
        "day_of_week",
        "is_weekend",
        "dates",
        "snapshots",
        rounded_mean(F.col("_total"), F.col("_count"), 2).alias("avg_popularity"),
    )


def movie_profile(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """First and last sighting, days tracked, best daily rank and latest metrics per movie."""
    ranked = daily_ranks(facts.select("movie_id", "snapshot_date", "popularity", "vote_count"))
    summary = ranked.groupBy("movie_id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).cast("bigint").alias("days_tracked"),
        F.min("daily_rank").alias("best_rank"),
        F.max_by("popularity", "snapshot_date").alias("latest_popularity"),
        F.max_by("vote_count", "snapshot_date").alias("latest_vote_count"),
    )
    return summary.join(_titles(movies), "movie_id", "left").select(
        "movie_id",
        "title",
        "first_seen",
        "last_seen",
        "days_tracked",
        "best_rank",
        "latest_popularity",
        "latest_vote_count",
    )


def movie_daily_report(
    facts: DataFrame, movies: DataFrame, bridge: DataFrame, genre: DataFrame
) -> DataFrame:
    """One row per movie and day with rank, rank change, rolling mean and genre names."""
    ranked = daily_ranks(facts.select("movie_id", "snapshot_date", "popularity"))
    reported = rolling_popularity(with_rank_change(ranked))
    genres = movie_with_genres(movies, bridge, genre).select(
        "movie_id", "title", F.array_join("genres", ", ").alias("genres")
    )
    return reported.join(genres, "movie_id", "left").select(
        "movie_id",
        "snapshot_date",
        "title",
        "popularity",
        "daily_rank",
        "rank_change",
        "rolling_7day_avg_popularity",
        F.coalesce(F.col("genres"), F.lit("")).alias("genres"),
    )
