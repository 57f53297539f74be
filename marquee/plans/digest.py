"""The daily digest: trending movies, biggest movers and top genre, rendered as an HTML
caption and routed to a photo or text message.

Every section is computed for every snapshot date at once: per-date top-k is a
``row_number`` window whose group limit runs before the shuffle, so each date sends at
most k rows per map task. The caption is assembled per date from at most 5 + 3 + 1 rows;
the latest-date variants filter on the latest date with a scalar subquery.

Caption layout (lines joined by a newline):

    🎬 <b>Today's Movie Digest</b>
    (blank)
    <b>#1 Trending:</b> {title}
    <i>{overview snippet}</i>              only if the overview is non-empty
    (blank)
    <b>🔥 Also Trending</b>                always
    {p}. {title} ({popularity, half-even, 1 place})
    (blank) + <b>📈 Biggest Movers</b> + "• {title} (+{change} spots)" lines, if any
    (blank) + <b>🏆 Top Genre Today:</b> {name} (avg popularity {mean}), if any

The whole caption is then cut to 1024 code points at a word boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import exact_mean, half_even_text
from marquee.functions.text import html_escape, snippet
from marquee.plans.analytics import rank_change

TRENDING_LIMIT = 5
MOVERS_LIMIT = 3
GENRE_LIMIT = 1
OVERVIEW_SNIPPET_LEN = 160
CAPTION_MAX_LEN = 1024
# Base URL of the movie API's poster images, at 500 px width.
IMAGE_BASE = "https://image.tmdb.org/t/p/w500"
DEFAULT_CHANNEL = "@movie_digest"
PARSE_MODE = "HTML"

HEADER = "🎬 <b>Today's Movie Digest</b>"
LEADER = "<b>#1 Trending:</b> "
ALSO_TRENDING = "<b>🔥 Also Trending</b>"
MOVERS_HEADING = "<b>📈 Biggest Movers</b>"
TOP_GENRE = "<b>🏆 Top Genre Today:</b> "


def latest_date(facts: DataFrame) -> Column:
    """Scalar subquery: the greatest snapshot date (null on an empty table)."""
    return facts.agg(F.max("snapshot_date")).scalar()


def on_latest_date(facts: DataFrame) -> DataFrame:
    return facts.filter(F.col("snapshot_date") == latest_date(facts))


def top_per_date(df: DataFrame, order: list[Column], limit: int, out: str = "position") -> DataFrame:
    """The first ``limit`` rows of each snapshot date in ``order``, numbered from 1."""
    w = Window.partitionBy("snapshot_date").orderBy(*order)
    return df.withColumn(out, F.row_number().over(w).cast("int")).filter(F.col(out) <= limit)


def top_trending_by_date(facts: DataFrame, movies: DataFrame, limit: int = TRENDING_LIMIT) -> DataFrame:
    """Top movies by popularity (null first, then movie id) for every snapshot date."""
    order = [F.col("popularity").desc_nulls_first(), F.col("movie_id").asc()]
    top = top_per_date(facts.select("movie_id", "snapshot_date", "popularity"), order, limit)
    shown = movies.select("movie_id", "title", "poster_path", "overview")
    return top.join(shown, "movie_id").select(
        "snapshot_date", "position", "movie_id", "title", "popularity", "poster_path", "overview"
    )


def top_trending(facts: DataFrame, movies: DataFrame, limit: int = TRENDING_LIMIT) -> DataFrame:
    """Top movies by popularity on the latest snapshot date."""
    return top_trending_by_date(on_latest_date(facts), movies, limit).drop("snapshot_date")


def biggest_movers_by_date(changes: DataFrame, limit: int = MOVERS_LIMIT) -> DataFrame:
    """Largest non-null rank changes per date (zero and negative changes included)."""
    moved = changes.filter(F.col("rank_change").isNotNull())
    order = [F.col("rank_change").desc(), F.col("movie_id").asc()]
    return top_per_date(moved, order, limit).select(
        "snapshot_date", "position", "movie_id", "title", "rank_change"
    )


def biggest_movers(facts: DataFrame, movies: DataFrame, limit: int = MOVERS_LIMIT) -> DataFrame:
    """Largest rank changes on the latest date; changes use each movie's whole history."""
    changes = rank_change(facts, movies)
    on_latest = changes.filter(F.col("snapshot_date") == latest_date(facts))
    return biggest_movers_by_date(on_latest, limit).drop("snapshot_date")


def genre_means(facts: DataFrame, bridge: DataFrame, genre: DataFrame) -> DataFrame:
    """Mean popularity per date and genre name, rounded to one place from the exact mean."""
    joined = facts.select("movie_id", "snapshot_date", "popularity").join(bridge, "movie_id")
    named = joined.join(genre.select("genre_id", "genre_name"), "genre_id")
    return named.groupBy("snapshot_date", "genre_name").agg(
        exact_mean(F.col("popularity"), 1).alias("avg_popularity")
    )


def top_genre_by_date(facts: DataFrame, bridge: DataFrame, genre: DataFrame) -> DataFrame:
    """The genre with the highest mean popularity per date (null mean first, then name)."""
    order = [F.col("avg_popularity").desc_nulls_first(), F.col("genre_name").asc()]
    top = top_per_date(genre_means(facts, bridge, genre), order, GENRE_LIMIT, "_pos")
    return top.select("snapshot_date", "genre_name", "avg_popularity")


def top_genre(facts: DataFrame, bridge: DataFrame, genre: DataFrame) -> DataFrame:
    """The top genre on the latest snapshot date; no row when no movie of that date has a genre."""
    return top_genre_by_date(on_latest_date(facts), bridge, genre).drop("snapshot_date")


def overview_snippets(movies: DataFrame, limit: int = OVERVIEW_SNIPPET_LEN) -> DataFrame:
    """Each movie's overview cut to a word-boundary snippet."""
    return movies.select("movie_id", snippet(F.col("overview"), limit).alias("snippet"))


def _lines_per_date(df: DataFrame, line: Column, name: str) -> DataFrame:
    """Join each date's lines in position order."""
    collected = df.groupBy("snapshot_date").agg(
        F.array_sort(F.collect_list(F.struct("position", line.alias("line")))).alias("_lines")
    )
    return collected.select(
        "snapshot_date", F.array_join(F.transform("_lines", lambda s: s["line"]), "\n").alias(name)
    )


def digest_captions(
    trending: DataFrame,
    movers: DataFrame,
    genres: DataFrame,
    escape: bool = False,
    signed: bool = False,
) -> DataFrame:
    """snapshot_date, caption, poster_path of #1: one row per date that has trending rows.

    ``escape`` HTML-escapes titles, snippets and genre names; ``signed`` prints a mover's
    change with its own sign instead of always prefixing '+'.
    """
    clean = html_escape if escape else (lambda c: c)
    title = clean(F.col("title"))

    leader = trending.filter(F.col("position") == 1).select(
        "snapshot_date",
        F.col("poster_path").alias("leader_poster"),
        F.concat(
            F.lit(LEADER),
            title,
            F.when(
                F.length(F.col("overview")) > 0,
                F.concat(F.lit("\n<i>"), clean(snippet(F.col("overview"), OVERVIEW_SNIPPET_LEN)), F.lit("</i>")),
            ).otherwise(F.lit("")),
        ).alias("leader_block"),
    )
    also_line = F.concat(
        F.col("position").cast("string"), F.lit(". "), title, F.lit(" ("), half_even_text(F.col("popularity"), 1), F.lit(")")
    )
    also = _lines_per_date(trending.filter(F.col("position") >= 2), also_line, "also_block")

    change = F.col("rank_change").cast("string")
    if signed:
        change = F.when(F.col("rank_change") >= 0, F.concat(F.lit("+"), change)).otherwise(change)
    else:
        change = F.concat(F.lit("+"), change)
    mover_line = F.concat(F.lit("• "), title, F.lit(" ("), change, F.lit(" spots)"))
    moved = _lines_per_date(movers, mover_line, "movers_block")

    genre_line = genres.select(
        "snapshot_date",
        F.concat(
            F.lit(TOP_GENRE),
            clean(F.col("genre_name")),
            F.lit(" (avg popularity "),
            F.coalesce(F.col("avg_popularity").cast("string"), F.lit("n/a")),
            F.lit(")"),
        ).alias("genre_block"),
    )

    parts = leader.join(also, "snapshot_date", "left").join(moved, "snapshot_date", "left")
    parts = parts.join(genre_line, "snapshot_date", "left")
    text = F.concat(
        F.lit(HEADER + "\n\n"),
        F.col("leader_block"),
        F.lit("\n\n" + ALSO_TRENDING),
        F.when(F.col("also_block").isNotNull(), F.concat(F.lit("\n"), F.col("also_block"))).otherwise(F.lit("")),
        F.when(
            F.col("movers_block").isNotNull(), F.concat(F.lit("\n\n" + MOVERS_HEADING + "\n"), F.col("movers_block"))
        ).otherwise(F.lit("")),
        F.when(F.col("genre_block").isNotNull(), F.concat(F.lit("\n\n"), F.col("genre_block"))).otherwise(F.lit("")),
    )
    return parts.select("snapshot_date", snippet(text, CAPTION_MAX_LEN).alias("caption"), "leader_poster")


def digest_sections(
    facts: DataFrame, movies: DataFrame, bridge: DataFrame, genre: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Trending, movers and top-genre rows for every snapshot date."""
    trending = top_trending_by_date(facts, movies)
    movers = biggest_movers_by_date(rank_change(facts, movies))
    genres = top_genre_by_date(facts, bridge, genre)
    return trending, movers, genres


def digest_caption_by_date(
    facts: DataFrame,
    movies: DataFrame,
    bridge: DataFrame,
    genre: DataFrame,
    escape: bool = False,
    signed: bool = False,
) -> DataFrame:
    """The HTML caption for every snapshot date."""
    captions = digest_captions(*digest_sections(facts, movies, bridge, genre), escape=escape, signed=signed)
    return captions.select("snapshot_date", "caption")


def outbox_messages(
    captions: DataFrame, channel: str = DEFAULT_CHANNEL, image_base: str = IMAGE_BASE
) -> DataFrame:
    """Route each caption: a photo message when #1 has a poster, else a text message."""
    poster = F.col("leader_poster")
    with_photo = poster.isNotNull() & (F.length(poster) > 0)
    photo = F.when(with_photo, F.concat(F.lit(image_base), poster))
    body = F.to_json(
        F.struct(
            F.lit(channel).alias("chat_id"),
            photo.alias("photo"),
            F.when(with_photo, F.col("caption")).alias("caption"),
            F.when(~with_photo, F.col("caption")).alias("text"),
            F.lit(PARSE_MODE).alias("parse_mode"),
        )
    )
    return captions.select(
        "snapshot_date",
        F.when(with_photo, F.lit("sendPhoto")).otherwise(F.lit("sendMessage")).alias("method"),
        F.lit(channel).alias("chat_id"),
        photo.alias("photo"),
        "caption",
        F.lit(PARSE_MODE).alias("parse_mode"),
        body.alias("body"),
    )


def digest_outbox_by_date(
    facts: DataFrame,
    movies: DataFrame,
    bridge: DataFrame,
    genre: DataFrame,
    channel: str = DEFAULT_CHANNEL,
    image_base: str = IMAGE_BASE,
) -> DataFrame:
    """One outbox message per snapshot date."""
    captions = digest_captions(*digest_sections(facts, movies, bridge, genre))
    return outbox_messages(captions, channel, image_base)


def rank_changes_on(facts: DataFrame, movies: DataFrame, date: str) -> DataFrame:
    """Rank changes of one date. Besides it, only the dates on which its movies were last seen are ranked."""
    today = F.lit(date).cast("date")
    listed = facts.where(F.col("snapshot_date") == today).select("movie_id")
    earlier = facts.where(F.col("snapshot_date") < today).select("movie_id", "snapshot_date").join(listed, "movie_id", "left_semi")
    last_seen = earlier.groupBy("movie_id").agg(F.max("snapshot_date").alias("date")).select("date").distinct().collect()
    needed = facts.where(F.col("snapshot_date").isin(today, *(row.date for row in last_seen)))
    return rank_change(needed, movies).where(F.col("snapshot_date") == today)


def daily_digest(
    facts: DataFrame,
    movies: DataFrame,
    bridge: DataFrame,
    genre: DataFrame,
    channel: str = DEFAULT_CHANNEL,
    image_base: str = IMAGE_BASE,
    date: str | None = None,
) -> DataFrame:
    """The outbox message for the latest snapshot date (no row when there are no facts).

    With ``date``, the latest one where it is known, only the dates that the message needs are read from a table
    stored by date. Otherwise movers use each movie's whole history for its previous rank.
    """
    if date is None:
        latest = on_latest_date(facts)
        changes = rank_change(facts, movies).filter(F.col("snapshot_date") == latest_date(facts))
    else:
        latest = facts.where(F.col("snapshot_date") == F.lit(date).cast("date"))
        changes = rank_changes_on(facts, movies, date)
    trending = top_trending_by_date(latest, movies)
    genres = top_genre_by_date(latest, bridge, genre)
    return outbox_messages(digest_captions(trending, biggest_movers_by_date(changes), genres), channel, image_base)
