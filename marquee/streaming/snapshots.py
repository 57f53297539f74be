"""Maintaining the warehouse from raw logs read as streams.

The raw movie log is read with Structured Streaming as Parquet files arriving in load
order, so a pull loaded late arrives after newer pulls. No watermark is used and no row is
dropped as late: each micro-batch is merged into tables where the row with the greater
``(pulled_at, id)`` wins, which makes the final state independent of arrival order.

Every micro-batch write is keyed by the batch id (a versioned folder, or a rewrite of the
date partitions the batch touches), so a batch replayed after a restart produces exactly
the same files: progress in the checkpoint plus idempotent writes give exactly-once
results.

A payload with a value that the tables cannot take does not stop a stream, for a newer one may replace it. Its row
is stored with the names of its problems. If such a row is left when the log has been read, the job fails.

Derived tables are refreshed per batch from the maintained state:

* new entrants keep each movie's first date (a min-merge), then count per date;
* top trending keeps positions per date for the dates a batch touches; titles, posters and
  overviews are joined from the current movie table when read;
* rank changes are recomputed for the dates a batch touches and for the next observation of
  each movie on them;
* digest messages are composed again for dates with changed ranks, and for dates that list a
  movie whose title, poster, overview or genres changed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions import payload as P
from marquee.operators.dedup import latest_per_key
from marquee.plans import analytics as A
from marquee.plans import digest as D
from marquee.plans import incremental as I
from marquee.plans import silver as S
from marquee.plans.warehouse import ConstraintViolation, Warehouse, movie_values
from marquee.schemas import DAILY_STAT_COLUMNS, GENRE_RAW_DDL, MOVIE_COLUMNS, MOVIE_RAW_DDL, PAGE_RESPONSE_DDL

_MARK = "_done"
# What a digest message shows of a movie or derives from it.
_SHOWN = ["title", "poster_path", "overview", "genre_ids"]
_STATS_DDL = (
    "movie_id bigint, snapshot_date date, popularity decimal(18,6), vote_average decimal(18,6), "
    "vote_count int, src_pulled_at timestamp_ntz, src_id bigint, problems array<string>"
)
_TRENDING_DDL = "movie_id bigint, snapshot_date date, popularity decimal(18,6), position int"
_OUTBOX_DDL = "snapshot_date date, method string, chat_id string, photo string, caption string, parse_mode string, body string"
_RANKS_DDL = "movie_id bigint, snapshot_date date, daily_rank bigint, previous_day_rank bigint, rank_change bigint"


class VersionedTable:
    """A table written once per micro-batch into ``v=<batch>``; the newest marked version is current."""

    def __init__(self, store: Warehouse, name: str):
        self.store = store
        self.name = name

    def _folder(self, batch_id: int) -> str:
        return self.store._path(self.name, f"v={batch_id:09d}")

    def current(self, before: int | None = None) -> DataFrame | None:
        """The newest version, or the newest one older than batch ``before``.

        A batch that runs again after a restart must start from what it started from at first,
        and must not read the version that it writes.
        """
        done = [
            int(c[2:])
            for c in self.store._children(self.store._path(self.name))
            if c.startswith("v=") and self.store.exists(self.store._path(self.name, c, _MARK))
        ]
        done = [version for version in done if before is None or version < before]
        if not done:
            return None
        return self.store.spark.read.parquet(self._folder(max(done)))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._folder(batch_id))
        self.store.spark.createDataFrame([(batch_id,)], "batch long").write.mode("overwrite").parquet(
            self.store._path(self.name, f"v={batch_id:09d}", _MARK)
        )


def read_stream(spark: SparkSession, source: str, ddl: str, files_per_batch: int = 1) -> DataFrame:
    """Arriving Parquet files under ``source`` as a stream, oldest files first."""
    reader = spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_batch)
    return reader.option("recursiveFileLookup", "true").parquet(source)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, one micro-batch at a time, then stop."""
    query: StreamingQuery = (
        stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


class SnapshotStreams:
    """State of the streamed warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = Warehouse(spark, root)
        self.movies = VersionedTable(self.store, "movie")
        self.genres = VersionedTable(self.store, "genre")
        self.first_seen = VersionedTable(self.store, "first_seen")
        self.stats_path = self.store._path("movie_daily_stat")
        self.trending_path = self.store._path("top_trending")
        self.ranks_path = self.store._path("rank_change")
        self.outbox_path = self.store._path("outbox")

    # --- maintained silver tables ---------------------------------------------------

    def _dated(self, path: str, ddl: str) -> DataFrame:
        """A table with a folder per date; it has none yet if the first batches were empty files."""
        if not self.store.exists(path):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(path)

    def daily_stats(self) -> DataFrame:
        return self._dated(self.stats_path, _STATS_DDL)

    def movie_table(self, before: int | None = None) -> DataFrame:
        current = self.movies.current(before)
        if current is not None:
            return current
        ddl = (
            "movie_id bigint, title string, original_title string, original_language string, release_date date, "
            "overview string, poster_path string, src_pulled_at timestamp_ntz, src_id bigint, genre_ids array<int>, "
            "problems array<string>"
        )
        return self.spark.createDataFrame([], ddl)

    def merge_daily_stats(self, batch: DataFrame) -> list[dt.date]:
        """Rewrite the date partitions the batch touches; returns the touched dates (at most one a calendar day)."""
        rows = I.daily_stats_for_touched_dates(self.daily_stats(), batch, strict=False)
        I.rewrite_touched_dates(rows, self.stats_path)
        return [row[0] for row in S.with_snapshot_date(batch).select("snapshot_date").distinct().collect()]

    def merge_movies(self, batch: DataFrame, batch_id: int) -> None:
        latest = S.latest_payload_per_movie(batch).withColumnsRenamed({"pulled_at": "src_pulled_at", "id": "src_id"})
        incoming = movie_values(latest)
        current = self.movie_table(batch_id)
        touched = incoming.select("movie_id")
        untouched = current.join(touched, "movie_id", "left_anti")
        both = current.join(touched, "movie_id", "left_semi").unionByName(incoming)
        winners = latest_per_key(both, ["movie_id"], ["src_pulled_at", "src_id"])
        self.movies.write(untouched.unionByName(winners), batch_id)

    def merge_genres(self, batch: DataFrame, batch_id: int) -> None:
        listed = batch.select(
            "id", "pulled_at", F.explode(P.genre_list(F.col("raw_payload"))).alias("g")
        ).select(
            F.col("g.id").alias("genre_id"),
            F.col("g.name").alias("genre_name"),
            F.col("pulled_at").alias("src_pulled_at"),
            F.col("id").alias("src_id"),
        ).filter(F.col("genre_id").isNotNull())
        current = self.genres.current(batch_id)
        merged = listed if current is None else current.unionByName(listed)
        self.genres.write(latest_per_key(merged, ["genre_id"], ["src_pulled_at", "src_id"]), batch_id)

    # --- derived tables -------------------------------------------------------------

    def merge_first_seen(self, batch: DataFrame, batch_id: int) -> None:
        firsts = S.with_snapshot_date(batch).groupBy(F.col("tmdb_id").alias("movie_id")).agg(
            F.min("snapshot_date").alias("first_seen")
        )
        current = self.first_seen.current(batch_id)
        merged = firsts if current is None else current.unionByName(firsts)
        self.first_seen.write(merged.groupBy("movie_id").agg(F.min("first_seen").alias("first_seen")), batch_id)

    def refresh_top_trending(self, dates: list[dt.date]) -> None:
        stats = self.daily_stats().where(F.col("snapshot_date").isin(dates))
        order = [F.col("popularity").desc_nulls_first(), F.col("movie_id").asc()]
        top = D.top_per_date(stats.select("movie_id", "snapshot_date", "popularity"), order, D.TRENDING_LIMIT)
        I.rewrite_touched_dates(top, self.trending_path)

    def ranks(self) -> DataFrame:
        return self._dated(self.ranks_path, _RANKS_DDL)

    def refresh_ranks(self, dates: list[dt.date]) -> list[dt.date]:
        """Recompute the ranks that changes on ``dates`` affect; returns the dates of these ranks."""
        stored = self.ranks()
        changes = I.changed_ranks(stored, self.daily_stats(), dates).checkpoint()
        I.rewrite_touched_dates(I.dates_with_changes(stored, changes), self.ranks_path)
        return [row[0] for row in changes.select("snapshot_date").distinct().collect()]

    def dates_showing_changed_movies(self, batch_id: int) -> list[dt.date]:
        """Dates that list a movie of which this batch changed something that messages show."""
        before = self.movie_table(batch_id).select("movie_id", F.struct(*_SHOWN).alias("before"))
        after = self.movie_table().select("movie_id", F.struct(*_SHOWN).alias("after"))
        changed = before.join(after, "movie_id").where(~F.col("before").eqNullSafe(F.col("after")))
        listed = self.daily_stats().select("movie_id", "snapshot_date").join(changed, "movie_id", "left_semi")
        return [row[0] for row in listed.select("snapshot_date").distinct().collect()]

    def refresh_outbox(self, genre_raw: DataFrame, dates: list[dt.date], channel: str, image_base: str) -> None:
        """Replace the messages of ``dates``."""
        chosen = F.col("snapshot_date").isin(dates)
        facts, movies = self.daily_stats().where(chosen), self.movie_table()
        bridge = movies.select("movie_id", F.explode(F.array_distinct("genre_ids")).alias("genre_id")).filter(
            F.col("genre_id").isNotNull()
        )
        captions = D.digest_captions(
            D.top_trending_by_date(facts, movies),
            D.biggest_movers_by_date(self.rank_changes().where(chosen)),
            D.top_genre_by_date(facts, bridge, S.silver_genre(genre_raw, strict=False)),
        )
        I.rewrite_touched_dates(D.outbox_messages(captions, channel, image_base), self.outbox_path)

    # --- results --------------------------------------------------------------------

    def require_valid(self) -> None:
        """Raise :class:`ConstraintViolation` if a current row holds values that the tables cannot take."""
        problems = self.daily_stats().select("problems").unionAll(self.movie_table().select("problems"))
        found = problems.select(F.explode("problems").alias("problem")).distinct().collect()
        if found:
            raise ConstraintViolation(row.problem for row in found)

    def new_entrants(self) -> DataFrame:
        return A.new_entrants(self.first_seen.current().withColumnRenamed("first_seen", "snapshot_date"))

    def rank_changes(self) -> DataFrame:
        return self.ranks().join(self.movie_table().select("movie_id", "title"), "movie_id").select(
            "movie_id", "title", "snapshot_date", "daily_rank", "previous_day_rank", "rank_change"
        )

    def outbox(self) -> DataFrame:
        return self._dated(self.outbox_path, _OUTBOX_DDL).select(
            "snapshot_date", "method", "chat_id", "photo", "caption", "parse_mode", "body"
        )

    def top_trending(self) -> DataFrame:
        top = self._dated(self.trending_path, _TRENDING_DDL)
        shown = self.movie_table().select("movie_id", "title", "poster_path", "overview")
        return top.join(shown, "movie_id").select(
            "snapshot_date", "position", "movie_id", "title", "popularity", "poster_path", "overview"
        )


def stream_daily_stat(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Maintain the daily stats from the raw movie log arriving under ``source``."""
    state = SnapshotStreams(spark, root)
    run_to_end(read_stream(spark, source, MOVIE_RAW_DDL), lambda b, i: state.merge_daily_stats(b), f"{root}/_checkpoint")
    state.require_valid()
    return state.daily_stats().select(*DAILY_STAT_COLUMNS)


def stream_movie_upsert(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Maintain the movie master table from the raw movie log arriving under ``source``."""
    state = SnapshotStreams(spark, root)
    run_to_end(read_stream(spark, source, MOVIE_RAW_DDL), state.merge_movies, f"{root}/_checkpoint")
    state.require_valid()
    return state.movie_table().select(*MOVIE_COLUMNS)


def stream_genre_lookup(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Maintain the genre table from the raw genre log arriving under ``source``."""
    state = SnapshotStreams(spark, root)
    run_to_end(read_stream(spark, source, GENRE_RAW_DDL), state.merge_genres, f"{root}/_checkpoint")
    return state.genres.current().select("genre_id", "genre_name")


def stream_new_entrants(spark: SparkSession, source: str, root: str) -> DataFrame:
    state = SnapshotStreams(spark, root)
    run_to_end(read_stream(spark, source, MOVIE_RAW_DDL), state.merge_first_seen, f"{root}/_checkpoint")
    return state.new_entrants()


def stream_rank_change(spark: SparkSession, source: str, root: str) -> DataFrame:
    state = SnapshotStreams(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = state.merge_daily_stats(batch)
        state.merge_movies(batch, batch_id)
        state.refresh_ranks(dates)

    run_to_end(read_stream(spark, source, MOVIE_RAW_DDL), handle, f"{root}/_checkpoint")
    state.require_valid()
    return state.rank_changes()


def stream_top_trending(spark: SparkSession, source: str, root: str) -> DataFrame:
    state = SnapshotStreams(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = state.merge_daily_stats(batch)
        state.merge_movies(batch, batch_id)
        state.refresh_top_trending(dates)

    run_to_end(read_stream(spark, source, MOVIE_RAW_DDL), handle, f"{root}/_checkpoint")
    state.require_valid()
    return state.top_trending()


def stream_digest_outbox(
    spark: SparkSession,
    source: str,
    genre_raw: DataFrame,
    root: str,
    channel: str = D.DEFAULT_CHANNEL,
    image_base: str = D.IMAGE_BASE,
) -> DataFrame:
    state = SnapshotStreams(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        dates = state.merge_daily_stats(batch)
        state.merge_movies(batch, batch_id)
        moved = {*state.refresh_ranks(dates), *state.dates_showing_changed_movies(batch_id)}
        state.refresh_outbox(genre_raw, sorted(moved), channel, image_base)

    run_to_end(read_stream(spark, source, MOVIE_RAW_DDL), handle, f"{root}/_checkpoint")
    state.require_valid()
    return state.outbox()


def stream_ingest_pages(spark: SparkSession, source: str, warehouse: Warehouse) -> DataFrame:
    """Append landed responses arriving under ``source`` to the warehouse's raw logs."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        I.ingest_landed(warehouse, batch, quarantine=f"quarantine/batch={batch_id}")

    run_to_end(read_stream(spark, source, PAGE_RESPONSE_DDL), handle, warehouse._path("_checkpoint"))
    own = warehouse._path("bronze", "movie_raw")
    return spark.read.parquet(own).select(*[c.split()[0] for c in MOVIE_RAW_DDL.split(", ")])
