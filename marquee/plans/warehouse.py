"""Storage of the warehouse on plain Parquet, with all-or-nothing publishing.

Layout under a root folder (any Hadoop-compatible file system):

    bronze/movie_raw/batch=N/pull_date=D/       appended raw movie rows with their response id
    bronze/genre_raw/batch=N/pull_date=D/       appended raw genre documents, likewise
    silver/<table>/v=N/                         genre, movie and movie_genre, written when they change
    silver/movie_daily_stat/v=N/snapshot_date=D the dates that version N touched
    silver/published/N.json                     which folders make up version N, and how far it covers the logs
    outbox/                                     digest messages of all runs
    quarantine/                                 landed responses that could not be loaded

A refresh reads the raw rows that the current version does not cover yet. Rows that are newer than what the tables
hold are checked; if one of them cannot be stored, nothing is written. Otherwise the changed tables and dates are
written beside the old ones, and the file that names them is put in place last. Readers see all of a refresh or none.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import payload as P
from marquee.operators import merge as M
from marquee.operators.dedup import latest_per_key
from marquee.plans import gold
from marquee.plans import silver as S
from marquee.plans.silver import Silver
from marquee.schemas import (
    DAILY_STAT_COLUMNS,
    GENRE_RAW_COLUMNS,
    GENRE_RAW_DDL,
    MOVIE_RAW_COLUMNS,
    MOVIE_RAW_DDL,
    SILVER_DAILY_STAT,
    SILVER_GENRE,
    SILVER_MOVIE,
    SILVER_MOVIE_GENRE,
    SOURCE_ORDER,
)

logger = logging.getLogger(__name__)

SILVER_TABLES = ("genre", "movie", "movie_genre", "movie_daily_stat")
LINEAGE = ", src_pulled_at timestamp_ntz, src_id bigint"
_BRONZE = {"movie_raw": MOVIE_RAW_DDL, "genre_raw": GENRE_RAW_DDL}
_LOADED = ", response_id bigint, batch int, pull_date date"
_SILVER = {
    "genre": SILVER_GENRE[0],
    "movie": f"{SILVER_MOVIE[0]}, genre_ids array<int>{LINEAGE}",
    "movie_genre": SILVER_MOVIE_GENRE[0],
    "movie_daily_stat": SILVER_DAILY_STAT[0] + LINEAGE,
}


class ConstraintViolation(RuntimeError):
    """A refresh found values or keys that the tables cannot take, named in ``problems``, and published nothing."""

    def __init__(self, problems: Iterable[str]):
        self.problems = sorted(set(problems))
        super().__init__(f"refresh not published: {', '.join(self.problems)}")


@dataclass
class Version:
    """What makes up a published state: folders of each table, the raw rows that it covers, and withdrawn loads.

    A withdrawn load is its ``pulled_at`` with the last batch and the last given id that it may have rows in. The
    same pull can be loaded again later.
    """

    number: int = 0
    tables: dict[str, int] = field(default_factory=dict)
    dates: dict[str, int] = field(default_factory=dict)
    batch: int = -1
    given_id: int | None = None
    withdrawn: list[tuple[str, int, int | None]] = field(default_factory=list)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    external_movie_raw: list[str] = field(default_factory=list)
    external_genre_raw: list[str] = field(default_factory=list)
    views: str | None = None

    # --- file system ----------------------------------------------------------------

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def _children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        fs, hpath = self._fs(path)
        return [status.getPath().getName() for status in fs.listStatus(hpath)]

    # --- bronze ---------------------------------------------------------------------

    def _own_bronze(self, name: str) -> DataFrame | None:
        path = self._path("bronze", name)
        return self.spark.read.schema(_BRONZE[name] + _LOADED).parquet(path) if self.exists(path) else None

    def _log(self, name: str, external: list[str], after: Version | None = None, withdrawn: Iterable = ()) -> DataFrame:
        """The raw log, or only the rows that the version ``after`` does not cover."""
        after = after or Version()

        def kept(rows: DataFrame, position: str, last: dict[str, int | None]) -> DataFrame:
            for pulled_at, end in last.items():
                if end is not None:
                    rows = rows.where((F.col("pulled_at") != F.lit(pulled_at).cast("timestamp_ntz")) | (F.col(position) > end))
            return rows

        parts = [self.spark.createDataFrame([], _BRONZE[name])]
        if external:
            given = kept(self.spark.read.schema(_BRONZE[name]).parquet(*external), "id", {load[0]: load[2] for load in withdrawn})
            parts.append(given if after.given_id is None else given.where(F.col("id") > after.given_id))
        own = self._own_bronze(name)
        if own is not None:
            own = kept(own, "batch", {load[0]: load[1] for load in withdrawn})
            parts.append(own.where(F.col("batch") > after.batch).drop("response_id", "batch", "pull_date"))
        return reduce(DataFrame.unionByName, parts[1:] or parts)

    def movie_raw(self, after: Version | None = None, withdrawn: list | None = None) -> DataFrame:
        """The raw movie log without the loads that the current version, or ``withdrawn``, names as withdrawn."""
        if withdrawn is None:
            withdrawn = (self.version() or Version()).withdrawn
        return self._log("movie_raw", self.external_movie_raw, after, withdrawn)

    def given_id(self) -> int | None:
        """The greatest id in the raw movie tables outside the warehouse."""
        if not self.external_movie_raw:
            return None
        return self.spark.read.schema(MOVIE_RAW_DDL).parquet(*self.external_movie_raw).agg(F.max("id")).first()[0]

    def genre_raw(self) -> DataFrame:
        return self._log("genre_raw", self.external_genre_raw)

    def loaded_responses(self) -> DataFrame:
        """Ids of landed responses already appended (appended rows carry their response id)."""
        ids = [t.select("response_id") for t in map(self._own_bronze, _BRONZE) if t is not None]
        return reduce(DataFrame.unionByName, ids or [self.spark.createDataFrame([], "response_id bigint")]).distinct()

    def last_batch_number(self) -> int:
        found = [child for name in _BRONZE for child in self._children(self._path("bronze", name))]
        return max((int(child[6:]) for child in found if child.startswith("batch=")), default=0)

    def next_batch_number(self) -> int:
        return self.last_batch_number() + 1

    def bronze_batch(self, name: str, batch: int) -> DataFrame:
        table = self._own_bronze(name)
        if table is None:
            return self.spark.createDataFrame([], _BRONZE[name] + _LOADED)
        return table.filter(F.col("batch") == batch)

    def append_bronze(self, name: str, rows: DataFrame, batch: int | None = None) -> int:
        """Append rows as one batch, in a folder for each day of pulling; returns the batch's number."""
        batch = batch or self.next_batch_number()
        dated = rows.withColumn("batch", F.lit(batch)).withColumn("pull_date", F.to_date("pulled_at"))
        dated.write.mode("append").partitionBy("batch", "pull_date").parquet(self._path("bronze", name))
        return batch

    def write_table(
        self, name: str, rows: DataFrame, mode: str = "overwrite", partition_by: str | None = None
    ) -> str:
        path = self._path(name)
        if partition_by:
            writer = rows.hint("rebalance", partition_by).write.mode(mode).partitionBy(partition_by)
        else:
            writer = rows.write.mode(mode)
        writer.parquet(path)
        return path

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    # --- silver versions ------------------------------------------------------------

    def versions(self) -> list[int]:
        names = self._children(self._path("silver", "published"))
        return sorted(int(name[:-5]) for name in names if name.endswith(".json"))

    def current_version(self) -> int | None:
        published = self.versions()
        return published[-1] if published else None

    def version(self, number: int | None = None) -> Version | None:
        """How a published version is made up; the current one by default, None before any refresh."""
        number = self.current_version() if number is None else number
        if number is None:
            return None
        fs, path = self._fs(self._path("silver", "published", f"{number:06d}.json"))
        stream = fs.open(path)
        try:
            return Version(**json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def _publish(self, version: Version) -> None:
        name = self._path("silver", "published", f"{version.number:06d}")
        fs, unfinished = self._fs(name + ".unfinished")
        stream = fs.create(unfinished, True)
        stream.write(bytearray(json.dumps(vars(version)).encode()))
        stream.close()
        if not fs.rename(unfinished, self._fs(name + ".json")[1]):
            raise RuntimeError(f"another refresh published version {version.number} first")
        if self.views is not None:
            gold.register_star_schema(self.spark, self.silver(), self.views)

    def _table_path(self, table: str, version: int) -> str:
        return self._path("silver", table, f"v={version}")

    def _stored(self, version: Version, table: str) -> DataFrame:
        if table not in version.tables:
            return self.spark.createDataFrame([], _SILVER[table])
        return self.spark.read.schema(_SILVER[table]).parquet(self._table_path(table, version.tables[table]))

    def daily_stats(self, version: Version, dates: Iterable[str] | None = None) -> DataFrame:
        """The stored daily stats, reading only the folders of the given dates."""
        base = self._path("silver", "movie_daily_stat")
        chosen = version.dates if dates is None else set(dates) & version.dates.keys()
        if not chosen:
            return self.spark.createDataFrame([], _SILVER["movie_daily_stat"])
        paths = [f"{base}/v={version.dates[date]}/snapshot_date={date}" for date in sorted(chosen)]
        stored = self.spark.read.schema(_SILVER["movie_daily_stat"] + ", v int").option("basePath", base).parquet(*paths)
        return stored.select(*DAILY_STAT_COLUMNS, *SOURCE_ORDER)

    def silver(self, version: int | None = None) -> Silver | None:
        """The published silver tables (with lineage columns), or None before any refresh."""
        published = self.version(version)
        if published is None:
            return None
        return Silver(*(self._stored(published, name) for name in SILVER_TABLES[:3]), self.daily_stats(published))

    # --- the warehouse as a whole -----------------------------------------------------

    def create(self) -> None:
        """Create the bronze and silver tables that are absent, without rows."""
        for name, ddl in _BRONZE.items():
            if not self.exists(self._path("bronze", name)):
                self.append_bronze(name, self.spark.createDataFrame([], ddl))
        if self.current_version() is None:
            self._publish(Version(1))

    def load(self, movie_raw: DataFrame, genre_raw: DataFrame) -> None:
        """Append the raw rows whose ids the bronze tables lack; ids given to landed responses do not count."""
        batch = self.next_batch_number()
        for name, rows in (("movie_raw", movie_raw), ("genre_raw", genre_raw)):
            known = self._own_bronze(name)
            new = rows if known is None else rows.join(known.where("response_id IS NULL").select("id"), "id", "left_anti")
            self.append_bronze(name, new, batch)

    def catalog(self) -> DataFrame:
        """One row per table and view: layer, relation, kind, columns, row_count."""
        silver = self.silver()
        frames = [("bronze", "movie_raw", "table", self.movie_raw().select(*MOVIE_RAW_COLUMNS))]
        frames += [("bronze", "genre_raw", "table", self.genre_raw().select(*GENRE_RAW_COLUMNS))]
        tables = (silver.genre, silver.movies, silver.movie_genre, silver.facts)
        frames += [("silver", name, "table", table) for name, table in zip(SILVER_TABLES, tables, strict=True)]
        views = gold.register_star_schema(self.spark, silver, self.views or "")
        frames += [("gold", name, "view", self.spark.table(view)) for name, view in views.items()]
        return reduce(
            DataFrame.unionAll,
            [
                frame.agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(layer).alias("layer"),
                    F.lit(name).alias("relation"),
                    F.lit(kind).alias("kind"),
                    F.array(*map(F.lit, frame.columns)).alias("columns"),
                    "row_count",
                )
                for layer, name, kind, frame in frames
            ],
        )


def _newer(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Rows that the stored table lacks or holds in an older form."""
    known = stored.select(*keys, F.struct(*SOURCE_ORDER).alias("_stored"))
    newer = F.col("_stored").isNull() | (F.struct(*SOURCE_ORDER) > F.col("_stored"))
    return rows.join(known, keys, "left").where(newer).drop("_stored")


def changed_movies(movie_raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Movies whose newest payload is in ``movie_raw``: the movie columns, genre_ids and problems."""
    latest = S.latest_payload_per_movie(movie_raw).withColumnsRenamed({"pulled_at": "src_pulled_at", "id": "src_id"})
    return movie_values(_newer(latest, stored, ["movie_id"]))


def movie_values(payloads: DataFrame) -> DataFrame:
    """The movie columns, genre_ids and problems of raw payloads."""
    parsed = payloads.withColumn("a", P.movie_attributes(F.col("raw_payload")))
    genre_ids = F.coalesce(F.array_distinct(F.array_compact(P.movie_genre_ids(F.col("raw_payload")))), F.array().cast("array<int>"))
    missing = F.when(F.col("a.title").isNull(), "missing_title")
    bad_date = F.when(P.is_bad_release_date(F.col("a.release_date")), "bad_release_date")
    rows = parsed.select("movie_id", "a.*", genre_ids.alias("genre_ids"), *SOURCE_ORDER, F.array_compact(F.array(missing, bad_date)).alias("problems"))
    return rows.withColumn("release_date", P.release_date(F.col("release_date"), strict=False))


def changed_stats(movie_raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Movie days whose newest payload is in ``movie_raw``: the daily-stat columns and problems."""
    latest = latest_per_key(stat_metrics(movie_raw), ["movie_id", "snapshot_date"], SOURCE_ORDER)
    return stat_values(_newer(latest, stored, ["movie_id", "snapshot_date"]))


def stat_metrics(movie_raw: DataFrame) -> DataFrame:
    """Raw rows with their metrics as written, in ``m``, instead of the payload."""
    return S.with_snapshot_date(movie_raw).select(
        F.col("tmdb_id").alias("movie_id"), "snapshot_date", F.col("pulled_at").alias("src_pulled_at"), F.col("id").alias("src_id"),
        P.movie_metrics(F.col("raw_payload")).alias("m"),
    )


def stat_values(rows: DataFrame) -> DataFrame:
    """The daily-stat columns and problems of metrics as written."""
    metrics = {"popularity": False, "vote_average": False, "vote_count": True}
    bad = reduce(lambda a, b: a | b, [P.is_bad_metric(F.col(f"m.{name}"), integral) for name, integral in metrics.items()])
    values = [P.metric_decimal(F.col(f"m.{name}")).cast("int" if integral else P.METRIC_DECIMAL).alias(name) for name, integral in metrics.items()]
    return rows.select("movie_id", "snapshot_date", *values, *SOURCE_ORDER, F.when(bad, F.array(F.lit("bad_number"))).alias("problems"))


def merged_genres(warehouse: Warehouse, stored: dict[int, str]) -> tuple[int, dict[int, str]]:
    """Number of genres in the newest genre document, and the genre table after merging them."""
    listed = [tuple(row) for row in S.silver_genre(warehouse.genre_raw(), strict=False).collect()]
    if any(None in row for row in listed):
        raise ConstraintViolation(["genre_without_id_or_name"])
    if len(dict(listed)) < len(listed):
        raise ConstraintViolation(["repeated_genre"])
    return len(listed), stored | dict(listed)


def apply_log(
    warehouse: Warehouse, rebuild: bool = False, candidate: DataFrame | None = None, withdraw: dt.datetime | None = None
) -> tuple[Version, int]:
    """Bring the silver tables up to date with the raw log; the published version and the genres of the newest document.

    ``candidate`` holds raw rows that are appended to the log only if the tables can take them. ``withdraw`` is the
    ``pulled_at`` of a load that leaves the log if the tables can be built again without it. Raises
    :class:`ConstraintViolation`, with log and tables unchanged, if they or other new rows cannot be stored.
    """
    spark, before = warehouse.spark, warehouse.version()
    current = Version() if rebuild or withdraw or before is None else before
    withdrawn = list(before.withdrawn) if before else []
    if withdraw:
        withdrawn.append((str(withdraw), warehouse.last_batch_number(), warehouse.given_id()))
    movie_raw = warehouse.movie_raw(current, withdrawn)
    if candidate is not None:
        movie_raw = movie_raw.unionByName(candidate.select(*MOVIE_RAW_COLUMNS))
    stored_genres = {row.genre_id: row.genre_name for row in warehouse._stored(current, "genre").collect()}
    listed, genres = merged_genres(warehouse, stored_genres)
    genre = spark.createDataFrame(list(genres.items()), SILVER_GENRE[0])

    touched = S.with_snapshot_date(movie_raw).groupBy("snapshot_date").agg(F.max("id").alias("last_id")).collect()
    dates = {str(row.snapshot_date) for row in touched}
    old_movies, old_stats = warehouse._stored(current, "movie"), warehouse.daily_stats(current, dates)
    movies, stats = changed_movies(movie_raw, old_movies).persist(), changed_stats(movie_raw, old_stats).persist()
    try:
        # The genre table holds what documents list, so its ids are few.
        unknown = F.array_except("genre_ids", F.lit(list(genres)).cast("array<int>")) if genres else F.col("genre_ids")
        found = movies.select("problems", (F.size(unknown) > 0).alias("unknown"), F.lit(None).cast("date").alias("date"))
        found = found.unionByName(stats.select("problems", F.lit(False).alias("unknown"), F.col("snapshot_date").alias("date")))
        seen = found.agg(
            F.array_distinct(F.flatten(F.collect_set("problems"))).alias("problems"),
            F.coalesce(F.bool_or("unknown"), F.lit(False)).alias("unknown"),
            F.count_if(F.col("date").isNull()).alias("movies"),
            F.collect_set("date").alias("dates"),
        ).first()
        if problems := [*seen.problems, *["unknown_genre"] * seen.unknown]:
            raise ConstraintViolation(problems)

        last = warehouse.last_batch_number()
        if candidate is not None:
            last = warehouse.append_bronze("movie_raw", candidate)
        given = current.given_id if current.given_id is not None else warehouse.given_id()
        number = (before.number if before else 0) + 1
        new = Version(number, dict(current.tables), dict(current.dates), last, given, withdrawn)
        if genres != stored_genres:
            _write(warehouse, genre.coalesce(1), "genre", new)
        if seen.movies:
            rows = movies.drop("problems")
            _write(warehouse, M.upsert(old_movies, rows, ["movie_id"]), "movie", new)
            pairs = rows.select("movie_id", F.explode("genre_ids").alias("genre_id"))
            _write(warehouse, M.insert_if_absent(warehouse._stored(current, "movie_genre"), pairs, ["movie_id", "genre_id"]), "movie_genre", new)
        if seen.dates:
            changed = {str(date): number for date in seen.dates}
            merged = M.upsert(warehouse.daily_stats(current, changed), stats.drop("problems"), ["movie_id", "snapshot_date"])
            # Rebalancing gives a small date one file and splits a large one over several tasks.
            merged.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").parquet(warehouse._table_path("movie_daily_stat", number))
            new.dates |= changed
        warehouse._publish(new)
        return new, listed
    finally:
        movies.unpersist()
        stats.unpersist()


def _write(warehouse: Warehouse, rows: DataFrame, table: str, version: Version) -> None:
    rows.write.parquet(warehouse._table_path(table, version.number))
    version.tables[table] = version.number


def refresh_silver(warehouse: Warehouse, rebuild: bool = False) -> DataFrame:
    """Merge the raw rows since the last refresh into the silver tables, or replace the tables with ``rebuild``.

    Returns one row per table with the number of rows that the whole log gives for it. Running it twice on the same
    log leaves the same tables and counts. A value that a table cannot take fails the refresh, and so does a genre id
    that no genre has; nothing is published then.
    """
    version, genres = apply_log(warehouse, rebuild)
    movie, stats = warehouse._stored(version, "movie"), warehouse.daily_stats(version)
    found = movie.agg(F.count("*"), F.coalesce(F.sum(F.size("genre_ids")), F.lit(0))).first()
    counts = zip(SILVER_TABLES, (genres, *found, stats.count()), strict=True)
    return warehouse.spark.createDataFrame(list(counts), "table_name string, source_rows bigint")


def stale_keys(genre: DataFrame, movie_genre: DataFrame, rebuilt: Silver) -> DataFrame:
    """Keys of the given genre and bridge tables that the rebuilt ones lack, with the old genre names."""
    names = genre.select("genre_id", "genre_name")
    genres = names.join(rebuilt.genre, "genre_id", "left_anti")
    pairs = movie_genre.join(rebuilt.movie_genre, ["movie_id", "genre_id"], "left_anti").join(names, "genre_id", "left")
    columns = ["table_name", "movie_id", "genre_id", "genre_name"]
    genres = genres.select(F.lit("genre").alias("table_name"), F.lit(None).cast("bigint").alias("movie_id"), "genre_id", "genre_name")
    return genres.select(columns).unionByName(pairs.withColumn("table_name", F.lit("movie_genre")).select(columns)).distinct()
