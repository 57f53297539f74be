"""Refreshes that must publish nothing, batches that run twice, and tables with few or no rows."""

import datetime as dt
import json

import pytest

from marquee import jobs
from marquee.plans.approx import approx_genre_movie_count, approx_vote_count_tiles
from marquee.plans.incremental import movies_after_batch
from marquee.plans.silver import silver_movie
from marquee.plans.warehouse import ConstraintViolation, Warehouse, refresh_silver
from marquee.schemas import GENRE_RAW_DDL, MOVIE_RAW_DDL
from marquee.session import fresh_folder
from marquee.streaming.snapshots import SnapshotStreams, stream_top_trending

from .fixture_rows import genre_raw_rows, movie_raw_rows


def movie_row(row_id, **fields):
    """A raw row made up for the tests."""
    body = {"id": 7, "title": "Made up", "release_date": "2020-01-02", "genre_ids": [18], "popularity": 1.5, "vote_average": 5.0, "vote_count": 3}
    return (row_id, 7, "movie/popular", 1, json.dumps(body | fields), dt.datetime(2026, 7, 13, 6))


def loaded(spark):
    warehouse = Warehouse(spark, fresh_folder(spark, "warehouse"))
    warehouse.append_bronze("movie_raw", spark.createDataFrame(movie_raw_rows(), MOVIE_RAW_DDL))
    warehouse.append_bronze("genre_raw", spark.createDataFrame(genre_raw_rows(), GENRE_RAW_DDL))
    return warehouse


@pytest.mark.parametrize(
    "bad",
    [{"release_date": "2020"}, {"popularity": "high"}, {"vote_count": 12.7}, {"title": None}, {"genre_ids": [99]}],
    ids=["release date", "popularity as text", "fraction of a vote", "no title", "unknown genre"],
)
def test_refresh_with_a_bad_value_publishes_nothing(spark, bad):
    warehouse = loaded(spark)
    refresh_silver(warehouse)
    version, before = warehouse.current_version(), sorted(warehouse.silver().movie.collect(), key=repr)
    warehouse.append_bronze("movie_raw", spark.createDataFrame([movie_row(50, **bad)], MOVIE_RAW_DDL))
    with pytest.raises(ConstraintViolation):
        refresh_silver(warehouse)
    assert warehouse.current_version() == version
    assert sorted(warehouse.silver().movie.collect(), key=repr) == before


def test_refresh_of_empty_logs_gives_empty_tables(spark):
    warehouse = Warehouse(spark, fresh_folder(spark, "warehouse"))
    assert {r.source_rows for r in refresh_silver(warehouse).collect()} == {0}
    assert [table.count() for table in vars(warehouse.silver()).values()] == [0, 0, 0, 0]


def test_creating_a_warehouse_again_changes_nothing(spark, small_folder):
    root = fresh_folder(spark, "warehouse")
    first, second = (sorted(map(repr, jobs.create_warehouse(spark, small_folder, root).collect())) for _ in range(2))
    assert first == second and len(first) == 11
    assert jobs.silver_movie(spark, small_folder).count() == Warehouse(spark, root).silver().movie.count()


def test_rebuild_lists_what_daily_merges_kept(spark, small_folder):
    found = {(r.table_name, r.movie_id, r.genre_id) for r in jobs.rebuild_silver(spark, small_folder).collect()}
    new_genres = {r.genre_id for r in jobs.silver_genre(spark, small_folder).collect()}
    new_pairs = {tuple(r) for r in jobs.silver_movie_genre(spark, small_folder).collect()}
    old_genres = {("genre", None, r.genre_id) for r in jobs.replayed_genre(spark, small_folder).collect()}
    old_pairs = {("movie_genre", *r) for r in jobs.replayed_movie_genre(spark, small_folder).select("movie_id", "genre_id").collect()}
    assert found == {k for k in old_genres if k[2] not in new_genres} | {k for k in old_pairs if k[1:] not in new_pairs}


def test_stream_batch_that_runs_again_gives_the_same_tables(spark):
    streams = SnapshotStreams(spark, fresh_folder(spark, "stream"))
    movies = spark.createDataFrame(movie_raw_rows(), MOVIE_RAW_DDL)
    first, second = movies.where("id <= 6"), movies.where("id > 6")
    streams.merge_movies(first, 0)
    streams.merge_first_seen(first, 0)
    for _ in range(2):
        streams.merge_movies(second, 1)
        streams.merge_first_seen(second, 1)
        titles = {r.movie_id: r.title for r in streams.movie_table().collect()}
        assert titles == {1: "Alpha", 2: "Beta II", 3: "Gamma", 4: "Delta", 5: "Echo"}
        assert streams.first_seen.current().count() == 5


@pytest.mark.parametrize("movies", range(6))
def test_tiles_of_few_movies(spark, movies):
    facts = spark.createDataFrame([(i, dt.date(2026, 7, 1), 10 * i) for i in range(movies)], "movie_id bigint, snapshot_date date, vote_count int")
    tiles = [r.tile for r in approx_vote_count_tiles(facts).orderBy("movie_id").collect()]
    assert tiles == {0: [], 1: [1], 2: [1, 2], 3: [1, 2, 3], 4: [1, 2, 3, 4], 5: [1, 1, 2, 3, 4]}[movies]


def test_genre_counts_take_a_movie_once_per_name(spark):
    day = dt.date(2026, 7, 1)
    facts = spark.createDataFrame([(i, day, 2) for i in range(11)], "movie_id bigint, snapshot_date date, popularity int")
    bridge = spark.createDataFrame([(i, g) for i in range(11) for g in (1, 2)], "movie_id bigint, genre_id int")
    genre = spark.createDataFrame([(1, "Drama"), (2, "Drama")], "genre_id int, genre_name string")
    (row,) = approx_genre_movie_count(facts.withColumn("popularity", facts.popularity.cast("decimal(18,6)")), bridge, genre).collect()
    assert (row.movie_count_estimate, float(row.avg_popularity)) == (11.0, 2.0)


def arriving(spark, *rows):
    """A folder into which the given raw rows arrive one by one."""
    source = fresh_folder(spark, "arriving")
    for number, row in enumerate(rows):
        spark.createDataFrame([row], MOVIE_RAW_DDL).write.parquet(f"{source}/{number}")
    return source


@pytest.mark.parametrize("bad", [{"title": None}, {"release_date": "2020"}, {"popularity": "high"}], ids=["no title", "release date", "popularity as text"])
def test_stream_passes_a_bad_value_that_a_newer_payload_replaces(spark, bad):
    source = arriving(spark, movie_row(1, **bad), movie_row(2))
    (row,) = stream_top_trending(spark, source, fresh_folder(spark, "stream")).collect()
    assert (row.movie_id, row.title, float(row.popularity)) == (7, "Made up", 1.5)
    source = arriving(spark, movie_row(1), movie_row(2, **bad))
    with pytest.raises(ConstraintViolation):
        stream_top_trending(spark, source, fresh_folder(spark, "stream"))


def test_unknown_genre_fails_the_bridge_but_not_what_reads_it(spark, small_folder):
    folder = fresh_folder(spark, "raw")
    # Made-up rows: the newest payload names a genre that no document lists.
    spark.createDataFrame([movie_row(1, genre_ids=[18, 99])], MOVIE_RAW_DDL).write.parquet(f"{folder}/movie_raw.parquet")
    spark.createDataFrame(genre_raw_rows(), GENRE_RAW_DDL).write.parquet(f"{folder}/genre_raw.parquet")
    spark.read.parquet(f"{small_folder}/page_response.parquet").limit(0).write.parquet(f"{folder}/page_response.parquet")
    assert [(r.genre_name, r.movie_count) for r in jobs.genre_trend(spark, folder).collect()] == [("Drama", 1)]
    assert [r.genres for r in jobs.movie_with_genres(spark, folder).collect()] == [["Drama", None]]
    assert [r.title for r in jobs.refreshed_movie_after_batch(spark, folder).collect()] == ["Made up"]
    assert jobs.refreshed_daily_stat_after_batch(spark, folder).count() == 1
    for refusing in (jobs.silver_movie_genre, jobs.refresh_silver, jobs.refreshed_movie_genre_after_batch):
        with pytest.raises(Exception, match="genre"):
            refusing(spark, folder).collect()


def test_batch_payload_without_title_that_is_older_than_the_stored_one_changes_nothing(spark):
    stored = silver_movie(spark.createDataFrame([movie_row(2)], MOVIE_RAW_DDL))
    older, newer = (spark.createDataFrame([movie_row(i, title=None)], MOVIE_RAW_DDL) for i in (1, 3))
    assert [r.title for r in movies_after_batch(stored, older).collect()] == ["Made up"]
    with pytest.raises(Exception, match="missing_title"):
        movies_after_batch(stored, newer).collect()
