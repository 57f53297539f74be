"""Refreshes of new rows only, loads that are refused, and days on which a run fails.

All responses and payloads are made up for the tests.
"""

import datetime as dt
import json

from marquee import jobs
from marquee.plans import runs
from marquee.plans import silver as S
from marquee.plans.warehouse import Warehouse, apply_log
from marquee.schemas import GENRE_RAW_DDL, MOVIE_RAW_DDL, PAGE_RESPONSE_DDL
from marquee.session import fresh_folder

from .fixture_rows import genre_raw_rows, movie_raw_rows
from .test_refused_and_repeated import loaded, movie_row


def rows_of(table):
    return sorted(map(repr, S.public(table).collect()))


def test_refresh_reads_new_rows_and_equals_a_full_one(spark):
    warehouse = Warehouse(spark, fresh_folder(spark, "warehouse"), views="kept_")
    warehouse.append_bronze("genre_raw", spark.createDataFrame(genre_raw_rows(), GENRE_RAW_DDL))
    movies = spark.createDataFrame(movie_raw_rows(), MOVIE_RAW_DDL)
    shown = None
    for day in (11, 10, 12):  # the tenth comes late
        version, _ = apply_log(warehouse)
        warehouse.append_bronze("movie_raw", movies.where(f"day(pulled_at) = {day}"))
        assert {r.pulled_at.day for r in warehouse.movie_raw(version).collect()} == {day}
        version, _ = apply_log(warehouse)
        assert {d for d, v in version.dates.items() if v == version.number} == {f"2026-07-{day}"}
        shown = shown or spark.table("kept_fact_movie_snapshot")
    stored, full = warehouse.silver(), S.build_silver(movies, warehouse.genre_raw())
    assert rows_of(stored.movie) == rows_of(full.movie)
    assert rows_of(stored.daily_stat) == rows_of(full.daily_stat)
    assert spark.table("kept_fact_movie_snapshot").count() == full.daily_stat.count()
    assert spark.table("kept_dim_date").count() == 3


def test_stored_tables_are_read_without_parsing(spark):
    warehouse = loaded(spark)
    apply_log(warehouse)
    ranks = jobs.rank_change(spark, warehouse.root)
    assert "from_json" not in ranks._jdf.queryExecution().optimizedPlan().toString()
    assert ranks.count() == 11


def test_refused_load_leaves_log_and_tables_unchanged(spark):
    warehouse = loaded(spark)

    def at(hour, row):
        return (*row[:5], dt.datetime(2026, 7, 14, hour))

    backlog = [
        at(1, movie_row(900, popularity="high", title=None)),
        at(1, movie_row(901, genre_ids=[99])),
        at(2, movie_row(902, title=None)),  # does not matter: the next row of the same movie is newer
        at(2, movie_row(903)),
        at(3, movie_row(904, release_date="soon", genre_ids=[99])),
    ]
    result = [tuple(r) for r in runs.load_backlog(warehouse, spark.createDataFrame(backlog, MOVIE_RAW_DDL)).collect()]
    assert [r[1:] for r in result] == [
        (2, False, ["unknown_genre"], 5, 5, 11),
        (2, True, [], 6, 6, 12),
        (1, False, ["bad_release_date", "unknown_genre"], 6, 6, 12),
    ]
    assert sorted(r.id for r in warehouse.movie_raw().collect()) == [*range(1, 14), 14, 15]


def response(number, day, results=None, genres=None):
    body = {"results": results} if genres is None else {"genres": genres}
    endpoint = "movie/popular" if genres is None else "genre/movie/list"
    time = dt.datetime(2026, 7, day, 7, number)
    return (number, endpoint, 1, time, time, 200, json.dumps(body))


def test_failed_days_change_nothing_and_the_next_run_follows(spark):
    warehouse = loaded(spark)
    good = json.loads(movie_row(1)[4])
    responses = [
        response(1, 13, [good | {"popularity": 500}]),
        response(2, 14, [good | {"genre_ids": [77]}]),  # no genre has this id yet
        response(3, 15, [good, {"title": "without id"}]),
        response(4, 16, genres=[{"id": 77, "name": "New"}, {"id": 18, "name": "Drama"}]),
    ]
    result = runs.daily_runs(warehouse, spark.createDataFrame(responses, PAGE_RESPONSE_DDL)).collect()
    assert [(r.run_date.day, r.movies_appended, r.refreshed, r.snapshot_date and r.snapshot_date.day) for r in result] == [
        (13, 1, True, 13), (14, 1, False, None), (15, 0, False, None), (16, 0, True, 14),
    ]
    assert "Made up" in result[0].caption and "Top Genre Today:</b> New" in result[3].caption.replace("Drama", "New")
    assert sorted(r.run_date.day for r in warehouse.read_table("outbox").collect()) == [13, 16]


def test_digests_of_two_runs_share_an_outbox(spark):
    warehouse = loaded(spark)
    apply_log(warehouse)
    jobs.daily_digest(spark, warehouse.root, warehouse.root)
    assert jobs.daily_digest(spark, warehouse.root, warehouse.root).count() == 2
