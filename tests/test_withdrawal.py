"""Withdrawing loads, compared with tables built from the log without them. All payloads are made up."""

import datetime as dt
import json

import pytest

from marquee import jobs
from marquee.plans import silver as S
from marquee.plans.warehouse import ConstraintViolation, Warehouse, apply_log
from marquee.plans.withdrawal import COUNTS, withdraw_load
from marquee.schemas import MOVIE_RAW_DDL
from marquee.session import fresh_folder
from marquee.sources import raw

from .fixture_rows import movie_raw_rows
from .test_refused_and_repeated import loaded, movie_row

EARLY, LATE = dt.datetime(2026, 7, 12, 6), dt.datetime(2026, 7, 13, 6)


def pulled(row, when):
    return (*row[:5], when)


def tables(spark, rows, genre_raw):
    built = S.build_silver(spark.createDataFrame(rows, MOVIE_RAW_DDL), genre_raw)
    movies = {r.movie_id: tuple(r) for r in built.movies.collect()}
    stats = {(r.movie_id, r.snapshot_date): tuple(r) for r in built.facts.collect()}
    return movies, {tuple(r) for r in built.movie_genre.collect()}, stats


def effects(before, after):
    def lost(a, b):
        return len(a.keys() - b.keys()), sum(a[key] != b[key] for key in a.keys() & b.keys())

    return (*lost(before[0], after[0]), len(before[1] - after[1]), len(after[1] - before[1]), *lost(before[2], after[2]))


def test_report_equals_tables_built_without_each_load(spark):
    warehouse = loaded(spark)
    extra = [movie_row(20), movie_row(21, title="Newer", genre_ids=[27]), pulled(movie_row(22, genre_ids=[28, 18]), dt.datetime(2026, 7, 13, 9))]
    warehouse.append_bronze("movie_raw", spark.createDataFrame(extra, MOVIE_RAW_DDL))
    rows = movie_raw_rows() + extra
    full = tables(spark, rows, warehouse.genre_raw())
    got = {r.pulled_at: r for r in withdraw_load(warehouse).collect()}
    assert got.keys() == {row[5] for row in rows}
    for load, r in got.items():
        rest = [row for row in rows if row[5] != load]
        assert r.allowed and r.listed_rows == len(rows) - len(rest)
        assert tuple(r[name] for name in COUNTS) == effects(full, tables(spark, rest, warehouse.genre_raw())), load


def test_older_payloads_that_cannot_return_forbid_it(spark):
    warehouse = loaded(spark)
    rows = [pulled(movie_row(20, title=None), EARLY), movie_row(21)]
    warehouse.append_bronze("movie_raw", spark.createDataFrame(rows, MOVIE_RAW_DDL))
    version, _ = apply_log(warehouse)
    got = {r.pulled_at: r for r in withdraw_load(warehouse).collect()}
    assert [load for load, r in got.items() if not r.allowed] == [LATE] and got[LATE].movies_changed is None
    with pytest.raises(ConstraintViolation):
        withdraw_load(warehouse, LATE)
    assert warehouse.version() == version and warehouse.movie_raw().count() == 15


def test_only_the_faulty_load_can_go(spark):
    warehouse = loaded(spark)
    warehouse.append_bronze("movie_raw", spark.createDataFrame([movie_row(20, popularity="high")], MOVIE_RAW_DDL))
    got = withdraw_load(warehouse).collect()
    assert {r.pulled_at for r in got if r.allowed} == {LATE}
    assert all(r[name] is None for r in got for name in COUNTS)


def test_withdrawn_load_leaves_log_and_tables_and_can_come_again(spark):
    warehouse = loaded(spark)
    apply_log(warehouse)
    withdraw_load(warehouse, EARLY)
    rest = [row for row in movie_raw_rows() if row[5] != EARLY]

    def stored():
        silver = warehouse.silver()
        return sorted(silver.movies.collect()), sorted(silver.movie_genre.collect()), sorted(silver.facts.collect())

    def expected(rows):
        movies, pairs, stats = tables(spark, rows, warehouse.genre_raw())
        return sorted(movies.values()), sorted(pairs), sorted(stats.values())

    assert warehouse.movie_raw().count() == len(rest) and stored() == expected(rest)
    with pytest.raises(ValueError):
        withdraw_load(warehouse, EARLY)
    again = [(*row[:4], json.dumps(json.loads(row[4]) | {"popularity": 1.5}), row[5]) for row in movie_raw_rows() if row[5] == EARLY]
    warehouse.append_bronze("movie_raw", spark.createDataFrame(again, MOVIE_RAW_DDL))
    apply_log(warehouse, rebuild=True)
    assert warehouse.movie_raw().count() == 13 and stored() == expected(rest + again)


def test_empty_log_has_no_loads(spark):
    assert withdraw_load(Warehouse(spark, fresh_folder(spark, "warehouse"))).count() == 0


def test_load_of_the_given_tables_can_go(spark, small_folder):
    log = raw.movie_raw(spark, small_folder)
    load = log.agg({"pulled_at": "max"}).first()[0]
    root = fresh_folder(spark, "warehouse")
    report = {r.pulled_at: r for r in jobs.withdraw_load(spark, small_folder, root, load).collect()}
    kept = log.where(log.pulled_at != load)
    assert report[load].listed_rows == log.count() - kept.count() > 0
    assert Warehouse(spark, root).silver().daily_stat.count() == S.silver_daily_stat(kept).count()
