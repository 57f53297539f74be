import datetime as dt

import pytest
from marquee.operators.ranking import exact_tiles, rank_desc_within
from marquee.plans import analytics as A
from marquee.plans.silver import build_silver, silver_daily_stat
from marquee.schemas import GENRE_RAW_DDL, MOVIE_RAW_DDL


def test_rank_ties_and_nulls(spark):
    rows = [(1, "d", None), (2, "d", 5.0), (3, "d", 5.0), (4, "d", 3.0), (5, "e", 1.0)]
    df = spark.createDataFrame(rows, "movie_id int, snapshot_date string, popularity double")
    got = {r.movie_id: r.rank for r in rank_desc_within(df, "snapshot_date", "popularity", buckets=2).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 4, 5: 1}


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 9, 13])
def test_tiles_match_ntile(spark, n):
    rows = [(i, (i * 7) % 5 if i % 4 else None) for i in range(n)]
    df = spark.createDataFrame(rows, "movie_id int, vote_count int")
    got = {r.movie_id: r.tile for r in exact_tiles(df, "vote_count", "movie_id", buckets=3).collect()}
    df.createOrReplaceTempView("tile_input")
    want = {r.movie_id: r.t for r in spark.sql(
        "SELECT movie_id, ntile(4) OVER (ORDER BY vote_count ASC NULLS LAST, movie_id) AS t FROM tile_input").collect()}
    assert got == want


def test_six_movies_tiles(spark):
    df = spark.createDataFrame([(i, i * 10) for i in range(6)], "movie_id int, vote_count int")
    tiles = [r.tile for r in exact_tiles(df, "vote_count", "movie_id").orderBy("movie_id").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4]


def raw_rows(spark, payloads):
    # Invented payloads for the test.
    rows = [(i + 1, mid, "movie/popular", 1, p, ts) for i, (mid, p, ts) in enumerate(payloads)]
    return spark.createDataFrame(rows, MOVIE_RAW_DDL)


def test_midnight_pulls_fall_on_two_dates(spark):
    before = dt.datetime(2026, 7, 1, 23, 59, 59)
    after = dt.datetime(2026, 7, 2, 0, 0, 0)
    df = raw_rows(spark, [(7, '{"id": 7, "popularity": 1}', before), (7, '{"id": 7, "popularity": 2}', after)])
    dates = sorted(r.snapshot_date for r in silver_daily_stat(df).collect())
    assert dates == [dt.date(2026, 7, 1), dt.date(2026, 7, 2)]


def test_metrics_exact_and_vote_count_integral(spark):
    ts = dt.datetime(2026, 7, 1, 6)
    df = raw_rows(spark, [(7, '{"id": 7, "popularity": 84.453, "vote_average": null, "vote_count": 12.0}', ts)])
    row = silver_daily_stat(df).first()
    assert str(row.popularity) == "84.453000" and row.vote_average is None and row.vote_count == 12


def test_text_metric_fails_refresh(spark):
    ts = dt.datetime(2026, 7, 1, 6)
    df = raw_rows(spark, [(7, '{"id": 7, "popularity": "high"}', ts)])
    with pytest.raises(Exception):
        silver_daily_stat(df).collect()


def test_missing_title_and_bad_date_fail(spark):
    ts = dt.datetime(2026, 7, 1, 6)
    genre = spark.createDataFrame([(1, '{"genres": []}', ts)], GENRE_RAW_DDL)
    no_title = build_silver(raw_rows(spark, [(7, '{"id": 7}', ts)]), genre)
    with pytest.raises(Exception):
        no_title.movies.collect()
    bad_date = build_silver(raw_rows(spark, [(7, '{"id": 7, "title": "X", "release_date": "2020"}', ts)]), genre)
    with pytest.raises(Exception):
        bad_date.movies.collect()


def test_correlation_of_constant_is_null(spark):
    rows = [(1, dt.date(2026, 7, 1), None, 7.0, 5), (2, dt.date(2026, 7, 1), None, 8.0, 5)]
    df = spark.createDataFrame(rows, "movie_id bigint, snapshot_date date, popularity double, vote_average double, vote_count int")
    assert A.vote_correlation(df).first()[0] is None
    assert A.vote_correlation(df.limit(0)).first()[0] is None


def test_latest_payload_wins_whole(spark):
    ts1, ts2 = dt.datetime(2026, 7, 1, 6), dt.datetime(2026, 7, 2, 6)
    genre = spark.createDataFrame([(1, '{"genres": [{"id": 5, "name": "Drama"}]}', ts1)], GENRE_RAW_DDL)
    df = raw_rows(spark, [
        (7, '{"id": 7, "title": "Old", "overview": "text", "genre_ids": [5]}', ts2),
        (7, '{"id": 7, "title": "New", "genre_ids": null}', ts2),
        (7, '{"id": 7, "title": "Older", "overview": "late", "genre_ids": [5]}', ts1),
    ])
    s = build_silver(df, genre)
    movie = s.movies.first()
    assert movie.title == "New" and movie.overview is None
    assert s.movie_genre.count() == 0
