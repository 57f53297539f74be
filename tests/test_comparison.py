"""Payload types, two collectors, retention and constraint counts on rows made up for the tests."""

import datetime as dt

from marquee.plans.analytics import entrant_retention
from marquee.plans.history import silver_constraint_violations
from marquee.plans.silver import Silver
from marquee.schemas import MOVIE_RAW_DDL


def raw(spark, *payloads):
    """One row per (movie, day, payload), with ascending ids."""
    rows = [(i, movie, "movie/popular", 1, text, dt.datetime(2026, 7, day, 6)) for i, (movie, day, text) in enumerate(payloads, 1)]
    return spark.createDataFrame(rows, MOVIE_RAW_DDL)


def test_retention_keeps_weeks_without_movies(spark):
    seen = [(1, 6), (1, 7), (1, 20), (2, 8), (3, 21)]  # the sixth is a Monday
    facts = spark.createDataFrame([(movie, dt.date(2026, 7, day)) for movie, day in seen], "movie_id bigint, snapshot_date date")
    found = [(r.cohort_week.day, *tuple(r)[1:]) for r in entrant_retention(facts).orderBy("cohort_week", "weeks_since").collect()]
    assert found == [(6, 0, 2, 2, 1.0), (6, 1, 2, 0, 0.0), (6, 2, 2, 1, 0.5), (20, 0, 1, 1, 1.0)]


def test_violations_are_counted(spark):
    day = dt.date(2026, 7, 1)
    genre = spark.createDataFrame([(1, "Drama"), (1, "Twice"), (None, "No id"), (2, None)], "genre_id int, genre_name string")
    text = ", ".join(f"{c} string" for c in ("title", "original_title", "original_language", "release_date", "overview", "poster_path"))
    movie = spark.createDataFrame([(1, None, None, None, None, None, None)], f"movie_id bigint, {text}")
    bridge = spark.createDataFrame([(1, 1), (1, 9), (8, 2)], "movie_id bigint, genre_id int")
    stats = spark.createDataFrame([(1, day, 1, 1, 1), (1, day, 2, 2, 2), (7, None, 1, 1, 1)], "movie_id bigint, snapshot_date date, popularity int, vote_average int, vote_count int")
    found = {(r.table_name, r.check_name): r.violations for r in silver_constraint_violations(Silver(genre, movie, bridge, stats)).collect()}
    assert found == {
        ("genre", "primary_key"): 3, ("genre", "not_null_genre_name"): 1, ("movie", "primary_key"): 0, ("movie", "not_null_title"): 1,
        ("movie_genre", "primary_key"): 0, ("movie_genre", "foreign_key_movie"): 1, ("movie_genre", "foreign_key_genre"): 1,
        ("movie_daily_stat", "primary_key"): 3, ("movie_daily_stat", "foreign_key_movie"): 1,
    }
