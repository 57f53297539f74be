import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from marquee import jobs
from marquee.plans.outlook import featured_movie_by_date, popularity_forecast

FACTS = "movie_id long, snapshot_date date, popularity decimal(18,6)"
FIRST = dt.date(2026, 1, 1)


def history(seed, movies, days):
    """Invented daily popularities with gaps, ties and nulls."""
    draw = random.Random(seed)
    return [
        (movie, FIRST + dt.timedelta(day), draw.choice([None, *map(Decimal, range(12))]))
        for movie in range(movies)
        for day in range(days)
        if draw.random() < 0.8
    ]


def by_hand(rows):
    dates = defaultdict(list)
    for movie, date, popularity in rows:
        if popularity is not None:
            dates[date].append((-popularity, movie))
    taken, picks = set(), []
    for date in sorted(dates):
        order = sorted(dates[date])
        for place, (popularity, movie) in enumerate(order):
            if movie not in taken:
                taken.add(movie)
                picks.append((date, movie, f"movie {movie}", -popularity, place))
                break
    return picks


@pytest.mark.parametrize("dates_per_step", [1, 4, 100])
def test_no_movie_is_featured_twice(spark, dates_per_step):
    rows = history(1, movies=9, days=14)
    movies = spark.createDataFrame([(movie, f"movie {movie}") for movie in range(9)], "movie_id long, title string")
    got = featured_movie_by_date(spark.createDataFrame(rows, FACTS), movies, dates_per_step)
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_nothing_to_feature_or_forecast(spark):
    movies = spark.createDataFrame([], "movie_id long, title string")
    for rows in ([], [(1, FIRST, None)]):
        facts = spark.createDataFrame(rows, FACTS)
        assert featured_movie_by_date(facts, movies).count() == 0
        assert popularity_forecast(facts).count() == 0


def test_forecast_rows_and_what_they_may_know(spark):
    rows = history(2, movies=6, days=40)
    last = max(date for _, date, _ in rows)
    got = {(r.movie_id, r.snapshot_date): r for r in popularity_forecast(spark.createDataFrame(rows, FACTS)).collect()}
    first = {movie: min(d for m, d, p in rows if m == movie and p is not None) for movie in range(6)}
    want = {(m, d): p for m, d, p in rows if d > last - dt.timedelta(28) and first[m] < d}
    want |= {(m, last + dt.timedelta(1)): None for m, d, _ in rows if d == last}
    assert {key: r.popularity for key, r in got.items()} == want
    assert all(0 <= r.forecast < 12 for r in got.values())
    # Later values, however large, leave a day's forecast as it was.
    cut = last - dt.timedelta(10)
    altered = [(m, d, Decimal(10**6) if d >= cut else p) for m, d, p in rows]
    for r in popularity_forecast(spark.createDataFrame(altered, FACTS)).collect():
        if r.snapshot_date <= cut and (r.movie_id, r.snapshot_date) in got:
            assert r.forecast == got[r.movie_id, r.snapshot_date].forecast


def test_forecast_after_a_long_stretch_without_popularity(spark):
    rows = [(1, FIRST, Decimal(7))] + [(1, FIRST + dt.timedelta(day), None) for day in range(1, 30)]
    got = popularity_forecast(spark.createDataFrame(rows, FACTS)).collect()
    assert len(got) == 29 and all(abs(r.forecast - 7) < 1e-9 for r in got)


def test_forecast_beats_the_last_value(spark, medium_folder):
    facts = jobs.silver_daily_stat(spark, medium_folder).where("popularity is not null").orderBy("snapshot_date").collect()
    previous, last = {}, {}
    for row in facts:
        previous[row.movie_id, row.snapshot_date] = last.get(row.movie_id)
        last[row.movie_id] = float(row.popularity)
    rows = [r for r in jobs.popularity_forecast(spark, medium_folder).collect() if r.popularity]
    error = sum(abs(r.forecast - float(r.popularity)) / (r.forecast + float(r.popularity)) for r in rows)
    naive = sum(abs(p - float(r.popularity)) / (p + float(r.popularity)) for r in rows for p in [previous[r.movie_id, r.snapshot_date]])
    assert len(rows) >= 500 and error <= 0.9 * naive
