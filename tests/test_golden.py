import datetime as dt
from decimal import Decimal

import pytest

from marquee.plans import analytics as A
from marquee.plans import digest as D
from marquee.plans import gold as G
from marquee.plans.silver import build_silver
from marquee.schemas import GENRE_RAW_DDL, MOVIE_RAW_DDL
from tests.fixture_rows import CAPTION, genre_raw_rows, movie_raw_rows



def day(d):
    return dt.date(2026, 7, d)


@pytest.fixture(scope="module")
def silver(spark):
    movie_raw = spark.createDataFrame(movie_raw_rows(), MOVIE_RAW_DDL)
    genre_raw = spark.createDataFrame(genre_raw_rows(), GENRE_RAW_DDL)
    return build_silver(movie_raw, genre_raw)


def test_silver_tables(silver):
    assert silver.genre.count() == 3
    assert silver.movies.count() == 5
    assert silver.facts.count() == 11
    pairs = sorted(tuple(r) for r in silver.movie_genre.collect())
    assert pairs == [(1, 18), (1, 28), (2, 18), (4, 28), (5, 27)]
    gamma = silver.movies.filter("movie_id = 3").first()
    assert gamma.release_date is None and gamma.poster_path is None
    assert silver.movies.filter("movie_id = 5").first().overview is None
    assert silver.movies.filter("movie_id = 4").first().overview == ""


def test_star_schema(silver):
    dates = {r.date: (r.day_of_week, r.is_weekend) for r in G.dim_date(silver.facts).collect()}
    assert dates == {day(10): (5, False), day(11): (6, True), day(12): (7, True)}
    genres = {r.movie_id: r.genres for r in G.movie_with_genres(silver.movies, silver.movie_genre, silver.genre).collect()}
    assert genres == {1: ["Action", "Drama"], 2: ["Drama"], 3: [None], 4: ["Action"], 5: ["Horror"]}


def test_rolling_average(silver):
    got = {}
    for r in A.rolling_average(silver.facts, silver.movies).orderBy("movie_id", "snapshot_date").collect():
        got.setdefault(r.movie_id, []).append(str(r.rolling_7day_avg_popularity))
    assert got == {
        1: ["100.00", "90.01", "80.00"],
        2: ["50.00", "70.00", "60.08"],
        3: ["50.00", "85.00"],
        4: ["20.00", "25.00"],
        5: ["10.00"],
    }


def test_rank_change(silver):
    got = {(r.snapshot_date, r.movie_id): (r.daily_rank, r.rank_change) for r in A.rank_change(silver.facts, silver.movies).collect()}
    assert got == {
        (day(12), 3): (1, 1), (day(12), 1): (2, 0), (day(12), 2): (3, -2), (day(12), 4): (4, -1), (day(12), 5): (5, None),
        (day(11), 2): (1, 1), (day(11), 1): (2, -1), (day(11), 4): (3, None),
        (day(10), 1): (1, None), (day(10), 2): (2, None), (day(10), 3): (2, None),
    }


def test_genre_trend(silver):
    got = {(r.snapshot_date, r.genre_name): (str(r.avg_popularity), r.movie_count)
           for r in A.genre_trend(silver.facts, silver.movie_genre, silver.genre).collect()}
    assert got == {
        (day(12), "Drama"): ("50.13", 2), (day(12), "Action"): ("45.00", 2), (day(12), "Horror"): ("10.00", 1),
        (day(11), "Drama"): ("85.01", 2), (day(11), "Action"): ("50.01", 2),
        (day(10), "Action"): ("100.00", 1), (day(10), "Drama"): ("75.00", 2),
    }


def test_correlation_volatility_entrants_decades(silver):
    assert A.vote_correlation(silver.facts).first()[0] == pytest.approx(0.4157)
    vol = {r.movie_id: (r.days_tracked, str(r.avg_popularity), r.popularity_stddev)
           for r in A.popularity_volatility(silver.facts, silver.movies).collect()}
    assert vol == {3: (2, "85.00", 49.5), 2: (3, "60.08", 26.36), 1: (3, "80.00", 20.0), 4: (2, "25.00", 7.07)}
    assert {r.snapshot_date: r.new_movies_today for r in A.new_entrants(silver.facts).collect()} == {
        day(10): 3, day(11): 1, day(12): 1}
    decades = {r.decade: (r.movie_count, str(r.avg_rating)) for r in A.rating_by_decade(silver.facts, silver.movies).collect()}
    assert decades == {2020: (1, "5.00"), 2000: (1, "6.20"), 1990: (2, "7.64")}


def test_hidden_gems(silver):
    gems = {(r.title, r.vote_average, r.vote_count) for r in A.hidden_gems(silver.facts, silver.movies).collect()}
    assert gems == {("Gamma", Decimal("7.600000"), 12), ("Delta", Decimal("7.000000"), 35)}


def test_digest(silver):
    facts, movies, bridge, genre = silver.facts, silver.movies, silver.movie_genre, silver.genre
    top = [r.title for r in D.top_trending(facts, movies).orderBy("position").collect()]
    assert top == ["Gamma", "Alpha", "Beta II", "Delta", "Echo"]
    movers = [(r.title, r.rank_change) for r in D.biggest_movers(facts, movies).orderBy("position").collect()]
    assert movers == [("Gamma", 1), ("Alpha", 0), ("Delta", -1)]
    best = D.top_genre(facts, bridge, genre).collect()
    assert [(r.genre_name, str(r.avg_popularity)) for r in best] == [("Drama", "50.1")]
    message = D.daily_digest(facts, movies, bridge, genre).collect()
    assert len(message) == 1
    assert message[0].caption == CAPTION
    assert message[0].method == "sendMessage" and message[0].photo is None
