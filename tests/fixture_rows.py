"""A hand-made raw log of five movies over three July days, with expected results.

The movies, titles and numbers are invented for the tests.
"""

import datetime as dt
import json

GENRES = [(18, "Drama"), (27, "Horror"), (28, "Action")]

MOVIES = {
    1: dict(title="Alpha", release_date="1999-03-31", genre_ids=[28, 18], poster_path="/a.jpg", overview="First."),
    2: dict(title="Beta", release_date="2004-05-01", genre_ids=[27], poster_path="/b.jpg", overview="Second."),
    3: dict(title="Gamma", release_date="", genre_ids=[], poster_path=None, overview="A quiet film."),
    4: dict(title="Delta", release_date="1995-12-15", genre_ids=[28, 28], poster_path="/d.jpg", overview=""),
    5: dict(title="Echo", release_date="2026-07-01", genre_ids=[27], poster_path="/e.jpg"),
}

# id, tmdb_id, (day, hour), popularity, vote_average, vote_count
PULLS = [
    (1, 1, (10, 6), "100.00", "8.0", 1000),
    (2, 2, (10, 6), "50.00", "6.0", 200),
    (3, 3, (10, 6), "50.00", "7.5", 10),
    (4, 1, (11, 6), "70.00", "8.0", 1005),
    (5, 2, (11, 6), "90.00", "6.2", 220),
    (6, 4, (11, 6), "20.00", "7.0", 30),
    (7, 1, (11, 18), "80.01", "8.1", 1010),
    (8, 1, (12, 6), "60.00", "8.1", 1020),
    (9, 2, (12, 6), "40.25", "6.4", 240),
    (10, 3, (12, 6), "120.00", "7.6", 12),
    (11, 4, (12, 6), "25.00", "7.0", 33),
    (12, 5, (12, 6), "10.00", "5.0", 500),
    (13, 4, (12, 6), "30.00", "7.0", 35),
]


def payload(movie_id, popularity, vote_average, vote_count, row_id):
    fields = dict(MOVIES[movie_id])
    if row_id == 9:
        fields.update(title="Beta II", genre_ids=[18])
    body = {"id": movie_id, **fields}
    text = json.dumps(body)
    metrics = f', "popularity": {popularity}, "vote_average": {vote_average}, "vote_count": {vote_count}}}'
    return text[:-1] + metrics


def movie_raw_rows():
    rows = []
    for row_id, movie, (day, hour), pop, avg, cnt in PULLS:
        pulled = dt.datetime(2026, 7, day, hour, 0, 0)
        rows.append((row_id, movie, "movie/popular", 1, payload(movie, pop, avg, cnt, row_id), pulled))
    return rows


def genre_raw_rows():
    doc = json.dumps({"genres": [{"id": i, "name": n} for i, n in GENRES]})
    return [(1, doc, dt.datetime(2026, 7, 10, 6, 0, 1))]


CAPTION = """🎬 <b>Today's Movie Digest</b>

<b>#1 Trending:</b> Gamma
<i>A quiet film.</i>

<b>🔥 Also Trending</b>
2. Alpha (60.0)
3. Beta II (40.2)
4. Delta (30.0)
5. Echo (10.0)

<b>📈 Biggest Movers</b>
• Gamma (+1 spots)
• Alpha (+0 spots)
• Delta (+-1 spots)

<b>🏆 Top Genre Today:</b> Drama (avg popularity 50.1)"""
