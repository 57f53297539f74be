"""Backlog loads against a plain loop that recomputes everything from the log for each load."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from marquee import jobs


def number(value, integral=False):
    good = isinstance(value, int | float) and not isinstance(value, bool)
    return value is None or (good and (not integral or value == int(value)))


def is_date(text):
    try:
        return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", text)) and bool(dt.date.fromisoformat(text))
    except ValueError:
        return False


def refresh(log, genre_log, state):
    """The tables after a refresh from the whole log, and the problems that forbid it."""
    genres = json.loads(max(genre_log)[2]).get("genres") or []
    movies, days, problems = {}, {}, set()
    for row in sorted(log):
        movies[row[2]] = days[row[2], row[0].date()] = row[3]
    known = state[0] | {g["id"] for g in genres}
    pairs = {(movie, g) for movie, p in movies.items() for g in p.get("genre_ids") or [] if g is not None}
    for payload in movies.values():
        problems |= {"missing_title"} if payload.get("title") is None else set()
        problems |= {"bad_release_date"} if payload.get("release_date") and not is_date(payload["release_date"]) else set()
    problems |= {"unknown_genre"} if any(g not in known for _, g in pairs) else set()
    for payload in days.values():
        good = number(payload.get("popularity")) and number(payload.get("vote_average")) and number(payload.get("vote_count"), True)
        problems |= set() if good else {"bad_number"}
    return (state if problems else (known, state[1] | movies.keys(), state[2] | pairs, state[3] | days.keys())), problems


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_loads_equal_a_plain_loop(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)

    def rows(name):
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()

    log = [(r["pulled_at"], r["id"], r["tmdb_id"], json.loads(r["raw_payload"])) for r in rows("movie_raw")]
    genre_log = [(r["pulled_at"], r["id"], r["raw_payload"]) for r in rows("genre_raw")]
    state, _ = refresh(log, genre_log, (set(), set(), set(), set()))
    loads, expected = {}, []
    for r in sorted(rows("movie_backlog"), key=lambda r: r["id"]):
        loads.setdefault(r["pulled_at"], []).append((r["pulled_at"], 10**12 + r["id"], r["tmdb_id"], json.loads(r["raw_payload"])))
    for time in sorted(loads):
        state, problems = refresh(log + loads[time], genre_log, state)
        log += [] if problems else loads[time]
        expected.append((time, len(loads[time]), not problems, sorted(problems), *map(len, state[1:])))
    assert [tuple(r) for r in jobs.load_backlog(spark, folder).collect()] == expected
