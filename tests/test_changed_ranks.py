import datetime as dt
from decimal import Decimal

from marquee.plans import analytics as A
from marquee.plans import incremental as I

FACTS = "movie_id long, snapshot_date date, popularity decimal(18,6)"
DAYS = [dt.date(2026, 3, day) for day in range(1, 8)]


def ranked(facts):
    return A.with_rank_change(A.daily_ranks(facts)).drop("popularity")


def rows(df):
    return {(r.movie_id, r.snapshot_date): (r.daily_rank, r.previous_day_rank, r.rank_change) for r in df.collect()}


def test_only_touched_dates_and_next_observations_are_ranked_again(spark):
    before = [(movie, day, Decimal(movie)) for movie in (1, 2, 3) for day in DAYS]
    # Movie 2 is not listed on the day after the change, movie 4 only on days without one.
    before = [row for row in before if row[:2] != (2, DAYS[3])] + [(4, DAYS[0], None), (4, DAYS[5], Decimal(9))]
    after = [(m, d, Decimal(8) if (m, d) == (1, DAYS[2]) else p) for m, d, p in before] + [(5, DAYS[2], Decimal(8))]
    stored, facts = ranked(spark.createDataFrame(before, FACTS)), spark.createDataFrame(after, FACTS)
    changes = I.changed_ranks(stored, facts, [DAYS[2]])
    nexts = {(1, DAYS[3]), (3, DAYS[3]), (2, DAYS[4])}
    assert rows(changes).keys() == {(movie, DAYS[2]) for movie in (1, 2, 3, 5)} | nexts
    rewritten = rows(I.dates_with_changes(stored, changes))
    assert {date for _, date in rewritten} == set(DAYS[2:5])
    assert rows(stored) | rewritten == rows(ranked(facts))
