import decimal
import math
import os

import duckdb
import pytest

from marquee import jobs
from marquee.plans import sql as reference_sql

TABLES = ("movie_raw", "genre_raw", "page_response")


def normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def as_multiset(rows):
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(medium_folder):
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(medium_folder, table)}.parquet'")
    return con


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference_sql(spark, duck, medium_folder, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, medium_folder).collect()]
    want = duck.sql(reference_sql.statement(name)).fetchall()
    assert as_multiset(got) == as_multiset(want)
