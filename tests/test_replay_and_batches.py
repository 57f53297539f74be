import os

import duckdb
import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans import silver as S
from marquee.sources import landed, raw


def replay_bridge_by_loop(folder):
    """Day-by-day replay run one refresh at a time, as a reference for the single-pass job."""
    con = duckdb.connect()
    con.sql(f"CREATE VIEW movie_raw AS SELECT * FROM '{os.path.join(folder, 'movie_raw.parquet')}'")
    con.sql(f"CREATE VIEW genre_raw AS SELECT * FROM '{os.path.join(folder, 'genre_raw.parquet')}'")
    days = [r[0] for r in con.sql("SELECT DISTINCT CAST(pulled_at AS DATE) d FROM movie_raw ORDER BY d").fetchall()]
    bridge = set()
    for d in days:
        pairs = con.sql(f"""
            SELECT DISTINCT movie_id, CAST(unnest(from_json(json_extract(raw_payload, '$.genre_ids'), '["INTEGER"]')) AS INTEGER) g
            FROM (SELECT tmdb_id movie_id, raw_payload, row_number() OVER (PARTITION BY tmdb_id ORDER BY pulled_at DESC, id DESC) rn
                  FROM movie_raw WHERE CAST(pulled_at AS DATE) <= DATE '{d}') WHERE rn = 1""").fetchall()
        pairs = {(m, g) for m, g in pairs if g is not None}
        known = {r[0] for r in con.sql(f"""
            SELECT DISTINCT CAST(e.id AS INTEGER) FROM (
              SELECT unnest(from_json(json_extract(raw_payload, '$.genres'), '[{{"id":"INTEGER","name":"VARCHAR"}}]')) e
              FROM (SELECT *, row_number() OVER (PARTITION BY CAST(pulled_at AS DATE) ORDER BY pulled_at DESC, id DESC) rn
                    FROM genre_raw WHERE CAST(pulled_at AS DATE) <= DATE '{d}') WHERE rn = 1) WHERE e.id IS NOT NULL""").fetchall()}
        if all(g in known for _, g in pairs):
            bridge |= pairs
    return bridge


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_replayed_bridge_matches_day_by_day_loop(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.movie_id, r.genre_id) for r in jobs.replayed_movie_genre(spark, folder).collect()}
    assert got == replay_bridge_by_loop(folder)


def test_batch_refresh_equals_full_recompute(spark, small_folder):
    movie_raw = raw.movie_raw(spark, small_folder)
    batch = landed.landed_movie_rows(raw.page_response(spark, small_folder), movie_raw).drop("response_id")
    combined = movie_raw.unionByName(batch)
    want_movies = {tuple(r) for r in S.public(S.silver_movie(combined, strict=False)).collect()}
    got_movies = {tuple(r) for r in jobs.refreshed_movie_after_batch(spark, small_folder).collect()}
    assert got_movies == want_movies
    want_stats = {tuple(r) for r in S.public(S.silver_daily_stat(combined, strict=False)).collect()}
    got_stats = {tuple(r) for r in jobs.refreshed_daily_stat_after_batch(spark, small_folder).select(*S.public(S.silver_daily_stat(combined)).columns).collect()}
    assert got_stats == want_stats


def test_landed_ids_continue_the_log(spark, small_folder):
    movie_raw = raw.movie_raw(spark, small_folder)
    rows = jobs.ingest_landed_pages(spark, small_folder)
    top = movie_raw.agg(F.max("id")).first()[0]
    ids = [r.id for r in rows.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > top


def test_ingest_rerun_appends_nothing(spark, small_folder):
    from marquee.plans.incremental import ingest_landed
    from marquee.plans.warehouse import Warehouse
    from marquee.session import fresh_folder

    warehouse = Warehouse(spark, fresh_folder(spark, "warehouse"), [raw.table_path(small_folder, "movie_raw")],
                          [raw.table_path(small_folder, "genre_raw")])
    first, _ = ingest_landed(warehouse, raw.page_response(spark, small_folder))
    second, genres = ingest_landed(warehouse, raw.page_response(spark, small_folder))
    assert first.count() > 0 and second.count() == 0 and genres.count() == 0


def test_refresh_is_idempotent(spark, small_folder):
    from marquee.plans.warehouse import Warehouse, refresh_silver
    from marquee.session import fresh_folder

    warehouse = Warehouse(spark, fresh_folder(spark, "warehouse"), [raw.table_path(small_folder, "movie_raw")],
                          [raw.table_path(small_folder, "genre_raw")])
    first = sorted(tuple(r) for r in refresh_silver(warehouse).collect())
    tables = [sorted((tuple(r) for r in t.collect()), key=repr) for t in vars(warehouse.silver()).values()]
    second = sorted(tuple(r) for r in refresh_silver(warehouse).collect())
    again = [sorted((tuple(r) for r in t.collect()), key=repr) for t in vars(warehouse.silver()).values()]
    assert first == second and tables == again
