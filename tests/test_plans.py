import pytest

from marquee import jobs

PLAN_JOBS = [
    "silver_daily_stat",
    "rank_change",
    "rolling_average",
    "genre_trend",
    "vote_count_tiles",
    "top_trending_by_date",
    "digest_caption_by_date",
    "movie_attribute_history",
    "replayed_movie_genre",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, small_folder, name):
    plan = plan_text(getattr(jobs, name)(spark, small_folder))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_latest_row_per_key_limits_before_shuffle(spark, small_folder):
    plan = plan_text(jobs.latest_payload_per_movie(spark, small_folder))
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small_folder):
    df = jobs.new_entrants(spark, small_folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "page_number" not in plan and "source_endpoint" not in plan
