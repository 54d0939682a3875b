"""Physical plans: filters reach the scan, scans read only needed columns, top-k is
planned as such, and no Python runs per row."""

from __future__ import annotations

import contextlib
import inspect
import io
import os

import pytest

from marquee import jobs
from marquee.plans import quality
from marquee.sources.tables import Tables

# Queries that run Python inside tasks on purpose (Arrow batches), and why.
PYTHON_BY_DESIGN = {
    "approx_top_movies": "Misra-Gries summaries",
    "similar_movies": "blocked matrix product",
    "buyer_country_cleanup": "accents, on distinct spellings only",
}
EAGER = {"rating_prediction_model", "movie_recommendations", "similar_movies", "customer_value_scores", "ratings_drop_merge",
         "category_revenue_forecast", "rater_taste_segments", "movie_average_before_rating",
         "category_purchase_sequences", "merged_film_stats", "drop_list_changes", "next_drop_reports"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_year_filter_bounds_are_pushed_into_the_scan(spark, base):
    plan = _plan(jobs.category_revenue(spark, base))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "order_purchase_timestamp" in line]
    assert pushed and "GreaterThanOrEqual(order_purchase_timestamp" in pushed[0] \
        and "LessThan(order_purchase_timestamp" in pushed[0]


def test_scan_reads_only_needed_columns(spark, base):
    plan = _plan(jobs.movie_rating_stats(spark, base))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert "struct<movie_id:bigint,rating:double>" in "\n".join(schemas)
    assert all("rated_at" not in s and "shard" not in s for s in schemas)


def test_top_k_is_take_ordered(spark, base):
    assert "TakeOrderedAndProject" in _plan(jobs.top_countries(spark, base))


def test_top_k_per_group_limits_before_the_shuffle(spark, base):
    plan = _plan(jobs.movie_rank_by_year(spark, base))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_in_plans(spark, base):
    names = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
             if f.__module__ == "marquee.jobs" and n not in PYTHON_BY_DESIGN and n not in EAGER]
    markers = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, base))
        assert not any(m in plan for m in markers), name


def test_hot_keys_are_combined_before_the_shuffle(spark, base):
    plan = _plan(jobs.movie_rating_stats(spark, base))
    assert plan.count("HashAggregate") >= 2  # partial before the exchange, final after


@pytest.mark.parametrize("name", ["orphan_ratings", "rating_fact_table", "orphan_order_lines"])
def test_a_hot_movie_or_product_is_salted(spark, base, name):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(getattr(jobs, name)(spark, base))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    key = "product_id" if name == "orphan_order_lines" else "movie_id"
    exchanges = [line for line in plan.splitlines() if f"hashpartitioning({key}" in line and "_salt" in line]
    assert len(exchanges) == 2  # both sides are shuffled on the salted key


@pytest.mark.parametrize("name", ["orphan_ratings", "rating_fact_table", "orphan_order_lines"])
def test_copies_made_for_a_hot_key_are_never_broadcast(spark, base, name):
    plan = _plan(getattr(jobs, name)(spark, base))  # tables so small that Spark would broadcast them
    key = "product_id" if name == "orphan_order_lines" else "movie_id"
    assert len([line for line in plan.splitlines() if f"hashpartitioning({key}" in line and "_salt" in line]) == 2


def test_rating_sessions_read_the_ratings_once(spark):
    ratings = spark.createDataFrame([(1, 2, 3.0, 4, 1)], "user_id long, movie_id long, rating double, rated_at long, shard int")
    plan = _plan(quality.user_rating_sessions(ratings))
    assert len([line for line in plan.splitlines() if line.startswith("(") and "Scan ExistingRDD" in line]) == 1
