"""Results do not depend on the session time zone or on how many shuffle partitions run."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pytest

from marquee import jobs
from marquee.operators.cooccurrence import pair_counts

ZONE_SENSITIVE = ["yearly_rating_stats", "monthly_rating_stats", "movie_rank_by_year", "orders_by_year_month",
                  "category_revenue", "daily_orders_moving_average", "cohort_retention", "rating_fact_table"]
PARTITION_SENSITIVE = ["movie_rating_stats", "genre_rating_stats", "movie_rating_report", "top_movies_per_genre",
                       "user_rating_sessions", "latest_rating_per_pair", "seller_rank_by_year", "revenue_rollup"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_any_session_zone(spark, base, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _rows(getattr(jobs, name)(spark, base))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = _rows(getattr(jobs, name)(spark, base))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == other


@pytest.mark.parametrize("name", PARTITION_SENSITIVE)
def test_same_result_with_any_partition_count(spark, base, name):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(getattr(jobs, name)(spark, base))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(getattr(jobs, name)(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


def test_pair_counts_match_brute_force_on_random_baskets(spark):
    rng = random.Random(11)
    items = [f"c{i:02d}" for i in range(12)] + ["", "Ünïcode"]
    # Made-up baskets: empty, single-item and full ones among random sizes.
    baskets = [sorted(rng.sample(items, rng.randint(0, len(items)))) for _ in range(400)]
    baskets += [[], ["c01"], sorted(items)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>").repartition(5)
    got = {(r.item_a, r.item_b): r.baskets for r in pair_counts(df, "items").collect()}
    want = Counter(p for b in baskets for p in combinations(sorted(b), 2))
    assert got == dict(want)
