"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators.sketches import frequent_items
from marquee.plans import approx
from marquee.sources.tables import Tables


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    return Tables(spark, os.path.join(data_root, request.param))


def test_distinct_raters_within_five_percent(tables):
    got = {r.movie_id: (r.approx_raters, r.total_ratings)
           for r in approx.approx_distinct_raters_per_movie(tables.ratings).collect()}
    exact = {r.movie_id: (r.n, r.rows) for r in tables.ratings.groupBy("movie_id").agg(
        F.count_distinct("user_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert got.keys() == exact.keys()
    for k, (n, rows) in exact.items():
        assert abs(got[k][0] - n) <= 0.05 * n
        assert got[k][1] == rows


def test_quartiles_within_rank_error(tables):
    values: dict[int, list[float]] = {}
    for r in tables.ratings.select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    got = approx.approx_movie_rating_quantiles(tables.ratings).collect()
    assert {r.movie_id for r in got} == values.keys()
    for r in got:
        xs = values[r.movie_id]
        n = len(xs)
        assert r.total_ratings == n
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in xs
            assert sum(x < v for x in xs) <= q * n + 0.01 * n
            assert sum(x <= v for x in xs) >= q * n - 0.01 * n


def test_distinct_customers_by_month(tables):
    ts = "order_purchase_timestamp"
    pairs = (tables.purchases.filter(F.col(ts).isNotNull())
             .join(tables.buyers, "customer_trx_id"))
    exact = {(r.y, r.m): (r.c, r.o) for r in pairs.groupBy(F.year(ts).alias("y"), F.month(ts).alias("m"))
             .agg(F.count_distinct("subscriber_id").alias("c"), F.count_distinct("order_id").alias("o")).collect()}
    got = approx.approx_distinct_customers_by_month(tables.purchases, tables.buyers).collect()
    assert {(r.year, r.month) for r in got} == exact.keys()
    for r in got:
        c, o = exact[(r.year, r.month)]
        assert abs(r.approx_customers - c) <= 0.05 * c
        assert r.orders == o


def test_top_movies_error_and_recall(tables):
    counts = Counter(r.movie_id for r in tables.ratings.select("movie_id").collect())
    n = sum(counts.values())
    got = approx.approx_top_movies(tables.ratings).collect()
    assert len(got) == min(20, len(counts))
    for r in got:
        assert abs(r.approx_count - counts[r.movie_id]) <= 0.001 * n
    kth = sorted(counts.values(), reverse=True)[19]
    returned = {r.movie_id for r in got}
    for movie, c in counts.items():
        if c > kth + 0.002 * n:
            assert movie in returned


def test_frequent_items_bound_under_heavy_skew(spark):
    # Made-up skewed stream: one item holds a third of the rows, the rest is a long tail.
    rows = [(1,)] * 3000 + [(i % 700 + 2,) for i in range(6000)]
    df = spark.createDataFrame(rows, "item bigint").repartition(5)
    capacity = 50
    got = {r.item: r.c for r in frequent_items(df, "item", capacity, "c").collect()}
    truth = Counter(r[0] for r in rows)
    bound = len(rows) / (capacity + 1)
    for item, c in got.items():
        assert truth[item] - bound <= c <= truth[item]
    assert got[1] >= 3000 - bound
    assert math.isclose(sum(truth.values()), len(rows))


def test_equal_counts_still_give_k_movies(spark):
    # Made-up ratings: more equally rated movies than a summary has counters.
    rows = spark.range(15_000).select((F.col("id") % 5000).alias("movie_id"))
    got = approx.approx_top_movies(rows).collect()
    assert len({r.movie_id for r in got}) == 20
    assert all(abs(r.approx_count - 3) <= 15 for r in got)
