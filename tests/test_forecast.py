"""Revenue forecasts: better than last year's figures, and blind to the months they are scored on."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.plans.forecast import category_revenue_forecast

SCHEMA = "product_category_name string, year int, month int, total_revenue double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecasts_beat_the_same_month_of_last_year(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    monthly = {(r.product_category_name, r.year, r.month): r.total_revenue or 0.0 for r in jobs.category_revenue_by_month(spark, base).collect()}
    rows = jobs.category_revenue_forecast(spark, base).collect()
    sold = {name for name, year, month in monthly if (year, month) < (2024, 9)}
    months = [(2024, m) for m in range(9, 13)] + [(2025, m) for m in range(1, 9)]
    assert sorted((r.product_category_name or "", r.year, r.month) for r in rows) == sorted((name or "", *m) for name in sold for m in months)
    assert all(r.actual == pytest.approx(monthly.get((r.product_category_name, r.year, r.month), 0.0)) and r.forecast >= 0 for r in rows)
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    naive = sum((monthly.get((r.product_category_name, r.year - 1, r.month), 0.0) - r.actual) ** 2 for r in rows)
    assert error <= 0.95 ** 2 * naive


def test_later_months_do_not_change_the_forecast(spark):
    rows = [(name, 2020 + k // 12, k % 12 + 1, 100.0 * size * (2 + (k % 12 == 11))) for name, size in (("a", 1), (None, 3)) for k in range(36)]
    past = spark.createDataFrame(rows, SCHEMA)
    future = spark.createDataFrame([("a", 2023, 1, 9e9), ("new", 2023, 1, 5.0), ("a", 2024, 1, 7.0)], SCHEMA)
    start = dt.date(2023, 1, 1)

    def forecasts(monthly) -> dict:
        return {(r.product_category_name, r.month): r.forecast for r in category_revenue_forecast(monthly, start).collect()}

    found = forecasts(past)
    assert found == pytest.approx(forecasts(past.union(future)))
    assert found == pytest.approx({(name, m): 100.0 * size * (2 + (m == 12)) for name, size in (("a", 1), (None, 3)) for m in range(1, 13)})


def test_short_or_empty_histories(spark):
    one = spark.createDataFrame([("a", 2022, 12, 12.0), ("b", 2022, 11, None), ("c", 2022, 12, -1.0)], SCHEMA)
    rows = category_revenue_forecast(one, dt.date(2023, 1, 1)).collect()
    assert len(rows) == 36 and all(0 <= r.forecast < 13 for r in rows)
    assert category_revenue_forecast(one.filter(F.lit(False)), dt.date(2023, 1, 1)).count() == 0
