"""Each analysis equals its reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from marquee import jobs
from marquee.plans import (commerce_sql, current_ratings_sql, customers_sql, drops_sql, quality_sql, ratings_sql,
                           reports_sql, similarity_sql)
from marquee.sources import raw_text_sql

from .compare import assert_same_rows, duck, run_sql

CASES = {name.lower(): sql for mod in (ratings_sql, commerce_sql, current_ratings_sql, customers_sql, drops_sql, quality_sql, reports_sql, raw_text_sql, similarity_sql)
         for name, sql in vars(mod).items() if name.isupper() and not name.startswith("_") and isinstance(sql, str)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    df = getattr(jobs, name)(spark, base)
    actual = [tuple(r) for r in df.collect()]
    expected = run_sql(duck(base), CASES[name], df.columns)
    assert_same_rows(actual, expected)
