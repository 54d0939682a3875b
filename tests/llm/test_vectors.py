"""Vector operators against comparing all pairs, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import neighbours, vectors


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(400, 16))
    rows[100:200] = rows[:100] + rng.normal(size=(100, 16)) * 0.15
    rows[200:230] = rows[0]
    rows = rows.astype(np.float32)
    data = [(i, [float(x) for x in row]) for i, row in enumerate(rows)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (905, [])]
    return spark.createDataFrame(data + odd, "vec_id long, embedding array<float>"), rows.astype(float)


@pytest.fixture(scope="module")
def drift(spark):
    """Vectors that turn little by little in one plane, so that every cell border cuts through a dense group."""
    angles = np.random.default_rng(2).permutation(np.linspace(0, 2.5, 400))
    rows = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    rows[:20] = rows[20]
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "vec_id long, embedding array<double>"), rows


@pytest.mark.parametrize("name, odd", [("table", 6), ("drift", 0)])
def test_groups_and_links_match_all_pairs(request, name, odd):
    docs, rows = request.getfixturevalue(name)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.where(linked, group, len(rows)).min(axis=1)
        if (new == group).all():
            break
        group = new
    got = {r.vec_id: r for r in vectors.near_duplicate_vectors(docs, cell_rows=50).collect()}
    assert len(got) == len(rows) + odd
    assert [(got[i].n_links, got[i].component_id) for i in range(len(rows))] == list(zip(linked.sum(axis=1) - 1, group))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 900 + odd))


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_exact_search_matches_all_pairs(spark, table, batch):
    docs, rows = table
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    got = neighbours.nearest_neighbours(docs, F.col("vec_id") % 20 == 0, shard_rows=150).collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    for query in range(0, len(rows), 20):
        scores = np.round(units @ units[query], 12)
        scores[query] = -2
        best = np.lexsort((np.arange(len(rows)), -scores))[:5]
        mine = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        assert mine == list(zip(range(1, 6), best))


def test_exact_search_finds_the_smallest_ids_among_many_copies():
    rng = np.random.default_rng(3)
    for row in rng.normal(size=(40, 64)):
        units = np.tile(row / np.linalg.norm(row), (1100, 1))
        ids = rng.permutation(len(units))
        found, _ = neighbours.VantagePointTree(units, ids).nearest(units[:3], np.full(3, -1), 5, 1.0)
        assert found.tolist() == [[0, 1, 2, 3, 4]] * 3


def test_vectors_of_every_length_are_compared(spark):
    rows = [[1.0, 0.0], [2.0, 0.0], [1.0, 0.0, 0.0], [1.0, 0.0, 0.0], [3.0, 0.0, 0.0], [1.0, 0.0, None], [0.0, 1.0]]
    docs = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    groups = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicate_vectors(docs).collect()}
    assert groups == {0: (1, 0), 1: (1, 0), 2: (2, 2), 3: (2, 2), 4: (2, 2), 5: (0, 5), 6: (0, 6)}
    nearest = neighbours.nearest_neighbours(docs, F.lit(True), count=1).collect()
    assert {r.query_id: r.vec_id for r in nearest} == {0: 1, 1: 0, 2: 3, 3: 2, 4: 2, 6: 0}


def test_no_usable_vector(spark):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vectors.near_duplicate_vectors(empty).collect()[0].kept
    assert neighbours.nearest_neighbours(empty, F.lit(True)).count() == 0
