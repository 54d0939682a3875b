"""Current ratings merged drop by drop, on lines made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marquee.plans.current_ratings import CurrentRatings, merge_all_drops
from marquee.sources.merged import MergedTable

SCHEMA = "path string, line_no long, line string"


def made_up_drops(names: list[str]) -> dict[str, list[tuple]]:
    rng = random.Random(1)
    drops = {}
    for name in names:
        lines = [f"{rng.randint(1, 6)},{rng.randint(1, 4)},{rng.choice(['1', '2.5', '4.', '-0', '0'])},{rng.randint(1, 5)}" for _ in range(40)]
        lines[3:3] = ["", "user,movie,rating,time", "1,2,abc,3", lines[0]]
        drops[name] = [(f"{name}/ratings_{1 + i % 2}.txt", i, line) for i, line in enumerate(lines, 1)]
    return drops


def plain_version(rows: list[tuple]) -> set[tuple]:
    best: dict[tuple, tuple] = {}
    first: dict[tuple, str] = {}
    for path, _, line in rows:
        drop, parts = path.rsplit("/", 1)[0], line.split(",")
        try:
            user, movie, rating, at = int(parts[0]), int(parts[1]), float(parts[2]), int(parts[3])
        except (ValueError, IndexError):
            continue
        key = user, movie
        first[key] = min(drop, first.get(key, drop))
        old = best.get(key)
        if old is None or (at, rating) > old[:2] or (at, rating) == old[:2] and drop < old[2]:
            best[key] = at, rating, drop
    return {(*key, rating, at, drop, first[key]) for key, (at, rating, drop) in best.items()}


@pytest.mark.parametrize("order", [["a", "b", "a/b", "c"], ["c", "a/b", "c", "b", "a", "b"]])
def test_any_order_and_repeats_give_the_same_table(spark, tmp_path, order):
    drops = made_up_drops(["a", "b", "c", "a/b"])
    table = CurrentRatings(spark, str(tmp_path))
    table.ratings.fanout = 2
    for name in order:
        table.merge_drop(spark.createDataFrame(drops[name], SCHEMA))
    rows = [row for drop in drops.values() for row in drop]
    assert {tuple(r) for r in table.ratings.read().collect()} == plain_version(rows)
    rejects = [(r.path, r.line_no) for r in table.rejects.read().collect()]
    assert sorted(rejects) == sorted((path, n) for path, n, _ in rows if n in (4, 5, 6))


def test_all_drops_of_a_table_of_lines(spark, tmp_path):
    rows = [row for drop in made_up_drops(["a", "b", "a/b"]).values() for row in drop]
    table = merge_all_drops(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert {tuple(r) for r in table.ratings.read().collect()} == plain_version(rows)


def test_a_merge_reads_only_its_own_drop_until_runs_are_folded(spark, tmp_path):
    drops = made_up_drops(list("abcdefg"))
    table = CurrentRatings(spark, str(tmp_path))
    sizes = []
    right = table.ratings._written
    table.ratings._written = lambda rows: sizes.append(rows.count()) or right(rows)
    for rows in drops.values():
        table.merge_drop(spark.createDataFrame(rows, SCHEMA))
    assert sizes == [41] * 7
    before = {tuple(r) for r in table.ratings.read().collect()}
    table.ratings.compact()
    assert {tuple(r) for r in table.ratings.read().collect()} == before
    assert len(table.ratings._latest()[1]) == 1


def test_a_merge_from_an_old_version_fails_and_readers_keep_theirs(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), lambda rows: rows.groupBy("key").agg(F.max("value").alias("value")))
    assert table.read() is None
    table.merge(spark.createDataFrame([(1, 1), (2, 5)], "key int, value int"))
    reader = table.read()
    stale = table._latest()
    table.merge(spark.createDataFrame([(1, 3), (2, 4)], "key int, value int"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        table._commit(stale[0] + 1, stale[1])
    assert sorted(tuple(r) for r in reader.collect()) == [(1, 1), (2, 5)]
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, 3), (2, 5)]
