"""Running means and sessions that grow, against sorted passes over ratings made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from marquee.plans.quality import movie_average_before_rating, user_rating_sessions
from marquee.sources.tables import RATINGS
from marquee.streaming.sessions import fold_sessions, session_table


def made_up_ratings(rng: random.Random, n: int, seconds: int) -> list[tuple]:
    return [(rng.randint(1, 3), rng.choice([1] * 5 + [2, 3]), rng.choice([-1.0, 0.5, 3.5, 10.0]), rng.randint(-seconds, seconds), 1) for _ in range(n)]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_means_before_each_rating_match_a_sorted_pass(spark, partitions):
    rows = made_up_ratings(random.Random(1), 1500, 200)
    by_movie = defaultdict(list)
    for _, movie, rating, at, _ in rows:
        by_movie[movie].append((at, rating))
    expected = []
    for row in rows:
        earlier = [rating for at, rating in by_movie[row[1]] if at < row[3]]
        expected.append((*row, len(earlier), sum(earlier) / len(earlier) if earlier else None))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [tuple(r) for r in movie_average_before_rating(spark.createDataFrame(rows, RATINGS)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert movie_average_before_rating(spark.createDataFrame([], RATINGS)).count() == 0


def test_a_batch_that_comes_again_counts_once(spark, tmp_path):
    rows = spark.createDataFrame([(1, 10, 20, 2, [5])], "user_id long, session_start long, session_end long, ratings long, movies array<long>")
    table = session_table(spark, str(tmp_path))
    for number in (1, 1, 2, 1, 2):
        table.merge(rows, number=number)
    assert [tuple(r) for r in table.read().collect()] == [(1, 10, 20, 4, [5])]
    assert fold_sessions(rows.limit(0)).count() == 0


def test_parts_of_sessions_are_read_once_to_join_them(spark, capsys):
    parts = spark.createDataFrame([(1, 10, 20, 2, [7]), (1, 1000, 5_000_000, 3, [7, 8]), (1, 2_600_000, 2_600_100, 1, [9])],
                                  "user_id long, session_start long, session_end long, ratings long, movies array<long>")
    joined = fold_sessions(parts, gap=1800)
    assert [(r.session_start, r.session_end, r.ratings, sorted(r.movies)) for r in joined.collect()] == [(10, 5_000_000, 6, [7, 8, 9])]
    joined.explain("formatted")
    assert sum(line.startswith("(") and "Scan ExistingRDD" in line for line in capsys.readouterr().out.splitlines()) == 1
