"""Operators and expressions on small made-up rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions import expressions as X
from marquee.operators.combine import combine_rows
from marquee.operators.numbering import number_rows
from marquee.operators.sessions import merge_sessions, sessionize


def test_number_rows_is_consecutive_across_partitions(spark):
    df = spark.createDataFrame([(i * 7 % 101, f"r{i}") for i in range(101)], "k long, v string").repartition(7)
    got = number_rows(df, [F.col("k").desc()]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 102))
    assert [r.k for r in got] == sorted((r.k for r in got), reverse=True)


def test_number_rows_counts_every_wide_row_once(spark):
    df = spark.range(400_000).select((F.col("id") * 7919 % 400_000).alias("k"), F.repeat(F.lit("x"), 60).alias("v"))
    got = number_rows(df.repartition(16), [F.col("k").asc()], partitions=16)
    assert got.filter("position <> k + 1").count() == 0
    assert got.select("position", "v").distinct().count() == 400_000


def test_valid_score_rule(spark):
    cases = {"4": 4, "4.0": 4, "5.00": 5, "1": 1, "0": None, "6": None, "05": None, "4.5": None,
             "3.": None, "-1": None, " 4": None, "4 ": None, "n/a": None, "great": None,
             "５": None, "": None, "4\n": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", X.valid_score("s").alias("v")).collect()}
    assert got == cases


def test_age_groups_have_inclusive_upper_bounds(spark):
    ages = [-1, 0, 18, 19, 35, 36, 50, 51, 999, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r.g for r in df.select(X.age_group("age").alias("g")).collect()]
    assert got == ["0-18", "0-18", "0-18", "18-35", "18-35", "35-50", "35-50", "50+", "50+", None]


def test_epoch_year_ignores_session_zone(spark):
    df = spark.createDataFrame([(1577836799,), (1577836800,), (-1,)], "t long")
    got = [tuple(r) for r in df.select(X.epoch_year("t"), X.epoch_month("t"), X.epoch_date("t")).collect()]
    assert got == [(2019, 12, dt.date(2019, 12, 31)), (2020, 1, dt.date(2020, 1, 1)),
                   (1969, 12, dt.date(1969, 12, 31))]
    ny = df.select(X.epoch_year("t", "America/New_York").alias("y")).collect()
    assert [r.y for r in ny] == [2019, 2019, 1969]


def test_two_decimals_round_exact_binary_half_even(spark):
    df = spark.createDataFrame([(4.125,), (2.675,), (4.0,), (1234567.891,), (None,)], "x double")
    got = [r.s for r in df.select(X.two_decimals_or_na("x").alias("s")).collect()]
    assert got == ["4.12", "2.67", "4.00", "1234567.89", "NA"]


def test_genre_tokens_keep_empty_repeated_and_case(spark):
    df = spark.createDataFrame([("Drama|drama||Drama",), ("(no genres listed)",), ("",), (None,)], "g string")
    got = [r.t for r in df.select(X.genre_tokens("g").alias("t")).collect()]
    assert got == [["Drama", "drama", "", "Drama"], ["(no genres listed)"], [""], None]


def test_sessions_split_on_gaps_over_limit(spark):
    rows = [(1, 0), (1, 1800), (1, 3601), (1, 3601), (2, 5), (1, 10000)]
    df = spark.createDataFrame(rows, "u long, t long")
    got = sorted((r.u, r.t, r.s) for r in sessionize(df, "u", "t", 1800, "s").collect())
    assert got == [(1, 0, 0), (1, 1800, 0), (1, 3601, 3601), (1, 3601, 3601), (1, 10000, 10000), (2, 5, 5)]


def test_combine_rows_keeps_types_without_join(spark):
    a = spark.createDataFrame([(3,)], "n long")
    b = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),)], "ts timestamp_ntz")
    out = combine_rows(a, b)
    assert [tuple(r) for r in out.collect()] == [(3, dt.datetime(2024, 1, 2, 3, 4, 5))]
    assert "Join" not in out._jdf.queryExecution().optimizedPlan().toString()


def _brute_sessions(rows, gap):
    out = {}
    by_key = {}
    for k, t in rows:
        by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = None
        prev = None
        for t in ts:
            if prev is None or t - prev > gap:
                start = t
            out.setdefault((k, t), set()).add(start)
            prev = t
    return out


def test_chunked_sessions_match_one_sorted_pass(spark):
    import random
    rng = random.Random(7)
    # Made-up event times: one key with most rows, bursts that cross chunk edges,
    # exact repeats and negative times.
    rows = [(0, rng.randint(-50, 400)) for _ in range(300)]
    rows += [(k, rng.randint(0, 120)) for k in range(1, 6) for _ in range(rng.randint(1, 15))]
    rows += [(0, 17), (0, 17)]
    df = spark.createDataFrame(rows, "u long, t long")
    want = _brute_sessions(rows, 5)
    for chunk in (1, 7, 50, 10_000):
        got = sessionize(df, "u", "t", 5, "s", chunk=chunk).collect()
        assert len(got) == len(rows)
        for r in got:
            assert want[(r.u, r.t)] == {r.s}, (chunk, r)


def test_union_shards_keeps_lines_present_in_both(spark):
    from marquee.operators.sets import union_shards

    # Made-up shards: the same line in both, and columns in another order.
    a = spark.createDataFrame([(1, 10, 4.0), (2, 11, 3.0)], "user_id long, movie_id long, rating double")
    b = spark.createDataFrame([(4.0, 10, 1)], "rating double, movie_id long, user_id long")
    got = sorted(tuple(r) for r in union_shards(a, b).collect())
    assert got == [(1, 10, 4.0), (1, 10, 4.0), (2, 11, 3.0)]


def test_merged_sessions_shuffle_events_once_and_equal_the_labelled_ones(spark, capsys):
    # Two keys with events made up for the test; gaps of 1 to 9 and slices of 7 give every kind of border.
    rows = [(k, t, [t % 3]) for k in (1, 2) for t in range(200) if (t * t + k) % 11 < 4] + [(None, 5, [1]), (1, None, [1])]
    events = spark.createDataFrame(rows, "k long, t long, kinds array<long>").withColumn("n", F.lit(1))
    for gap in (1, 3, 5, 9):
        want = sessionize(events, "k", "t", gap, "s", chunk=7).groupBy("k", "s").agg(
            F.max("t"), F.count("t"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("kinds")))))
        got = merge_sessions(events, "k", "t", "t", gap, ["n"], ["kinds"], chunk=7)
        assert sorted(map(tuple, got.withColumn("kinds", F.array_sort("kinds")).collect())) == sorted(map(tuple, want.collect()))
    got.explain("formatted")
    plan = [line for line in capsys.readouterr().out.splitlines() if line.startswith("(")]
    assert sum("Scan ExistingRDD" in line for line in plan) == 1 and not any("Join" in line for line in plan)
