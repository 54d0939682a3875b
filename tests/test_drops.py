"""Changes between drops and reports over them, and films joined by shared titles, on made-up lines."""

from __future__ import annotations

import random

import pytest

from marquee.operators.components import smallest_reachable
from marquee.plans.drops import LoadedDrops, all_reports, list_changes, write_reports
from marquee.sources.tables import BUYERS, ORDER_LINES, PURCHASES, RAW_LINES, REVIEWS

FIRST = {"movies.txt": ["1,Alpha,Drama", "2,Beta,Drama", "3,Gamma", "bad"], "users.txt": ["1,M,20,1,zip", "2,F,30,1", "2,F,31,1"],
         "occupation.txt": ["1,writer"], "ratings_1.txt": ["1,1,4,100", "2,1,2,100", "1,2,4,100", "x"], "ratings_2.txt": ["1,1,4,100", "1,9,4,100"]}
NEXT = {"movies.txt": ["1,Alpha II,Drama", "1,Alpha,Drama", "4,Delta,"], "users.txt": ["1,M,20,1,", "2,F,31,1"], "occupation.txt": ["1,editor"],
        "ratings_1.txt": ["2,4,5,31536000"] * 5, "ratings_2.txt": ["3,4,5,100"]}


def lines(spark, drop: str, files: dict[str, list[str]]):
    return spark.createDataFrame([(f"{drop}/{name}", i, line) for name, text in files.items() for i, line in enumerate(text, 1)], RAW_LINES)


def test_list_changes_and_their_reverse(spark):
    first, later = lines(spark, "a", FIRST), lines(spark, "b", NEXT)
    expected = {("movies", 1, "title", "changed", "Alpha", "Alpha II"), ("movies", 2, "title", "removed", "Beta", None),
                ("movies", 2, "genres", "removed", "Drama", None), ("movies", 3, "title", "removed", "Gamma", None),
                ("movies", 4, "title", "added", None, "Delta"), ("movies", 4, "genres", "added", None, ""),
                ("users", 1, "zip_code", "changed", "zip", "")}
    assert {tuple(r) for r in list_changes(first, later).collect()} == expected
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    assert {tuple(r) for r in list_changes(later, first).collect()} == {(a, b, c, turned[d], new, old) for a, b, c, d, old, new in expected}


def test_reports_over_two_drops_taken_in_more_than_once(spark, tmp_path):
    loaded = LoadedDrops(spark, f"{tmp_path}/tables")
    for number in (0, 1, 1, 0):
        loaded.merge_drop(lines(spark, "ab"[number], (FIRST, NEXT)[number]), number)
    assert {name: df.count() for name, df in loaded.read().items()} == {"ratings": 11, "movies": 5, "users": 2, "occupations": 1}
    assert {(r.path, r.line_no) for r in loaded.rejects.read().collect()} == {("a/movies.txt", 4), ("a/ratings_1.txt", 4)}
    shop = {name: spark.createDataFrame([], schema) for name, schema in
            (("buyers", BUYERS), ("purchases", PURCHASES), ("order_lines", ORDER_LINES), ("reviews", REVIEWS))}
    rows = write_reports(all_reports(loaded.read() | shop), f"{tmp_path}/reports").collect()
    said = {}
    for r in sorted(rows, key=lambda r: r.position):
        said.setdefault(r.report, []).append(r.line)
    assert len(said) == 9
    assert said["movie_rating_report"] == ["Alpha II AverageRating: 3.33 (TotalRatings: 3)", "Beta AverageRating: 4.00 (TotalRatings: 1)",
                                           "Delta AverageRating: 5.00 (TotalRatings: 6)"]
    assert said["occupation_rating_report"] == ["editor - TotalRatings: 10, AverageRating: 4.30"]
    assert spark.read.text(f"{tmp_path}/reports/movie_rating_report").count() == 3


@pytest.mark.parametrize("links", [40, 90])
def test_connected_members_match_merging_groups_one_by_one(spark, links):
    rng = random.Random(links)
    pairs = [(rng.randint(0, 60), f"t{rng.randint(0, 70)}") for _ in range(links)] + [(100 + i + k, f"chain{i}") for i in range(50) for k in (0, 1)]
    rng.shuffle(pairs)
    groups: list[set] = []
    for title in {t for _, t in pairs}:
        new = {m for m, t in pairs if t == title}
        touching = [g for g in groups if g & new]
        groups = [g for g in groups if not g & new] + [new.union(*touching)]
    got = {(r.m, r.smallest) for r in smallest_reachable(spark.createDataFrame(pairs, "m long, t string"), "m", "t").collect()}
    assert got == {(m, min(g)) for g in groups for m in g}
