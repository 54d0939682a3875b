"""Segments of raters: close to their own mean, none empty, on given and on made-up ratings."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from marquee.plans.segments import genre_profiles, segments
from marquee.sources.tables import Tables


def check(profiles: dict, rows: list, k: int = 8) -> float:
    """Each row's distance is right and hardly anyone is misplaced; returns the share of variance left."""
    assert {r.user_id for r in rows} == set(profiles) and len(rows) == len(profiles)
    points = np.array([profiles[r.user_id] for r in rows])
    own = np.array([r.segment for r in rows])
    assert set(own) <= set(range(k))
    means = np.array([points[own == s].mean(axis=0) if (own == s).any() else np.full(points.shape[1], 9.0) for s in range(k)])
    distances = np.linalg.norm(points[:, None] - means[None], axis=2)
    mine = distances[np.arange(len(own)), own]
    assert np.allclose(mine, [r.distance for r in rows], atol=1e-9)
    assert (distances.min(axis=1) < mine - 1e-9).mean() <= 0.01
    return float((mine ** 2).sum() / max(1e-12, ((points - points.mean(axis=0)) ** 2).sum()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_raters_are_divided_by_taste(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    found = genre_profiles(t.ratings, t.movies).cache()
    genres = defaultdict(Counter)
    for r in t.movies.filter("genres is not null").collect():
        genres[r.movie_id].update(r.genres.split("|"))
    names = sorted({g for c in genres.values() for g in c})
    counts = defaultdict(Counter)
    for r in t.ratings.collect():
        counts[r.user_id].update(genres.get(r.movie_id, {}))
    used = [g for g in names if any(c[g] for c in counts.values())]
    expected = {u: [c[g] / sum(c.values()) for g in used] for u, c in counts.items() if c}
    profiles = {r.user_id: r.profile for r in found.collect()}
    assert profiles.keys() == expected.keys() and all(profiles[u] == pytest.approx(expected[u]) for u in profiles)
    rows = segments(found).collect()
    assert check(profiles, rows) <= 0.85 and len({r.segment for r in rows}) == 8


@pytest.mark.parametrize("different", [1, 5, 8, 9])
def test_few_different_profiles(spark, different):
    rows = [(i, [1.0 * (i % different == g) for g in range(different)]) for i in range(10 * different)]
    rows += [(1000 + i, rows[0][1]) for i in range(500)]
    got = segments(spark.createDataFrame(rows, "user_id long, profile array<double>")).collect()
    check(dict(rows), got)
    assert len({r.segment for r in got}) == min(8, different)
    assert different > 8 or all(r.distance < 1e-9 for r in got)


def test_no_ratings_give_no_segments(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    assert segments(genre_profiles(t.ratings.limit(0), t.movies)).count() == 0
