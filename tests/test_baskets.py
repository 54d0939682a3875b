"""Category sets mined by FP-growth equal a brute-force count over the baskets."""

from __future__ import annotations

import math
import os
from collections import Counter
from itertools import combinations

import pytest

from marquee.plans import commerce
from marquee.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_category_sets_match_brute_force(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    baskets = [tuple(r.categories) for r in commerce.order_baskets(t.order_lines, t.products).collect()]
    need = math.ceil(0.005 * len(baskets) - 1e-9)
    counts: Counter = Counter()
    for b in baskets:
        for size in range(1, len(b) + 1):
            for s in combinations(sorted(b), size):
                counts[s] += 1
    want = {s: c for s, c in counts.items() if c >= need}
    got = {tuple(r.categories): (r.size, r.orders)
           for r in commerce.frequent_category_sets(t.order_lines, t.products).collect()}
    assert {s: c for s, (_, c) in got.items()} == want
    assert all(size == len(s) for s, (size, _) in got.items())
