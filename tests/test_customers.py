"""Customer values and country names against plain versions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.ranks import rows_below
from marquee.plans.customers import buyer_country_cleanup, category_purchase_sequences, customer_value_scores, plain_name
from marquee.sources.tables import BUYERS, ORDER_LINES, PRODUCTS, PURCHASES


def test_scores_count_the_customers_who_are_worse(spark):
    rng = random.Random(1)
    rows = [(f"s{i}", rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 0.0, 5.25, round(rng.random() * 100, 2)]),
             dt.datetime(2024, 1, 1, 23, 59) + dt.timedelta(hours=rng.randint(0, 300))) for i in range(300)]
    odd = [(None, 1, 1.0, dt.datetime(2025, 1, 1)), ("none", 0, None, dt.datetime(2025, 1, 1)), ("never", 2, 3.0, None)]
    spend = spark.createDataFrame(rows + odd, "subscriber_id string, orders long, revenue double, last_order_at timestamp_ntz")
    latest = max(r[3].date() for r in rows)

    def score(values: list, mine) -> int:
        return int(1 + 5 * sum(v < mine for v in values) // len(values))

    days, orders, revenue = ([f(r) for r in rows] for f in (lambda r: r[3].date(), lambda r: r[1], lambda r: r[2] or 0.0))
    expected = {(r[0], (latest - r[3].date()).days, r[1], r[2] or 0.0, score(days, r[3].date()), score(orders, r[1]), score(revenue, r[2] or 0.0))
                for r in rows}
    assert {tuple(r) for r in customer_value_scores(spend).collect()} == expected
    assert customer_value_scores(spend.limit(0)).count() == 0


def test_rows_below_counts_ties_once_and_nulls_first(spark):
    rng = random.Random(2)
    values = [rng.choice([None, *range(40)]) for _ in range(3000)]
    got = {r["v"]: r["below"] for r in rows_below(spark.createDataFrame([(v,) for v in values], "v int").repartition(7), "v").collect()}
    keys = [(v is not None, v or 0) for v in values]
    assert got == {v: sum(k < (v is not None, v or 0) for k in keys) for v in set(values)}


SPELLINGS = {" Türkiye ": 3, "türkiye": 4, "TURKIYE": 3, "TURKİYE": 1, "Türkiye": 1, "Turkey": 2, "España": 2, "espana\u00a0": 2, "Espan\u0303a": 1,
             None: 2, "": 1, " \t": 3, "ΕΛΛΆΣ": 1, "ελλας": 1}


def test_spellings_of_one_country_share_its_most_frequent_one(spark):
    buyers = spark.createDataFrame([(s,) for s, n in SPELLINGS.items() for _ in range(n)], "customer_country string")
    got = {r.customer_country: (r.canonical_country, r.spelling_rows, r.country_rows) for r in buyer_country_cleanup(buyers).collect()}
    assert {s: row[1] for s, row in got.items()} == SPELLINGS
    for name in (" Türkiye ", "türkiye", "TURKIYE", "TURKİYE", "Türkiye"):
        assert got[name][::2] == ("Türkiye", 12)  # four without blanks, as often as the lower-case one, but first in binary order
    assert {got[s][::2] for s in ("España", "espana\u00a0", "Espan\u0303a")} == {("España", 5)}
    assert got["Turkey"][::2] == ("Turkey", 2) and got["ΕΛΛΆΣ"][::2] == got["ελλας"][::2]
    assert {got[s][::2] for s in (None, "", " \t")} == {(None, 6)}


def test_changed_spellings_keep_their_country(spark, data_root):
    buyers = spark.read.parquet(os.path.join(data_root, "odd", "buyers.parquet"))
    rows = jobs.buyer_country_cleanup(spark, os.path.join(data_root, "odd")).collect()
    assert sum(r.spelling_rows for r in rows) == buyers.count()
    known = {r.customer_country for r in rows if r.canonical_country}
    changed = [(s, t) for s in known for t in (s.lower(), f" {s}\t", plain_name(s))]
    both = buyers.select("customer_country").union(spark.createDataFrame([(t,) for _, t in changed], "c string"))
    found = {r.customer_country: r.canonical_country for r in buyer_country_cleanup(both).collect()}
    assert all(found[s] == found[t] for s, t in changed)
    groups = Counter(plain_name(s) for s in known)
    assert len({found[s] for s in known}) == len(groups)


def test_sequences_are_those_of_trying_all(spark):
    rng = random.Random(5)
    day = dt.datetime(2024, 1, 1)
    products = [("pa", "a"), ("pb", "b"), ("pc", "c"), ("pn", None)]
    buyers = [(f"t{i}", rng.choice([None, *(f"s{k}" for k in range(12))]), None) for i in range(60)]
    purchases = [(f"o{i}", rng.choice([None, *(f"t{k}" for k in range(60))]), rng.choice([None, *(day + dt.timedelta(days=k) for k in range(9))]), "x")
                 for i in range(90)]
    lines = [(f"o{rng.randint(0, 95)}", 1, rng.choice(["pa", "pa", "pb", "pc", "pn", "px", None]), "s", 1.0, 1.0) for _ in range(150)]
    category = dict(products)
    history = {}
    for trx, subscriber, _ in buyers:
        for order, by, at, _ in purchases:
            for line in lines:
                if subscriber and by == trx and at and line[0] == order and category.get(line[2]):
                    history.setdefault(subscriber, set()).add((at, category[line[2]]))

    def follows(bought: set, sequence: tuple) -> bool:
        last = dt.datetime.min
        for wanted in sequence:
            last = min((at for at, name in bought if name == wanted and at > last), default=None)
            if last is None:
                return False
        return True

    def count(sequence: tuple) -> int:
        return sum(follows(bought, sequence) for bought in history.values())

    for share in (0.005, 0.3):
        expected, level = {}, [(name,) for name in "abc"]
        while level:
            level = [(*s, name) for s in level for name in "abc" if count((*s, name)) >= max(2, share * len(history))]
            expected |= {s: (len(s), count(s), count(s) / count(s[:-1])) for s in level}
        tables = [spark.createDataFrame(rows * 2, schema) for rows, schema in ((buyers, BUYERS), (purchases, PURCHASES), (lines, ORDER_LINES))]
        got = category_purchase_sequences(*tables, spark.createDataFrame(products, PRODUCTS), share=share).collect()
        assert {tuple(r.categories): (r.length, r.customers, r.next_share) for r in got} == expected and len(expected) > 5
    assert category_purchase_sequences(*(t.limit(0) for t in tables), spark.createDataFrame(products, PRODUCTS)).count() == 0
