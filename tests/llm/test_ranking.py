"""Ranked search against scoring every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from marquee.llm import jobs, ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(FOLD))


def plain_version(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None and terms(text)]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    result = set()
    for query, text in queries:
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * total // length
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in terms(text) if t in c), i))
        result |= {(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1) if score}
    return result


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(2000)] + ["É", "é", "你好", "A1", "a1", "ſ"]
    odds = [1 / (i + 1) for i in range(len(words))]
    docs = [(3 * i, rng.choice([" ", "-", "\n"]).join(rng.choices(words, odds, k=rng.randint(1, 300)))) for i in range(1500)]
    docs += [(7 * i + 1, docs[5][1]) for i in range(700)] + [(-1, None), (-2, ""), (-3, " !"), (None, "w1 w2"), (-4, "w3 " * 70000), (-5, "w4")]
    rng.shuffle(docs)
    queries = [(i, " ".join(rng.choices(words, odds if i % 2 else None, k=rng.randint(1, 30)))) for i in range(40)]
    return docs, queries + [(50, None), (51, "nothing_has_this"), (52, docs[5][1]), (53, "w0"), (54, "w0 w0 W0 w1")]


@pytest.mark.parametrize("queries_at_once, shard, k", [(200, 1 << 23, 10), (7, 20_000, 3)])
def test_the_best_documents_are_those_of_scoring_all(spark, monkeypatch, rows, queries_at_once, shard, k):
    monkeypatch.setattr(ranking, "_QUERIES", queries_at_once)
    monkeypatch.setattr(ranking, "_SHARD_BYTES", shard)
    docs, queries = rows
    index = ranking.build_index(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, term int"))
    got = ranking.search(index, spark.createDataFrame([*queries, queries[0]], "item_id long, text string"), k=k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == plain_version(docs, queries, k)


def test_blocks_below_the_score_to_beat_are_not_read(monkeypatch):
    rng = np.random.default_rng(0)
    lengths = np.full(20_000, 100)
    rare, common = np.arange(0, 20_000, 1900), np.arange(20_000)
    read = []
    right = ranking.Postings.read
    monkeypatch.setattr(ranking.Postings, "read", lambda self, chosen=slice(None): read.append(len(self.last[chosen])) or right(self, chosen))

    def postings(documents: np.ndarray, weight: int) -> ranking.Postings:
        times = rng.integers(1, 4, len(documents))
        row = ranking._compressed(np.zeros(len(documents), np.int64), documents, times, lengths)
        return ranking.Postings(row["heads"][0].as_py(), row["data"][0].as_py(), len(documents), weight, lengths, lambda n: n)

    found, _ = ranking.best_documents([(postings(rare, 9000), 1), (postings(common, 100), 1)], len(lengths), 10)
    assert set(found) < set(rare) and read[0] == 1 and read[1] <= len(rare) < 20_000 // 64


def test_job_and_empty_tables(spark, rows, tmp_path):
    docs, queries = rows
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(queries, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {tuple(r) for r in jobs.benchmark_search(spark, str(tmp_path)).collect()} == plain_version(docs, queries, 10)
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame(queries, "item_id long, text string")
    index = ranking.build_index(spark.createDataFrame(docs[:9], "doc_id long, text string"))
    assert ranking.search(ranking.build_index(none), some).count() == ranking.search(index, none).count() == 0
