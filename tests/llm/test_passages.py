"""Repeated passages against comparing all windows, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import jobs, passages


def plain_version(rows: list[tuple], window: int) -> set[tuple]:
    split = [(i, (text or "").encode().split()) for i, text in rows]
    first: dict[tuple, int] = {}
    for i, words in split:
        for at in range(len(words) - window + 1):
            if i is not None:
                key = tuple(words[at:at + window])
                first[key] = min(i, first.get(key, i))
    result = set()
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at:at + window])] < i:
                gone.update(range(at, at + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        result.add((i, len(words), len(gone), kept))
    return result


def made_up(rng: random.Random) -> list[tuple]:
    words = [f"w{i}" for i in range(300)] + ["é", "W1", "\x1f", " x", "😀"]
    shared = [rng.choices(words, k=k) for k in (49, 50, 51, 70, 120)]
    texts = [None, "", " \n ", "one", "a " * 400, "a " * 130, "b a " * 90, " ".join(shared[4]), " ".join(shared[4]).upper()]
    for _ in range(80):
        parts = [rng.choices(words, k=rng.randint(0, 60))]
        for part in rng.choices(shared, k=rng.randint(0, 3)):
            cut = sorted(rng.choices(range(len(part) + 1), k=2)) if rng.random() < 0.5 else (0, len(part))
            parts += [part[slice(*cut)], rng.choices(words, k=rng.randint(0, 9))]
        texts.append(rng.choice(["  ", "\n", " "]).join(word for part in parts for word in part))
    base = rng.choices(words, k=200)
    texts += [" ".join(f"edit{rng.randint(0, 4)}" if k == i * 7 % 200 else w for k, w in enumerate(base)) for i in range(40)]
    texts += [" ".join(base)] * 3
    order = rng.sample(range(1000), len(texts))
    return list(zip(order, texts)) + [(None, " ".join(base)), (None, " ".join(shared[4])), (order[-1], " ".join(base)), (order[8], " ".join(base[:90]))]


@pytest.mark.parametrize("window, shard", [(50, 1000), (50, 20), (12, 300)])
def test_words_are_removed_as_by_comparing_all_windows(spark, monkeypatch, window, shard):
    monkeypatch.setattr(passages, "_SHARD", shard)
    rows = made_up(random.Random(window))
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in rows], "doc_id long, text string, N_words int, id string")
    got = passages.drop_repeated_passages(docs, window=window).collect()
    assert len(got) == len(rows) and set(got[0].__fields__) == {"doc_id", "id", "text", "n_words", "n_removed"}
    assert {(r.doc_id, r.n_words, r.n_removed, r.text) for r in got} == plain_version(rows, window)


def test_very_long_texts_and_empty_tables(spark):
    rng = random.Random(9)
    long = " ".join(str(rng.randint(0, 999)) for _ in range(300_000))
    docs = spark.createDataFrame([(1, "x" * 3_000_000), (2, long), (3, "new " + long)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed) for r in passages.drop_repeated_passages(docs).collect()}
    assert got == {1: (1, 0), 2: (300_000, 0), 3: (300_001, 300_000)}
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_digests(spark, tmp_path):
    rows = made_up(random.Random(2))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {tuple(r) for r in jobs.documents_without_repeated_passages(spark, str(tmp_path)).collect()}
    assert got == {(i, n, gone, hashlib.sha256(kept.encode()).hexdigest()) for i, n, gone, kept in plain_version(rows, 50)}
