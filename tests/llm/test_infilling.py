"""Filling in the middle: against a plain version of the same rules, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import infilling, jobs

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text: str) -> tuple:
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    units = UNIT.findall(text)
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    bits = ["a", "word", "é", "你好", "😀", " ", "  ", "\n", "\t", "\x0b", " ", "\x1f", "<", "S>", "<P"]
    texts = [None, "", " ", "\n\n", "x", "<P>", "ends with <M>", "one two", "one two", "y" * 70000, "ab " * 60000, "a " * 40000]
    texts += ["".join(rng.choices(bits, k=rng.randint(1, 60))) for _ in range(500)]
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)] + [(None, "no id at all", 7, None), (5, "same id", 7, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, N int, fim_row string").withColumn("copy", F.col("text"))


def test_texts_are_cut_as_by_a_plain_version(docs):
    got = infilling.fill_in_middle(docs).withColumn("back", infilling.restored(F.col("text"), F.col("form"))).collect()
    assert len(got) == docs.count() and {r.form for r in got} == {"plain", "spm", "psm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) == plain_version(r.doc_id, r.copy or "")
        assert r.back == (r.copy or "")
    assert "fim_row" in got[0].__fields__ and "N" not in got[0].__fields__


def test_boundary_sets_select_every_position():
    rng = np.random.default_rng(0)
    few = np.sort(rng.choice(1 << 16, 50, replace=False))
    many = np.sort(rng.choice(1 << 16, 30000, replace=False)) + (1 << 16)
    solid = np.arange(5 << 16, (5 << 16) + 65536)
    positions = np.concatenate([few, many, solid])
    found = infilling.BoundarySet(positions)
    assert [type(c).__name__ for c in found.containers] == ["ArrayContainer", "BitmapContainer", "RunContainer"]
    ranks = rng.permutation(len(positions))
    assert (found.select(ranks) == positions[ranks]).all()


def test_digests_and_empty_tables(spark, docs, tmp_path):
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.infilled_documents(spark, str(tmp_path)).collect()
    rows = {(r.doc_id, r.text or "") for r in docs.collect()}
    expected = {(i, *plain_version(i, t)[:4], *(hashlib.sha256(x.encode()).hexdigest() for x in (plain_version(i, t)[4], t))) for i, t in rows}
    assert {tuple(r) for r in got} == expected
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
