"""Jobs and the corpus pipeline on small tables made up for the tests, and models against plain sums."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marquee.llm import jobs, language, quality
from marquee.llm.frames import saved

GOOD, BAD = ["river", "stone", "walks", "quiet", "garden", "letter", "winter", "bread"], ["BUY!!!", "CHEAP!!", "$$$", "CLICK!!!"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(600):
        good = i % 4 > 0
        text = " ".join(f"{w}{rng.randint(0, 99)}" if good else w for w in rng.choices(GOOD if good else BAD, k=60))
        rows.append((i, text, "aa" if good else "bb"))
        labels.append((i, int(good), 0))
    shared = "this line stands in a good many of the documents"
    near = " ".join(f"{rng.choice(GOOD)}{k}" for k in range(200))
    rows += [(1000 + i, f"{' '.join(rng.choices(GOOD, k=50))}{i}\n{shared}\n{i}", "aa") for i in range(6)]
    rows += [(2000 + i, near.replace("7 ", f"{i}x ", 1), "aa") for i in range(4)]
    rows += [(3000, " ".join(rng.choices(GOOD, k=50)) + " password=abcdefghijklmnop", "aa"), (3001, "", "aa"), (3002, None, None)]
    base = str(tmp_path_factory.mktemp("tables"))
    (spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit("web"))
     .withColumn("n_chars", F.length("text").cast("long")).write.parquet(f"{base}/documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_folds_and_thresholds(spark, folder):
    languages = jobs.document_languages(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in languages) and len(languages) == 613
    assert {r.doc_id: r.lang_pred for r in languages if r.doc_id < 600} == {i: "aa" if i % 4 else "bb" for i in range(600)}
    assert {r.lang_pred for r in languages if r.doc_id > 3000} == {"und"}
    scored = jobs.document_quality(spark, folder).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in scored)
    assert {r.doc_id: r.predicted for r in scored if r.doc_id < 600} == {i: int(i % 4 > 0) for i in range(600)}


def test_packed_ids_are_those_of_the_tokenizer(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    for r in jobs.packed_documents(spark, folder).collect():
        ids = [*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 1][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes()) and len(ids) == r.length


def test_each_stage_of_the_pipeline_takes_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "stage")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(r.n_chars == len(r.text) for r in docs.collect() if r.text is not None)
    good = {i for i in range(600) if i % 4}
    assert good <= set(kept["quality classifier"]) and not set(kept["quality classifier"]) & (set(range(600)) - good)
    assert [i for i in range(1000, 1006) if "stands in a good many" in kept["line dedup"][i]] == [1005]
    assert set(kept["near dedup"]) & set(range(2000, 2004)) == {2000} and good <= set(kept["near dedup"])
    assert kept["secret scans"][3000].endswith(" [assign]")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert max(r.length for r in packed) <= 4096 and sum(r.length for r in packed) > 60 * len(good)


def test_language_scores_match_a_plain_forward_pass():
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 256, (3, language.WINDOW)).astype(np.uint8)
    model = language.train(windows, np.array([0, 1, 1]), ["aa", "bb"], steps=5)
    for window, found in zip(windows, model.log_probabilities(windows)):
        seen = [model.bytes[window[at:at + 4]].ravel() for at in range(language.WINDOW - 3)]
        strongest = [max(0.0, max(float(x @ column) for x in seen) + float(b)) for column, b in zip(model.filters.T, model.bias)]
        scores = [sum(s * float(w) for s, w in zip(strongest, column)) + float(o) for column, o in zip(model.weights.T, model.offsets)]
        assert found == pytest.approx([s - np.log(np.exp(scores).sum()) for s in scores], abs=1e-4)


def test_quality_scores_match_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    model = quality.QualityModel((), 0.3, rng.normal(size=(50, 9)))
    features, values, offsets = rng.permutation(50)[:12], rng.normal(size=12), np.array([0, 5, 12])
    for k, found in enumerate(model.sums(features, values, offsets)[0]):
        mine = range(offsets[k], offsets[k + 1])
        pairs = sum(values[i] * values[j] * (model.weights[features[i], 1:] @ model.weights[features[j], 1:]) for i in mine for j in mine if i < j)
        assert found == pytest.approx(0.3 + sum(values[i] * model.weights[features[i], 0] for i in mine) + pairs)


def test_stages_on_odd_rows_and_empty_tables(spark, folder):
    text = " ".join(GOOD * 5)
    rows = [(1, None, None, None, None), (2, "", "aa", "web", 0), (3, text, "aa", "web", 5), (3, text, "aa", "web", 5),
            (None, text, None, None, None), (None, None, None, None, None), (4, f"{text} password=abcdefghijklmnop", "aa", "web", None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        kept[name] = stage(spark, spark.createDataFrame(rows, schema), folder)
        assert stage(spark, spark.createDataFrame([], schema), folder).count() == 0
    kept = {name: sorted(((r.doc_id, r.text) for r in df.collect()), key=repr) if "text" in df.columns else df.collect() for name, df in kept.items()}
    assert {3, None} <= {i for i, _ in kept["quality classifier"]} and kept["quality classifier"].count((3, text)) == 2
    assert len(kept["line dedup"]) == len(kept["secret scans"]) == 7
    assert sorted(i or 0 for i, _ in kept["near dedup"]) == [0, 1, 2, 3]
    assert (1, None) in kept["secret scans"] and (1, "") in kept["line dedup"]
    assert sum(r.length for r in kept["best-fit packing"]) > 7
