"""The operators on texts and vectors, bound to a folder of tables.

Each job is a function of (spark, base_dir) that reads ``<base_dir>/<table>.parquet``
and returns figures and digests by which a run can be checked; the operators themselves
return texts, spans and tokens. Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (byte_pairs, chat, infilling, language, lines, near_text, neighbours, packing, passages,
                         quality, ranking, secrets, vectors)
from marquee.sources.tables import table_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` folds, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, from a model fitted on two thirds of them."""
    docs = table(spark, base_dir, "documents").withColumn("held_out", _fold(3, 1))
    model = language.fit(docs.filter("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document holds credentials, and how many of the three plain kinds."""
    found = secrets.scan(table(spark, base_dir, "documents").select("doc_id", "text"))
    plain = ("assign", "access", "hex")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in plain]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(of(*plain)), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of what a parser reads back from each formatted conversation, and of the text under its loss mask."""
    back = chat.format_conversations(turns).withColumn("turns", chat.parse(F.col("formatted")))
    loss = chat.loss_text(F.col("formatted"), F.col("loss_spans"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of what it keeps."""
    kept = lines.drop_shared_lines(table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of each piece of each document in sequences of 4096 tokens."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    pieces, places = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return (pieces.select("row", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
            .join(places, "row").drop("row"))


def byte_pair_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the bytes decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = byte_pairs.encode(table(spark, base_dir, "documents").select("doc_id", "text"), ranks)
    return byte_pairs.decode(tokens, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return neighbours.nearest_neighbours(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_text.near_duplicates(table(spark, base_dir, "documents"), words=2)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, from a model fitted on four fifths of the labels."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "n_chars").withColumn("held_out", _fold(5, 0))
    labelled = docs.filter("not held_out").join(table(spark, base_dir, "labels").select("doc_id", "quality"), "doc_id")
    scored = quality.score(docs, quality.fit(labelled, metadata=["n_chars"]))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors that point the same way."""
    return vectors.near_duplicate_vectors(table(spark, base_dir, "embeddings"))


def infilled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document rearranged for filling in its middle, and of the text rebuilt from that."""
    docs = infilling.fill_in_middle(table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(infilling.restored(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document stand in an earlier one, and a digest of those that stay."""
    kept = passages.drop_repeated_passages(table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return ranking.search(ranking.build_index(table(spark, base_dir, "documents")), table(spark, base_dir, "benchmark"))
