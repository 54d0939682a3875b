"""From raw documents to packed training sequences.

The stages run in the order of ``STAGES``. Each takes (spark, docs, base_dir), where docs
is what the stage before it kept, and returns a DataFrame that is written as Parquet and
read again for the next stage. All but the last return the columns of documents. An empty
table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import lines, near_text, packing, quality, secrets
from marquee.llm.frames import saved
from marquee.llm.jobs import table, tokenizer_file


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose chance of being labelled good is 0.3 or more.

    A null text counts as empty, and repeated rows get the same score. Without a labelled
    document there is no model, and all stay.
    """
    labelled = docs.join(table(spark, base_dir, "labels").select("doc_id", "quality"), "doc_id")
    scored = quality.score(docs, quality.fit(labelled, metadata=["n_chars"]), keep_text=True)
    return scored.filter("score >= 0.3").select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the long lines that a later document has too, if five or more have them.

    A null text comes back empty. Repeated rows count as one document and all stay.
    """
    return _like(docs, lines.drop_shared_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares most runs of five words.

    Texts without words are alike to none and stay, once for each id. Of repeated rows one stays.
    """
    return near_text.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with credentials replaced by their kind in brackets; a null text stays null."""
    return _like(docs, secrets.scan(docs, redacted=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Training sequences of at most 4096 tokens, as unsigned 16-bit ids, with the ids of their documents.

    A null or empty text is an end mark alone. Repeated rows are packed each.
    """
    return packing.sequences(*packing.pack_documents(
        docs.select("doc_id", "text"), tokenizer_file("word_bpe_49k.json"), id_bytes=2))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
