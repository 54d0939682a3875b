"""Drop lines that many documents share, keeping each in one document only.

The hashes of lines seen so far lie in sorted runs on shared storage. Documents are
taken in batches, latest ids first. A batch's lines are merged against the runs; those
that no run holds are new, stay in the latest document of the batch, and are written as
a run of their own. Whenever enough runs of one level have gathered, they are merged
into one run of the next level, so there are few runs to look into.

Runs are bucketed by line, and each bucket is one sorted file. A lookup shuffles and
sorts the lines of the batch only, whatever the size of the runs.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.frames import ASCII_SPACE, ascii_lower, join_in_parts, saved
from marquee.sources.storage import new_run_dir

# Spark relies on the order of buckets that are one sorted file each. It takes a union of
# bucketed tables for bucketed, too, but then reads it otherwise, so that is off.
_BY_BUCKET = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true", "spark.sql.unionOutputPartitioning": "false"}


@contextmanager
def _by_bucket(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in _BY_BUCKET}
    try:
        for key, value in _BY_BUCKET.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _sorted_run(lines: DataFrame) -> DataFrame:
    """Write rows to shared storage, bucketed by line, each bucket as one sorted file."""
    spark = lines.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"line_run_{uuid.uuid4().hex}"
    with _by_bucket(spark):
        (lines.repartition(buckets, "line").write.format("parquet").bucketBy(buckets, "line").sortBy("line")
         .option("path", new_run_dir(spark, "run")).saveAsTable(name))
    run = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name goes: files under a given path stay
    return run


class LineRuns:
    """Rows (line, id) in sorted runs by level; ``fanout`` runs of a level make one of the next."""

    def __init__(self, fanout: int = 2):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows whose line is in no run."""
        for run in self.runs():
            # Spark may move an anti-join before an aggregation, and then all rows of a common line meet in one task
            seen = run.select("line", F.lit(True).alias("seen")).hint("merge")
            lines = lines.join(seen, "line", "left").filter("seen is null").drop("seen")
        return lines

    def add(self, lines: DataFrame) -> None:
        """Write rows with unseen lines as a new run, and compact the levels that are full."""
        run = _sorted_run(lines.select("line", "id"))
        for depth, level in enumerate(self.levels):
            level.append(run)
            if len(level) < self.fanout:
                return
            run = _sorted_run(functools.reduce(DataFrame.union, level))
            level.clear()
            if depth + 1 == len(self.levels):
                self.levels.append([])

    def merged(self) -> DataFrame:
        """All rows, as one run."""
        runs = self.runs()
        return runs[0] if len(runs) == 1 else _sorted_run(functools.reduce(DataFrame.union, runs))


def _line_hashes(text: Column, min_chars: int) -> Column:
    keys = F.transform(F.split(ascii_lower(text), "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= min_chars, F.xxhash64(key)))


def _without(lines: Column, dropped: Column) -> Column:
    """The lines at other positions than ``dropped`` (ascending, from 0), in one pass."""
    ends = F.concat(dropped, F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda at: at + 1))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                      min_docs: int = 5, batches: int = 4, batch_lines: int = 2_000_000_000) -> DataFrame:
    """Drop each line found in ``min_docs`` documents or more, except from the one with the largest id.

    Lines are compared without ASCII white space at their ends and with A-Z lower-cased;
    only those that then have ``min_chars`` characters are looked at. Returns all
    columns of ``docs``, the text without its dropped lines, ``n_lines`` (before) and
    ``n_dropped``; columns of these names are replaced. A null or empty text is one
    empty line and comes back empty.

    Documents without an id count as earlier than all others. Rows equal in id and text
    count as one document; rows that share an id but not the text are different
    documents, and all with the largest id keep the line. Lines and documents are told
    apart by 64-bit hashes.

    There are at least ``batches`` batches, and more if one would have over ``batch_lines``
    lines; the result does not depend on their number.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    document = F.xxhash64(F.col(id_col), text)
    lines = saved(docs.select(F.col(id_col).alias("id"), document.alias("document"),
                              F.posexplode(_line_hashes(text, min_chars)).alias("position", "line"))
                  .filter("line is not null"), "lines")
    often = (lines.groupBy("line").agg(F.countDistinct("document").alias("documents"))
             .filter(F.col("documents") >= min_docs).select("line"))
    shared = saved(join_in_parts(lines, often, "line", "document"), "shared")

    batches = max(batches, -(-shared.count() // batch_lines))
    shares = [k / batches for k in range(1, batches)]
    cuts = sorted(set(shared.agg(F.percentile_approx("id", shares)).first()[0] or []), reverse=True)
    kept = LineRuns()
    for low, high in zip([*cuts, None], [None, *cuts]):
        inside = F.lit(True) if low is None else F.col("id") > F.lit(low)
        if high is not None:
            inside = inside & (F.col("id") <= F.lit(high))
        if low is None:
            inside = inside | F.col("id").isNull()
        kept.add(kept.unseen(shared.filter(inside).groupBy("line").agg(F.max("id").alias("id"))))
    stays = kept.merged().select("line", F.col("id").alias("kept_id"))
    drops = (join_in_parts(shared, stays, "line", "document").filter(~F.col("id").eqNullSafe(F.col("kept_id")))
             .groupBy("document").agg(F.sort_array(F.collect_set("position")).alias("dropped")))

    others = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in (text_col.lower(), "n_lines", "n_dropped")]
    cut = F.split("text", "\n")
    return (docs.select(F.struct(*[c for c in docs.columns if c != text_col]).alias("row"), text.alias("text"),
                        document.alias("document"))
            .join(drops.hint("shuffle_hash"), "document", "left")
            .select(*others,
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(_without(cut, F.col("dropped")), "\n")).alias(text_col),
                    F.size(cut).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")))
