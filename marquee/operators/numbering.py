"""Consecutive row positions over a global order, computed without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order, sorted inside each
partition, numbered locally and written to shared storage. Range boundaries are
sampled anew whenever a plan runs, so counting and numbering must read the same
written rows. The per-partition counts (one row per
partition, so their size is bounded by the partition count, not the data) are
turned into offsets that are broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import materialize, new_run_dir

_PART_SHIFT = 33  # monotonically_increasing_id() keeps the partition id above bit 33


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    if partitions is None:
        setting = spark.conf.get("spark.sql.shuffle.partitions")
        partitions = int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism
    n = partitions
    ranged = materialize(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_rid", _PART_SHIFT))
        .withColumn("_local", F.col("_rid") - F.shiftleft(F.col("_part"), _PART_SHIFT)),
        new_run_dir(spark, "numbered"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_part", "_offset"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
            .drop("_rid", "_part", "_local", "_offset"))
