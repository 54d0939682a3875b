"""How many rows have a smaller value, over a whole table, without a single-task window.

Equal values are counted together first. The distinct values are then range-partitioned and
summed up inside each partition, and the totals of the partitions before are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import materialize, new_run_dir


def rows_below(df: DataFrame, value: str) -> DataFrame:
    """(value, below) for each distinct value of a column: the rows with a strictly smaller one.

    Null counts as smaller than all others. The result is a written table with one row for
    each distinct value.
    """
    # Range boundaries are sampled anew whenever a plan runs, so all steps read one written table.
    counted = materialize(df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(F.col(value).asc_nulls_first())
                          .withColumn("_part", F.spark_partition_id()), new_run_dir(df.sparkSession, "counted"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    offsets = counted.groupBy("_part").agg(F.sum("_n").alias("_sum")).select("_part", F.sum("_sum").over(before).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    below = counted.withColumn("_inside", F.sum("_n").over(inside)).join(F.broadcast(offsets), "_part")
    return materialize(below.select(value, (F.coalesce("_inside", F.lit(0)) + F.coalesce("_offset", F.lit(0))).alias("below")),
                       new_run_dir(df.sparkSession, "below"))
