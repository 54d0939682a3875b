"""Totals over all earlier rows of a key, balanced by volume rather than by key.

A window over all rows of a key would put a hot key into one task. Instead the rows are
range-partitioned by key and time, so a hot key takes as many partitions as its volume
needs. Totals are summed up inside each partition, and a key that goes on from earlier
partitions gets their totals added: at most one key for each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.storage import materialize, new_run_dir


def totals_before(df: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add ``rows_before`` and ``sum_before`` over the rows with the same key and a strictly smaller time.

    ``time`` is a whole number. Rows of one key and time always share a partition. The rows
    are written once, as range boundaries are sampled anew whenever a plan runs.
    """
    dealt = materialize(df.repartitionByRange(key, time).withColumn("_part", F.spark_partition_id()), new_run_dir(df.sparkSession, "dealt"))
    inside = Window.partitionBy("_part", key).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum"))
               .select(key, "_part", F.sum("_n").over(before).alias("_rows"), F.sum("_sum").over(before).alias("_carried"))
               .filter("_rows > 0"))
    counted = dealt.withColumn("_n", F.count(F.lit(1)).over(inside)).withColumn("_sum", F.sum(value).over(inside))
    # A key can only go on from an earlier partition at the start of one, so there are no more rows than partitions.
    return (counted.join(F.broadcast(carried), [key, "_part"], "left")
            .select(*df.columns, (F.col("_n") + F.coalesce("_rows", F.lit(0))).alias("rows_before"),
                    F.when(F.col("_sum").isNotNull() | F.col("_carried").isNotNull(),
                           F.coalesce("_sum", F.lit(0)) + F.coalesce("_carried", F.lit(0))).alias("sum_before")))
