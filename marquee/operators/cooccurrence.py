"""Co-occurrence counts of items across baskets.

Baskets with the same items are counted first, so a combination that many baskets share
is paired once. The pairs of each distinct basket then add up by their counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(baskets: DataFrame, items: str, count_name: str = "baskets") -> DataFrame:
    """Number of baskets holding both items, per unordered pair (item_a < item_b).

    ``items`` is an array column of distinct, non-null items per basket row.
    """
    same = baskets.groupBy(F.array_sort(items).alias("items")).agg(F.count(F.lit(1)).alias("_n"))
    first = same.filter(F.size("items") > 1).select("_n", "items", F.explode("items").alias("item_a"))
    pairs = first.select("_n", "item_a", F.explode(F.filter("items", lambda x: x > F.col("item_a"))).alias("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.sum("_n").cast("long").alias(count_name))
