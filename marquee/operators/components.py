"""Which members hang together through the groups they share, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import join_hot_key
from marquee.sources.storage import materialize, new_run_dir


def smallest_reachable(pairs: DataFrame, member: str, group: str) -> DataFrame:
    """(member, smallest) for each member: the smallest one it is connected to through shared groups.

    Every member of a group is linked to the group's smallest only, so a large group costs one
    link for each member. A pass gives each member the smallest label next to it and then that
    label's own label, so the number of passes grows with the logarithm of the longest chain.
    """
    spark = pairs.sparkSession

    def written(df: DataFrame) -> DataFrame:
        return materialize(df, new_run_dir(spark, "connected"))

    pairs = written(pairs.select(member, group).distinct())
    links = join_hot_key(pairs, pairs.groupBy(group).agg(F.min(member).alias("to")), group, [member]).select(F.col(member).alias("from"), "to")
    links = written(links.union(links.select("to", "from")).distinct())  # each member is linked to itself, too
    labels = written(links.groupBy("from").agg(F.min("to").alias("label")))
    while True:
        near = links.join(labels.select(F.col("from").alias("to"), "label"), "to").groupBy("from").agg(F.min("label").alias("near"))
        far = labels.select(F.col("from").alias("near"), F.col("label").alias("far"))
        step = written(near.join(far, "near").join(labels, "from").select("from", F.least("near", "far").alias("label"), F.col("label").alias("old")))
        labels = step.select("from", "label")
        if step.filter("label <> old").isEmpty():
            return labels.select(F.col("from").alias(member), F.col("label").alias("smallest"))
