"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``links`` (a, b): the smallest node it can reach.

    Every pass gives each node the smallest label among its neighbours and then the
    label of that label, so labels travel twice as far each time and the passes grow
    with the logarithm of the longest path. Each pass is two joins and a map-side
    combined minimum, written to shared storage. Null ends and loops are left out.
    """
    links = links.filter("a <> b").select("a", "b")
    edges = saved(links.union(links.select("b", "a")).distinct(), "links")
    labels = saved(edges.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.col("node")).alias("component")), "labels")
    while True:
        near = (edges.join(labels, F.col("b") == F.col("node")).groupBy("a")
                .agg(F.min("component").alias("nearest")))
        best = (labels.join(near, F.col("node") == F.col("a"))
                .select("node", F.col("component").alias("old"),
                        F.least("component", "nearest").alias("via")))
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        step = saved(best.join(further, "via")
                     .select("node", F.least("via", "far").alias("component"), "old"), "labels")
        labels = step.select("node", "component")
        if step.filter("component <> old").isEmpty():
            return labels
