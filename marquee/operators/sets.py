"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_shards(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name: a line present in two shards counts twice."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
