"""Bounded-memory frequent-item summaries (Misra-Gries), merged across partitions.

Each partition folds its Arrow batches into at most ``capacity`` counters: the
batch's exact counts are added, and when more than ``capacity`` items remain
the (capacity+1)-th largest counter is subtracted from all and only the
``capacity`` largest are kept, at 0 or more. So equal counts never empty a summary. Summaries are mergeable by addition, so the partition
summaries are combined with an ordinary grouped sum. Every estimate is a lower
bound on the true count and falls short by at most N / (capacity + 1) for N
input rows, whatever the skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fold(batch_counts: pd.Series, summary: pd.Series, capacity: int) -> pd.Series:
    summary = summary.add(batch_counts, fill_value=0)
    if len(summary) > capacity:
        largest = summary.nlargest(capacity + 1)
        summary = largest.iloc[:capacity] - largest.iloc[-1]
    return summary


def frequent_items(df: DataFrame, item: str, capacity: int, count_name: str = "approx_count") -> DataFrame:
    """One row per surviving item with its estimated count (never over the true count)."""
    item_type = df.schema[item].dataType.simpleString()

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            summary = _fold(pdf[item].value_counts(), summary, capacity)
        yield pd.DataFrame({item: summary.index, "_count": summary.to_numpy(dtype="int64")})

    partial = df.select(item).filter(F.col(item).isNotNull()).mapInPandas(
        summarize, f"{item} {item_type}, _count long")
    return partial.groupBy(item).agg(F.sum("_count").cast("long").alias(count_name))
