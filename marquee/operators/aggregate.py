"""Grouped aggregations.

Each operator is one ``groupBy().agg()`` over built-in aggregate functions,
which Spark plans as a partial aggregate before the shuffle and a final one
after it: a hot key is combined on the map side, so it costs one row per map
partition in the exchange instead of all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.expressions import col_


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def mean_count_by(df: DataFrame, keys: str | Sequence[str], value: str = "rating",
                  mean_name: str = "avg_rating", count_name: str = "total_ratings") -> DataFrame:
    """Mean and row count of ``value`` per group (one key or a composite key)."""
    return df.groupBy(*_keys(keys)).agg(
        F.avg(value).alias(mean_name), F.count(F.lit(1)).alias(count_name))


def sum_count_by(df: DataFrame, keys: str | Sequence[str], value: str = "rating") -> DataFrame:
    """Partial state of a mean: the sum and count of ``value`` per group.

    Used to aggregate facts before they are fanned out by a join, so the join
    multiplies one row per group instead of every fact row.
    """
    return df.groupBy(*_keys(keys)).agg(
        F.sum(value).alias("value_sum"), F.count(F.lit(1)).alias("value_count"))


def pivot_mean(df: DataFrame, key: str | Sequence[str], cells: dict[str, Column],
               value: str = "rating", fill: float | None = None) -> DataFrame:
    """One mean column per listed category, in a single aggregation.

    ``cells`` maps each output column to the condition that puts a row in its
    category. Rows in no listed category get no column but still make their
    key's row appear. Empty cells are ``fill`` (null by default).
    Conditional aggregates plan one exchange, where ``pivot`` would plan two.
    """
    aggs = []
    for name, cond in cells.items():
        m = F.avg(F.when(cond, F.col(value)))
        if fill is not None:
            m = F.coalesce(m, F.lit(fill))
        aggs.append(m.alias(name))
    return df.groupBy(*_keys(key)).agg(*aggs)


def pivot_mean_from_sums(df: DataFrame, key: str | Sequence[str], cells: dict[str, Column],
                         total_name: str | None = None) -> DataFrame:
    """:func:`pivot_mean` over partial ``value_sum`` / ``value_count`` rows."""
    aggs = []
    for name, cond in cells.items():
        s = F.sum(F.when(cond, F.col("value_sum")))
        n = F.sum(F.when(cond, F.col("value_count")))
        aggs.append((s / n).alias(name))
    if total_name:
        aggs.append(F.sum("value_count").alias(total_name))
    return df.groupBy(*_keys(key)).agg(*aggs)


def mean_from_sums(df: DataFrame, keys: str | Sequence[str], mean_name: str = "avg_rating",
                   count_name: str = "total_ratings") -> DataFrame:
    """Combine partial ``value_sum`` / ``value_count`` rows into a mean and a count."""
    return df.groupBy(*_keys(keys)).agg(
        (F.sum("value_sum") / F.sum("value_count")).alias(mean_name),
        F.sum("value_count").cast("long").alias(count_name))


def count_by(df: DataFrame, keys: str | Sequence[str], col: str, name: str) -> DataFrame:
    """Non-null values of ``col`` per group, repeats counted; a group may show 0."""
    return df.groupBy(*_keys(keys)).agg(F.count(col).alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], value: Column, name: str) -> DataFrame:
    """Sum per group skipping nulls; a group with only nulls sums to null."""
    return df.groupBy(*_keys(keys)).agg(F.sum(value).alias(name))


def global_mean(df: DataFrame, value: str | Column, name: str) -> DataFrame:
    """Ungrouped mean: one row, null on empty input."""
    return df.agg(F.avg(value).alias(name))


def distinct_count(df: DataFrame, col: str, name: str) -> DataFrame:
    """Number of distinct values of ``col``, null counted as one value of its own."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias(name))


def dense_histogram(df: DataFrame, col: str, lo: int, hi: int, value_name: str,
                    count_name: str) -> DataFrame:
    """Frequency of every integer in [lo, hi], zeros included, as hi-lo+1 rows.

    The range side has a fixed number of rows, so it is broadcast; the counts
    are an ordinary grouped aggregate.
    """
    spark = df.sparkSession
    counts = df.filter(F.col(col).between(lo, hi)).groupBy(col).agg(
        F.count(F.lit(1)).alias(count_name))
    grid = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias(value_name))
    return (grid.join(F.broadcast(counts.withColumnRenamed(col, value_name)),
                      value_name, "left")
            .select(value_name, F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name)))


def one_row_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                    extra: Sequence[str] = (), count_name: str | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` columns (compared in
    order, binary string order, nulls lowest), carrying ``extra`` columns along.

    ``max(struct(...))`` is an ordinary aggregate, so repeated keys are resolved
    with map-side combining rather than by collecting a group.
    """
    fields = list(order) + [c for c in extra if c not in order]
    aggs = [F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*_keys(key)).agg(*aggs)
    cols = _keys(key) + [F.col("_best." + c).alias(c) for c in fields]
    if count_name:
        cols.append(count_name)
    return out.select(*cols)
