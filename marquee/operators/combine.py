"""Combine one-row results computed from different tables into one row, without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_rows(*parts: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row DataFrames (distinct names).

    Each part is padded with typed nulls to the full set of columns, the parts
    are stacked with UNION ALL, and one ``max`` per column (which skips the
    padding nulls) folds them into a single row. No join, and so no cross
    product, is planned; every column keeps its own type.
    """
    fields = [f for p in parts for f in p.schema.fields]
    names = [f.name for f in fields]
    if len(set(names)) != len(names):
        raise ValueError(f"column names repeat across parts: {names}")
    padded = []
    for p in parts:
        own = set(p.columns)
        padded.append(p.select(*[F.col(f.name) if f.name in own
                                 else F.lit(None).cast(f.dataType).alias(f.name) for f in fields]))
    stacked = reduce(lambda a, b: a.unionByName(b), padded)
    return stacked.agg(*[F.max(n).alias(n) for n in names])
