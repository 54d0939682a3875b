"""Inner equi-joins in the three shapes the analyses use.

Most joins leave the strategy to Spark: it broadcasts a side when its estimated size
is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both
sides. Adaptive execution splits a skewed partition only if both sides are
shuffled for the join; a side aggregated on the join key is not, so
:func:`join_hot_key` salts such joins and always shuffles them.
Dimensions such as users and movies grow with the data, so a broadcast hint
here would be unsafe at scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Attach dimension attributes to each fact row; null keys never match and a
    key listed twice in ``dim`` doubles its facts."""
    return fact.join(dim, key, "inner")


def join_hot_key(fact: DataFrame, dim: DataFrame, key: str, spread: Sequence[str], how: str = "inner",
                 salts: int = 8) -> DataFrame:
    """Join a side with one row per key, where one key may hold a large share of ``fact``.

    A key's facts are spread over ``salts`` parts by a hash of the columns ``spread``,
    and ``dim`` is repeated for each part. As both sides are then shuffled for this join,
    adaptive execution can split the parts further. The copies are never broadcast: Spark's
    estimate knows the size of the compressed files and not the number of copies, so a list
    of a million ids would pass for a small one and fill the driver's memory.
    """
    salted = fact.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salts)).cast("int"))
    repeated = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(repeated.hint("merge"), [key, "_salt"], how).drop("_salt")


def attach_labels(stats: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Attach a display label after aggregation; ``labels`` must have one row per key,
    so entities that share a label stay apart."""
    return stats.join(labels, key, "inner")


def join_chain(fact: DataFrame, steps: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Join ``fact`` to several dimensions in turn, each on its own key."""
    out = fact
    for dim, key in steps:
        out = out.join(dim, key, "inner")
    return out
