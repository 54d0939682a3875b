"""Small helpers shared by the operators on texts and vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.storage import new_run_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII takes the much faster ``lower``."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, _UPPER, _UPPER.lower())))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    This cuts the lineage at a table that outlives lost executors, and lets several
    steps use one result.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_in_parts(rows: DataFrame, one: DataFrame, key: str, by: str, parts: int = 64) -> DataFrame:
    """Join ``rows`` with a side that has one row for each key, where a key may hold a large share of the rows.

    The rows of a key are dealt into parts by another column, and the one row is copied only
    to the parts that the key has. ``rows`` is read twice, so it should be a written table.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)))
    places = dealt.select(key, "_part").distinct().join(one, key)
    return dealt.join(places, [key, "_part"]).drop("_part")


def blocks(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes in ``column``; a longer row stands alone."""
    values = batch.column(column)
    width = 4 if pa.types.is_string(values.type) or pa.types.is_binary(values.type) else 8
    offsets = np.frombuffer(values.buffers()[1], f"<i{width}")[values.offset:values.offset + len(values) + 1]
    start = 0
    while start < len(values):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def map_texts(df: DataFrame, text: str, compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
              columns: str, drop: Sequence[str] = (), limit: int = 1 << 22) -> DataFrame:
    """Add ``columns`` (a DDL string), computed from batches of rows with bounded text.

    ``compute`` gets a batch and returns one array for each new column. A column of
    ``df`` that has the name of a new one, in either case, is replaced by it. Columns
    in ``drop`` reach ``compute`` but not the result.
    """
    new = T.StructType.fromDDL(columns)
    taken = {name.lower() for name in (*new.names, *drop)}
    kept = [field for field in df.schema if field.name.lower() not in taken]
    schema = T.StructType([*kept, *new])
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in blocks(whole, text, limit) if whole.num_rows else ():
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name) for name in names), *compute(batch)], [*names, *new.names])

    return df.mapInArrow(run, schema)
