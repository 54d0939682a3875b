"""Near-duplicate vectors, and what all work on vectors shares.

A bounded sample is divided into cells by spherical k-means. Every vector goes to the
cell of its nearest centre, and as a visitor to each cell so close that a similar vector
may lie there. Cosines are then computed block by block inside cells.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.frames import saved

_BLOCK = 2000  # vectors on either side of a block comparison


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite part, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column as a matrix of doubles with rows of length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def spherical_kmeans(rows: np.ndarray, cells: int, passes: int = 10, seed: int = 0) -> np.ndarray:
    """Centres of length one, each the direction of the mean of the rows nearest to it."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(passes):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        sizes = np.sqrt(np.einsum("ij,ij->i", sums, sums))
        centres = np.where(sizes[:, None] > 1e-9, sums / np.maximum(sizes, 1e-9)[:, None], centres)
    return centres


def _centres(sample: pa.Array, cells: int) -> dict[int, np.ndarray]:
    """Centres for each length of vector in a sample, which share ``cells`` by their numbers of vectors."""
    lengths = pc.list_value_length(sample).to_numpy()
    found = {}
    for length, count in zip(*np.unique(lengths, return_counts=True)):
        rows = unit_rows(sample.filter(pa.array(lengths == length)))
        found[int(length)] = spherical_kmeans(rows, -(-cells * int(count) // len(sample)))
    return found


def _assign(vectors: DataFrame, centres: dict[int, np.ndarray], similarity: float, margin: float) -> DataFrame:
    """Rows (class, copies, vector, cell, home, visits), one for each cell that a vector belongs to or visits.

    ``home`` is the cell it belongs to. Its row there has all its cells as bits in ``visits``.
    Cells hold vectors of one length, which stands above the lower 32 bits of their numbers.
    A length without centres has one cell.
    """
    known = {length: (of, np.sqrt(np.maximum(0, 2 - 2 * of @ of.T))) for length, of in centres.items()}
    reach = margin * math.sqrt(2 - 2 * similarity)

    def place(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
        middles, apart = known.get(length, (np.zeros((1, length)), np.zeros((1, 1))))
        near = unit_rows(batch.column("vector")) @ middles.T
        own = near.argmax(axis=1)
        # the slack covers rounding, which for centres almost at one place exceeds their distance
        visits = near.max(axis=1, keepdims=True) - near <= reach * apart[own] + 1e-7
        rows, cells = np.nonzero(visits)
        taken = batch.take(pa.array(rows))
        bits = pa.array([row.tobytes() for row in np.packbits(visits, axis=1)], pa.binary())
        return pa.RecordBatch.from_arrays(
            [*taken.columns, pa.array(cells + (length << 32)), pa.array(own[rows] + (length << 32)),
             bits.take(pa.array(rows, mask=own[rows] != cells))], [*taken.schema.names, "cell", "home", "visits"])

    def run(batches):
        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector")).to_numpy()
            for length in np.unique(lengths):
                yield place(batch.filter(pa.array(lengths == length)), int(length))

    return vectors.mapInArrow(run, vectors.select("*", F.lit(0).cast("long").alias("cell"), F.lit(0).cast("long").alias("home"),
                                                  F.lit(None).cast("binary").alias("visits")).schema)


def _local_groups(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a block of links the smallest node that the block connects it to."""
    none = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns, none).min(axis=1, initial=none))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], none).min(axis=0, initial=none))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           similarity: float = 0.95, cell_rows: int = 1000, most_cells: int = 1024,
                           sample_rows: int = 20_000, margin: float = 0.5) -> DataFrame:
    """Group vectors whose cosine is ``similarity`` or more.

    Returns for each row: the id, ``n_links`` (other rows it is directly similar to),
    ``component_id`` (the smallest id it reaches) and ``kept`` (true for that id).

    The centres are learned from about ``sample_rows`` vectors. With a ``margin`` of 0.5 or
    more, at least one vector of each similar pair visits the other's cell, so that no link
    is missed; lower values visit fewer cells and miss links. Only vectors of one length are
    similar, and those without a direction (see ``usable``) have no links. Rows without an id
    take part but name no group; each row that repeats an id gets a row.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("class", F.when(usable(F.col("vector")), F.xxhash64("vector")))
    classes = saved(rows.filter("class is not null").groupBy("class")
                    .agg(F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")), "vectors")
    count = classes.count()
    if not count:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.filter(F.expr("pmod(class, 1000000)") < 1_000_000 * min(1.0, sample_rows / count)).select("vector").toArrow()
    sample = sample if len(sample) else classes.select("vector").limit(1).toArrow()
    centres = _centres(sample.column(0).combine_chunks(), min(most_cells, -(-count // cell_rows)))
    placed = saved(_assign(classes, centres, similarity, margin), "cells")
    blocks = placed.groupBy("cell").agg(F.ceil(F.count_if(F.expr("cell = home")) / _BLOCK).alias("high"),
                                        F.ceil(F.count(F.lit(1)) / _BLOCK).alias("wide")).filter("high > 0")
    dealt = placed.join(blocks, "cell").withColumn("deal", F.xxhash64("class", "cell"))
    owned = dealt.filter("cell = home").select(
        "class", "copies", "vector", "cell", "home", "visits", F.lit(True).alias("asks"),
        F.explode(F.expr("sequence(0L, wide - 1)")).alias("x"), F.expr("pmod(deal, high)").alias("y"))
    every = dealt.select(
        "class", "copies", "vector", "cell", "home", F.lit(None).cast("binary").alias("visits"), F.lit(False).alias("asks"),
        F.expr("pmod(deal, wide)").alias("x"), F.explode(F.expr("sequence(0L, high - 1)")).alias("y"))

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        names, copies = table.column("class").to_numpy(), table.column("copies").to_numpy()
        units = unit_rows(table.column("vector"))
        a, b = names[asks], names[~asks]
        linked = (units[asks] @ units[~asks].T >= similarity) & (a[:, None] != b)
        links = linked @ copies[~asks]
        some, other = linked.any(axis=1), linked.any(axis=0)
        linked = linked[some][:, other]
        of_a, of_b = _local_groups(linked, a[some], b[other])
        # A visitor counts its links at home; here it counts those to vectors that do not visit its home.
        visits = np.frombuffer(b"".join(table.column("visits").drop_null().to_pylist()), np.uint8)
        visits = np.unpackbits(visits.reshape(len(a), len(visits) // max(1, len(a))), axis=1).astype(bool)
        homes = table.column("home").to_numpy()[~asks][other] & 0xFFFFFFFF
        back = copies[asks][some] @ (linked & ~visits[some][:, homes])
        return pa.table({"class": np.concatenate([a[some], b[other]]), "towards": np.concatenate([of_a, of_b]),
                         "links": np.concatenate([links[some], back])})

    found = saved(owned.union(every).groupBy("cell", "x", "y").applyInArrow(
        compare, "class long, towards long, links long"), "found")
    groups = connected_components(found.select(F.col("class").alias("a"), F.col("towards").alias("b")))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    known = (classes.select("class", "copies").join(links, "class", "left")
             .join(groups, F.col("class") == F.col("node"), "left")
             .select("class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "class").alias("part")))
    named = rows.join(known, "class", "left")
    smallest = named.filter("part is not null").groupBy("part").agg(F.min("id").alias("component_id"))
    return (named.join(smallest, "part", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("part").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
            .select(F.col("id").alias(id_col), "n_links", "component_id",
                    F.col("id").eqNullSafe(F.col("component_id")).alias("kept")))
