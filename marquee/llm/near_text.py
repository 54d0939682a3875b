"""Near-duplicate texts: groups of documents whose shingle sets are alike.

Each text's set of word shingles is hashed once, and its smallest hashes (the
bottom-k sketch) are kept. The work then narrows in steps:

1. Texts with the same set form one class; only classes are compared.
2. Every run of three neighbouring values of a sketch has an inverted list of the
   classes that retain it. If at most a fifth of two joined sketches is not shared, some
   three neighbours in it must be, so such a pair meets in a list. For sets larger than
   the sketch that share is a sample; a pair at a similarity of 0.8 then misses all lists
   with odds below one in ten million. Values that many texts have do little harm, as
   unrelated texts hardly ever share three neighbours.
3. In each list all members are first compared with a few of them. These pairs are
   filtered by the estimate that the sketch of their union gives and confirmed on full
   sets. A large group of near copies becomes one component this way, at a few
   comparisons a member.
4. Members of a list that are still apart are compared on full sets, block by block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.frames import join_in_parts, map_texts, saved
from marquee.llm.shingles import shingle_sets

SKETCH = 48
_CENTRES = 4  # members of each list with which all others are compared first
_BLOCK = 1000  # sets on either side of a block comparison


def _sketches(docs: DataFrame, words: int, size: int) -> DataFrame:
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values, offsets = shingle_sets(batch.column("text"), words)
        counts = np.diff(offsets)
        sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        classes = [int.from_bytes(hashlib.blake2b(s, digest_size=8).digest(), "little", signed=True) for s in sets]
        kept = np.minimum(counts, size)
        inside = np.arange(len(values)) - np.repeat(offsets[:-1], counts) < size
        sketch = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept)), pa.int32()), pa.array(values[inside]))
        return [pa.array(counts, pa.int64()), pa.array(classes, pa.int64(), mask=counts == 0), sketch]

    return map_texts(docs, "text", compute, "n_shingles long, class long, sketch array<long>", drop=["text"])


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values, offsets = shingle_sets(batch.column("text"), words)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))]

    return map_texts(docs, "text", compute, "shingles array<long>", drop=["text"])


def _lists(classes: DataFrame) -> DataFrame:
    """Rows (class, n, centres): who is in a list with others, and a few members to compare it with."""
    def runs(length: int) -> Column:
        starts = F.expr(f"slice(sketch, 1, greatest(0, size(sketch) - {length - 1}))")
        return F.transform(starts, lambda _, i: F.xxhash64(*(F.col("sketch")[i + k] for k in range(length))))

    # Sets of four and five values can be similar without three common neighbours.
    keys = F.when(F.size("sketch") <= 5, F.concat(runs(2), runs(3))).otherwise(runs(3))
    listed = Window.partitionBy("run")
    members = listed.orderBy(F.xxhash64("class"), "class").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    centres = [F.nth_value(F.struct("class", "n"), k + 1).over(members) for k in range(_CENTRES)]
    return (classes.select("class", "n", F.explode(keys).alias("run"))
            .select("class", "n", F.array_compact(F.array(*centres)).alias("centres"))
            .filter(F.size("centres") > 1).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def side(name: str, column: str) -> DataFrame:
        return sets.select(F.col("class").alias(name), F.col(column).alias(f"of_{name}"))

    union = F.slice(F.sort_array(F.array_union("of_a", "of_b")), 1, size)
    both = F.size(F.array_intersect(union, F.array_intersect("of_a", "of_b")))
    likely = (pairs.join(side("a", "sketch"), "a").join(side("b", "sketch"), "b")
              .filter(2 * both >= F.size(union)).select("a", "b"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return (likely.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
            .filter(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def _missing_links(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between different parts of one crowd, given rows (centre, class, part).

    Every member outside its crowd's largest part is compared with all members. Both
    sides are dealt into blocks, so a task holds two blocks whatever the crowd's size.
    """
    parts = crowd.groupBy("centre", "part").agg(F.count(F.lit(1)).alias("rows"))
    crowds = (parts.groupBy("centre").agg(
        F.max_by("part", F.struct("rows", "part")).alias("main"), F.sum("rows").alias("all"), F.max("rows").alias("most"))
        .filter("all > most")
        .select("centre", "main", F.ceil(F.col("all") / _BLOCK).alias("wide"),
                F.ceil((F.col("all") - F.col("most")) / _BLOCK).alias("high")))
    placed = join_in_parts(crowd, crowds, "centre", "class").withColumn("deal", F.xxhash64("class", "centre"))
    every = placed.select("centre", "class", "part", F.lit(False).alias("outside"), F.expr("pmod(deal, wide)").alias("x"),
                          F.explode(F.expr("sequence(0L, high - 1)")).alias("y"))
    outside = placed.filter("part <> main").select(
        "centre", "class", "part", F.lit(True).alias("outside"), F.explode(F.expr("sequence(0L, wide - 1)")).alias("x"),
        F.expr("pmod(deal, high)").alias("y"))

    def compare(table: pa.Table) -> pa.Table:
        classes, parts = (table.column(c).to_numpy() for c in ("class", "part"))
        asks = table.column("outside").to_numpy()
        shingles = table.column("shingles").combine_chunks()
        sizes = shingles.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        _, codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
        there = np.flatnonzero(~asks)  # sets are never empty, so reduceat sums each one's own codes
        inside = codes[np.repeat(~asks, sizes)]
        cuts = np.cumsum(sizes[there]) - sizes[there]
        mine = np.zeros(len(codes), dtype=np.int64)
        found_a, found_b = [], []
        for i in np.flatnonzero(asks) if len(there) else ():
            own = codes[starts[i]:starts[i] + sizes[i]]
            mine[own] = 1
            common = np.add.reduceat(mine[inside], cuts)
            mine[own] = 0
            alike = there[(100 * common >= percent * (sizes[there] + sizes[i] - common)) & (parts[there] != parts[i])]
            _, first = np.unique(parts[alike], return_index=True)  # one link to a part connects it
            found_a += [classes[i]] * len(first)
            found_b += classes[alike[first]].tolist()
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    return (every.union(outside).join(sets.select("class", "shingles"), "class")
            .groupBy("centre", "x", "y").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, sketch: int = SKETCH) -> DataFrame:
    """Group texts whose sets of ``words``-word shingles overlap by ``percent`` or more.

    Returns for each row of ``docs``: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over similar texts) and ``kept`` (true on the row that stays
    for its group, which has that id).

    A text with fewer words is one shingle; an empty or null text has none and stays
    alone. Rows that repeat an id each get a row. Rows without an id take part, but
    stand for a group only if no row of it has an id. Rows equal in id and text are
    all kept or none. ``percent`` must be 80 or more, as the lists are made for such sets. Identical sets are recognised by a 64-bit hash of the whole set.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _grouped(docs, words, percent, sketch).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "kept")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when one text of each group of near duplicates is kept.

    Of rows equal in id and text one stays.
    """
    found = _grouped(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), words, percent, SKETCH)
    stays = found.filter("kept").select("row").distinct()
    whole = docs.select(F.struct("*").alias("document"), F.xxhash64(id_col, text_col).alias("row"))
    return whole.join(stays, "row").dropDuplicates(["row"]).select("document.*")


def _grouped(docs: DataFrame, words: int, percent: int, sketch: int) -> DataFrame:
    """``near_duplicates`` of rows (id, text), with a hash of each row as ``row``."""
    if percent < 80:
        raise ValueError("percent must be 80 or more")
    docs = docs.withColumn("row", F.xxhash64("id", "text"))
    rows = saved(_sketches(docs, words, sketch), "sketches")
    known = rows.filter("class is not null")
    classes = known.groupBy("class").agg(F.min("row").alias("row"), F.first("n_shingles").alias("n"),
                                         F.first("sketch").alias("sketch"))
    met = saved(_lists(classes), "met")

    # Full sets, only for the classes that are still in question, from one text of each.
    asked = (known.groupBy("class").agg(F.min("row").alias("row"))
             .join(met.select("class").distinct(), "class"))
    texts = docs.select("row", "text").join(asked, "row").dropDuplicates(["row"])
    sets = saved(_full_sets(texts.select("class", "text"), words)
                 .withColumn("sketch", F.slice("shingles", 1, sketch)), "sets")

    star = (met.withColumn("centre", F.explode("centres"))
            .filter(f"100 * least(n, centre.n) >= {percent} * greatest(n, centre.n)")
            .select(F.col("centre.class").alias("a"), F.col("class").alias("b")).filter("a <> b").distinct())
    links = saved(_confirmed(star, sets, percent, sketch), "links")
    groups = connected_components(links)
    crowd = saved(met.select("class", F.col("centres")[0]["class"].alias("centre")).distinct()
                  .join(groups, F.col("class") == F.col("node"), "left")
                  .select("centre", "class", F.coalesce("component", "class").alias("part")), "crowds")
    groups = connected_components(links.union(saved(_missing_links(crowd, sets, percent), "links")))

    first_row = F.min_by("row", F.struct(F.col("id").isNull(), "id", "row"))
    named = (known.groupBy("class").agg(F.min("id").alias("id"), first_row.alias("row"))
             .join(groups, F.col("class") == F.col("node"), "left")
             .select("class", "id", "row", F.coalesce("component", "class").alias("part")))
    smallest = named.groupBy("part").agg(F.min("id").alias("component_id"), first_row.alias("stays"))
    of_class = named.join(smallest, "part").select("class", "component_id", "stays")
    alone = F.col("class").isNull()
    return (rows.join(of_class, "class", "left")
            .select("row", "id", "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
                    (alone | (F.col("row") == F.col("stays"))).alias("kept")))
