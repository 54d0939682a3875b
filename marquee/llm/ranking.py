"""Ranked search for words: an index of documents, and the best documents for each query.

The index is made of shards, each a batch of documents with the postings of its terms in
compressed blocks. A block's head tells the most often its term occurs in one of its
documents and the length of its shortest document, which bound the score that any of them
can get from the term.

For each query and shard, the terms with the highest bounds give a first score to beat.
Terms whose bounds together stay below it are not essential: a document that has only
such terms cannot win. So only documents of essential terms are candidates, and before a
block of another term is decompressed, its bound must leave some candidate a chance. The
best documents of all shards are then merged.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.frames import blocks, map_texts, saved
from marquee.llm.shingles import text_bytes, word_hashes

_BLOCK = 64  # postings
_SHARD_BYTES = 1 << 23  # text of a shard; a longer document stands alone
_QUERIES = 200  # searched together in one task

_BETWEEN = np.ones(256, dtype=bool)  # terms are made of ASCII letters and digits and everything beyond ASCII
_BETWEEN[48:58] = _BETWEEN[65:91] = _BETWEEN[97:123] = _BETWEEN[128:] = False


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term in a row, and n + 1 offsets that say which ones each text has."""
    hashes, first = word_hashes(*text_bytes(texts), between=_BETWEEN)
    return hashes.view(np.int64), first


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where rows begin that differ from the row before."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _compressed(terms: np.ndarray, documents: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    """Postings, sorted by term and document, as one row for each term.

    A block holds the distance from each document to the one before and then how often
    each has the term, all in as many bytes as the largest of these numbers needs.
    """
    lists = _firsts(terms)
    counts = np.diff(lists, append=len(terms))
    place = np.arange(len(terms)) - np.repeat(lists, counts)
    starts = np.flatnonzero(place % _BLOCK == 0)
    sizes = np.diff(starts, append=len(terms))
    gaps = np.diff(documents, prepend=0)
    gaps[lists] = documents[lists]
    most = np.maximum.reduceat(np.maximum(gaps, times), starts)
    width = np.where(most < 1 << 8, 1, np.where(most < 1 << 16, 2, 4))
    ends = np.cumsum(2 * sizes * width)
    wide = np.repeat(width, sizes)
    at = np.repeat(ends - 2 * sizes * width, sizes) + (place % _BLOCK) * wide
    data = np.zeros(ends[-1], np.uint8)
    for byte in range(4):
        some = wide > byte
        data[at[some] + byte] = gaps[some] >> 8 * byte & 255
        data[(at + np.repeat(sizes, sizes) * wide)[some] + byte] = times[some] >> 8 * byte & 255
    heads = np.stack([documents[starts + sizes - 1], np.maximum.reduceat(times, starts),
                      np.minimum.reduceat(lengths[documents], starts), width], axis=1).astype("<i4")
    first_block = np.append(np.searchsorted(starts, lists), len(starts))
    return {"term": pa.array(terms[lists]), "documents": pa.array(counts), "tokens": pa.array(np.add.reduceat(times, lists)),
            "heads": _binaries(heads, 16 * first_block), "data": _binaries(data, np.append(0, ends)[first_block])}


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index all documents for ``search``, in a table on shared storage.

    One row for each shard and term, and one without a term that lists the shard's
    documents with their lengths in terms. Terms are runs of letters and digits; all
    characters beyond ASCII count as letters, and only A-Z are lower-cased. Terms are told
    apart by 64-bit hashes. Texts that are null or hold no term are left out, and so are
    rows without an id. Rows that repeat an id are documents of their own.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    schema = T.StructType([*T.StructType.fromDDL(
        "shard long, term long, documents long, tokens long, heads binary, data binary, lengths array<long>"),
        T.StructField("ids", T.ArrayType(docs.schema["id"].dataType))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in (part for whole in batches if whole.num_rows for part in blocks(whole, "text", _SHARD_BYTES)):
            batch = batch.take(pc.sort_indices(batch.column("id")))
            hashes, first = _terms(batch.column("text"))
            lengths = np.diff(first)
            known = np.flatnonzero(lengths)
            if not len(known):
                continue
            lengths = lengths[known]
            documents = np.repeat(np.arange(len(known)), lengths)
            order = np.lexsort((documents, hashes))
            hashes, documents = hashes[order], documents[order]
            start = _firsts(hashes, documents)
            rows = _compressed(hashes[start], documents[start], np.diff(start, append=len(hashes)), lengths)
            n = len(rows["term"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, shard)), *rows.values(), pa.nulls(n, pa.list_(pa.int64())),
                 pa.nulls(n, pa.list_(batch.column("id").type))], schema.names)
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard]), pa.nulls(1, pa.int64()), pa.array([len(known)]), pa.array([len(hashes)]),
                 pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary()), pa.array([lengths.tolist()], pa.list_(pa.int64())),
                 pa.ListArray.from_arrays(pa.array([0, len(known)], pa.int32()), batch.column("id").take(pa.array(known)))],
                schema.names)
            shard += 1

    return saved(docs.mapInArrow(run, schema), "index")  # a shard's number holds for one run only


class Postings:
    """One term's documents in a shard, with a bound on the score that each block can give."""

    def __init__(self, heads: bytes, data: bytes, documents: int, weight: int, norms: np.ndarray, shortest: np.ufunc):
        self.last, times, lengths, self.width = np.frombuffer(heads, "<i4").reshape(-1, 4).T.astype(np.int64)
        self.sizes = np.full(len(self.last), _BLOCK)
        self.sizes[-1] = documents - _BLOCK * (len(self.last) - 1)
        self.ends = np.cumsum(2 * self.sizes * self.width)
        self.data = np.frombuffer(data, np.uint8)
        self.weight, self.norms = weight, norms
        self.bounds = _score(weight, times, shortest(lengths))
        self.bound = int(self.bounds.max())

    def read(self, chosen: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """The documents of some blocks, ascending, and their scores."""
        sizes, width = self.sizes[chosen], self.width[chosen]
        starts = np.cumsum(sizes) - sizes
        wide = np.repeat(width, sizes)
        at = np.repeat(self.ends[chosen] - 2 * sizes * width, sizes) + (np.arange(len(wide)) - np.repeat(starts, sizes)) * wide
        gaps, times = np.zeros(len(wide), np.int64), np.zeros(len(wide), np.int64)
        later = at + np.repeat(sizes, sizes) * wide
        for byte in range(int(width.max(initial=0))):
            some = slice(None) if byte == 0 else np.flatnonzero(wide > byte)
            gaps[some] |= self.data[at[some] + byte].astype(np.int64) << 8 * byte
            times[some] |= self.data[later[some] + byte].astype(np.int64) << 8 * byte
        ends = np.cumsum(gaps)
        before = np.append(0, self.last[:-1])[chosen]
        documents = ends + np.repeat(before - (ends[starts] - gaps[starts]), sizes)
        return documents, _score(self.weight, times, self.norms[documents])


def _score(weight: int, times: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return weight * (1_000_000_000 * times // (1000 * times + 8 * norms))


def best_documents(lists: list[tuple[Postings, int]], total: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of a shard with the highest scores above 0, ties to the first, and their scores.

    ``lists`` has the postings of a query's terms and how often the query has each.
    """
    lists = sorted((x for x in lists if x[0].bound), key=lambda x: -x[0].bound * x[1])
    left = np.cumsum([0] + [x[0].bound * x[1] for x in reversed(lists)])[::-1]  # bound of this term and all after it
    scores, seen, known = np.zeros(total, np.int64), np.zeros(total, bool), 0
    beat = 1
    while known < len(lists) and left[known] >= beat:  # essential terms
        postings, times = lists[known]
        documents, parts = postings.read()
        scores[documents] += times * parts
        seen[documents] = True
        known += 1
        reached = scores[seen]
        if len(reached) >= k:
            beat = max(beat, int(np.partition(reached, -k)[-k]))
    candidates = np.flatnonzero(seen)
    # The bound of each candidate's own block in every other list, before any of these is read.
    blocks_of, chances = [], np.zeros((len(lists) - known + 1, len(candidates)), np.int64)
    for row, (postings, times) in enumerate(lists[known:]):
        block = np.searchsorted(postings.last, candidates)
        blocks_of.append(block)
        chances[row] = np.append(postings.bounds, 0)[block] * times
    chances = np.cumsum(chances[::-1], axis=0)[::-1]
    alive = np.arange(len(candidates))
    for row, (postings, times) in enumerate(lists[known:]):
        alive = alive[scores[candidates[alive]] + chances[row][alive] >= beat]
        block = blocks_of[row][alive]
        wanted = np.unique(block[block < len(postings.last)])
        if len(wanted):
            documents, parts = postings.read(wanted)
            scores[documents] += times * parts
            reached = scores[candidates[alive]]
            if len(reached) >= k:
                beat = max(beat, int(np.partition(reached, -k)[-k]))
    found = candidates[alive]
    found = found[scores[found] > 0]
    found = found[np.lexsort((found, -scores[found]))][:k]
    return found, scores[found]


def search(index: DataFrame, queries: DataFrame, query_id: str = "item_id", text_col: str = "text", k: int = 10,
           id_col: str = "doc_id") -> DataFrame:
    """The ``k`` best documents of ``index`` for each query: its id, ``rank`` from 1, the document's id and ``score``.

    A term's weight w is 1000 ln((2N + 2) / (2d + 1)), rounded down, if d of the N
    documents have it. A document with n terms, of which tf are this one, gets
    w * (10^9 tf / (1000 tf + 8m)) from it, where m is 25 plus 75 times n over the mean
    length; all divisions round down. Each occurrence of a term in the query counts.
    Equal scores are ranked by id. Documents with a score of 0 are left out.

    A query that is null, has no term or matches nothing gets no rows. Rows that repeat a
    query and its id count once; different texts under one id are one query with the
    terms of all. Queries without an id are left out.
    """
    totals = index.filter("term is null").agg(F.sum("documents"), F.sum("tokens")).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 1

    def split(batch: pa.RecordBatch) -> list[pa.Array]:
        hashes, first = _terms(batch.column("text"))
        return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes))]

    asked = queries.select(F.col(query_id).alias("query"), F.col(text_col).alias("text")).filter("query is not null").distinct()
    terms = saved(map_texts(asked, "text", split, "terms array<long>", drop=["text"])
                  .select("query", F.explode("terms").alias("term")).groupBy("query", "term").agg(F.count(F.lit(1)).alias("times")), "queries")
    groups = 1 + terms.select("query").distinct().count() // _QUERIES
    wanted = (terms.groupBy(F.pmod(F.xxhash64("query"), F.lit(groups)).alias("part"), "term")
              .agg(F.collect_list(F.struct("query", "times")).alias("asks")))
    lists = index.filter("term is not null").join(terms.select("term").distinct(), "term")
    held = lists.groupBy("term").agg(F.sum("documents").alias("held"))
    rows = (lists.select("shard", "term", "documents", "heads", "data").join(wanted.join(held, "term"), "term")
            .select("part", "shard", "documents", "heads", "data", "held", "asks",
                    F.lit(None).cast("array<long>").alias("lengths"), F.lit(None).cast(index.schema["ids"].dataType).alias("ids")))
    tables = (index.filter("term is null").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
              .select("part", "shard", "documents", "heads", "data", F.lit(None).cast("long").alias("held"),
                      F.lit(None).cast(rows.schema["asks"].dataType).alias("asks"), "lengths", "ids"))

    def norms(lengths: np.ndarray) -> np.ndarray:
        return 25 + 75 * lengths * n_docs // n_terms

    def best(table: pa.Table) -> pa.Table:
        own = table.filter(pc.is_valid(table.column("ids")))
        lengths, ids = (own.column(c).combine_chunks().flatten() for c in ("lengths", "ids"))
        of_documents = norms(lengths.to_numpy())
        lists = defaultdict(list)
        for heads, data, documents, held, asks in zip(*(table.column(c) for c in ("heads", "data", "documents", "held", "asks"))):
            if asks.is_valid:
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.as_py() + 1)))
                postings = Postings(heads.as_py(), data.as_py(), documents.as_py(), weight, of_documents, norms)
                for ask in asks.as_py():
                    lists[ask["query"]].append((postings, ask["times"]))
        found = [(query, *best_documents(some, len(ids), k)) for query, some in lists.items()]
        counts = [len(documents) for _, documents, _ in found]
        documents, scores = (np.concatenate([x[c] for x in found] or [[]]).astype(np.int64) for c in (1, 2))
        asked_by = pa.array([query for query, *_ in found], table.schema.field("asks").type.value_type.field("query").type)
        return pa.table([asked_by.take(pa.array(np.repeat(np.arange(len(found)), counts))), ids.take(pa.array(documents)),
                         pa.array(scores)], ["query", "id", "score"])

    schema = T.StructType([terms.schema["query"], T.StructField("id", index.schema["ids"].dataType.elementType),
                           T.StructField("score", T.LongType())])
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (rows.union(tables).groupBy("part", "shard").applyInArrow(best, schema)
            .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
            .select(F.col("query").alias(query_id), "rank", F.col("id").alias(id_col), "score"))
