"""Tokenize documents and pack them into as few fixed-length sequences as possible.

Pieces are dealt to groups of bounded size and packed best-fit decreasing inside each.
Dual feasible functions bound from below how many sequences a group needs. A group at
its bound is certified. Groups with a gap give up their sequences that have room left,
as every group gives up its emptiest one; these pieces are dealt anew, so that they
meet pieces of other groups, and are packed again for as long as that saves sequences.
"""

from __future__ import annotations

import functools
from array import array
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.frames import map_texts, saved

_CACHED = 1 << 20
_SEPARATOR_ID = 1
_TYPES = {2: "H", 4: "I"}  # unsigned integers by their bytes
_COMPOSED = "\u0130"  # below it no letter combines with the next, so upper and lower case give the same ids


class _Words(dict):
    """Token ids, as little-endian integers of ``id_bytes``, of the words met so far."""

    def __init__(self, path: str, id_bytes: int):
        super().__init__()
        self.type = _TYPES[id_bytes]
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _CACHED:
            self.clear()
        stem = word.rstrip(punctuation)
        if stem != word and stem and stem[-1].lower().isalnum():
            ids = self[stem] + self[word[len(stem):]]  # marks behind a letter or digit are words of their own
        elif word and max(word) < _COMPOSED and word != (lower := word.lower()):
            ids = self[lower]
        elif word.isascii() and word.isalpha():  # needs neither normalizing nor splitting
            ids = array(self.type, [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()
        else:
            ids = array(self.type, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes() if word else b""
        self[word] = ids
        return ids


@functools.lru_cache(2)
def _words(path: str, id_bytes: int) -> _Words:
    return _Words(path, id_bytes)


def tokenize(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, text_col: str = "text",
             end_id: int = _SEPARATOR_ID, id_bytes: int = 4) -> DataFrame:
    """Cut each document's tokens, with ``end_id`` behind them, into pieces of at most ``capacity``.

    The text is replaced by ``piece`` (from 0), ``start`` (the document's tokens before
    it), ``length`` and ``ids`` (little-endian unsigned integers of ``id_bytes``, 4 or 2; two
    hold every id of a vocabulary of up to 65,536). A null or empty text has ``end_id`` alone. The tokenizer, a file that every executor can read, must
    ignore case and white space and treat runs of letters, digits and marks separately;
    each distinct word is then encoded once per worker.
    """
    end = array(_TYPES[id_bytes], [end_id]).tobytes()

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = _words(tokenizer_path, id_bytes).__getitem__
        rows = [b"".join(map(ids, (text or "").replace("\n", " ").split(" "))) + end
                for text in batch.column(text_col).to_pylist()]
        step = id_bytes * capacity
        return [pa.array([[row[i:i + step] for i in range(0, len(row), step)] for row in rows], pa.list_(pa.binary()))]

    cut = map_texts(docs, text_col, compute, "_ids array<binary>", drop=[text_col])
    others = [F.col(c) for c in cut.columns if c.lower() not in ("_ids", "piece", "start", "length", "ids")]
    return (cut.select(*others, F.posexplode("_ids").alias("piece", "ids"))
            .select(*others, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                    (F.octet_length("ids") / id_bytes).cast("long").alias("length"), "ids"))


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed, by dual feasible functions.

    For a threshold t up to half the capacity, pieces shorter than t count nothing,
    pieces longer than capacity - t count as full, others by their length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    mass = np.append(0, np.cumsum(counts * np.arange(capacity + 1)))  # of lengths below the index
    number = np.append(0, np.cumsum(counts))
    t = np.arange(capacity // 2 + 1)
    total = mass[capacity - t + 1] - mass[t] + capacity * (number[-1] - number[capacity - t + 1])
    return int(-(-total.max() // capacity))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: for each piece its sequence and offset, and each sequence's free room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has exactly r tokens of room
    free: list[int] = []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = chosen, capacity - room
        free[chosen] = room = room - size
        if room:
            if not open_by_room[room]:
                rooms |= 1 << room
            open_by_room[room].append(chosen)
    return sequence, offset, np.array(free, np.int64)


def pack(pieces: DataFrame, capacity: int = 4096, group_rows: int = 20_000, rounds: int = 4) -> DataFrame:
    """Place pieces, rows (row, length) with a unique ``row``, into sequences.

    Returns (row, sequence_id, offset). Every length must be from 1 to ``capacity``.
    """
    def place(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        sequence, offset, free = best_fit(lengths, capacity)
        gap = len(free) > fewest_sequences(lengths, capacity)
        loose = free > 0 if gap else (free == free.max()) & (free > 0)
        base = table.column("deal")[0].as_py() << 32
        return pa.table({"row": table.column("row"), "length": table.column("length"),
                         "sequence_id": pa.array(sequence + base), "offset": pa.array(offset),
                         "loose": pa.array(loose[sequence])})

    left, settled, groups, before = pieces.select("row", F.col("length").cast("long")), [], 0, None
    for turn in range(rounds):
        count = left.count()
        if not count:
            break
        fresh = -(-count // group_rows)
        dealt = left.select("row", "length", (F.expr(f"pmod(xxhash64(row, {turn}), {fresh})") + groups).alias("deal"))
        placed = saved(dealt.groupBy("deal").applyInArrow(
            place, "row long, length long, sequence_id long, offset long, loose boolean"), "packed")
        groups += fresh
        if before is not None:
            if placed.filter("offset = 0").count() >= before:
                break  # packing them again saves nothing; they stay where they are
            settled[-1] = settled[-1].filter("not loose")
        settled.append(placed)
        before = placed.filter("loose and offset = 0").count()
        left = placed.filter("loose").select("row", "length")
    if not settled:
        return left.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return functools.reduce(DataFrame.union, settled).select("row", "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096,
                   text_col: str = "text", id_bytes: int = 4) -> tuple[DataFrame, DataFrame]:
    """Tokenize and pack: the pieces with their ``row``, and the place of each row.

    Tokens are written to shared storage once; each piece gets its ``row`` there.
    """
    cut = tokenize(docs, tokenizer_path, capacity, text_col, id_bytes=id_bytes)
    pieces = saved(cut.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pieces, pack(pieces, capacity)


def sequences(pieces: DataFrame, places: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The packed sequences: ``sequence_id``, the ids of its documents in order, its ``length`` and ``ids``."""
    content = F.sort_array(F.collect_list(F.struct("offset", F.col(id_col).alias("id"), "length", "ids")))
    return (pieces.join(places, "row").groupBy("sequence_id").agg(content.alias("content"))
            .select("sequence_id", F.col("content.id").alias("doc_ids"),
                    F.aggregate("content.length", F.lit(0).cast("long"), lambda a, b: a + b).alias("length"),
                    F.aggregate("content.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids")))
