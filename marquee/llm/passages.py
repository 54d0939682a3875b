"""Remove passages that an earlier document has too.

A passage repeats if 50 consecutive words of it also stand in another document. Every such
window of words is known by an anchor, the smallest hash of the runs of eight words in it,
so equal windows have equal anchors. The work narrows in steps:

1. Of texts that are equal as a whole only the first is looked into.
2. Anchors that one text alone has are dropped. Around the others, each document is cut
   into pieces, which together hold all windows that can repeat.
3. Windows found in more than one document are confirmed, each with its first document.
4. The confirmed windows are dealt by anchor into shards of bounded size. Each shard
   compiles its windows into an automaton and streams the pieces with its anchors through
   it, which finds every place where a window occurs. Anchors with very many pieces or
   windows are spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.frames import blocks, map_texts, saved
from marquee.llm.shingles import distinct, mix, text_bytes, word_hashes

_GRAM = 8  # words of an anchor
_SHARD = 1000  # windows, and pieces, that a shard holds on average
_PARTS = 64  # of a group of equal texts
_AS_IS = np.arange(256, dtype=np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` words, put together from runs of doubling length."""
    n = max(0, len(words) - length + 1)
    total, done, part, size = np.zeros(n, np.uint64), 0, words, 1
    while done < length and n:
        if length & size:
            total = mix(total * _BASE + part[done:done + n])
            done += size
        part = mix(part[:-size] * _BASE + part[size:]) if len(part) > size else part[:0]
        size *= 2
    return total


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n, size = max(0, len(values) - width + 1), 1
    while 2 * size <= width and n:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[width - size:width - size + n])


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each window inside one text: its hash, its anchor, the text's number and its first word there."""
    hashes, first = word_hashes(*text_bytes(texts), fold=_AS_IS)
    gram = min(_GRAM, window)
    anchors = _smallest(_run_hashes(hashes, gram), window - gram + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    inside = np.flatnonzero(owner[:len(anchors)] == owner[window - 1:])
    owner = owner[inside]
    return (_run_hashes(hashes, window)[inside].view(np.int64), anchors[inside].view(np.int64), owner,
            inside - first[owner])


def _anchored(source: DataFrame, window: int) -> DataFrame:
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        _, anchors, owner, _ = _windows(batch.column("text"), window)
        values, offsets = distinct(anchors, owner, batch.num_rows)
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))]

    return map_texts(source, "text", compute, "anchors array<long>", drop=["text"])


def _pieces(asked: DataFrame, window: int) -> DataFrame:
    """Rows (id, key, anchor, start, words, windows) around the anchors asked for in each text.

    ``words`` has the piece's words from number ``start`` of its text on, ``windows`` the
    hash of the window that begins at each of its first words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches if whole.num_rows for part in blocks(whole, "text", 1 << 22)):
            hashes, anchors, owner, at = _windows(batch.column("text"), window)
            texts, wanted = batch.column("text").to_pylist(), batch.column("anchors")
            new = np.ones(len(at), dtype=bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            ends = np.append(first[1:], len(at))
            limits = np.searchsorted(owner[first], np.arange(len(texts) + 1))
            rows, chosen, words = [], [], []
            for k, text in enumerate(texts):
                mine = np.arange(limits[k], limits[k + 1])
                mine = mine[np.isin(anchors[first[mine]], wanted[k].values.to_numpy())]
                split = text.encode().split()
                words += [b" ".join(split[at[a]:at[b - 1] + window]) for a, b in zip(first[mine], ends[mine])]
                rows += [k] * len(mine)
                chosen.append(mine)
            chosen = np.concatenate(chosen)
            lengths = ends[chosen] - first[chosen]
            offsets = np.append(0, np.cumsum(lengths))
            flat = np.repeat(first[chosen] - offsets[:-1], lengths) + np.arange(offsets[-1])
            windows = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[flat]))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "key")), pa.array(anchors[first[chosen]]),
                 pa.array(at[first[chosen]]), pa.array(words, pa.binary()), windows],
                ["id", "key", "anchor", "start", "words", "windows"])

    schema = T.StructType([asked.schema["id"], asked.schema["key"], *T.StructType.fromDDL(
        "anchor long, start long, words binary, windows array<long>")])
    return asked.select("id", "key", "text", "anchors").mapInArrow(run, schema)


def _located(phrases: DataFrame, pieces: DataFrame, window: int) -> DataFrame:
    """Rows (id, key, start, stop): words of each text that stand in an earlier document."""
    asked = phrases.agg(F.sum(F.size("confirmed"))).first()[0] or 0
    shard = F.expr(f"pmod(anchor, {1 + max(asked, pieces.count()) // _SHARD})")
    phrases, pieces = phrases.withColumn("shard", shard), pieces.withColumn("shard", shard)

    def share(load: Column) -> Column:  # how many tasks a shard needs, at twice the usual load each
        return F.ceil(load / (2 * _SHARD))

    grid = saved(phrases.groupBy("shard").agg(share(F.sum(F.size("confirmed"))).alias("wide"))
                 .join(pieces.groupBy("shard").agg(share(F.count(F.lit(1))).alias("high")), "shard"), "shards")
    dealt = F.xxhash64("piece")
    phrases = (phrases.join(grid, "shard").withColumn("x", F.pmod(dealt, "wide"))
               .withColumn("y", F.explode(F.expr("sequence(0L, high - 1)"))))
    pieces = (pieces.join(grid, "shard").withColumn("y", F.pmod(dealt, "high"))
              .withColumn("x", F.explode(F.expr("sequence(0L, wide - 1)"))))

    def stream(compiled: pa.Table, read: pa.Table) -> pa.Table:
        codes: dict[bytes, int] = {}
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for first, words, confirmed in zip(*(compiled.column(c).to_pylist() for c in ("id", "words", "confirmed"))):
            coded = tuple(codes.setdefault(word, len(codes) + 1) for word in words.split())
            for at in confirmed:
                automaton.add_word(coded[at:at + window], first)
        found = []
        if codes and read.num_rows:
            automaton.make_automaton()
            for row, (own, start, words) in enumerate(zip(*(read.column(c).to_pylist() for c in ("id", "start", "words")))):
                last = None
                for end, first in automaton.iter(tuple(codes.get(word, 0) for word in words.split())):
                    if first < own:
                        stop = start + end + 1
                        if last and stop - window <= last[2]:
                            last[2] = stop
                        else:
                            last = [row, stop - window, stop]
                            found.append(last)
        rows, starts, stops = np.array(found, dtype=np.int64).reshape(-1, 3).T
        return pa.table([*(read.column(c).take(pa.array(rows)) for c in ("id", "key")), pa.array(starts), pa.array(stops)],
                        ["id", "key", "start", "stop"])

    schema = T.StructType([pieces.schema["id"], pieces.schema["key"], *T.StructType.fromDDL("start long, stop long")])
    place = ("shard", "x", "y")
    return (phrases.select(*place, "id", "words", "confirmed").groupBy(*place)
            .cogroup(pieces.select(*place, "id", "key", "start", "words").groupBy(*place)).applyInArrow(stream, schema))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Remove every word inside ``window`` consecutive words that also stand in a document with a smaller id.

    Words are runs of anything but ASCII white space and are compared as they are.
    Returns all columns of ``docs`` with the words that stay, joined by one space, as text,
    and ``n_words`` (before) and ``n_removed``; columns of these names are replaced.

    A null or blank text has no words and comes back empty. A document without an id loses
    nothing and takes nothing from others. Rows that share an id take nothing from each
    other. A passage repeated inside one document only stays.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("key", F.md5("text"))
    known = saved(_anchored(source.filter("id is not null"), window).filter(F.size("anchors") > 0), "anchors")
    # A text that very many documents are copies of is looked up in parts, so that no task gets all of them.
    known = known.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(_PARTS)))
    parts = known.groupBy("key", "part").agg(F.min("id").alias("lead"))
    leads = saved(parts.drop("lead").join(parts.groupBy("key").agg(F.min("lead").alias("lead")), "key"), "leads")
    led = known.join(leads, ["key", "part"])

    text = F.xxhash64("key")
    repeated = saved(known.select(text.alias("text"), F.explode("anchors").alias("anchor")).groupBy("anchor")
                     .agg(F.min("text").alias("low"), F.max("text").alias("high")).filter("low < high").select("anchor"), "repeated")
    asked = (led.filter("id = lead").select("id", "key", F.explode("anchors").alias("anchor")).join(repeated, "anchor")
             .groupBy("id", "key").agg(F.collect_set("anchor").alias("anchors")))
    pieces = saved(_pieces(source.join(asked.hint("shuffle_hash"), ["id", "key"]), window)
                   .withColumn("piece", F.xxhash64("id", "key", "start")), "pieces")

    # Of equally small ids both min_by take the same row, so place and piece belong together.
    confirmed = (pieces.select("id", "piece", F.posexplode("windows").alias("at", "window")).groupBy("window")
                 .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min_by("piece", "id").alias("piece"),
                      F.min_by("at", "id").alias("at"))
                 .filter("first < last").groupBy("piece").agg(F.collect_list("at").alias("confirmed")))
    phrases = saved(pieces.select("piece", "id", "anchor", "words").join(confirmed, "piece"), "phrases")
    spans = _located(phrases, pieces, window).select("id", "key", F.struct("start", "stop").alias("span"))
    copies = led.filter("id > lead").select("id", "key", F.expr("named_struct('start', 0L, 'stop', 9223372036854775807L)").alias("span"))
    marks = saved(spans.union(copies).groupBy("id", "key").agg(F.collect_set("span").alias("spans")), "spans")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, counts, removed = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = text.encode().split()
            stays = np.ones(len(words), dtype=bool)
            for span in spans or ():
                stays[span["start"]:span["stop"]] = False
            texts.append(b" ".join(words[k] for k in np.flatnonzero(stays)) if spans else b" ".join(words))
            counts.append(len(words))
            removed.append(len(words) - int(stays.sum()))
        return [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]

    new = {text_col.lower(), "n_words", "n_removed"}
    others = [c for c in docs.columns if c.lower() not in new]
    whole = source.select("id", "key", "text") if others == [id_col] else docs.select(
        F.col(id_col).alias("id"), F.md5(F.coalesce(text_col, F.lit(""))).alias("key"),
        F.coalesce(text_col, F.lit("")).alias("text"), F.struct(*others).alias("row"))
    cut = map_texts(whole.join(marks.hint("shuffle_hash"), ["id", "key"], "left"), "text", compute,
                    "kept string, n_words long, n_removed long", drop=["text", "spans"])
    return cut.select(*([F.col("id").alias(id_col)] if others == [id_col] else [F.col(f"row.`{c}`") for c in others]),
                      F.col("kept").alias(text_col), "n_words", "n_removed")
