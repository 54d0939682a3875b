"""Cut texts into prefix, middle and suffix, so that a model learns to fill in the middle.

The cuts fall between words. All word ends of a batch of texts lie in one boundary set,
which stores them by blocks of 65,536 positions. Each block takes whichever of three
forms is smallest, and a running count over the blocks finds the n-th boundary without
going through the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import map_texts
from marquee.llm.shingles import SPACE, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_BLOCK = 1 << 16


class ArrayContainer:
    """Positions one after another: best for a few."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)
        self.size = self.low.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.low[ranks]


class BitmapContainer:
    """One bit for each position of the block, with the number of bits before each byte: best for many."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(_BLOCK, dtype=bool)
        bits[low] = True
        self.bytes = np.packbits(bits, bitorder="little")
        self.through = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int32)
        self.size = self.bytes.nbytes + self.through.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.through, ranks, side="right")
        left = ranks - self.through[byte] + np.bitwise_count(self.bytes[byte])
        seen = np.unpackbits(self.bytes[byte][:, None], axis=1, bitorder="little").cumsum(axis=1)
        return byte * 8 + np.argmax(seen > left[:, None], axis=1)


class RunContainer:
    """First positions of unbroken runs and the number of positions through each: best for solid stretches."""

    def __init__(self, low: np.ndarray):
        first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        self.starts = low[first].astype(np.uint16)
        self.through = np.append(first[1:], len(low)).astype(np.int32)
        self.size = self.starts.nbytes + self.through.nbytes

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.through, ranks, side="right")
        before = np.where(run > 0, self.through[run - 1], 0)
        return self.starts[run] + (ranks - before)


class BoundarySet:
    """A set of positions, given in ascending order, that returns the n-th one."""

    def __init__(self, positions: np.ndarray):
        self.blocks, first = np.unique(positions // _BLOCK, return_index=True)
        parts = np.split(positions % _BLOCK, first[1:]) if len(positions) else []
        forms = (ArrayContainer, BitmapContainer, RunContainer)
        self.containers = [min((form(low) for form in forms), key=lambda c: c.size) for low in parts]
        self.through = np.append(first[1:], len(positions))

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The positions with these ranks, from 0."""
        block = np.searchsorted(self.through, ranks, side="right")
        found = np.empty(len(ranks), dtype=np.int64)
        for k in np.unique(block):
            here = block == k
            before = self.through[k - 1] if k else 0
            found[here] = self.blocks[k] * _BLOCK + self.containers[k].select(ranks[here] - before)
        return found


def _word_ends(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """0 and the end of every unit: a word with the white space before it, or white space that ends a text."""
    space = SPACE[flat]
    ends = np.zeros(len(flat) + 1, dtype=bool)
    ends[1:-1] = ~space[:-1] & space[1:]
    ends[offsets] = True
    return np.flatnonzero(ends)


def _draw(seed: int, id_col: str, part: int) -> Column:
    """One of eight numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * part + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the texts so that their middle comes last.

    Of these, ``suffix_first`` percent take the form ``spm`` (suffix, prefix, middle), the
    others ``psm`` (prefix, suffix, middle); the parts follow ``<S>``, ``<P>`` and ``<M>``.
    All other texts stay as they are, in the form ``plain``. Both cuts and the form depend
    on the seed and the id only, so a repeated run gives the same result.

    Returns all columns of ``docs`` with the new text, ``n`` (units to cut between: words
    with the white space before them), ``form``, ``prefix_chars`` and ``middle_chars``
    (null if plain); columns of these names are replaced. A null text counts as empty and
    comes back empty. Empty texts, and texts that hold one of the three marks, stay plain.
    Rows that share an id draw the same numbers; so do all rows without an id.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        flat, offsets = text_bytes(batch.column("fim_text"))
        ends = _word_ends(flat, offsets)
        first = np.searchsorted(ends, offsets)
        n = np.diff(first)
        draws = [batch.column(c).to_numpy() % (n + 1) for c in ("fim_one", "fim_two")]
        boundaries = BoundarySet(ends)
        chars = np.append(0, np.cumsum((flat & 0xC0) != 0x80))
        start, low, high = (chars[at] for at in (offsets[:-1], boundaries.select(first[:-1] + np.minimum(*draws)),
                                                 boundaries.select(first[:-1] + np.maximum(*draws))))
        return [pa.array(n), pa.array(low - start), pa.array(high - low)]

    taken = {text_col.lower(), "n", "form", "prefix_chars", "middle_chars"}
    kept = [c for c in docs.columns if c.lower() not in taken]
    cut = map_texts(
        docs.select(F.struct(*kept).alias("fim_row"), F.coalesce(text_col, F.lit("")).alias("fim_text"),
                    *(_draw(seed, id_col, part).alias(f"fim_{name}") for part, name in enumerate(("one", "two", "three", "four")))),
        "fim_text", compute, "n long, prefix_chars long, middle_chars long")
    text, low, middle = F.col("fim_text"), F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    marked = F.greatest(*(F.instr(text, mark) for mark in (PREFIX, SUFFIX, MIDDLE))) > 0
    form = (F.when((text == "") | marked | (F.col("fim_three") % 100 >= percent), "plain")
            .when(F.col("fim_four") % 100 < suffix_first, "spm").otherwise("psm"))
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), low))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, low + middle + 1, F.length(text)))
    last = F.concat(F.lit(MIDDLE), F.substring(text, low + 1, middle))
    return cut.withColumn("form", form).select(
        *(F.col(f"fim_row.`{c}`") for c in kept),
        F.when(F.col("form") == "plain", text).when(F.col("form") == "spm", F.concat(suffix, prefix, last))
        .otherwise(F.concat(prefix, suffix, last)).alias(text_col),
        "n", "form", *(F.when(F.col("form") != "plain", F.col(c)).alias(c) for c in ("prefix_chars", "middle_chars")))


def restored(text: Column, form: Column) -> Column:
    """The text as it was before ``fill_in_middle`` gave it this form."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "plain", text).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))
