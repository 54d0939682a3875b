"""Text quality scores from a factorisation machine.

A text's features are its hashed words, the bins in which statistics of its structure
fall (shares of capitals, digits, marks and repeated words, word and line lengths), and
the bins of numeric metadata. Every pair of features interacts through the product of
their vectors; the sum over all pairs equals half the square of the summed vectors less
the summed squares, so a text is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import map_texts
from marquee.llm.shingles import distinct, text_bytes, word_hashes

_WORDS = 1 << 16
_BINS = 16
_FACTORS = 8
_KINDS = np.full(256, 5, dtype=np.int64)  # beyond ASCII
_KINDS[:128] = 4  # marks
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_KINDS[48:58] = 1
_KINDS[65:91] = 2
_KINDS[97:123] = 3


def _bins(shares: np.ndarray) -> np.ndarray:
    """Bins of values from 0 to 1, finer near 0."""
    return np.clip(np.sqrt(np.clip(shares, 0, 1)) * _BINS, 0, _BINS - 1).astype(np.int64)


def _features(batch: pa.RecordBatch, text: str, metadata: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of all texts in a row, their values, and n + 1 offsets."""
    flat, offsets = text_bytes(batch.column(text))
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    kinds = np.bincount(np.repeat(np.arange(n) * 6, sizes) + _KINDS[flat], minlength=6 * n).reshape(n, 6)
    breaks = np.diff(np.append(0, np.cumsum(flat == 10))[offsets])
    hashes, first = word_hashes(flat, offsets)
    counts = np.diff(first)
    owner = np.repeat(np.arange(n), counts)
    again = np.zeros(len(hashes) + 1, np.int64)
    again[2:] = np.cumsum((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    words, at = distinct((hashes % np.uint64(_WORDS)).astype(np.int64), owner, n)
    some, visible = np.maximum(counts, 1), np.maximum(sizes - kinds[:, 0], 1)
    shares = [*(kinds[:, k] / visible for k in range(1, 6)), (again[first[1:]] - again[first[:-1]]) / some,
              np.diff(at) / some, visible / some / 32, (breaks + 1) / some, np.log1p(sizes) / 24]
    for name in metadata:
        values = batch.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False)
        shares.append(np.log1p(np.maximum(np.nan_to_num(values, nan=0.0), 0)) / 24)
    extra = np.stack([_WORDS + k * _BINS + _bins(s) for k, s in enumerate(shares)], axis=1)
    places = np.repeat(at[1:], extra.shape[1])
    values = np.repeat(1 / np.sqrt(np.maximum(np.diff(at), 1)), np.diff(at))
    return (np.insert(words, places, extra.ravel()), np.insert(values, places, 1.0).astype(np.float32),
            at + np.arange(n + 1) * extra.shape[1])


@dataclass
class QualityModel:
    """``weights`` has a column of single weights and then each feature's vector."""

    metadata: tuple[str, ...]
    bias: float
    weights: np.ndarray

    def sums(self, features: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores before the logistic function, the summed vectors, and each feature's weighted row."""
        rows = self.weights[features] * values[:, None]
        total = np.add.reduceat(rows, offsets[:-1])
        squares = np.add.reduceat(np.einsum("ij,ij->i", rows[:, 1:], rows[:, 1:]), offsets[:-1])
        return self.bias + total[:, 0] + (np.square(total[:, 1:]).sum(axis=1) - squares) / 2, total, rows


def train(features: Sequence[np.ndarray], values: Sequence[np.ndarray], labels: np.ndarray,
          metadata: Sequence[str] = (), steps: int = 1500, batch: int = 64, rate: float = 0.1,
          seed: int = 0) -> QualityModel:
    """Fit by Adagrad on the logistic loss."""
    random = np.random.default_rng(seed)
    size = _WORDS + _BINS * (10 + len(metadata))
    weights = random.normal(0, 0.05, (size, 1 + _FACTORS)).astype(np.float32)
    weights[:, 0] = 0
    model = QualityModel(tuple(metadata), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), weights)
    seen = np.full_like(weights, 0.01)
    for _ in range(steps):
        pick = random.integers(0, len(labels), batch)
        sizes = np.array([len(features[i]) for i in pick])
        f, v = np.concatenate([features[i] for i in pick]), np.concatenate([values[i] for i in pick])
        scores, total, rows = model.sums(f, v, np.append(0, np.cumsum(sizes)))
        errors = 1 / (1 + np.exp(-scores)) - labels[pick]
        slope = np.repeat(total, sizes, axis=0) - rows
        slope[:, 0] = 1
        slope *= (np.repeat(errors / batch, sizes) * v)[:, None].astype(np.float32)
        used, place = np.unique(f, return_inverse=True)
        summed = np.zeros((len(used), weights.shape[1]), np.float32)
        np.add.at(summed, place, slope)
        seen[used] += summed ** 2
        weights[used] -= rate * summed / np.sqrt(seen[used])
        model.bias -= rate * float(errors.mean()) / 10
    return model


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", metadata: Sequence[str] = (),
        most_texts: int = 12_000, most_chars: int = 100_000_000) -> QualityModel | None:
    """Learn from about ``most_texts`` different labelled texts (0 or 1), drawn by a hash of the text.

    If texts are so long that these would exceed ``most_chars`` altogether, fewer are
    drawn. Rows without a label are left out. None if no row is left.
    """
    rows = (labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"), *metadata)
            .filter("label is not null"))
    count = rows.count()
    if not count:
        return None

    def drawn(share: float) -> DataFrame:  # a filter on the text alone, so that no other text is shuffled
        return rows.filter(F.expr("pmod(xxhash64(text), 1000000)") < 1_000_000 * share)

    share = min(1.0, most_texts / count)
    while True:
        different, chars = drawn(share).select(F.xxhash64("text"), F.length("text").alias("n")).distinct().agg(F.count("n"), F.sum("n")).first()
        if different >= most_texts / 5 or share >= 1:
            break
        share = min(1.0, 4 * share)  # many rows repeat the same texts
    sample = drawn(share * min(1.0, most_chars / max(chars or 0, 1)))

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        features, values, offsets = _features(batch, "text", metadata)
        offsets = pa.array(offsets, pa.int32())
        return [pa.ListArray.from_arrays(offsets, pa.array(features, pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(values, pa.float32()))]

    found = (map_texts(sample, "text", compute, "features array<int>, weights array<float>", drop=["text", *metadata])
             .distinct().orderBy("label", "features").toArrow())
    lists = [[x.values.to_numpy() for x in found.column(c)] for c in ("features", "weights")]
    return train(*lists, found.column("label").to_numpy().astype(np.float64), metadata) if len(found) else None


def score(docs: DataFrame, model: QualityModel | None, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``score``, the chance that a text's label is 1; without a model it is 0.5.

    The text is left out unless ``keep_text``. Other columns stay; one named ``score``
    is replaced. Null and empty texts are scored by their structure alone, null metadata as 0.
    """
    metadata = model.metadata if model else ()

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        if model is None:
            return [pa.array(np.full(len(batch), 0.5))]
        return [pa.array(1 / (1 + np.exp(-model.sums(*_features(batch, text_col, metadata))[0].astype(np.float64))))]

    return map_texts(docs, text_col, compute, "score double", drop=[] if keep_text else [text_col])
