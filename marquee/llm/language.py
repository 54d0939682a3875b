"""Language identification with a convolutional network over bytes.

Each byte has a learned vector. Filters two, three and four bytes wide slide over a
window of fixed length; each filter's largest response in the window goes to a softmax
over the languages. A text is cut into windows from its start to its end, and their log
probabilities are averaged by length. Training and prediction are plain numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import map_texts
from marquee.llm.shingles import text_bytes

WINDOW = 256
_DIMS = 8
_FILTERS = 16  # of each width
_WIDTHS = (2, 3, 4)
_AT_ONCE = 128  # windows in one matrix product
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class LanguageModel:
    """Learned arrays; narrower filters are zero in the last rows of ``filters``."""

    languages: list[str]
    bytes: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def strongest(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's largest response in each window, where it is, and what the filters saw."""
        seen = np.lib.stride_tricks.sliding_window_view(self.bytes[windows].reshape(len(windows), -1),
                                                        max(_WIDTHS) * _DIMS, axis=1)[:, ::_DIMS]
        seen = np.ascontiguousarray(seen)
        responses = (seen.reshape(-1, seen.shape[2]) @ self.filters).reshape(*seen.shape[:2], -1)
        return responses.max(axis=1) + self.bias, responses, seen

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        found = [np.maximum(self.strongest(windows[i:i + _AT_ONCE])[0], 0) for i in range(0, len(windows), _AT_ONCE)]
        return _log_softmax(np.concatenate(found) @ self.weights + self.offsets)


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows, zeros behind the last byte; the windows' lengths and n + 1 offsets."""
    flat, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // WINDOW))
    first = np.append(0, np.cumsum(counts))
    windows = np.zeros(first[-1] * WINDOW, np.uint8)
    windows[np.arange(len(flat)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], sizes)] = _LOWER[flat]
    lengths = np.full(first[-1], WINDOW)
    lengths[first[1:] - 1] = sizes - (counts - 1) * WINDOW
    return windows.reshape(-1, WINDOW), lengths, first


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 1200, batch: int = 64,
          rate: float = 0.01, seed: int = 0) -> LanguageModel:
    """Fit by Adam on rows of bytes and their label numbers."""
    random = np.random.default_rng(seed)
    width, total = max(_WIDTHS), _FILTERS * len(_WIDTHS)
    used = np.repeat(np.arange(width)[:, None] < np.repeat(_WIDTHS, _FILTERS), _DIMS, axis=0).astype(np.float32)
    parts = [random.normal(0, 0.5, (256, _DIMS)), random.normal(0, 0.2, (width * _DIMS, total)) * used,
             np.zeros(total), random.normal(0, 0.1, (total, len(languages))), np.zeros(len(languages))]
    model = LanguageModel(languages, *(p.astype(np.float32) for p in parts))
    values = [model.bytes, model.filters, model.bias, model.weights, model.offsets]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        pick = random.integers(0, len(windows), batch)
        x = windows[pick].copy()
        for row, end in zip(x, random.integers(WINDOW // 8, 2 * WINDOW, batch)):
            row[end:] = 0  # short texts occur too
        best, responses, seen = model.strongest(x)
        active = np.maximum(best, 0)
        error = np.exp(_log_softmax(active @ model.weights + model.offsets))
        error[np.arange(batch), labels[pick]] -= 1
        error /= batch
        back = (error @ model.weights.T) * (best > 0)
        at = responses.argmax(axis=1)
        rows = np.arange(batch)[:, None]
        of_filters = np.einsum("nf,nfk->kf", back, seen[rows, at]) * used
        of_bytes = np.zeros_like(model.bytes)
        for k in range(width):
            np.add.at(of_bytes, x[rows, at + k], back[:, :, None] * model.filters[k * _DIMS:(k + 1) * _DIMS].T)
        slopes = [of_bytes, of_filters, back.sum(axis=0), active.T @ error, error.sum(axis=0)]
        for value, slope, mean, square in zip(values, slopes, means, squares):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            value -= (rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step))
                      / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", texts_per_label: int = 1500,
        parts: int = 3) -> LanguageModel | None:
    """Learn from a sample of about ``texts_per_label`` texts of each language, ``parts`` windows of each.

    The sample is drawn by a hash of the text, so it is the same on every run, and
    copies count once. Rows without a text or label are left out. None if no row is left.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).filter(
        "label is not null and length(text) > 0")
    counts = {label: n for label, n in rows.groupBy("label").agg(F.approx_count_distinct(F.xxhash64("text"))).collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, min(1.0, texts_per_label / n))))
    room = F.greatest(F.length("text") - WINDOW, F.lit(0))
    windows = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.substring(
        "text", (room * i / max(1, parts - 1)).cast("int") + 1, F.lit(WINDOW)))
    sample = (rows.filter(F.expr("pmod(xxhash64(text), 1000000)") < share[F.col("label")] * 1_000_000)
              .select("label", F.explode(windows).alias("text")).distinct()
              .orderBy("label", "text").toArrow())
    languages = sorted(counts)
    bytes_, _, first = _windows(sample.column("text").combine_chunks())
    labels = np.array([languages.index(label) for label in sample.column("label").to_pylist()], np.int64)
    return train(bytes_[first[:-1]], labels, languages)


def identify(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Replace each text by ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or has no letter is ``und`` with score 0, as are all without a
    model. Other columns stay; those named like the new ones are replaced.
    """
    lettered = "lettered" + "_" * max(map(len, docs.columns))  # longer than any other column's name

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        letters = batch.column(lettered).to_numpy(zero_copy_only=False)
        names, scores = np.full(len(letters), "und", object), np.zeros(len(letters))
        if model and letters.any():
            windows, lengths, first = _windows(batch.column(text_col).filter(pa.array(letters)))
            weighted = model.log_probabilities(windows) * lengths[:, None]
            chances = np.exp(_log_softmax(np.add.reduceat(weighted, first[:-1]) / np.add.reduceat(lengths, first[:-1])[:, None]))
            names[letters] = np.array(model.languages, object)[chances.argmax(axis=1)]
            scores[letters] = chances.max(axis=1)
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return map_texts(docs.withColumn(lettered, has_letter), text_col, compute, "lang_pred string, score double",
                     drop=[text_col, lettered], limit=1 << 20)
