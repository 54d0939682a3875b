"""Sets of word shingles as 64-bit hashes, computed for a whole Arrow batch at once.

Words are runs of anything but ASCII white space, with A-Z lower-cased. Every step
works on flat numpy arrays over the batch's bytes, so no Python object is made per
word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK_BYTES = 1 << 22

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches every output bit."""
    x = x.copy()
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, np.uint64(base), dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the n + 1 offsets that part them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(flat: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE,
                fold: np.ndarray = _FOLD) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and n + 1 offsets that say which words each text has.

    ``between`` marks the bytes that part words, ``fold`` gives the byte each one counts as.
    A word's hash is a polynomial of its bytes, read off two prefix sums; long inputs
    are summed in blocks that end between words where possible.
    """
    space = between[flat]
    edge = np.ones(len(flat) + 1, dtype=bool)  # a word never crosses from one text to the next
    edge[1:-1] = space[1:] != space[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    if not len(flat):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~space[starts]
    starts, ends = starts[word], ends[word]
    longest = int((ends - starts).max(initial=0))
    size = max(_BLOCK_BYTES, longest)
    powers, inverses = _powers(_BASE, 2 * size), _powers(_INVERSE, 2 * size)
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + 2 * size, "right")))
        chunk = fold[flat[origin:ends[last - 1]]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[:len(chunk)], out=sums[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = (sums[e] - sums[s]) * inverses[s] + (e - s).astype(np.uint64)
        first = last
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text as signed values, ascending, with n + 1 offsets.

    A text with fewer than ``words`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    flat, offsets = text_bytes(texts)
    hashes, first = word_hashes(flat, offsets)
    counts = np.diff(first)
    total = np.zeros(len(hashes), np.uint64)
    left = np.repeat(first[1:], counts) - np.arange(len(hashes))  # words from here to the text's end
    for k in range(words):
        reach = np.flatnonzero(left > k)
        total[reach] = mix(total[reach] * np.uint64(_BASE) + hashes[reach + k])
    whole = (left >= words) | (np.repeat(counts, counts) < words) & (left == np.repeat(counts, counts))
    return distinct(total[whole].view(np.int64), np.repeat(np.arange(len(counts)), counts)[whole], len(counts))


def distinct(values: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values once, ascending, with n + 1 offsets; ``owner`` says whose each value is."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(texts + 1))
