"""Byte-level BPE by dynamic programming over prefixes.

The tokens of a piece of bytes are found from left to right. For each prefix there is
exactly one token that can end its encoding: the one that fits behind the last token
of what stands before it. Two neighbouring tokens fit if merging their joined bytes
would leave the border between them, which does not depend on anything further away.
So the table of last tokens can be extended at the end, and after an edit only the
part from the edit on is computed again.

``PrefixEncoder`` keeps such a table for one piece. ``WordEncoder`` fills the tables of
many short words together, one prefix length after another.
"""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import map_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHED = 1 << 19
_SHORT = 64  # bytes of the words that are encoded together
_SLOTS = 21  # bits of a slot number in the table of pairs that fit
_SHORTEST = (2, 1)
_IRREGULAR = re.compile(r"\A\s|\s\s|\s\Z").search  # white space that single cuts could tear apart


class Vocabulary:
    """Token bytes with their ranks, and which tokens may stand next to each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        lengths: dict[bytes, set[int]] = {}
        for token in ranks:
            if len(token) > 2:
                lengths.setdefault(token[-3:], {1, 2}).add(len(token))
        self.lengths = {end: sorted(some, reverse=True) for end, some in lengths.items()}  # by the last three bytes
        self.fits = functools.lru_cache(_CACHED)(self._fits)
        self.parts = functools.cache(self._parts)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a file with a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _parts(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a byte, or if merging never makes it."""
        whole = self.bytes[token]
        pieces = [self.ranks[whole[i:i + 1]] for i in range(len(whole))]
        while len(pieces) > 2:
            merges = [self.ranks.get(self.bytes[a] + self.bytes[b], token) for a, b in zip(pieces, pieces[1:])]
            lowest = min(merges)
            if lowest >= token:
                return None
            at = merges.index(lowest)
            pieces[at:at + 2] = [lowest]
        return (pieces[0], pieces[1]) if len(pieces) == 2 else None

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives these two again.

        The merges at the border are undone, latest first. Whenever the two tokens then
        at the border could have merged before the one undone last, the border is lost.
        """
        before = len(self.ranks) * 2
        while True:
            if self.ranks.get(self.bytes[left] + self.bytes[right], before) < before:
                return False
            a, b = self.parts(left), self.parts(right)
            if a and (not b or left > right):
                before, left = left, a[1]
            elif b:
                before, right = right + 1, b[0]  # of equal merges the left one comes first
            else:
                return True


class PrefixEncoder:
    """The encoding of a growing or changing piece of bytes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[int] = []  # the last token of each prefix, from one byte on
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is known of the prefixes stays."""
        v, start = self.vocabulary, len(self.data)
        self.data += more
        data, last, fits = self.data, self.last, v.fits
        for end in range(start + 1, len(data) + 1):
            for length in v.lengths.get(data[max(0, end - 3):end], _SHORTEST):
                if length <= end and (token := v.ranks.get(data[end - length:end])) is not None and (
                        length == 1 or v.parts(token)) and (length == end or fits(last[end - length - 1], token)):
                    last.append(token)
                    break

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of bytes ``start`` to ``end`` and encode from there on."""
        rest = new + self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(rest)

    def tokens(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.bytes[found[-1]])
        return found[::-1]


class WordEncoder:
    """Encodes many short words at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.start = max(vocabulary.bytes) + 1  # stands before the first token of a word
        self.sizes = np.zeros(self.start, np.int64)
        nodes = {b"": 0}  # ends of tokens, each one byte longer than its parent
        for token, rank in vocabulary.ranks.items():
            self.sizes[rank] = len(token)
            for i in range(len(token) - 1, -1, -1) if len(token) <= _SHORT else ():
                nodes.setdefault(token[i:], len(nodes))
        ends = list(nodes)[1:]
        self.children = pd.Index(np.array([nodes[end[1:]] << 8 | end[0] for end in ends], np.int64))
        self.tokens = np.array([-1, *(vocabulary.ranks.get(end, -1) for end in ends)], np.int64)
        self.pairs, self.fitting = np.full(1 << _SLOTS, -1, np.int64), np.zeros(1 << _SLOTS, bool)

    def _may_follow(self, left: int, right: int) -> bool:
        v = self.vocabulary
        return (self.sizes[right] == 1 or v.parts(right) is not None) and (left == self.start or v._fits(left, right))

    def _fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of tokens whether they may be neighbours; recent answers are looked up."""
        pairs = left << 32 | right
        slots = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOTS)).astype(np.int64)
        good, new = self.fitting[slots], np.flatnonzero(self.pairs[slots] != pairs)
        if len(new):
            some, first, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            found = np.array([self._may_follow(p >> 32, p & 0xFFFFFFFF) for p in some.tolist()])
            good[new] = found[back]
            # Of pairs that share a slot, one is remembered with its own answer.
            slot, one = np.unique(slots[new[first]], return_index=True)
            self.pairs[slot], self.fitting[slot] = some[one], found[one]
        return good

    def _candidates(self, data: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens that end at each byte: the entry of the longest, each entry's token, and its next shorter one."""
        longest = np.full(len(data), -1, np.int64)
        at, node, length, count = np.arange(len(data)), np.zeros(len(data), np.int64), 0, 0
        tokens, shorter = [], []
        while len(at):
            node = self.children.get_indexer(node << 8 | data[at - length]) + 1
            ends = self.tokens[node] >= 0
            here = at[ends]
            tokens.append(self.tokens[node[ends]])
            shorter.append(longest[here])
            longest[here] = np.arange(count, count + len(here))
            count, length = count + len(here), length + 1
            more = (node > 0) & (place[at] >= length)
            at, node = at[more], node[more]
        return longest, np.concatenate(tokens), np.concatenate(shorter)

    def encode(self, words: Sequence[bytes]) -> list[bytes]:
        """The tokens of each word, as 32-bit integers; no word may be empty."""
        words_by_size = sorted(range(len(words)), key=lambda i: -len(words[i]))
        sizes = np.array([len(words[i]) for i in words_by_size], np.int64)
        data = np.frombuffer(b"".join([words[i] for i in words_by_size]), np.uint8).astype(np.int64)
        first = np.cumsum(sizes) - sizes
        longest, tokens, shorter = self._candidates(data, np.arange(len(data)) - np.repeat(first, sizes))
        last = np.full(len(data), -1, np.int64)  # the last token of each prefix
        for end in range(1, int(sizes[0]) + 1):
            at = first[:np.searchsorted(-sizes, -end, "right")] + end - 1
            entry = longest[at]
            while len(at):
                token = tokens[entry]
                length = self.sizes[token]
                fits = self._fits(np.where(length == end, self.start, last[at - length]), token)
                last[at[fits]] = token[fits]
                at, entry = at[~fits], shorter[entry[~fits]]
        used = np.zeros(len(data), bool)
        at, begin = first + sizes - 1, first
        while len(at):
            used[at] = True
            at = at - self.sizes[last[at]]
            at, begin = at[at >= begin], begin[at >= begin]
        ends = (np.cumsum(used)[first + sizes - 1] * 4).tolist()
        flat = last[used].astype(np.int32).tobytes()
        found = [b""] * len(words)
        for i, start, stop in zip(words_by_size, [0, *ends], ends):
            found[i] = flat[start:stop]
        return found


class _Pieces(dict):
    """Token ids, as 32-bit integers, of the pieces met so far."""

    def __init__(self, vocabulary: Vocabulary, pattern: str):
        super().__init__()
        self.vocabulary, self.split, self.encoder = vocabulary, regex.compile(pattern).findall, WordEncoder(vocabulary)

    def learn(self, pieces: set[str]) -> None:
        """Split the new pieces by the pattern and encode their words."""
        if len(self) >= _CACHED // 2:
            self.clear()
        new = [piece for piece in pieces if piece not in self]
        words = {piece for piece in new if piece.removeprefix(" ").isalpha()}  # the pattern takes them whole
        mixed = {piece: found for piece in new if piece not in words and len(found := self.split(piece)) > 1}
        words.update(piece for piece in new if piece not in mixed)
        words.update(word for found in mixed.values() for word in found if word not in self)
        short = []
        for word in words:
            data = word.encode()
            if (token := self.vocabulary.ranks.get(data)) is not None:
                self[word] = array("i", [token]).tobytes()
            elif len(data) > _SHORT:
                self[word] = array("i", PrefixEncoder(self.vocabulary, data).tokens()).tobytes()
            else:
                short.append((word, data))
        if short:
            names, data = zip(*short)
            self.update(zip(names, self.encoder.encode(data)))
        for piece, found in mixed.items():
            self[piece] = b"".join([self[word] for word in found])


@functools.lru_cache(2)
def _pieces(path: str, pattern: str) -> _Pieces:
    return _Pieces(Vocabulary.read(path), pattern)


def _cut(text: str, split: Callable[[str], list[str]]) -> list[str]:
    """Pieces that the pattern would never join: words with the blank before them, and line ends."""
    if _IRREGULAR(text):
        return split(text)
    pieces = []
    for line in text.split("\n"):
        first, *rest = line.split(" ")
        pieces += ["\n", first, *[" " + word for word in rest]]
    return pieces[1:]


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Replace the text by ``ids``, its token ids; null and empty texts have none.

    ``ranks_path`` is a file that every executor can read. Other columns stay; one
    named ``ids`` is replaced. A match of ``pattern`` that is a token as a whole is
    that token; any other match is encoded by itself.
    """
    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        pieces = _pieces(ranks_path, pattern)
        cut = [_cut(text, pieces.split) if text else [] for text in batch.column(text_col).to_pylist()]
        pieces.learn(set().union(*cut))
        ids = [b"".join(map(pieces.__getitem__, some)) for some in cut]
        offsets = np.cumsum([0, *map(len, ids)]) // 4
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))]

    return map_texts(docs, text_col, compute, "ids array<int>", drop=[text_col])


def decode(tokens: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the token ids stand for; null ids give no bytes."""
    def run(batches):
        known = _pieces(ranks_path, PATTERN).vocabulary.bytes
        sizes = np.array([len(known.get(i, b"")) for i in range(max(known) + 1)])
        starts = np.cumsum(sizes) - sizes
        letters = np.frombuffer(b"".join(known[i] for i in sorted(known)), np.uint8)

        def spell(ids: np.ndarray) -> bytes:
            size = sizes[ids]
            return letters[np.repeat(starts[ids] - np.cumsum(size) + size, size) + np.arange(size.sum())].tobytes()

        for batch in batches:
            lists = batch.column(ids_col)
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
            ids = lists.flatten().to_numpy()  # leaves out what null lists may hide
            found = [spell(ids[start:end]) for start, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.binary())],
                                             [*kept, "decoded"])

    kept = [c for c in tokens.columns if c.lower() != "decoded"]
    return tokens.mapInArrow(run, tokens.select(*kept, F.lit(b"").alias("decoded")).schema)
