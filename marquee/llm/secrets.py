"""Find credentials in texts: keywords first, patterns only where a keyword stands.

An Aho-Corasick automaton reports every keyword of a text in one pass. Only there is a
regular expression tried, anchored at the hit. Tokens with an embedded checksum are
reported only if it is right.

Long runs of hexadecimal digits have no keyword. For them a second automaton looks for
sixteen zeros in a copy of the text in which every such digit is written as 0.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import map_texts

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_HEX = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_HEX_RUN = "0" * 16


def crc_is_right(match: re.Match) -> bool:
    """The last six characters are the CRC-32 of the thirty before them, in base 62."""
    body, check = match[0][-36:-6], match[0][-6:]
    value = 0
    for letter in check:
        value = value * 62 + _BASE62.index(letter)
    return value == zlib.crc32(body.encode())


def luhn_is_right(match: re.Match) -> bool:
    """From the right, every second digit doubled, the digit sum is divisible by ten."""
    digits = [int(d) for d in reversed(match[0])]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


@dataclass(frozen=True)
class Rule:
    """``pattern`` is tried where a keyword (lower case) starts; ``valid`` has the last word."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    valid: Callable[[re.Match], bool]


RULES = (
    Rule("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE), lambda m: len(m[2]) >= 12),
    Rule("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    Rule("hex", (_HEX_RUN,), re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 16),
    Rule("checked", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
         re.compile(r"(gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), crc_is_right),
    Rule("card", (_HEX_RUN,), re.compile(r"(?<![0-9a-f])[0-9]{16,19}(?![0-9a-f])"), luhn_is_right),
)


@functools.cache
def _automaton(hexadecimal: bool) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for order, rule in enumerate(RULES):
        for word in rule.keywords:
            if (word == _HEX_RUN) == hexadecimal:
                automaton.add_word(word, (len(word), automaton.get(word, (0, ()))[1] + (order,)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """All (start, end, order of the rule), by start and then by order; matches of a rule never overlap."""
    plain = text.encode("latin-1", "replace")  # one byte for each character, so positions stay
    found, done = [], [0] * len(RULES)
    for table, automaton in ((_LOWER, _automaton(False)), (_HEX, _automaton(True))):
        hits = sorted((end + 1 - length, order) for end, (length, orders) in
                      automaton.iter(plain.translate(table).decode("latin-1")) for order in orders)
        for start, order in hits:
            if start >= done[order] and (match := RULES[order].pattern.match(text, start)):
                done[order] = match.end()
                if RULES[order].valid(match):
                    found.append((start, match.end(), order))
    return sorted(found, key=lambda span: (span[0], span[2]))


def redact(text: str, spans: Iterable[tuple[int, int, int]]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    parts, last = [], 0
    for start, end, order in spans:
        if start >= last:
            parts += [text[last:start], f"[{RULES[order].kind}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])


def scan(docs: DataFrame, text_col: str = "text", redacted: bool = False) -> DataFrame:
    """Add ``spans``, the secrets of each text: an array of (kind, start, end) in characters, end exclusive.

    With ``redacted``, the text also has its secrets replaced by their kind in brackets
    (a null text stays null); otherwise the text is left out. Other columns stay; one
    named ``spans`` is replaced. A null or empty text has no spans.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(text_col).to_pylist()
        found = [find_secrets(text) if text else [] for text in texts]
        spans = pa.array([[{"kind": RULES[o].kind, "start": a, "end": b} for a, b, o in row] for row in found],
                         pa.list_(span))
        new = [redact(text, row) if row else text for text, row in zip(texts, found)]
        return [pa.array(new, pa.string()), spans] if redacted else [spans]

    columns = f"`{text_col}` string, " * redacted + "spans array<struct<kind: string, start: long, end: long>>"
    return map_texts(docs, text_col, compute, columns, drop=[text_col])


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
