"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds (inclusive) and labels of the rater age groups.
AGE_BOUNDS = (18, 35, 50)
AGE_LABELS = ("0-18", "18-35", "35-50", "50+")

# The half-star rating scale: 0.5, 1.0, ..., 5.0.
HALF_STARS = tuple(x / 2 for x in range(1, 11))

# A valid review score: one ASCII digit 1-5, optionally a point and zeros,
# and nothing else (\z so that a trailing newline does not slip through).
VALID_SCORE_PATTERN = r"^[1-5](\.0+)?\z"

# Exact money arithmetic: prices carry cents, summed without rounding drift.
MONEY = "decimal(18,4)"

SECONDS_PER_DAY = 86400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_tokens(genres: str | Column, sep: str = "|") -> Column:
    """Array of the tokens of a separated list, split on the literal separator.

    Tokens are not trimmed, folded or deduplicated; empty tokens stay and a
    null list gives a null array (so exploding it yields no row).
    """
    pattern = "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
    return F.split(col_(genres), pattern, -1)


def age_group(age: str | Column) -> Column:
    """Age group label with inclusive upper bounds; a null age has no group."""
    a = col_(age)
    b1, b2, b3 = AGE_BOUNDS
    l1, l2, l3, l4 = AGE_LABELS
    return (F.when(a <= b1, l1).when(a <= b2, l2).when(a <= b3, l3)
            .when(a > b3, l4))


def epoch_to_local(seconds: str | Column, tz: str = "UTC") -> Column:
    """Wall-clock timestamp (timestamp_ntz) of an epoch-seconds value in ``tz``.

    Independent of the session time zone: the epoch is added to the NTZ epoch,
    then shifted from UTC to ``tz`` only when ``tz`` is not UTC.
    """
    s = col_(seconds)
    utc = F.timestamp_add("SECOND", s, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz.upper() == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def epoch_date(seconds: str | Column) -> Column:
    """UTC calendar date of an epoch-seconds value, by integer arithmetic."""
    s = col_(seconds)
    days = ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def epoch_year(seconds: str | Column, tz: str = "UTC") -> Column:
    """Calendar year of an epoch-seconds value in ``tz`` (UTC by default)."""
    if tz.upper() == "UTC":
        return F.year(epoch_date(seconds))
    return F.year(epoch_to_local(seconds, tz))


def epoch_month(seconds: str | Column, tz: str = "UTC") -> Column:
    if tz.upper() == "UTC":
        return F.month(epoch_date(seconds))
    return F.month(epoch_to_local(seconds, tz))


def valid_score(score: str | Column) -> Column:
    """Integer review score when the text is a digit 1-5 (optionally ``.0...``), else null."""
    s = col_(score).cast("string")
    return F.when(s.rlike(VALID_SCORE_PATTERN), F.substring(s, 1, 1).cast("int"))


def money(x: str | Column) -> Column:
    return col_(x).cast(MONEY)


def line_revenue(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Exact price plus freight of an order line; null when either part is null."""
    return money(price) + money(freight)


def exact_sum(x: str | Column) -> Column:
    """Sum of exact decimal terms, returned as the nearest double; null with no terms."""
    return F.sum(x).cast("double")


def is_half_star(rating: str | Column) -> Column:
    return col_(rating).isin(*HALF_STARS)


def two_decimals(x: str | Column) -> Column:
    """Text of a double rounded to two places, halves to even on its exact binary value."""
    return F.call_function("format_number", col_(x), F.lit("0.00"))


def two_decimals_or_na(x: str | Column) -> Column:
    return F.coalesce(two_decimals(x), F.lit("NA"))
