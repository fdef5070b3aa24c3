"""Column helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_SALTS = 16


def evaluate_once(expression: Column) -> Column:
    """Prevent predicate pushdown from duplicating an expensive expression in every filter on its result.

    Catalyst pushes a filter below a projection by inlining the projected expression, but it
    does not inline a generator's output. Use this at the top level of a ``select``.
    """
    return F.explode(F.array(expression))


def salt(unique_col: Column | str) -> Column:
    """Return a hash-based salt that spreads rows with a skewed join key across several tasks."""
    return F.pmod(F.hash(unique_col), F.lit(_NUM_SALTS))


def explode_salts() -> Column:
    """Generate one row per ``salt`` value, to replicate the side of a salted join that has one row per key."""
    return F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over rows matching ``condition``, returning 0 for a group with no matches."""
    return F.sum(F.when(condition, value).otherwise(0))


def is_finite_positive(value: Column) -> Column:
    """Check that ``value`` is finite and positive. False for NaN, which Spark orders above infinity."""
    return (value > 0) & (value < float("inf"))


def ticker_key(ticker: Column | str) -> Column:
    """Return a partition key for a ticker that is safe to use as a directory name.

    Plain symbols stay readable. Anything else is hashed, since an empty partition value reads
    back as null and a long one exceeds the file name length limit.
    """
    ticker = F.col(ticker) if isinstance(ticker, str) else ticker
    hashed = F.concat(F.lit("x"), F.lower(F.hex(F.xxhash64(ticker))))
    return F.when(ticker.rlike(r"\A[A-Z0-9]{1,32}\z"), ticker).otherwise(hashed)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters and leave all other characters unchanged."""
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def ascii_words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of ASCII letters and digits, converted to uppercase."""
    return F.regexp_extract_all(ascii_upper(text), F.lit("[A-Z0-9]+"), 0)
