"""Helpers for the five-byte topic record header: a zero magic byte followed by a big-endian schema ID."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5


def has_header(value: Column) -> Column:
    """Check whether a record starts with a complete header. Return false for null."""
    is_valid_header = (F.octet_length(value) >= HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.lit(b"\x00")
    )
    return F.coalesce(is_valid_header, F.lit(False))


def schema_id(value: Column) -> Column:
    """Return the header's schema ID as an unsigned integer, or null if there is no header."""
    return F.when(
        has_header(value),
        F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"),
    )


def strip_header(value: Column) -> Column:
    """Return the payload after the header, or null if there is no header."""
    return F.when(has_header(value), F.substr(value, F.lit(HEADER_BYTES + 1)))


def add_header(payload: Column, schema_id: int) -> Column:
    """Prepend a header containing ``schema_id`` to ``payload``."""
    return F.concat(F.lit(b"\x00" + schema_id.to_bytes(4, "big")), payload)
