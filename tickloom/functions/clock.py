"""Epoch-aligned time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MICROS = {
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def micros(duration: str) -> int:
    """Parse a duration such as ``"10 seconds"`` into microseconds."""
    match = re.fullmatch(r"\s*([1-9]\d*)\s*([a-z]+?)s?\s*", duration.lower())
    if not match or match[2] not in _UNIT_MICROS:
        raise ValueError(
            f"expected a positive duration such as '10 seconds', got {duration!r}"
        )
    return int(match[1]) * _UNIT_MICROS[match[2]]


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    return (
        dt.replace(tzinfo=dt.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    ) // timedelta(microseconds=1)


def instant(epoch_micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))


def clamp_timestamp(timestamp: Column | str) -> Column:
    """Clamp ``timestamp`` to the years 1 through 9999."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    min_ts, max_ts = (
        instant(to_epoch_micros(bound)) for bound in (datetime.min, datetime.max)
    )
    return (
        F.when(timestamp < min_ts, min_ts)
        .when(timestamp > max_ts, max_ts)
        .otherwise(timestamp)
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact over the full range of a long."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def interval_index(timestamp: Column | str, duration: str) -> Column:
    """Return the index of the interval containing ``timestamp``; interval 0 starts at the epoch."""
    return floor_div(F.unix_micros(timestamp), micros(duration))


def interval_start(timestamp: Column | str, duration: str) -> Column:
    """Return the start of the interval containing ``timestamp``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(duration)))
    )


def add_micros(timestamp: Column | str, delta_micros: Column | int) -> Column:
    """Add ``delta_micros`` microseconds to ``timestamp``."""
    return F.timestamp_micros(F.unix_micros(timestamp) + delta_micros)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(interval_index(timestamp, "1 day").cast("int"))
