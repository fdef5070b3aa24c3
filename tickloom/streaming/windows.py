"""Sliding windows and watermarks that support the full 64-bit range of event times.

Spark's watermark starts at the epoch and its window arithmetic overflows near the limits of a long, but a
record's event time can be any long. Event times are therefore mapped to a ``clock`` column: divided by four
and offset so that all values fall after the epoch. Durations that are multiples of four milliseconds scale exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_div, micros

_CLOCK_SCALE_BITS = 2
_GRANULARITY_MICROS = 1000 << _CLOCK_SCALE_BITS
# The `clock` value at the epoch. It exceeds a quarter of the maximum long, so all `clock` values are positive.
_EPOCH_OFFSET_MICROS = micros("27000000 days")


def watermarked(stream: DataFrame, event_time_micros: Column, delay: str) -> DataFrame:
    """Add the scaled ``clock`` column for an event time in epoch microseconds, and watermark it with ``delay``."""
    clock = F.timestamp_micros(
        F.shiftright(event_time_micros, _CLOCK_SCALE_BITS) + _EPOCH_OFFSET_MICROS
    )
    return stream.withColumn("clock", clock).withWatermark(
        "clock", f"{_to_clock_duration(delay)} microseconds"
    )


def true_time(clock: Column | str) -> Column:
    """Convert a ``clock`` value back to an event timestamp, returning null on overflow."""
    return F.timestamp_micros(
        F.try_multiply(
            F.unix_micros(clock) - _EPOCH_OFFSET_MICROS, F.lit(1 << _CLOCK_SCALE_BITS)
        )
    )


@dataclass(frozen=True)
class SlidingWindows:
    """Epoch-aligned sliding windows of duration ``length``, starting at every multiple of ``slide``."""

    length: str
    slide: str

    @property
    def slice_micros(self) -> int:
        """The largest slice duration, in microseconds, for which no slice crosses a window boundary."""
        return math.gcd(micros(self.length), micros(self.slide))

    def of_clock(self) -> Column:
        """Return the ``window`` column for grouping a ``watermarked`` stream. Its bounds are ``clock`` values."""
        length = _to_clock_duration(self.length)
        slide = _to_clock_duration(self.slide)
        return F.window(
            "clock",
            *(
                f"{duration} microseconds"
                for duration in (length, slide, _EPOCH_OFFSET_MICROS % slide)
            ),
        )

    def count(self, event_time_micros: Column, closed_by: int | None = None) -> Column:
        """Count the windows containing an event time, limited to those closed by watermark ``closed_by`` if given."""
        scaled_time = F.shiftright(event_time_micros, _CLOCK_SCALE_BITS)
        length = _to_clock_duration(self.length)
        slide = _to_clock_duration(self.slide)
        max_start = (
            scaled_time
            if closed_by is None
            else F.least(scaled_time, F.lit(closed_by - _EPOCH_OFFSET_MICROS - length))
        )
        return F.greatest(
            floor_div(max_start, slide) - floor_div(scaled_time - length, slide),
            F.lit(0),
        ).cast("int")


def _to_clock_duration(duration: str) -> int:
    duration_micros = 0 if duration.split()[0] == "0" else micros(duration)
    if duration_micros % _GRANULARITY_MICROS:
        raise ValueError(
            f"expected a multiple of {_GRANULARITY_MICROS // 1000} milliseconds, got {duration!r}"
        )
    return duration_micros >> _CLOCK_SCALE_BITS
