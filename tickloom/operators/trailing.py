"""Per-row sums over a trailing time window, at a cost that does not grow with the window duration."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_div, micros

_MAX_BUCKET_INTERVAL = "5 seconds"


class TrailingSums:
    """Sum ``amount_cols`` per ticker over the ``duration`` ending at each row, with both bounds inclusive.

    A sliding frame would re-sum the whole window for each row, and subtracting running totals
    loses precision after one very large trade. Instead, time is split into periods of length
    ``duration``, and each row emits an entry event at its timestamp and an exit event one
    ``duration`` later. A row's sum is its period's entries up to its timestamp, plus that period's
    exits from its timestamp onward. Both are running sums, computed within buckets of a few
    seconds and across the buckets of a period.
    """

    def __init__(self, duration: str, amount_cols: Sequence[str]):
        self.amounts = list(amount_cols)
        self._span = micros(duration)
        self._cell = math.gcd(self._span, micros(_MAX_BUCKET_INTERVAL))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the amount columns with their trailing sums. Rows are partitioned by ticker and time bucket."""
        bucket_start = floor_div(F.unix_micros("timestamp"), self._cell) * self._cell
        bucket_totals = df.groupBy(
            "ticker", F.timestamp_micros(bucket_start).alias("timestamp")
        ).agg(*(F.sum(name).alias(name) for name in self.amounts))
        period_keys = ["ticker", floor_div(F.col("at"), self._span)]
        cross_bucket_sums = (
            self._events(bucket_totals)
            .withColumns(
                {
                    f"{name}_in": self._sum(name, period_keys, -1)
                    for name in self.amounts
                }
            )
            .filter("enters")
            .select("ticker", "cell", *(f"{name}_in" for name in self.amounts))
        )
        # The cross-bucket sums have a null time, so they sort first in their bucket and count as entries.
        return (
            self._events(df)
            .unionByName(cross_bucket_sums, allowMissingColumns=True)
            .withColumns(
                {name: self._sum(name, ["ticker", "cell"], 0) for name in self.amounts}
            )
            .filter("enters")
            .withColumn("timestamp", F.timestamp_micros("at"))
            .select(*df.columns)
        )

    def _events(self, df: DataFrame) -> DataFrame:
        is_entry = F.col("enters")
        event_time_us = F.unix_micros("timestamp") + F.when(is_entry, 0).otherwise(
            self._span
        )
        return (
            df.withColumn("enters", F.explode(F.lit([True, False])))
            .withColumns(
                {
                    "at": event_time_us,
                    "cell": floor_div(event_time_us, self._cell),
                    **{
                        f"{name}_in": F.when(is_entry, F.col(name))
                        for name in self.amounts
                    },
                    **{
                        f"{name}_out": F.when(~is_entry, F.col(name))
                        for name in self.amounts
                    },
                }
            )
            .drop("timestamp", *self.amounts)
        )

    @staticmethod
    def _sum(name: str, partition_by: Sequence[Column | str], frame_end: int) -> Column:
        window = Window.partitionBy(*partition_by).rangeBetween(
            Window.unboundedPreceding, frame_end
        )
        entry_sum = F.sum(f"{name}_in").over(window.orderBy("at"))
        exit_sum = F.sum(f"{name}_out").over(window.orderBy(F.desc("at")))
        return F.coalesce(entry_sum, F.lit(0)) + F.coalesce(exit_sum, F.lit(0))
