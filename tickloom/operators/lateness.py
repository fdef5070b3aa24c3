"""Estimate data loss from a watermark by replaying arrivals and counting the late trades it would drop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import floor_div, interval_index, micros
from tickloom.operators.candles import SLIDE, WINDOW
from tickloom.operators.series import with_preceding_aggregates
from tickloom.sources.scratch import materialize

CANDIDATE_DELAYS = (0, 10, 30, 120, 600, 3600)
_DELIVERIES_PER_BLOCK = 1024


def estimate_watermark_loss(
    ticks: DataFrame,
    delays_seconds: Sequence[int] = CANDIDATE_DELAYS,
    window: str = WINDOW,
    slide: str = SLIDE,
    trigger: str = "10 seconds",
) -> DataFrame:
    """Count the trades that each candidate watermark delay would drop from some or all of their candles.

    Trades are grouped by arrival time into one micro-batch per ``trigger`` interval. A window is closed for a batch
    if it ends at or before the watermark: the maximum event time of the earlier batches, minus the delay.
    """
    slide_us = micros(slide)
    windows_per_trade, remainder = divmod(micros(window), slide_us)
    if remainder:
        raise ValueError("the window must be a whole number of slides")

    # Trades in the same micro-batch and slide interval miss the same windows, so pre-aggregate them.
    trade_counts = materialize(
        ticks.filter(F.isnotnull("timestamp"))
        .groupBy(
            interval_index("received_at", trigger).alias("delivery"),
            interval_index("timestamp", slide).alias("slide"),
        )
        .agg(
            F.count("*").alias("trades"),
            F.max(F.unix_micros("timestamp")).alias("newest"),
        )
    )
    batches = (
        trade_counts.groupBy("delivery")
        .agg(F.max("newest").alias("newest"))
        .withColumn("block", floor_div(F.col("delivery"), _DELIVERIES_PER_BLOCK))
    )
    max_event_times = with_preceding_aggregates(
        batches, [], ["delivery"], seen=(F.max, F.col("newest"))
    ).select("delivery", "seen")

    def weighted_count(weight: Column) -> Column:
        return F.coalesce(F.sum(F.col("trades") * weight.cast("bigint")), F.lit(0))

    delay_metrics = []
    for delay in delays_seconds:
        closed_windows = floor_div(
            F.col("seen") - delay * micros("1 second"), slide_us
        ) - F.col("slide")
        missed_windows = F.least(
            F.greatest(closed_windows, F.lit(0)), F.lit(windows_per_trade)
        )
        delay_metrics.append(
            F.struct(
                F.lit(delay).alias("delay_seconds"),
                weighted_count(F.lit(1)).alias("trades"),
                weighted_count(missed_windows == windows_per_trade).alias("fully_lost"),
                weighted_count(missed_windows.between(1, windows_per_trade - 1)).alias(
                    "partly_lost"
                ),
                weighted_count(missed_windows).alias("missed_windows"),
            )
        )
    return (
        trade_counts.join(max_event_times, "delivery")
        .agg(F.array(*delay_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
    )
