"""Price impact: how far the price moves in favour of a trade's aggressor side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import micros, add_micros, utc_day
from tickloom.operators.series import assign_range_blocks, with_preceding_aggregates
from tickloom.sources.scratch import ScratchDir

HORIZON_SECONDS = (1, 10, 60, 300)


def compute_markouts(
    trades: DataFrame, horizons: Sequence[int] = HORIZON_SECONDS
) -> DataFrame:
    """Compute the mean markout in basis points and the ``gained`` and ``lost`` counts per ticker, day and horizon.

    A markout is the log ratio of the ticker's last price at the horizon (by time, then ``msg_id``) to the trade price,
    negated if ``seller_started``. Trades whose horizon ends after the latest trade are excluded.
    Identical trades are pre-aggregated, and the as-of price lookup uses a time-ordered union instead of a join.
    """
    with ScratchDir(trades.sparkSession) as scratch:
        grouped_trades = scratch.materialize(
            trades.groupBy("ticker", "timestamp", "price", "seller_started").agg(
                F.count("*").alias("copies"), F.max("msg_id").alias("msg_id")
            )
        )
        max_timestamp_us = grouped_trades.agg(
            F.max(F.unix_micros("timestamp"))
        ).first()[0]
        prices = grouped_trades.select(
            "ticker",
            F.col("timestamp").alias("at"),
            F.lit(False).alias("asked"),
            "msg_id",
            "price",
        )
        lookups = (
            grouped_trades.withColumns(
                {
                    "horizon_seconds": F.explode(F.lit(list(horizons))),
                    "asked": F.lit(True),
                }
            )
            .withColumn(
                "at",
                add_micros(
                    "timestamp",
                    F.col("horizon_seconds").cast("bigint") * micros("1 second"),
                ),
            )
            .filter(F.unix_micros("at") <= F.lit(max_timestamp_us))
        )
        order_cols = ["at", "asked", "msg_id"]
        timeline = lookups.unionByName(prices, allowMissingColumns=True)
        timeline = assign_range_blocks(
            timeline, ["ticker"], order_cols, ScratchDir(trades.sparkSession)
        )

    price_event = F.when(~F.col("asked"), F.struct("at", "msg_id", "price"))
    markout = (
        10_000
        * F.log(F.col("later.price") / F.col("price"))
        * F.when(F.col("seller_started"), -1).otherwise(1)
    )
    trade_count = F.col("copies")
    return (
        with_preceding_aggregates(
            timeline, ["ticker"], order_cols, later=(F.max, price_event)
        )
        .filter("asked")
        .groupBy("ticker", utc_day("timestamp").alias("day"), "horizon_seconds")
        .agg(
            F.sum(trade_count).alias("trades"),
            F.sum(trade_count * (markout > 0).cast("int")).alias("gained"),
            F.sum(trade_count * (markout < 0).cast("int")).alias("lost"),
            (F.sum(trade_count * markout) / F.sum(trade_count)).alias("mean_bps"),
        )
    )
