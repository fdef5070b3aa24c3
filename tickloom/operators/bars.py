"""Non-overlapping OHLCV bars, the base aggregation for candles and indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_start, micros, add_micros


class TradeOrder:
    """Orders the trades in a bar by timestamp and then by ``tie_break``, without a sort.

    Ordering an aggregate by a struct forces Spark to sort all its input. Instead, the time offset
    within the bar and the low bits of the last tie-breaker (an integer) are packed into one long,
    which supports hash aggregation. The remaining tie-break bits are added to the grouping key, so
    each bar yields a few partial bars, which are then merged by their first and last trades' sort keys.
    """

    def __init__(self, interval: str, tie_break: Sequence[str]):
        *self._coarse, self._fine = tie_break
        self._low_bits = 63 - (micros(interval) - 1).bit_length()
        self._low_mask = (1 << self._low_bits) - 1

    def parts(
        self, trades: DataFrame, keys: Sequence[str], start_col: str
    ) -> DataFrame:
        """Aggregate trades into partial bars grouped by ``keys``. ``start_col`` holds the bar's start time."""
        tie_breaker = F.col(self._fine).cast("bigint")
        offset_micros = F.unix_micros("timestamp") - F.unix_micros(start_col)
        return (
            trades.withColumn(
                "rank",
                F.shiftleft(offset_micros, self._low_bits)
                + tie_breaker.bitwiseAND(self._low_mask),
            )
            .groupBy(
                *keys,
                *self._coarse,
                F.shiftright(tie_breaker, self._low_bits).alias("high_bits"),
            )
            .agg(
                *ohlcv_aggs(F.col("rank")),
                F.count("*").alias("trades"),
                F.sum(F.col("price") * F.col("size")).alias("turnover"),
                F.min("rank").alias("first_rank"),
                F.max("rank").alias("last_rank"),
            )
            .withColumns(
                {
                    f"{prefix}_trade": self._place(f"{prefix}_rank", start_col)
                    for prefix in ("first", "last")
                }
            )
            .drop(*self._coarse, "high_bits", "first_rank", "last_rank")
        )

    def _place(self, rank_col: str, start_col: str) -> Column:
        tie_breaker = F.shiftleft("high_bits", self._low_bits) + F.col(
            rank_col
        ).bitwiseAND(self._low_mask)
        timestamp = add_micros(start_col, F.shiftright(rank_col, self._low_bits))
        return F.struct(
            timestamp.alias("timestamp"), *self._coarse, tie_breaker.alias(self._fine)
        )


def build_time_bars(
    trades: DataFrame,
    interval: str,
    by: Sequence[str] = (),
    tie_break: Sequence[str] = ("seq",),
    block: str = "1 day",
) -> DataFrame:
    """Build one bar per ticker, ``by`` columns and epoch-aligned ``interval`` with trades.

    Returns ``bar_start``, ``open``, ``high``, ``low``, ``close``, ``volume``, ``trades``,
    ``turnover`` and the sort keys ``first_trade`` and ``last_trade``; Spark prunes any columns the
    caller does not select. The result does not depend on input order.

    The ``block`` column is the start of a longer interval, used to partition operations that need
    consecutive bars of a ticker. The number of bars per block is bounded regardless of trade volume.
    """
    bucketed_trades = trades.filter(F.isnotnull("timestamp")).withColumn(
        "bar_start", interval_start("timestamp", interval)
    )
    keys = ["ticker", *by, "bar_start"]
    return (
        TradeOrder(interval, tie_break)
        .parts(bucketed_trades, keys, "bar_start")
        .groupBy(*keys)
        .agg(*merge_partial_bar_aggs(), F.sum("turnover").alias("turnover"))
        .withColumn("block", interval_start("bar_start", block))
    )


def get_closing_prices(
    trades: DataFrame, interval: str, block: str = "1 day"
) -> DataFrame:
    """Return each ticker's last price per interval, as ``ticker``, ``block``, ``bar_start``, ``close``."""
    return build_time_bars(trades, interval, block=block).select(
        "ticker", "block", "bar_start", "close"
    )


def ohlcv_aggs(sort_key: Column) -> list[Column]:
    """Return aggregates that compute a bar's OHLCV values from trades."""
    return [
        F.min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", sort_key).alias("close"),
        F.sum("size").alias("volume"),
    ]


def merge_ohlcv_aggs(
    open_order_col: str = "bar_start", close_order_col: str = "bar_start"
) -> list[Column]:
    """Return aggregates that merge the OHLCV values of several bars, ordered by start time by default."""
    return [
        F.min_by("open", open_order_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", close_order_col).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def merge_activity_aggs() -> list[Column]:
    """Return aggregates that merge the trade counts and first and last trade sort keys of several bars."""
    return [
        F.sum("trades").alias("trades"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
    ]


def merge_partial_bar_aggs() -> list[Column]:
    """Return aggregates that merge partial bars, each built from a subset of the same interval's trades."""
    return [*merge_ohlcv_aggs("first_trade", "last_trade"), *merge_activity_aggs()]
