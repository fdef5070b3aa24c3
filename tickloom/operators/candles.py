"""OHLCV (open, high, low, close, volume) candles over sliding windows, fixed intervals and volume buckets."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import (
    floor_div,
    interval_start,
    micros,
    add_micros,
    utc_day,
)
from tickloom.functions.columns import sum_where
from tickloom.operators.bars import (
    merge_activity_aggs,
    merge_ohlcv_aggs,
    ohlcv_aggs,
    build_time_bars,
)
from tickloom.operators.quality import passes_sanity_filter
from tickloom.operators.series import (
    bar_window,
    assign_range_blocks,
    with_preceding_aggregates,
)
from tickloom.sources.scratch import ScratchDir

WINDOW = "1 minute"
SLIDE = "10 seconds"
RESOLUTIONS = {"1m": "1 minute", "5m": "5 minutes", "1h": "1 hour", "1d": "1 day"}
PRICE_COLUMNS = ("open", "high", "low", "close")


def build_sliding_candles(
    trades: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    tie_break: Sequence[str] = ("seq",),
) -> DataFrame:
    """Build one candle per ticker and epoch-aligned window with trades, across all venues.

    Windows overlap, so by default each trade falls into six of them. Open and close are determined
    by event time and then ``tie_break``, never by input order.
    """
    return build_mergeable_candles(trades, window, slide, tie_break).select(
        *schemas.CANDLE_FIELDS
    )


def build_mergeable_candles(
    trades: DataFrame,
    window: str = WINDOW,
    slide: str = SLIDE,
    tie_break: Sequence[str] = ("seq",),
    by: Sequence[str] = (),
) -> DataFrame:
    """Like ``build_sliding_candles``, but also grouped by ``by`` and with the columns needed for incremental merges.

    Trades are pre-aggregated into slices that never cross a window boundary, so only the slices
    are replicated across overlapping windows.
    """
    slice_duration = f"{math.gcd(micros(window), micros(slide)) // 1000} milliseconds"
    return (
        build_time_bars(trades, slice_duration, by, tie_break)
        .groupBy(F.window("bar_start", window, slide), "ticker", *by)
        .agg(*merge_ohlcv_aggs(), *merge_activity_aggs())
        .transform(with_window_bounds)
    )


def with_window_bounds(windows: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into ``window_start`` and ``window_end``."""
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return windows.select(
        *bounds, *(name for name in windows.columns if name != "window")
    )


def build_multi_resolution_bars(
    trades: DataFrame, resolutions: Mapping[str, str] = RESOLUTIONS
) -> DataFrame:
    """Build bars at several resolutions in a single scan, including trade counts and VWAP."""
    base_interval_micros = math.gcd(*map(micros, resolutions.values()))
    return (
        build_time_bars(trades, f"{base_interval_micros // 1000} milliseconds")
        .select("*", F.inline(_bar_starts_by_resolution("bar_start", resolutions)))
        .groupBy("resolution", "ticker", "coarse_start")
        .agg(
            *merge_ohlcv_aggs(),
            F.sum("trades").alias("trades"),
            (F.sum("turnover") / F.sum("volume")).alias("vwap"),
        )
        .withColumnRenamed("coarse_start", "bar_start")
    )


def build_exchange_bars(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Build bars per ticker and venue, with the venue's share of the ticker's volume in each bar."""
    total_volume = F.sum("volume").over(Window.partitionBy("ticker", "bar_start"))
    return build_time_bars(trades, interval, by=["exchange"]).select(
        "ticker",
        "exchange",
        "bar_start",
        *PRICE_COLUMNS,
        "volume",
        (F.col("volume") / total_volume).alias("volume_share"),
    )


def build_gap_filled_bars(trades: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """Build bars, forward-filling the close into gaps between each ticker's first and last bar of the day."""
    step_micros = micros(interval)
    steps_to_next_bar = floor_div(
        F.unix_micros(F.lead("bar_start").over(bar_window()))
        - F.unix_micros("bar_start"),
        step_micros,
    )
    is_filled = F.col("steps_on") > 0
    return (
        build_time_bars(trades, interval)
        .withColumn("steps", F.coalesce(steps_to_next_bar, F.lit(1)))
        .withColumn("steps_on", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
        .select(
            "ticker",
            add_micros("bar_start", F.col("steps_on") * step_micros).alias("bar_start"),
            *(
                F.when(is_filled, F.col("close")).otherwise(F.col(name)).alias(name)
                for name in PRICE_COLUMNS
            ),
            F.when(is_filled, 0).otherwise(F.col("volume")).alias("volume"),
            is_filled.alias("filled"),
        )
    )


def build_volume_bars(trades: DataFrame, bar_volume: int = 1000) -> DataFrame:
    """Build bars of about ``bar_volume`` units, bucketing each trade by the cumulative volume before it."""
    order_cols = ["timestamp", "seq"]
    blocks = assign_range_blocks(
        trades.select("ticker", *order_cols, "price", "size"),
        ["ticker"],
        order_cols,
        ScratchDir(trades.sparkSession),
    )
    preceding_volume = F.coalesce("before", F.lit(0))
    # Sizes are positive, so the cumulative volume is strictly increasing and can serve as the sort key.
    return (
        with_preceding_aggregates(
            blocks, ["ticker"], order_cols, before=(F.sum, F.col("size"))
        )
        .groupBy("ticker", floor_div(preceding_volume, bar_volume).alias("bar_no"))
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            *ohlcv_aggs(preceding_volume),
            F.count("*").alias("trades"),
        )
    )


def compare_raw_and_clean(
    trades: DataFrame, tie_break: Sequence[str] = schemas.LOG_POSITION_FIELDS
) -> DataFrame:
    """Count the candles that the sanity filter would remove or change, per ticker and day."""
    raw_and_clean = trades.withColumn(
        "clean",
        F.explode(
            F.when(passes_sanity_filter(), F.lit([False, True])).otherwise(
                F.lit([False])
            )
        ),
    )
    is_clean = F.col("clean")

    def differs(name: str) -> Column:
        return F.max(F.when(is_clean, F.col(name))) != F.max(
            F.when(~is_clean, F.col(name))
        )

    return (
        build_mergeable_candles(raw_and_clean, tie_break=tie_break, by=["clean"])
        .groupBy("ticker", "window_start")
        .agg(
            (~F.bool_or(is_clean)).alias("vanished"),
            (
                differs("open") | differs("high") | differs("low") | differs("close")
            ).alias("price_changed"),
            differs("volume").alias("volume_changed"),
        )
        .groupBy("ticker", utc_day("window_start").alias("day"))
        .agg(
            F.count("*").alias("raw_candles"),
            *(
                F.count_if(name).alias(name)
                for name in ("vanished", "price_changed", "volume_changed")
            ),
        )
    )


def roll_up_candles(
    candles: DataFrame, resolutions: Sequence[str] = ("1h", "1d")
) -> DataFrame:
    """Roll up stored sliding candles into coarser bars.

    Only minute-aligned, one-minute windows are used, since they do not overlap. Duplicates left
    by reruns are removed by keeping the row with the largest volume for each minute.
    """
    window_start = F.col("window_start")
    is_aligned_minute = (
        window_start == interval_start(window_start, "1 minute")
    ) & _has_duration("1 minute")
    minute_bars = (
        candles.filter(_is_complete() & is_aligned_minute)
        .groupBy("ticker", window_start.alias("bar_start"))
        .agg(F.max(F.struct("volume", "high", "low", "open", "close")).alias("best"))
    )
    return roll_up_minute_bars(
        minute_bars.select("ticker", "bar_start", "best.*"), resolutions
    )


def roll_up_minute_bars(
    minute_bars: DataFrame, resolutions: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Roll up one-minute bars to each named resolution, placing any ``extra_aggs`` before the OHLCV columns."""
    return (
        minute_bars.select(
            "*",
            F.inline(
                _bar_starts_by_resolution(
                    "bar_start", {name: RESOLUTIONS[name] for name in resolutions}
                )
            ),
        )
        .groupBy("resolution", "ticker", "coarse_start")
        .agg(*extra_aggs, *merge_ohlcv_aggs(), F.count("*").alias("minutes"))
        .withColumnRenamed("coarse_start", "bar_start")
    )


def audit_candles(
    candles: DataFrame, window: str = WINDOW, slide: str = SLIDE
) -> DataFrame:
    """Count stored candles with nulls, invalid values, invalid window bounds or duplicate keys, per day."""
    window_start = F.col("window_start")
    prices = [F.col(name) for name in PRICE_COLUMNS]
    bad_price = (F.least(*prices) <= 0) | (F.greatest(*prices) >= float("inf"))
    out_of_range = (F.least("open", "close") < F.col("low")) | (
        F.greatest("open", "close") > F.col("high")
    )
    violations = {
        "bad_window": (window_start != interval_start(window_start, slide))
        | ~_has_duration(window),
        "bad_price": bad_price,
        "bad_range": ~bad_price & out_of_range,
        "bad_volume": F.col("volume") < 0,
    }
    is_complete = _is_complete()
    row_count = F.col("copies")
    counts_per_key = (
        candles.groupBy(*schemas.CANDLE_FIELDS)
        .agg(F.count("*").alias("copies"))
        .groupBy("ticker", "window_start")
        .agg(
            F.sum("copies").alias("candles"),
            sum_where(~is_complete, row_count).alias("with_null"),
            *(
                sum_where(is_complete & condition, row_count).alias(name)
                for name, condition in violations.items()
            ),
            F.greatest(sum_where(is_complete, row_count) - 1, F.lit(0)).alias(
                "extra_copies"
            ),
            (F.count_if(is_complete) > 1).cast("bigint").alias("conflicts"),
        )
    )
    count_cols = ["candles", "with_null", *violations, "extra_copies", "conflicts"]
    return counts_per_key.groupBy(utc_day(window_start).alias("day")).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _bar_starts_by_resolution(time_col: str, resolutions: Mapping[str, str]) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("resolution"),
                interval_start(time_col, interval).alias("coarse_start"),
            )
            for name, interval in resolutions.items()
        )
    )


def _has_duration(duration: str) -> Column:
    return F.col("window_end") == add_micros("window_start", micros(duration))


def _is_complete() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in schemas.CANDLE_FIELDS))


def find_candle_drift(streamed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the ``rebuilt`` candles that are absent from ``streamed`` (``missing``) or differ from it (``stale``)."""
    join_keys = ["window_start", "ticker"]
    value_cols = [*PRICE_COLUMNS, "volume"]
    sources = {"stream": streamed, "backfill": rebuilt}
    stream_df, backfill_df = (
        df.select(*join_keys, F.struct(*value_cols).alias(source))
        for source, df in sources.items()
    )
    return (
        backfill_df.join(stream_df, join_keys, "left")
        .filter(~F.col("stream").eqNullSafe(F.col("backfill")))
        .select(
            *join_keys,
            F.when(F.isnull("stream"), "missing").otherwise("stale").alias("status"),
            *(
                F.col(source)[name].alias(f"{source}_{name}")
                for source in sources
                for name in value_cols
            ),
        )
    )
