"""A map-side combiner for streaming candles.

Chaining two streaming aggregations would keep state for both, so each task pre-aggregates its own trades
to one row per ticker and time slice. Only those rows are then expanded into windows, sorted and shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas

# A trade's sort key within a candle (event time, then log position), followed by its price.
TRADE_POSITION_SCHEMA = f"struct<us: bigint, {schemas.POSITION_SCHEMA}, price: double>"

_TRADE_POSITION_FIELDS = ["us", *schemas.LOG_POSITION_FIELDS, "price"]
_HALF_LONG_BITS = 32


def preaggregate_trades(trades: DataFrame, slice_micros: int) -> DataFrame:
    """Pre-aggregate trades to ``ticker``, ``first_trade``, ``last_trade``, ``high``, ``low``, ``volume`` and ``trades``.

    Each row covers trades from one epoch-aligned slice, and a slice may produce several rows. ``volume`` is a
    decimal to prevent overflow. Trades with a null timestamp are dropped.
    """
    position_cols = (F.col(name).cast("bigint") for name in schemas.LOG_POSITION_FIELDS)
    timestamped_trades = trades.filter(F.isnotnull("timestamp"))
    projected_trades = timestamped_trades.select(
        "ticker",
        F.unix_micros("timestamp").alias("us"),
        *position_cols,
        "price",
        "size",
    )
    partial_aggregates = projected_trades.mapInArrow(
        partial(_preaggregate_batches, slice_micros=slice_micros),
        f"ticker string, first_trade {TRADE_POSITION_SCHEMA}, last_trade {TRADE_POSITION_SCHEMA}, high double, low double, "
        "upper_sum bigint, lower_sum bigint, trades bigint",
    )
    volume = F.col("upper_sum").cast("decimal(19, 0)") * (1 << _HALF_LONG_BITS) + F.col(
        "lower_sum"
    )
    return partial_aggregates.withColumn("volume", volume).drop(
        "upper_sum", "lower_sum"
    )


def merge_slice_aggs() -> list[Column]:
    """Return aggregates that merge ``preaggregate_trades`` rows. The candle job's checkpoints depend on their order."""
    agg_funcs = {
        "first_trade": F.min,
        "high": F.max,
        "low": F.min,
        "last_trade": F.max,
        "volume": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def candle_columns() -> list[Column]:
    """Return the OHLCV columns for merged slices. Volume is null if it overflows a long."""
    return [
        F.col("first_trade.price").alias("open"),
        F.col("high"),
        F.col("low"),
        F.col("last_trade.price").alias("close"),
        F.col("volume").try_cast("bigint").alias("volume"),
    ]


def _preaggregate_batches(
    batches: Iterator[pa.RecordBatch], slice_micros: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        ticker_ids = pc.dictionary_encode(
            batch["ticker"], null_encoding="encode"
        ).indices.to_numpy()
        time_us, partition, offset = (
            batch[name].fill_null(0).to_numpy() for name in _TRADE_POSITION_FIELDS[:3]
        )
        sort_indices = np.lexsort([offset, partition, time_us, ticker_ids])
        is_group_boundary = (np.diff(ticker_ids[sort_indices]) != 0) | (
            np.diff(time_us[sort_indices] // slice_micros) != 0
        )
        group_starts = np.flatnonzero(np.append(True, is_group_boundary))
        group_ends = np.append(group_starts[1:], len(batch))

        def reduce_groups(
            ufunc: np.ufunc, column: pa.Array, identity: float
        ) -> pa.Array:
            all_null = np.logical_and.reduceat(
                column.is_null().to_numpy(zero_copy_only=False)[sort_indices],
                group_starts,
            )
            return pa.array(
                ufunc.reduceat(
                    column.fill_null(identity).to_numpy()[sort_indices], group_starts
                ),
                mask=all_null,
            )

        positions = batch.select(_TRADE_POSITION_FIELDS).to_struct_array()
        # Normalize NaNs, because NumPy skips only quiet NaNs, not signaling ones.
        prices = pc.if_else(pc.is_nan(batch["price"]), np.nan, batch["price"])
        columns = {
            "ticker": batch["ticker"].take(sort_indices[group_starts]),
            "first_trade": positions.take(sort_indices[group_starts]),
            "last_trade": positions.take(sort_indices[group_ends - 1]),
            # Match Spark, which orders NaN above every number: np.maximum propagates NaN and np.fmin ignores it.
            "high": reduce_groups(np.maximum, prices, -np.inf),
            "low": reduce_groups(np.fmin, prices, np.nan),
            "upper_sum": reduce_groups(
                np.add, pc.shift_right(batch["size"], _HALF_LONG_BITS), 0
            ),
            "lower_sum": reduce_groups(
                np.add, pc.bit_wise_and(batch["size"], (1 << _HALF_LONG_BITS) - 1), 0
            ),
            "trades": group_ends - group_starts,
        }
        yield pa.record_batch(columns)


# Pickle this module by value so executors can run the helper above without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
