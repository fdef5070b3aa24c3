"""Order-dependent calculations that avoid processing a whole series in a single task.

A window partitioned by ticker would send all of a ticker's rows to one task. These operators split
each series into blocks instead. Each block is aggregated to a small summary, the summaries are combined
in order, and the state a block needs from earlier blocks is added as a few lookback rows. Results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.sources.scratch import ScratchDir

RunningAggregate = tuple[Callable[[str], Column], Column]

# EMA weights within a block stay between 10 ** -N and 10 ** N, where N is this exponent.
_MAX_WEIGHT_EXPONENT = 100


class LinearRecurrence(NamedTuple):
    """The recurrence ``state = decay * state + gain * value`` over a block's time-ordered ``values`` array, seeded with ``start``."""

    values: Column
    decay: Column
    gain: Column
    start: Column


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Range-partition the rows into ordered blocks of roughly equal size and add the ``block`` id.

    Use this when no time interval bounds the block size, as with individual trades. Spark samples
    the data to choose range boundaries, so the result is materialized to keep them stable.
    """
    return scratch.materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "block", F.spark_partition_id()
        )
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over all preceding rows with the same ``keys``; null for the first row.

    Each aggregate is a pair such as ``(F.sum, F.col("size"))``. Its function must give the same
    result when reapplied to partial aggregates, as sum, min and max do. ``df`` needs a ``block``
    column that is non-decreasing in ``order_by`` order.
    """
    values_df = df.withColumns({name: value for name, (_, value) in aggregates.items()})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        values_df.groupBy(*keys, "block")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(
            {
                name: agg_func(name).over(preceding_blocks)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "block")
        .orderBy("own", *order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _union_lookback_rows(values_df, prefix_aggregates)
        .withColumns(
            {
                name: agg_func(name).over(preceding_rows)
                for name, (agg_func, _) in aggregates.items()
            }
        )
        .filter("own")
        .drop("own")
    )


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], column: str, scratch: ScratchDir
) -> DataFrame:
    """Return each group's ``rows`` count and its ``lower`` and ``upper`` median, which are equal for odd counts.

    Spark's ``median`` holds a group's values in memory. This counts rows per value instead, and
    locates the middle values with a cumulative count over evenly sized blocks.
    """
    value_counts = assign_range_blocks(
        df.groupBy(*keys, column).count(), keys, [column], scratch
    )
    # Attach the group size to each block so the join key includes the block and large groups do not cause skew.
    group_sizes = (
        value_counts.groupBy(*keys, "block")
        .agg(F.sum("count").alias("rows"))
        .withColumn("rows", F.sum("rows").over(Window.partitionBy(*keys)))
    )
    twice_count_below = 2 * F.coalesce("below", F.lit(0))
    return (
        with_preceding_aggregates(
            value_counts, keys, [column], below=(F.sum, F.col("count"))
        )
        .join(group_sizes, [*keys, "block"])
        .filter(
            F.col("rows").between(
                twice_count_below, twice_count_below + 2 * F.col("count")
            )
        )
        .groupBy(*keys, "rows")
        .agg(F.min(column).alias("lower"), F.max(column).alias("upper"))
    )


def with_lookback_bars(bars: DataFrame, num_bars: int) -> DataFrame:
    """Copy into each block the ``num_bars`` bars that precede it, with ``own`` set to false.

    A function over ``bar_window()`` that looks back at most ``num_bars`` bars is then exact for the
    ``own`` rows, even in a sparse series. So is ``row_number``, up to ``num_bars``.
    """

    def take_last(values: Column) -> Column:
        return F.slice(values, -F.least(F.size(values), F.lit(num_bars)), num_bars)

    fields = [
        name for name in bars.columns if name not in ("ticker", "block", "bar_start")
    ]
    preceding_blocks = (
        Window.partitionBy("ticker").orderBy("block").rowsBetween(-num_bars, -1)
    )
    lookback_bars = (
        bars.groupBy("ticker", "block")
        .agg(take_last(collect_in_time_order(*fields)).alias("tail"))
        .withColumn("past", F.flatten(F.collect_list("tail").over(preceding_blocks)))
        .filter(F.size("past") > 0)
        .select("ticker", "block", F.inline(take_last(F.col("past"))))
    )
    return _union_lookback_rows(bars, lookback_bars)


def collect_in_time_order(*fields: Column | str) -> Column:
    """Collect a block's bars into an array sorted by ``bar_start``."""
    return F.sort_array(F.collect_list(F.struct("bar_start", *fields)))


def bar_window() -> WindowSpec:
    """Return a window partitioned by ticker and block, ordered by ``bar_start``."""
    return Window.partitionBy("ticker", "block").orderBy("bar_start")


def trailing_bars_window(num_bars: int) -> WindowSpec:
    """Return a window over the current bar and the preceding ``num_bars - 1``."""
    return bar_window().rowsBetween(1 - num_bars, 0)


def get_ema_block_interval(alpha: float, interval_micros: int) -> str:
    """Return the longest block interval that ``with_ema`` supports, in whole bars and capped at 1440 bars."""
    if not 0 < alpha < 1:
        raise ValueError(
            f"a smoothing factor lies strictly between 0 and 1, got {alpha}"
        )
    bars_per_block = min(
        1440, max(1, int(_MAX_WEIGHT_EXPONENT / -math.log10(1 - alpha)))
    )
    return f"{bars_per_block * interval_micros // 1000} milliseconds"


def with_ema(
    bars: DataFrame, from_zero: bool = False, **ema_specs: tuple[str, float]
) -> DataFrame:
    """Add exponential moving averages over each ticker's bars, each specified as ``name=(column, alpha)``.

    ``alpha`` is the smoothing factor. Each EMA is seeded with the first value, or zero with ``from_zero``.
    The recurrence is linear, so the EMA at bar ``n`` of a block is the block's initial state times
    ``(1 - alpha) ** n`` plus a weighted running sum. Size blocks with ``get_ema_block_interval``.
    """
    input_cols = sorted({column for column, _ in ema_specs.values()})
    blocks = bars.groupBy("ticker", "block").agg(
        collect_in_time_order(*input_cols).alias("run")
    )
    recurrences = {}
    for name, (column, alpha) in ema_specs.items():
        values = F.col("run")[column]
        recurrences[name] = LinearRecurrence(
            values,
            F.lit(1 - alpha),
            F.lit(alpha),
            F.lit(0.0) if from_zero else values[0],
        )
    initial_states = compute_block_initial_states(blocks, ["ticker"], **recurrences)

    block_window = Window.partitionBy("ticker", "block").orderBy("own", "bar_start")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    indexed_bars = _union_lookback_rows(bars, initial_states).withColumn(
        "step", F.row_number().over(block_window) - 1
    )
    ema_columns = {}
    for name, (column, alpha) in ema_specs.items():
        initial_state = F.first(name).over(running_window)
        value = F.col(column)
        decay = F.pow(F.lit(1 - alpha), "step")
        closed_form = (
            initial_state * decay
            + F.sum(alpha * value / decay).over(running_window) * decay
        )
        ema_columns[name] = F.when(
            F.col("step") == 1, initial_state + alpha * (value - initial_state)
        ).otherwise(closed_form)
    return indexed_bars.withColumns(ema_columns).filter("own").drop("own", "step")


def compute_block_initial_states(
    blocks: DataFrame,
    keys: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    **recurrences: LinearRecurrence,
) -> DataFrame:
    """Return each recurrence's initial state per block, with the ``keys``, ``block`` and ``passthrough_cols`` columns.

    Each block is reduced to an affine transform of the state (a scale and a shift). One ordered scan
    over these transforms then propagates each series' state from its first block's ``start``.
    """

    def affine_transform(
        values: Column, decay: Column, gain: Column, start: Column
    ) -> Column:
        shift = F.aggregate(
            values, F.lit(0.0), lambda state, value: decay * state + gain * value
        )
        return F.array(start, F.pow(decay, F.size(values)), shift)

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = dict.fromkeys(state_cols, 0.0)
        for batch in batches:
            first_block_flags = batch["_opens"].to_pylist()
            result = batch.select(base_cols)
            for name in state_cols:
                initial_states = []
                for is_first, (start, scale, shift) in zip(
                    first_block_flags, batch[name].to_pylist()
                ):
                    initial_states.append(start if is_first else states[name])
                    states[name] = scale * initial_states[-1] + shift
                result = result.append_column(
                    name, pa.array(initial_states, pa.float64())
                )
            yield result

    base_cols = [*keys, "block", *passthrough_cols]
    state_cols = list(recurrences)
    transforms = blocks.select(
        *base_cols,
        *(
            affine_transform(*recurrence).alias(name)
            for name, recurrence in recurrences.items()
        ),
    )
    is_first_block = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("block")) == 1
    )
    schema = transforms.withColumns(
        dict.fromkeys(state_cols, F.lit(0.0))
    ).schema.toNullable()
    return (
        transforms.withColumn("_opens", is_first_block)
        .sortWithinPartitions(*keys, "block")
        .mapInArrow(propagate_states, schema)
    )


def _union_lookback_rows(df: DataFrame, lookback_df: DataFrame) -> DataFrame:
    flagged_df = df.withColumn("own", F.lit(True))
    return flagged_df.unionByName(
        lookback_df.withColumn("own", F.lit(False)), allowMissingColumns=True
    )
