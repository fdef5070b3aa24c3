"""GARCH(1,1) volatility per ticker, fitted by a maximum-likelihood grid search over time blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_start
from tickloom.operators.comovement import hourly_returns
from tickloom.operators.indicators import HOURLY_BLOCK
from tickloom.operators.series import (
    LinearRecurrence,
    compute_block_initial_states,
    collect_in_time_order,
)
from tickloom.sources.scratch import materialize

# Grid values are integers in units of 0.01, and the persistence a + b must stay below 1.
_GRID_SCALE = 100
_MAX_PERSISTENCE = 0.99
_COARSE_STEP = 5


def fit_garch(trades: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit ``variance = (1 - a - b) * mean_square + a * return^2 + b * variance`` to hourly returns.

    The initial variance is ``mean_square``. A coarse grid search in steps of 0.05 is refined in
    steps of 0.01 around the best pair. ``next_volatility`` is the forecast for the next hour.
    """
    squared_return = F.col("log_return") ** 2
    blocks = materialize(
        hourly_returns(trades)
        .groupBy("ticker", interval_start("bar_start", HOURLY_BLOCK).alias("block"))
        .agg(
            collect_in_time_order(squared_return.alias("square"))["square"].alias(
                "squares"
            ),
            F.sum(squared_return).alias("sum_of_squares"),
        )
    )
    ticker_stats = (
        blocks.groupBy("ticker")
        .agg(
            F.sum(F.size("squares")).alias("return_count"),
            F.sum("sum_of_squares").alias("total"),
        )
        .filter((F.col("return_count") >= min_returns) & (F.col("total") > 0))
        .select(
            "ticker",
            "return_count",
            (F.col("total") / F.col("return_count")).alias("mean_square"),
        )
    )

    coarse_grid = F.lit(list(range(0, _GRID_SCALE, _COARSE_STEP)))
    coarse_fit = _grid_search(blocks, ticker_stats, coarse_grid, coarse_grid)
    fine_fit = _grid_search(
        blocks, coarse_fit, _fine_grid_around("a"), _fine_grid_around("b")
    )
    return fine_fit.select(
        "ticker",
        "return_count",
        "mean_square",
        (F.col("a") / _GRID_SCALE).alias("a"),
        (F.col("b") / _GRID_SCALE).alias("b"),
        "log_likelihood",
        F.sqrt("variance").alias("next_volatility"),
    )


def _fine_grid_around(param_col: str) -> Column:
    return F.sequence(
        F.greatest(F.col(param_col) - _COARSE_STEP + 1, F.lit(0)),
        F.col(param_col) + _COARSE_STEP - 1,
    )


def _grid_search(
    blocks: DataFrame, ticker_stats: DataFrame, a_grid: Column, b_grid: Column
) -> DataFrame:
    """Return each ticker's maximum-likelihood ``a`` and ``b`` on the grid, with the next-step variance."""
    ticker_cols = ["ticker", "return_count", "mean_square"]
    a = F.col("a") / _GRID_SCALE
    b = F.col("b") / _GRID_SCALE
    mean_square = F.col("mean_square")
    param_grid = ticker_stats.select(
        *ticker_cols, a_grid.alias("a_choices"), F.explode(b_grid).alias("b")
    )

    # variance = mean_square + a * s, where s is a decayed sum of past shocks that is independent of a.
    shocks = F.transform("squares", lambda squared_return: squared_return - mean_square)
    shock_recurrence = LinearRecurrence(shocks, b, F.lit(1.0), F.lit(0.0))
    candidates = blocks.join(param_grid.filter(b <= _MAX_PERSISTENCE), "ticker")
    trials = (
        compute_block_initial_states(
            candidates,
            ["ticker", "b"],
            ["return_count", "mean_square", "a_choices"],
            entering=shock_recurrence,
        )
        # Rows are small but CPU-intensive, so repartition to stop Spark from coalescing them into one task.
        .repartition(
            blocks.sparkSession.sparkContext.defaultParallelism, "ticker", "block", "b"
        ).join(blocks, ["ticker", "block"])
    )

    def update_state(state: Column, squared_return: Column) -> Column:
        variance = state["variance"]
        return F.struct(
            ((1 - a - b) * mean_square + a * squared_return + b * variance).alias(
                "variance"
            ),
            (
                state["log_likelihood"]
                - (F.log(2 * math.pi * variance) + squared_return / variance) / 2
            ).alias("log_likelihood"),
        )

    initial_state = F.struct(
        (mean_square + a * F.col("entering")).alias("variance"),
        F.lit(0.0).alias("log_likelihood"),
    )
    return (
        trials.withColumn("a", F.explode("a_choices"))
        .filter(a + b <= _MAX_PERSISTENCE)
        .withColumn("end", F.aggregate("squares", initial_state, update_state))
        .groupBy(*ticker_cols, "a", "b")
        .agg(
            F.sum("end.log_likelihood").alias("log_likelihood"),
            F.max_by("end.variance", "block").alias("variance"),
        )
        .groupBy(*ticker_cols)
        .agg(
            F.max(
                F.struct(
                    "log_likelihood",
                    (-F.col("b")).alias("simplest"),
                    "a",
                    "b",
                    "variance",
                )
            ).alias("best")
        )
        .select(
            *ticker_cols, "best.a", "best.b", "best.log_likelihood", "best.variance"
        )
    )
