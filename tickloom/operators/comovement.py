"""Hourly returns, pairwise correlations between instruments, and groups of correlated instruments."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_index, micros, add_micros
from tickloom.operators.bars import get_closing_prices
from tickloom.operators.components import contract_to_stars
from tickloom.operators.skew import skew_join
from tickloom.sources.scratch import ScratchDir

_TICKERS_PER_TILE = 256
_TIME_BLOCK = "32 days"
_PAIR_KEYS = ["ticker_a", "ticker_b"]


def hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute the ``log_return`` between the closes of consecutive hours that both have trades."""
    hour_offset = F.col("hours_on")

    def lagged_close(lag_hours: int) -> Column:
        return F.max(F.when(hour_offset == lag_hours, F.col("close")))

    return (
        get_closing_prices(trades, "1 hour")
        .withColumn("hours_on", F.explode(F.lit([0, 1])))
        .groupBy(
            "ticker",
            add_micros(
                "bar_start", hour_offset.cast("bigint") * micros("1 hour")
            ).alias("bar_start"),
        )
        .agg(F.log(lagged_close(0) / lagged_close(1)).alias("log_return"))
        .where(F.isnotnull("log_return"))
    )


def compute_correlations(
    trades: DataFrame,
    instruments: DataFrame,
    min_hours: int = 10,
    tickers_per_tile: int = _TICKERS_PER_TILE,
    at_least: float | None = None,
) -> DataFrame:
    """Compute the Pearson correlation of hourly returns for each instrument pair over their overlapping hours.

    Uses a blocked matrix product instead of a self-join: each task takes two tiles of tickers and accumulates
    their moments one period at a time, so memory use does not grow with the length of the history. Pairs are
    never shuffled. If ``at_least`` is set, pairs with a lower correlation are filtered out inside the task.
    """
    num_partitions = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use smaller tiles when there are few tickers, so there are as many tile pairs as partitions.
    num_tiles = max(
        math.ceil(instruments.count() / tickers_per_tile),
        math.ceil(math.sqrt(2 * num_partitions)),
    )
    returns = hourly_returns(trades).join(instruments, "ticker", "left_semi")
    return (
        returns.select(
            "ticker",
            interval_index("bar_start", "1 hour").alias("hour"),
            interval_index("bar_start", _TIME_BLOCK).alias("period"),
            "log_return",
            F.pmod(F.hash("ticker"), F.lit(num_tiles)).alias("tile"),
            F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias("partner"),
        )
        .withColumn(
            "tile_pair",
            F.least("tile", "partner") * num_tiles + F.greatest("tile", "partner"),
        )
        .repartition(num_partitions, "tile_pair")
        .sortWithinPartitions("tile_pair", "period")
        .mapInPandas(
            partial(_correlate_tiles, min_hours=min_hours, at_least=at_least),
            "ticker_a string, ticker_b string, hours bigint, correlation double",
        )
    )


def find_correlation_groups(
    trades: DataFrame,
    instruments: DataFrame,
    threshold: float = 0.6,
    min_hours: int = 24,
) -> DataFrame:
    """Group instruments into connected components, linking pairs with a correlation of at least ``threshold``."""
    scratch = ScratchDir(trades.sparkSession)
    pairs = compute_correlations(trades, instruments, min_hours, at_least=threshold)
    edges = scratch.materialize(
        pairs.select(F.col("ticker_b").alias("node"), F.col("ticker_a").alias("parent"))
    )
    degrees = (
        edges.select(F.explode(F.array("node", "parent")).alias("ticker"))
        .groupBy("ticker")
        .count()
    )
    roots = contract_to_stars(edges, scratch).withColumnRenamed("node", "ticker")
    memberships = instruments.join(roots, "ticker", "left").select(
        "ticker", F.coalesce("parent", "ticker").alias("group_id")
    )
    group_sizes = memberships.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        skew_join(memberships, group_sizes, ["group_id"], "ticker")
        .join(degrees, "ticker", "left")
        .select(
            "ticker",
            "group_id",
            "group_size",
            F.coalesce("count", F.lit(0)).alias("links"),
        )
    )


def _correlate_tiles(
    batches: Iterator[pd.DataFrame], min_hours: int, at_least: float | None
) -> Iterator[pd.DataFrame]:
    """Yield the correlations for each tile pair. The input must be sorted by ``tile_pair``, then ``period``."""
    chunks = (
        chunk
        for batch in batches
        for chunk in batch.groupby(["tile_pair", "period"], sort=False)
    )
    for _, tile_chunks in groupby(chunks, lambda chunk: chunk[0][0]):
        periods = (
            pd.concat([rows for _, rows in group])
            for _, group in groupby(tile_chunks, lambda chunk: chunk[0])
        )
        pairs = reduce(_merge_moments, map(_compute_pair_moments, periods))
        sum_sq_product = pairs["spread_a"] * pairs["spread_b"]
        has_variance = (
            (pairs["low_a"] < pairs["high_a"])
            & (pairs["low_b"] < pairs["high_b"])
            & (sum_sq_product > 0)
        )
        pairs["correlation"] = (
            pairs["cospread"] / np.sqrt(sum_sq_product.where(has_variance))
        ).clip(-1.0, 1.0)
        mask = pairs["hours"] >= min_hours
        if at_least is not None:
            mask &= pairs["correlation"] >= at_least
        if mask.any():
            yield pairs.loc[mask, [*_PAIR_KEYS, "hours", "correlation"]]


def _merge_moments(earlier: pd.DataFrame, later: pd.DataFrame) -> pd.DataFrame:
    """Merge the per-pair moments of two time periods. A pair may be missing from either period."""
    combined = pd.concat([earlier, later], ignore_index=True)
    pair_id = combined.groupby(_PAIR_KEYS, sort=False).ngroup()
    weight = combined["hours"] / combined["hours"].groupby(pair_id).transform("sum")
    delta = {}
    for side in "ab":
        mean = (weight * combined[f"mean_{side}"]).groupby(pair_id).transform("sum")
        delta[side], combined[f"mean_{side}"] = combined[f"mean_{side}"] - mean, mean
        combined[f"spread_{side}"] += combined["hours"] * delta[side] ** 2
    combined["cospread"] += combined["hours"] * delta["a"] * delta["b"]
    agg_funcs = {"ticker": "first", "mean": "first", "low": "min", "high": "max"}
    return combined.groupby(pair_id).agg(
        {name: agg_funcs.get(name.split("_")[0], "sum") for name in combined.columns}
    )


def _compute_pair_moments(rows: pd.DataFrame) -> pd.DataFrame:
    """Compute central moments over overlapping hours for each ticker pair across two tiles, or within one tile."""
    pivoted = rows.pivot(index="hour", columns="ticker", values="log_return")
    tickers = pivoted.columns.to_numpy()
    values = pivoted.to_numpy()
    tile_ids = rows.groupby("ticker")["tile"].first()[tickers].to_numpy()
    same_tile = (rows["tile"] == rows["partner"]).all()
    has_value = ~np.isnan(values)

    results = []
    for i in range(len(tickers)):
        overlap = has_value[:, [i]] & has_value
        partners = np.flatnonzero(
            (tickers > tickers[i])
            & (same_tile | (tile_ids != tile_ids[i]))
            & overlap.any(axis=0)
        )
        overlap = overlap[:, partners]
        moments = {
            "ticker_a": np.full(len(partners), tickers[i], object),
            "ticker_b": tickers[partners],
            "hours": overlap.sum(axis=0),
        }
        centred = {}
        for side, columns in (("a", [i]), ("b", partners)):
            series = np.broadcast_to(values[:, columns], overlap.shape)
            moments[f"mean_{side}"] = (
                series.sum(axis=0, where=overlap) / moments["hours"]
            )
            moments[f"low_{side}"] = series.min(axis=0, where=overlap, initial=np.inf)
            moments[f"high_{side}"] = series.max(axis=0, where=overlap, initial=-np.inf)
            centred[side] = np.where(overlap, series - moments[f"mean_{side}"], 0.0)
            moments[f"spread_{side}"] = (centred[side] ** 2).sum(axis=0)
        moments["cospread"] = (centred["a"] * centred["b"]).sum(axis=0)
        results.append(moments)
    return pd.DataFrame(
        {
            name: np.concatenate([moments[name] for moments in results])
            for name in results[0]
        }
    )


# Pickle the helpers above by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
