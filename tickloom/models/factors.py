"""The market factor: the first principal component of the instruments' hourly returns.

Returns form an hours-by-tickers matrix. The leading eigenvalue is computed from the hours-by-hours Gram
matrix, whose size is bounded by the date range. Each iteration is one pass over the tickers, and neither
per-ticker data nor a ticker-by-ticker matrix is ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_index
from tickloom.operators.comovement import hourly_returns
from tickloom.sources.scratch import ScratchDir, materialize

_VECTORS_PER_PASS = 32
_MAX_BASIS_SIZE = 256
_TOLERANCE = 1e-10
_MAX_PASSES = 500


def compute_market_factor(
    trades: DataFrame, instruments: DataFrame, min_returns: int = 10
) -> DataFrame:
    """Compute each instrument's factor ``loading`` and the factor's ``explained`` variance ratio.

    Returns are standardized per ticker, and missing hours are then treated as 0. The loadings form
    a unit vector with a non-negative sum.
    """

    def standardize(value: Column) -> Column:
        return (value - F.col("mean")) / F.col("deviation")

    log_return = F.col("log_return")
    hour = interval_index("bar_start", "1 hour").alias("hour")
    with ScratchDir(trades.sparkSession) as scratch:
        series = scratch.materialize(
            hourly_returns(trades)
            .join(instruments, "ticker", "left_semi")
            .groupBy("ticker")
            .agg(
                F.count("*").alias("return_count"),
                F.avg(log_return).alias("mean"),
                F.stddev_samp(log_return).alias("deviation"),
                (F.min(log_return) < F.max(log_return)).alias("varies"),
                F.collect_list(F.struct(hour, log_return)).alias("returns"),
            )
            .filter((F.col("return_count") >= min_returns) & F.col("varies"))
            .select(
                "ticker",
                "return_count",
                F.col("returns.hour").alias("hours"),
                F.transform("returns.log_return", standardize).alias("values"),
            )
        )
        hours = np.sort(
            series.select(F.explode("hours")).distinct().toArrow()[0].to_numpy()
        )
        eigenvalue, factor = compute_leading_eigenpair(
            lambda vectors: _multiply_gram_matrix(series, hours, vectors), len(hours)
        )

        @F.arrow_udf("double")
        def compute_loading(ticker_hours: pa.Array, values: pa.Array) -> pa.Array:
            terms = (
                values.flatten().to_numpy()
                * factor[np.searchsorted(hours, ticker_hours.flatten())]
                / eigenvalue**0.5
            )
            return pa.array(
                np.bincount(
                    ticker_hours.value_parent_indices(), terms, len(ticker_hours)
                )
            )

        loadings = materialize(
            series.select(
                "ticker",
                "return_count",
                compute_loading("hours", "values").alias("loading"),
            )
        )
    # The sum of squares of a standardized series of length n is n - 1.
    loading_sum, trace = loadings.agg(
        F.sum("loading"), F.sum(F.col("return_count") - 1)
    ).first()
    sign = -1 if (loading_sum or 0) < 0 else 1
    return loadings.withColumns(
        {
            "loading": sign * F.col("loading"),
            "explained": F.lit(eigenvalue / (trace or 1)),
        }
    )


def compute_leading_eigenpair(
    matmul: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[float, np.ndarray]:
    """Compute a symmetric matrix's largest eigenvalue and its eigenvector by restarted block Lanczos iteration."""
    if not size:
        return 0.0, np.zeros(0)
    basis = products = np.zeros((size, 0))
    next_block = np.random.default_rng(0).normal(size=(size, _VECTORS_PER_PASS))
    for _ in range(_MAX_PASSES):
        next_block = np.linalg.qr(np.hstack([basis, next_block]))[0][
            :, basis.shape[1] :
        ]
        basis = np.hstack([basis, next_block])
        products = np.hstack([products, matmul(next_block)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        top_vectors = eigenvectors[:, -_VECTORS_PER_PASS:]
        next_block = (
            products @ top_vectors
            - basis @ top_vectors * eigenvalues[-_VECTORS_PER_PASS:]
        )
        if np.linalg.norm(next_block[:, -1]) <= _TOLERANCE * eigenvalues[-1]:
            return float(eigenvalues[-1]), basis @ top_vectors[:, -1]
        if basis.shape[1] >= _MAX_BASIS_SIZE:
            basis = basis @ top_vectors
            products = products @ top_vectors
    raise ArithmeticError(
        f"the leading eigenvector did not settle in {_MAX_PASSES} passes"
    )


def _multiply_gram_matrix(
    series: DataFrame, hours: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply the hours-by-hours Gram matrix of the returns by ``vectors``."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros_like(vectors)
        for batch in batches:
            ticker_idx = batch["hours"].value_parent_indices().to_numpy()
            values = batch["values"].flatten().to_numpy()
            hour_idx = np.searchsorted(hours, batch["hours"].flatten())
            for col_idx, vector in enumerate(vectors.T):
                exposures = np.bincount(ticker_idx, values * vector[hour_idx])
                partial_sum[:, col_idx] += np.bincount(
                    hour_idx, values * exposures[ticker_idx], len(hours)
                )
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "part": partial_sum.ravel()}
        )

    partial_sums = series.select("hours", "values").mapInArrow(
        multiply_partition, "cell long, part double"
    )
    return (
        partial_sums.groupBy("cell")
        .sum("part")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
        .reshape(vectors.shape)
    )
