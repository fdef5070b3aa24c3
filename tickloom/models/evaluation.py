"""Shared helpers for the supervised models: time-based train/test splits and evaluation metrics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """Model predictions, with metrics computed on the held-out test set."""

    predictions: DataFrame
    report: dict[str, float | None]


def build_evaluation_result(
    model_name: str, predictions: DataFrame, report: dict[str, float | None]
) -> EvaluationResult:
    logger.info("%s: %s", model_name, report)
    return EvaluationResult(predictions, report)


def is_before(time_col: str, cutoff: datetime) -> Column:
    """Return whether ``time_col`` is before ``cutoff``. A naive ``cutoff`` is treated as UTC."""
    return F.col(time_col) < F.lit(
        cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
    )


def compute_rmse_report(
    df: DataFrame, actual: Column, predicted: Column, baseline: Column
) -> dict[str, float | None]:
    """Compute the root mean squared error of a prediction and of a baseline."""
    estimates = {"rmse": predicted, "baseline_rmse": baseline}
    return (
        df.agg(
            F.count("*").alias("test_rows"),
            *(
                F.sqrt(F.avg((estimate - actual) ** 2)).alias(name)
                for name, estimate in estimates.items()
            ),
        )
        .first()
        .asDict()
    )
