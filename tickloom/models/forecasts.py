"""Next-hour forecasts from each ticker's hourly history, evaluated on a time-based train/test split.

Features use only earlier bars, to avoid look-ahead bias. One model is fitted across all tickers,
on features normalized to each ticker's own recent level.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_index, micros, add_micros
from tickloom.models.evaluation import (
    EvaluationResult,
    compute_rmse_report,
    build_evaluation_result,
    is_before,
)
from tickloom.operators.bars import build_time_bars
from tickloom.operators.indicators import HOURLY_BLOCK
from tickloom.operators.series import bar_window, with_lookback_bars
from tickloom.sources.scratch import materialize

_LOOKBACK_BARS = 72
# Log volumes are clipped to this distance from the ticker's level, so one block trade cannot dominate.
_VOLUME_CLIP = 3.0
# The equivalent limit for returns, in multiples of the ticker's typical absolute return.
_RETURN_CLIP = 3.0


def forecast_volume(trades: DataFrame, cutoff: datetime) -> EvaluationResult:
    """Predict the log volume of each hourly bar from ``cutoff`` on. The baseline is the previous bar's value."""
    log_volume = F.col("log_volume")
    level = F.col("level")
    hour = interval_index("bar_start", "1 hour")
    bars = build_time_bars(trades, "1 hour", block=HOURLY_BLOCK).select(
        "ticker",
        "block",
        "bar_start",
        F.log("volume").alias("log_volume"),
        F.log("trades").alias("log_trades"),
    )
    lag_features = (
        with_lookback_bars(bars, _LOOKBACK_BARS)
        .withColumns(
            {
                "level": _trimmed_mean(
                    F.collect_list(log_volume).over(
                        _preceding_bars_window(_LOOKBACK_BARS)
                    )
                ),
                "previous_log_volume": F.lag(log_volume).over(bar_window()),
                "recent": F.avg(log_volume).over(_preceding_bars_window(6)),
                "busier": F.lag("log_trades").over(bar_window())
                - F.avg("log_trades").over(_preceding_bars_window(_LOOKBACK_BARS)),
                "hours_idle": hour - F.lag(hour).over(bar_window()),
            }
        )
        .filter(F.col("own") & F.isnotnull("previous_log_volume"))
    )
    hour_angle = F.pmod(hour, F.lit(24)) * (2 * math.pi / 24)
    features = [
        _clip(F.col("previous_log_volume") - level, _VOLUME_CLIP),
        _clip(F.col("recent") - level, _VOLUME_CLIP),
        F.col("busier"),
        F.log("hours_idle"),
        *(
            trig_func(harmonic * hour_angle)
            for harmonic in (1, 2)
            for trig_func in (F.sin, F.cos)
        ),
    ]
    examples = materialize(
        lag_features.select(
            "ticker",
            "bar_start",
            "log_volume",
            "previous_log_volume",
            "level",
            _clip(log_volume - level, _VOLUME_CLIP).alias("label"),
            F.array(*features).alias("features"),
        )
    )

    train_df = examples.filter(is_before("bar_start", cutoff))
    test_df = examples.filter(~is_before("bar_start", cutoff))
    if train_df.isEmpty():
        test_df = test_df.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(regParam=0.01, solver="normal").fit(
            _vectorize_features(train_df)
        )
        test_df = test_df.withColumn("prediction", _linear_score(model))
    predictions = test_df.select(
        "ticker",
        "bar_start",
        "log_volume",
        "previous_log_volume",
        (level + F.col("prediction")).alias("predicted"),
    )
    report = compute_rmse_report(
        predictions, log_volume, F.col("predicted"), F.col("previous_log_volume")
    )
    return build_evaluation_result("volume forecast", predictions, report)


def predict_direction(trades: DataFrame, cutoff: datetime) -> EvaluationResult:
    """Predict the probability of a higher close for bars from ``cutoff`` on that have bars in both prior hours."""
    close = F.col("close")
    bars = build_time_bars(trades, "1 hour", block=HOURLY_BLOCK).select(
        "ticker",
        "block",
        "bar_start",
        "close",
        (F.col("turnover") / F.col("volume")).alias("vwap"),
    )

    def lag(column: Column | str, offset: int = 1) -> Column:
        return F.lag(column, offset).over(bar_window())

    def normalize_return(log_ratio: Column) -> Column:
        return _clip(
            F.coalesce(F.try_divide(log_ratio, F.col("typical")), F.lit(0.0)),
            _RETURN_CLIP,
        )

    lag_features = (
        with_lookback_bars(bars, _LOOKBACK_BARS + 1)
        .withColumn("move", F.log(close / lag(close)))
        .withColumn(
            "typical",
            _trimmed_mean(
                F.collect_list(F.abs("move")).over(
                    _preceding_bars_window(_LOOKBACK_BARS)
                )
            ),
        )
        .select(
            "ticker",
            "bar_start",
            "own",
            (lag("bar_start", 2) == add_micros("bar_start", -micros("2 hours"))).alias(
                "follows_two"
            ),
            (close > lag(close)).alias("went_up"),
            normalize_return(lag("move")).alias("last_move"),
            normalize_return(lag("move", 2)).alias("move_before"),
            normalize_return(lag(F.log(close / F.col("vwap")))).alias("above_vwap"),
        )
        .filter("own AND follows_two")
    )
    features = F.array("last_move", "move_before", "above_vwap")
    examples = materialize(
        lag_features.select(
            "ticker",
            "bar_start",
            "went_up",
            F.col("went_up").cast("double").alias("label"),
            features.alias("features"),
        )
    )

    train_df = examples.filter(is_before("bar_start", cutoff))
    test_df = examples.filter(~is_before("bar_start", cutoff))
    if train_df.select("label").distinct().count() < 2:
        test_df = test_df.withColumn("up_probability", F.lit(0.5))
    else:
        model = LogisticRegression(
            regParam=0.01, family="binomial", maxIter=30, tol=1e-5
        ).fit(_vectorize_features(train_df))
        test_df = test_df.withColumn(
            "up_probability", 1 / (1 + F.exp(-_linear_score(model)))
        )
    test_count = test_df.count()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="up_probability").evaluate(
            test_df
        )
        if test_count
        else None
    )
    predictions = test_df.select("ticker", "bar_start", "went_up", "up_probability")
    return build_evaluation_result(
        "price direction", predictions, {"test_rows": test_count, "area_under_roc": auc}
    )


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.select(
        "label", array_to_vector(F.col("features")).alias("features")
    )


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's weighted sum of ``features`` plus its intercept, as a native column expression."""
    terms = (
        weight * F.col("features")[i]
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return sum(terms, F.lit(model.intercept))


def _preceding_bars_window(num_bars: int) -> WindowSpec:
    return bar_window().rowsBetween(-num_bars, -1)


def _trimmed_mean(values: Column) -> Column:
    """Return the mean of an array excluding its lowest and highest 10%, or null if it is empty."""
    trim_count = (F.size(values) / 10).cast("int")
    keep_count = F.size(values) - 2 * trim_count
    return F.try_divide(
        F.aggregate(
            F.slice(F.sort_array(values), trim_count + 1, keep_count),
            F.lit(0.0),
            lambda acc, x: acc + x,
        ),
        keep_count,
    )


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.lit(-limit), F.least(value, F.lit(limit)))
