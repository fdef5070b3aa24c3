import itertools
import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    EPOCH,
    NAN,
    START,
    at,
    generate_random_walk_ticks,
    make_tick,
    ticks,
)
from tickloom import schemas
from tickloom.models import anomalies, clusters, factors, forecasts, garch, sentiment
from tickloom.operators.comovement import hourly_returns
from tickloom.plans.inputs import read_usable_ticks
from tickloom.plans.models import TEST_FROM
from tickloom.sources import datasets


def reference_garch(returns, a, b):
    mean_square = variance = np.mean(np.square(returns))
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= (math.log(2 * math.pi * variance) + value**2 / variance) / 2
        variance = (1 - a - b) * mean_square + a * value**2 + b * variance
    return log_likelihood, math.sqrt(variance)


def test_garch_matches_or_beats_grid_search_and_recovers_known_parameters(spark):
    rng = np.random.default_rng(0)
    variance = 1e-4
    returns = []
    for _ in range(2500):
        returns.append(rng.normal(0, math.sqrt(variance)))
        variance = 0.07e-4 + 0.12 * returns[-1] ** 2 + 0.81 * variance
    series = {
        "LONG": returns,
        "THIRTY": returns[:30],
        "SHORT": returns[:29],
        "FLAT": [0.0] * 40,
    }
    rows = [
        make_tick(0, at(hour * 3600), math.exp(log_price), ticker=ticker)
        for ticker, values in series.items()
        for hour, log_price in enumerate(itertools.accumulate(values, initial=0.0))
    ]
    fits = {row.ticker: row for row in garch.fit_garch(ticks(spark, rows)).collect()}
    assert set(fits) == {"LONG", "THIRTY"}
    grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    for ticker, fit in fits.items():
        assert (
            fit.return_count == len(series[ticker])
            and min(fit.a, fit.b) >= 0
            and fit.a + fit.b <= 0.99
        )
        assert (fit.log_likelihood, fit.next_volatility) == pytest.approx(
            reference_garch(series[ticker], fit.a, fit.b), rel=1e-9
        )
        assert (
            fit.log_likelihood
            >= max(reference_garch(series[ticker], *params)[0] for params in grid)
            - 1e-6
        )
    assert (fits["LONG"].a, fits["LONG"].b) == pytest.approx((0.12, 0.81), abs=0.06)


@pytest.mark.parametrize("count", [0, 1, 9])
def test_market_factor_matches_leading_eigenvector(spark, count):
    tickers = [f"T{i}" for i in range(count)]
    rows = generate_random_walk_ticks([*tickers, "UNLISTED"], 80, 3600, seed=1)
    rows += [make_tick(0, at(hour * 3600), ticker="FLAT") for hour in range(30)]
    instruments_df = spark.createDataFrame(
        [(ticker,) for ticker in [*tickers, "FLAT", "UNTRADED"]], "ticker string"
    )
    result = (
        factors.compute_market_factor(ticks(spark, rows), instruments_df)
        .orderBy("ticker")
        .collect()
    )
    assert [row.ticker for row in result] == tickers
    if tickers:
        returns = pd.DataFrame(
            hourly_returns(ticks(spark, rows)).collect(),
            columns=["ticker", "hour", "value"],
        )
        return_matrix = returns.pivot(index="hour", columns="ticker", values="value")[
            tickers
        ]
        standardized = (
            ((return_matrix - return_matrix.mean()) / return_matrix.std())
            .fillna(0)
            .to_numpy()
        )
        eigenvalues, eigenvectors = np.linalg.eigh(standardized.T @ standardized)
        assert [row.loading for row in result] == pytest.approx(
            eigenvectors[:, -1] * np.sign(eigenvectors[:, -1].sum()), abs=1e-8
        )
        assert [row.explained for row in result] == pytest.approx(
            [eigenvalues[-1] / eigenvalues.sum()] * count
        )


def test_market_factor_scales_to_thousands_of_tickers(spark):
    rng = np.random.default_rng(0)
    returns = rng.normal(size=(40, 1)) * rng.uniform(0, 0.3, 4200) + rng.normal(
        size=(40, 4200)
    )
    prices = (
        pd.DataFrame(np.exp(0.01 * np.vstack([np.zeros(4200), returns]).cumsum(0)))
        .stack()
        .reset_index()
    )
    trades_df = spark.createDataFrame(
        prices, "hour long, number long, price double"
    ).selectExpr(
        "0L AS seq",
        "timestamp_seconds(3600 * hour) AS timestamp",
        "string(number) AS ticker",
        "price",
        "1L AS size",
    )
    result_df = factors.compute_market_factor(
        trades_df, trades_df.select("ticker").distinct()
    ).orderBy(F.col("ticker").cast("int"))
    leading_vector = np.linalg.svd(
        (returns - returns.mean(0)) / returns.std(0, ddof=1), full_matrices=False
    )[2][0]
    assert [row.loading for row in result_df.collect()] == pytest.approx(
        leading_vector * np.sign(leading_vector.sum()), abs=1e-8
    )


def test_eigensolver_converges_with_small_spectral_gap_and_restarts():
    spectrum = np.linspace(0, 1, 3000)
    eigenvalue, eigenvector = factors.compute_leading_eigenpair(
        lambda vectors: spectrum[:, None] * vectors, len(spectrum)
    )
    assert eigenvalue == pytest.approx(1) and abs(eigenvector[-1]) == pytest.approx(1)


def test_each_ticker_is_assigned_to_nearest_centroid(spark, data_root):
    result = (
        clusters.cluster_tickers(read_usable_ticks(spark, str(data_root / "sf0.01")))
        .toArrow()
        .to_pandas()
    )
    features = result[list(clusters.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(result.cluster).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        distances[np.arange(len(result)), result.cluster]
        <= distances.min(axis=1) + 1e-6
    ).all()


@pytest.mark.parametrize(
    "sizes, expected",
    [([], 0), ([1, 1], 1), ([1, 1, 9], 2), ([1, 1, 1, 2, 3, 10**15], 4)],
)
def test_small_inputs_get_one_cluster_per_distinct_feature_vector(
    spark, sizes, expected
):
    rows = [
        make_tick(0, at(0), size=size, ticker=f"T{i}")
        for i, size in enumerate(sizes)
        for _ in range(10)
    ]
    result = clusters.cluster_tickers(ticks(spark, rows)).collect()
    assert (
        len(result) == len(sizes) and len({row.cluster for row in result}) == expected
    )
    assert [row.log_value for row in sorted(result)] == pytest.approx(
        [math.log(100 * size) for size in sizes]
    )


def test_sentiment_beats_mean_baseline_and_saved_model_scores_new_text(
    spark, data_root, tmp_path
):
    headlines_df = datasets.read(spark, str(data_root / "sf0.01"), "news_headlines")
    model_path = str(tmp_path / "model")
    fit = sentiment.train_and_score(headlines_df, TEST_FROM, model_path)
    assert (
        fit.report["test_rows"] >= 100
        and fit.report["rmse"] <= 0.6 * fit.report["baseline_rmse"]
    )
    assert (
        fit.predictions.where("predicted_score BETWEEN -1 AND 1").count()
        == headlines_df.count()
    )

    # Synthetic headlines.
    texts = ["BTC soars", "btc SOARS", "BTC plunges", "", "📈", None, "soars " * 5000]
    unseen_df = spark.createDataFrame([(text,) for text in texts], "headline string")
    scores = [
        row.predicted_score
        for row in sentiment.score(sentiment.load(model_path), unseen_df).collect()
    ]
    assert scores[0] == scores[1] > 0 > scores[2] and all(
        -1 <= score <= 1 for score in scores
    )


def test_holdout_labels_do_not_leak_into_sentiment_model(spark, tmp_path):
    def train_and_predict(test_score, model_name):
        rows = [
            (n, "wire", ["up", "down"][n % 2], [0.5, -0.5][n % 2], at(-1))
            for n in range(8)
        ]
        rows += [
            (8, "wire", "up", test_score, START),
            (9, "wire", "down", NAN, at(-1)),
            (10, "wire", "up", 1.5, at(-1)),
        ]
        fit = sentiment.train_and_score(
            spark.createDataFrame(rows, schemas.HEADLINE_SCHEMA),
            START,
            str(tmp_path / model_name),
        )
        return fit.predictions.orderBy("news_id").collect()

    original = train_and_predict(1.0, "one")
    relabeled = train_and_predict(-1.0, "other")
    assert [row.role for row in original] == ["train"] * 8 + [
        "test",
        "unscored",
        "unscored",
    ]
    assert [row.predicted_score for row in original] == pytest.approx(
        [row.predicted_score for row in relabeled]
    )


def test_volume_forecast_beats_previous_hour_baseline(spark, data_root):
    report = forecasts.forecast_volume(
        read_usable_ticks(spark, str(data_root / "sf0.01")), TEST_FROM
    ).report
    assert (
        report["test_rows"] >= 1000 and report["rmse"] <= 0.9 * report["baseline_rmse"]
    )


def test_models_learn_synthetic_patterns_despite_outliers(spark):
    rng, rows = np.random.default_rng(4), []
    for ticker in "ABCDEF":
        log_price = log_return = 0.0
        for hour in range(300):
            log_return = -0.6 * log_return + rng.normal(0, 0.01)
            log_price += log_return
            size = round(
                math.exp(5 + math.sin(hour * math.pi / 12) + rng.normal(0, 0.3))
            )
            rows.append(
                make_tick(len(rows), at(hour * 3600), math.exp(log_price), size, ticker)
            )
    rows += [
        make_tick(-1, at(50 * 3600 + 1), 1e9, 3 * 10**9, "A"),
        make_tick(-2, EPOCH, ticker="B"),
    ]
    trades_df = ticks(spark, rows)
    cutoff = at(200 * 3600)
    volume_report = forecasts.forecast_volume(trades_df, cutoff).report
    assert (
        volume_report["test_rows"] == 600
        and volume_report["rmse"] < 0.8 * volume_report["baseline_rmse"]
    )
    assert forecasts.predict_direction(trades_df, cutoff).report["area_under_roc"] > 0.7


def test_direction_model_beats_random_baseline(spark, data_root):
    report = forecasts.predict_direction(
        read_usable_ticks(spark, str(data_root / "sf0.1")), TEST_FROM
    ).report
    assert report["test_rows"] >= 2000 and report["area_under_roc"] >= 0.52


@pytest.mark.parametrize(
    "model, column, hours_needed",
    [
        (forecasts.forecast_volume, "predicted", None),
        (forecasts.predict_direction, "up_probability", 2),
    ],
)
def test_predictions_have_no_lookahead_bias(spark, model, column, hours_needed):
    rows = generate_random_walk_ticks(["A", "B", "C"], 150, 3600, seed=2)
    cutoff = at(100 * 3600)
    perturb_from = at(120 * 3600)
    original_df = ticks(spark, rows)
    perturbed_df = original_df.withColumns(
        {
            name: F.when(
                F.col("timestamp") >= perturb_from, F.col(name) * 50
            ).otherwise(F.col(name))
            for name in ("price", "size")
        }
    )
    original_preds, perturbed_preds = (
        {row[:2]: row[column] for row in model(df, cutoff).predictions.collect()}
        for df in (original_df, perturbed_df)
    )

    hours_by_ticker = defaultdict(set)
    for row in rows:
        hours_by_ticker[row[2]].add(row[1].replace(microsecond=0))
    expected_keys = {
        (ticker, hour)
        for ticker, hours in hours_by_ticker.items()
        for hour in hours
        if hour >= cutoff
        and all(
            hour - timedelta(hours=lag + 1) in hours for lag in range(hours_needed or 0)
        )
    }
    assert set(original_preds) == expected_keys
    assert all(
        original_preds[key] == pytest.approx(perturbed_preds[key])
        for key in original_preds
        if key[1] <= perturb_from
    )


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    rng = np.random.default_rng(3)
    normal_ticks = [
        make_tick(
            seq,
            at(seq * 10),
            100 * math.exp(rng.normal(0, 0.002)),
            int(rng.integers(5, 50)),
            received=at(seq * 10 + 0.1),
        )
        for seq in range(3000)
    ]
    anomalies_by_reason = {
        "price": make_tick(-1, at(5000), 112.0, 20),
        "size": make_tick(-2, at(5000), 100.0, 10**12),
        "timing": make_tick(-3, at(5000), 100.0, 20, received=at(45000)),
        "venue": make_tick(-4, at(5000), 100.0, 20, exchange=None),
    }
    trades_df = ticks(
        spark,
        [
            *normal_ticks,
            *anomalies_by_reason.values(),
            make_tick(-5, at(0), ticker="LONE"),
        ],
    )
    scores = anomalies.score_anomalies(trades_df).orderBy(F.desc("score")).collect()
    assert len(scores) == trades_df.count()
    assert {row.main_reason: row.seq for row in scores[:4]} == {
        reason: row[0] for reason, row in anomalies_by_reason.items()
    }
    assert {-1, -2} <= {row.seq for row in scores if row.is_anomaly} <= {-1, -2, -3, -4}
