"""Named queries that fit a model. Those with a test period log their evaluation metrics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import anomalies, clusters, factors, forecasts, garch, sentiment
from tickloom.plans.inputs import read_usable_ticks
from tickloom.sources import datasets
from tickloom.sources.scratch import ScratchDir

TEST_FROM = datetime(2025, 3, 8, tzinfo=UTC)


def headline_sentiment_model(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train a sentiment model on labeled headlines before ``test_from`` and score every headline."""
    headlines = datasets.read(spark, data_dir, "news_headlines")
    return sentiment.train_and_score(
        headlines, test_from, ScratchDir(spark, "sentiment-model").path()
    ).predictions


def volume_forecast(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Forecast each ticker's hourly log volume from ``test_from`` onward."""
    return forecasts.forecast_volume(
        read_usable_ticks(spark, data_dir), test_from
    ).predictions


def price_direction_model(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict the probability that each hourly close from ``test_from`` onward exceeds the previous close."""
    return forecasts.predict_direction(
        read_usable_ticks(spark, data_dir), test_from
    ).predictions


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each ticker's hourly returns and forecast the next hour's volatility."""
    return garch.fit_garch(read_usable_ticks(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's loading on the first principal component of hourly returns."""
    return factors.compute_market_factor(
        read_usable_ticks(spark, data_dir),
        datasets.read(spark, data_dir, "instruments"),
    )


def ticker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into four clusters by activity, trade value and price range."""
    return clusters.cluster_tickers(read_usable_ticks(spark, data_dir))


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each usable trade is for its ticker in price, size, exchange and timing."""
    return anomalies.score_anomalies(read_usable_ticks(spark, data_dir))
