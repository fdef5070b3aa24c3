"""Test sketch estimates against exact results, on enough rows to force the sketches to approximate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import START, make_tick, ticks
from tickloom.operators import sketches


@pytest.fixture(scope="module")
def trades(spark):
    row_id = F.col("id")
    rare_size = 1000 + F.pmod(F.xxhash64(row_id, F.lit(1)), F.lit(10**9))
    event_time = F.timestamp_seconds(1741132800 + row_id % 3 * 86400 + row_id % 1000)
    df = spark.range(0, 300_000, numPartitions=7).select(
        row_id.alias("seq"),
        event_time.alias("timestamp"),
        F.when(row_id % 10 < 7, "BUSY:1").otherwise("").alias("ticker"),
        (1 + F.pmod(F.xxhash64(row_id), F.lit(90_000)) / 8).alias("price"),
        F.when(row_id % 7 < 2, F.floor(F.log(1.03, row_id + 1)))
        .otherwise(rare_size)
        .alias("size"),
        F.when(row_id % 2 == 0, "VENUE").alias("exchange"),
        F.timestamp_micros(
            F.unix_micros(event_time)
            + F.pmod(F.xxhash64(row_id, F.lit(2)), F.lit(10**9))
            - 10**6
        ).alias("received_at"),
    )
    return df.unionByName(
        ticks(spark, [make_tick(-1, START, ticker="LONE", exchange="OTHER")])
    )


@pytest.fixture(scope="module")
def exact(trades):
    return trades.toArrow().to_pandas()


def assert_near_quantile(estimate, values, quantile, tolerance):
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    rank_tolerance = tolerance * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(values)
        <= max_rank + rank_tolerance
    )


def test_latency_percentiles_are_observed_values_within_rank_tolerance(trades, exact):
    latencies = (exact.received_at - exact.timestamp) // np.timedelta64(1, "us")
    groups = dict(
        list(
            latencies.groupby(
                [exact.exchange.fillna("none"), exact.received_at.dt.date]
            )
        )
    )
    result = sketches.estimate_latency_quantiles(trades).collect()
    assert len(result) == len(groups)
    for row in result:
        values = groups[row.exchange or "none", row.day]
        assert (row.trades, row.max_us) == (len(values), values.max())
        for estimate, quantile in (
            (row.p50_us, 0.5),
            (row.p95_us, 0.95),
            (row.p99_us, 0.99),
        ):
            assert_near_quantile(estimate, values, quantile, 0.002)


def test_price_bounds_are_within_rank_tolerance_and_outlier_counts_are_exact(
    trades, exact
):
    result = sketches.estimate_price_bounds(trades).collect()
    assert len(result) == 3
    for row in result:
        prices = exact.price[exact.ticker == row.ticker]
        assert (row.trades, row.outside) == (
            len(prices),
            (~prices.between(row.lower_bound, row.upper_bound)).sum(),
        )
        for estimate, quantile in (
            (row.lower_bound, 0.005),
            (row.median_price, 0.5),
            (row.upper_bound, 0.995),
        ):
            assert_near_quantile(estimate, prices, quantile, 0.001)


def test_distinct_price_sketches_are_compact_and_accurate_within_five_percent(
    trades, exact
):
    daily_sketches_df = sketches.build_daily_price_sketches(trades)
    assert daily_sketches_df.agg(F.max(F.octet_length("sketch"))).first()[0] < 20_000
    result = sketches.estimate_distinct_prices(daily_sketches_df).collect()
    assert len(result) == 7
    for row in result:
        ticker_pdf = exact[exact.ticker == row.ticker]
        assert row.levels == pytest.approx(
            ticker_pdf.price[ticker_pdf.timestamp.dt.date == row.day].nunique(),
            rel=0.05,
        )
        assert row.levels_to_date == pytest.approx(
            ticker_pdf.price[ticker_pdf.timestamp.dt.date <= row.day].nunique(),
            rel=0.05,
        )


def test_frequent_sizes_include_all_heavy_hitters_and_exclude_rare_pairs(trades, exact):
    counts = exact.groupby(["ticker", "size"]).size()
    total = len(exact)
    actual = {
        (row.ticker, row.size): row
        for row in sketches.find_frequent_sizes(trades).collect()
    }
    heavy_hitters = set(counts[counts >= 0.001 * total].index)
    assert len(heavy_hitters) > 20 and heavy_hitters <= set(actual) <= set(
        counts[counts >= 0.0005 * total].index
    )
    assert all(
        row.total == total and abs(row.trades - counts[pair]) <= 0.0005 * total
        for pair, row in actual.items()
    )
