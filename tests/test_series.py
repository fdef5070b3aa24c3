"""Test block-wise calculations against pure Python reference implementations, on data spanning many blocks."""

import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import at, generate_random_walk_ticks, make_tick, ticks
from tickloom.operators import comovement, components, indicators, market, news
from tickloom.operators.gaps import find_sequence_gaps
from tickloom.operators.series import assign_range_blocks, with_preceding_aggregates
from tickloom.session import scoped_settings
from tickloom.sources.scratch import ScratchDir

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def walks():
    """Return ticks for five tickers: dense, sparse, constant-price, extreme price spike and single-trade."""
    rows = [
        *generate_random_walk_ticks(["BUSY"], 3500, 60, seed=1, skip=0.05),
        *generate_random_walk_ticks(["RARE"], 90, 3 * 86400, seed=2),
        *(make_tick(0, at(minute * 60), 7.1, ticker="FLAT") for minute in range(60)),
        *(
            make_tick(
                0,
                at(step * 600),
                1e12 if step == 20 else 0.001 + step * 1e-6,
                ticker="SPIKE",
            )
            for step in range(400)
        ),
        make_tick(0, at(0), 3.0, ticker="LONE"),
    ]
    return [(seq, *row[1:]) for seq, row in enumerate(rows)]


def prices_by_ticker(rows):
    prices = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        prices[row[2]].append(row[3])
    return prices


def results_by_ticker(df, *columns):
    results = defaultdict(list)
    for row in df.orderBy("bar_start").collect():
        results[row.ticker].append(tuple(row[name] for name in columns))
    return results


def reference_ema(values, span):
    return list(
        itertools.accumulate(
            values, lambda ema, value: ema + 2 / (span + 1) * (value - ema)
        )
    )


@pytest.mark.parametrize("spans", [(12, 26, 9), (2, 9, 9)])
def test_macd_matches_recursive_reference(spark, walks, spans):
    actual = results_by_ticker(
        indicators.macd(ticks(spark, walks), *spans),
        "ema_fast",
        "ema_slow",
        "macd",
        "signal",
    )
    for ticker, prices in prices_by_ticker(walks).items():
        fast_emas, slow_emas = reference_ema(prices, spans[0]), reference_ema(
            prices, spans[1]
        )
        macd_line = [fast - slow for fast, slow in zip(fast_emas, slow_emas)]
        assert actual[ticker][0][2:] == (0.0, 0.0)
        for row, expected in zip(
            actual[ticker],
            zip(fast_emas, slow_emas, macd_line, reference_ema(macd_line, spans[2])),
            strict=True,
        ):
            assert row[:2] == pytest.approx(expected[:2], rel=1e-11)
            assert row[2:] == pytest.approx(
                expected[2:], rel=1e-11, abs=1e-11 * expected[1]
            )


def test_rsi_matches_recursive_reference(spark, walks):
    actual = results_by_ticker(indicators.compute_rsi(ticks(spark, walks)), "rsi")
    for ticker, prices in prices_by_ticker(walks).items():
        deltas = [
            current - previous for previous, current in itertools.pairwise(prices)
        ]
        expected = [None] * min(14, len(prices))
        if len(deltas) >= 14:
            avg_gains, avg_losses = (
                itertools.accumulate(
                    series[14:],
                    lambda mean, delta: (13 * mean + delta) / 14,
                    initial=sum(series[:14]) / 14,
                )
                for series in (
                    [max(delta, 0) for delta in deltas],
                    [max(-delta, 0) for delta in deltas],
                )
            )
            expected += [
                100 * gain / (gain + loss) if gain + loss else 50
                for gain, loss in zip(avg_gains, avg_losses)
            ]
        assert [row[0] for row in actual[ticker]] == pytest.approx(expected, abs=1e-8)


def test_moving_bands_look_back_across_sparse_blocks(spark, walks):
    actual = results_by_ticker(
        indicators.moving_bands(ticks(spark, walks)), "average", "upper_band"
    )
    for ticker, prices in prices_by_ticker(walks).items():
        windows = [prices[end - 20 : end] for end in range(20, len(prices) + 1)]
        assert actual[ticker][:19] == [(None, None)] * min(19, len(prices))
        upper_bands = [
            statistics.fmean(closes) + 2 * statistics.pstdev(closes)
            for closes in windows
        ]
        assert [row[1] for row in actual[ticker][19:]] == pytest.approx(
            upper_bands, rel=1e-11
        )


def test_backtest_carries_positions_across_blocks(spark):
    rows = generate_random_walk_ticks(["A", "B"], 200, 5 * 86400, seed=3)
    result = {
        row.ticker: row
        for row in indicators.crossover_backtest(
            ticks(spark, rows), [(3, 12)]
        ).collect()
    }
    for ticker, prices in prices_by_ticker(rows).items():
        window_ends = range(12, len(prices))
        held_bars = [
            i
            for i in window_ends
            if statistics.fmean(prices[i - 3 : i])
            > 1.000000001 * statistics.fmean(prices[i - 12 : i])
        ]
        growth = math.prod(prices[i] / prices[i - 1] for i in held_bars)
        expected = (
            len(held_bars),
            sum(i - 1 not in held_bars for i in held_bars),
            growth,
            prices[-1] / prices[11],
        )
        assert result[ticker][3:] == pytest.approx(expected)


def test_drawdown_uses_earliest_peak_when_highs_tie(spark):
    prices = [5.0, 10.0, 9.0, 10.0, 4.0, 7.0, 4.0, 10.0, 4.0]
    rows = [
        make_tick(day, at(day * 86400), price) for day, price in enumerate(prices)
    ] + [make_tick(99, at(0), ticker="UP")]
    result = sorted(map(tuple, indicators.max_drawdown(ticks(spark, rows)).collect()))
    assert result == [
        ("BTCUSDT", 0.6, at(86400), at(4 * 86400), at(7 * 86400)),
        ("UP", 0.0, None, None, None),
    ]


def test_identical_timestamps_split_across_blocks_and_preserve_running_sum_order(spark):
    ticks_df = ticks(spark, [make_tick(seq, at(0), size=2) for seq in range(400)])
    with scoped_settings(spark, NO_COALESCE_CONF):
        blocks_df = assign_range_blocks(
            ticks_df, ["ticker"], ["timestamp", "seq"], ScratchDir(spark)
        )
    assert (
        max(row["count"] for row in blocks_df.groupBy("block").count().collect()) <= 100
    )
    running_sums_df = with_preceding_aggregates(
        blocks_df, ["ticker"], ["timestamp", "seq"], before=(F.sum, F.col("size"))
    )
    assert [row.before for row in running_sums_df.orderBy("seq").collect()] == [
        None,
        *range(2, 800, 2),
    ]


def test_medians_are_exact_across_blocks(spark):
    rng = random.Random(4)
    counts = {"ONE": 1, "TWO": 2, "EVEN": 300, "ODD": 301}
    rows = [
        make_tick(0, at(1), float(rng.randint(1, 150)), ticker=ticker)
        for ticker, n in counts.items()
        for _ in range(n)
    ]
    with scoped_settings(spark, NO_COALESCE_CONF):
        actual = {
            row.ticker: row.median_price
            for row in market.compute_hourly_medians(
                ticks(spark, rows), ScratchDir(spark)
            ).collect()
        }
    assert actual == {
        ticker: statistics.median(prices)
        for ticker, prices in prices_by_ticker(rows).items()
    }


def test_rolling_vwap_matches_brute_force_reference(spark):
    rng = random.Random(8)
    timestamps = [
        at(rng.randint(-40, 40) * 2.5 + rng.choice([0, 0, 1e-6, -1e-6]))
        for _ in range(300)
    ]
    rows = [
        make_tick(seq, timestamp, rng.random(), rng.randint(1, 9), rng.choice("AB"))
        for seq, timestamp in enumerate(timestamps)
    ]
    result = (
        market.compute_rolling_vwap(ticks(spark, rows), "30 seconds")
        .orderBy("seq")
        .collect()
    )
    for actual, (_, timestamp, ticker, *_) in zip(result, rows, strict=True):
        window_trades = [
            row[3:5]
            for row in rows
            if row[2] == ticker and at(-30, timestamp) <= row[1] <= timestamp
        ]
        assert actual.span_volume == sum(size for _, size in window_trades)
        assert actual.vwap == pytest.approx(statistics.fmean(*zip(*window_trades)))


def test_rolling_vwap_keeps_precision_after_large_trade_leaves_window(spark):
    rows = [
        make_tick(1, at(0), 1e6, 10**12),
        make_tick(2, at(300), 0.3),
        make_tick(3, at(300.000001), 0.1),
        make_tick(4, at(300.000001), 0.2),
    ]
    result = market.compute_rolling_vwap(ticks(spark, rows)).orderBy("seq").collect()
    assert [row.span_volume for row in result] == [10**12, 10**12 + 1, 3, 3]
    assert result[2].vwap == pytest.approx(0.2, rel=1e-15)


def test_as_of_join_is_exact_at_subsecond_precision_and_long_after_last_trade(spark):
    trades_df = ticks(
        spark,
        [
            make_tick(1, at(1), 1.0),
            make_tick(3, at(1.5), 3.0),
            make_tick(2, at(1.5), 2.0),
            make_tick(4, at(1.75), 4.0),
        ],
    )
    times = [0.999999, 1, 1.5, 1.6, 2, 9e6]
    events_df = spark.createDataFrame(
        [("BTCUSDT", at(time)) for time in times], "ticker string, at timestamp"
    )
    actual = [
        (row.last_price, row.volume_to_date)
        for row in news.join_trades_as_of(events_df, trades_df).orderBy("at").collect()
    ]
    assert actual == [(None, 0), (1.0, 1), (3.0, 3), (3.0, 3), (4.0, 4), (4.0, 4)]


def test_finds_sequence_gaps_within_and_between_blocks(spark):
    seq_numbers = sorted(random.Random(5).sample(range(-200, 200), 150))
    df = spark.createDataFrame(
        [("k", seq, at(seq)) for seq in seq_numbers],
        "key string, n bigint, time timestamp",
    )
    expected = [
        ("k", a + 1, b - 1, b - a - 1, at(a), at(b))
        for a, b in itertools.pairwise(seq_numbers)
        if b - a > 1
    ]
    assert (
        sorted(
            map(
                tuple,
                find_sequence_gaps(df, "key", "n", "time", block_bits=2).collect(),
            )
        )
        == expected
    )


def test_correlations_match_reference_across_tiles_and_periods(spark):
    tickers = [f"T{i}" for i in range(7)]
    rows = generate_random_walk_ticks(tickers, 1000, 3600, seed=6) + [
        make_tick(0, at(hour * 3600), ticker="FLAT") for hour in range(50)
    ]
    instruments_df = spark.createDataFrame(
        [(ticker,) for ticker in [*tickers, "FLAT"]], "ticker string"
    )
    returns = defaultdict(dict)
    for row in comovement.hourly_returns(ticks(spark, rows)).collect():
        returns[row.ticker][row.bar_start] = row.log_return

    result = comovement.compute_correlations(
        ticks(spark, rows), instruments_df, tickers_per_tile=3
    ).collect()
    assert sorted(row[:2] for row in result) == list(
        itertools.combinations(sorted(returns), 2)
    )
    for ticker_a, ticker_b, hours, correlation in result:
        paired_returns = [
            (value, returns[ticker_b][hour])
            for hour, value in returns[ticker_a].items()
            if hour in returns[ticker_b]
        ]
        assert hours == len(paired_returns)
        assert correlation == (
            None
            if ticker_a == "FLAT"
            else pytest.approx(statistics.correlation(*zip(*paired_returns)), abs=1e-12)
        )


def test_finds_correlated_pairs_across_arrow_batches_and_missing_periods(spark):
    rng = random.Random(8)
    market_returns = [rng.gauss(0, 0.01) for _ in range(2400)]
    # Each ticker's trading hours and the standard deviation of the noise it adds to the market returns.
    ticker_specs = {
        "ALL": (range(2400), 0.002),
        "EARLY": (range(900), 0.002),
        "LATE": (range(1600, 2400), 0.002),
        "PAUSED": ([*range(100), *range(2300, 2400)], 0.002),
        "APART": (range(2400), 0.1),
    }
    rows, returns = [], defaultdict(dict)
    for ticker, (hours, noise_stddev) in ticker_specs.items():
        cumulative_return = 0.0
        for previous_hour, hour in itertools.pairwise([None, *hours]):
            cumulative_return += (
                log_return := market_returns[hour] + rng.gauss(0, noise_stddev)
            )
            rows.append(
                make_tick(
                    len(rows),
                    at(hour * 3600),
                    ticker=ticker,
                    price=100 * math.exp(cumulative_return),
                )
            )
            if previous_hour == hour - 1:
                returns[ticker][hour] = log_return
    instruments_df = spark.createDataFrame(
        [(ticker,) for ticker in ticker_specs], "ticker string"
    )

    with scoped_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "250"}
    ):
        result = comovement.compute_correlations(
            ticks(spark, rows), instruments_df, at_least=0.6
        ).collect()
    expected_pairs = [
        ("ALL", "EARLY"),
        ("ALL", "LATE"),
        ("ALL", "PAUSED"),
        ("EARLY", "PAUSED"),
        ("LATE", "PAUSED"),
    ]
    assert sorted(row[:2] for row in result) == expected_pairs
    for ticker_a, ticker_b, hours, correlation in result:
        paired_returns = [
            (value, returns[ticker_b][hour])
            for hour, value in returns[ticker_a].items()
            if hour in returns[ticker_b]
        ]
        assert (hours, correlation) == (
            len(paired_returns),
            pytest.approx(statistics.correlation(*zip(*paired_returns))),
        )


def test_long_randomly_ordered_chain_forms_one_connected_component(spark):
    chain = [f"n{i:03}" for i in random.Random(7).sample(range(100), 100)]
    pairs = [*itertools.pairwise(chain), ("x", "y")]
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "node string, parent string"
    )
    roots = sorted(
        map(tuple, components.contract_to_stars(edges_df, ScratchDir(spark)).collect())
    )
    assert roots == [(f"n{i:03}", "n000") for i in range(1, 100)] + [("y", "x")]


def test_value_at_risk_uses_three_day_lookback_and_counts_strict_breaches(spark):
    # Losses: one of 0.75 on day 0; 0.5, 0.5 and -3 on day 1; 18 of 0 on day 3; 0.5, 0.75 and -1 on day 4.
    closes = {0: [64.0, 16.0], 1: [8.0, 4.0, 16.0], 3: [16.0] * 18, 4: [8.0, 2.0, 4.0]}
    rows = [
        (at(day * 86400 + bar * 900), close)
        for day in closes
        for bar, close in enumerate(closes[day])
    ]
    result = indicators.value_at_risk(
        ticks(spark, [make_tick(seq, *row) for seq, row in enumerate(rows)]),
        (90, 95, 99),
    )
    day = at(4 * 86400).date()
    assert sorted(tuple(row)[1:] for row in result.collect()) == [
        (day, 90, 21, 0.0, pytest.approx(1 / 3), 3, 2),
        (day, 95, 21, 0.5, 0.5, 3, 1),
        (day, 99, 21, 0.5, 0.5, 3, 1),
    ]
