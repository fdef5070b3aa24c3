import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import EPOCH, START, at, make_tick, ticks
from tickloom.functions.clock import micros
from tickloom.operators import candles
from tickloom.operators.bars import build_time_bars


def reference_candles(rows, window, slide):
    window, slide = (
        timedelta(microseconds=micros(duration)) for duration in (window, slide)
    )
    trades_by_window = defaultdict(list)
    for _, timestamp, ticker, price, size, *_ in sorted(
        rows, key=lambda row: (row[1], row[0])
    ):
        start = timestamp - (timestamp - EPOCH) % slide
        while start + window > timestamp:
            trades_by_window[start, start + window, ticker].append((price, size))
            start -= slide
    return sorted(
        (*key, prices[0], max(prices), min(prices), prices[-1], sum(sizes))
        for key, (prices, sizes) in (
            (key, zip(*trades)) for key, trades in trades_by_window.items()
        )
    )


@pytest.mark.parametrize(
    "window, slide",
    [
        ("1 minute", "10 seconds"),
        ("1 minute", "1 minute"),
        ("25 seconds", "10 seconds"),
        ("2 days", "1 day"),
    ],
)
def test_sliding_candles_match_reference(spark, window, slide):
    rng = random.Random(1)
    seq_numbers = [-(2**63), -1, 0, 2**63 - 1]
    seq_numbers += [
        *range(1, 150),
        *(rng.randrange(-(2**63), 2**63) for _ in range(150)),
    ]
    timestamps = [
        at(rng.randint(-9, 9) * 5 - rng.choice([0, 0, 1e-6]), start)
        for start in (START, EPOCH)
        for _ in range(20)
    ]
    rows = [
        make_tick(
            seq,
            rng.choice(timestamps),
            rng.random(),
            rng.randint(1, 9),
            rng.choice("AB"),
        )
        for seq in seq_numbers
    ]
    result_df = candles.build_sliding_candles(
        ticks(spark, rows).repartition(5), window, slide
    )
    assert sorted(map(tuple, result_df.collect())) == reference_candles(
        rows, window, slide
    )


def test_each_trade_counts_in_six_candles_and_null_timestamps_are_dropped(spark):
    rows = [
        make_tick(1, at(0), size=5),
        make_tick(2, at(59.999999), size=7),
        make_tick(3, None, size=100),
    ]
    assert (
        candles.build_sliding_candles(ticks(spark, rows))
        .agg(F.sum("volume"))
        .first()[0]
        == 6 * 12
    )


def test_bar_records_sort_keys_of_first_and_last_trade(spark):
    rows = [
        make_tick(2**50 + 3, at(1.5)),
        make_tick(-7, at(1.5)),
        make_tick(5, at(30)),
        make_tick(-(2**60), at(30)),
    ]
    bar = build_time_bars(ticks(spark, rows), "1 minute").first()
    assert (tuple(bar.first_trade), tuple(bar.last_trade)) == (
        (at(1.5), -7),
        (at(30), 5),
    )


def test_gaps_are_not_filled_across_midnight(spark):
    before_midnight = datetime(2025, 3, 5, 23, 41)
    after_midnight = datetime(2025, 3, 6, 0, 20)
    rows = [
        make_tick(1, before_midnight, 1.0),
        make_tick(2, at(600, before_midnight), 2.0),
        make_tick(3, after_midnight, 3.0),
    ]
    bars = (
        candles.build_gap_filled_bars(ticks(spark, rows)).orderBy("bar_start").collect()
    )
    assert [(row.bar_start.minute, row.close, row.filled) for row in bars] == [
        (40, 1.0, False),
        (45, 1.0, True),
        (50, 2.0, False),
        (20, 3.0, False),
    ]


@pytest.mark.parametrize("duration", ["", "0 seconds", "1 month", "-1 hour", "soon"])
def test_rejects_invalid_durations(duration):
    with pytest.raises(ValueError, match="positive duration"):
        micros(duration)
