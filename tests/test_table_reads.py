"""Tests for event-time range reads and candle rollups over expired and live days. All data is synthetic."""

from datetime import timedelta, timezone

import pytest

from tests.builders import at, make_tick, ticks
from tests.jobs import local, snapshot, corrupt_files
from tests.test_tables import DAY, make_candle, make_candle_df
from tickloom import schemas
from tickloom.maintenance import retention
from tickloom.session import scoped_settings
from tickloom.streaming.drills import RehearsedCrash, with_crash_after_write


def corrupt_files_except(table, *partition_dirs):
    corrupt_files(
        path
        for path in local(table.location).rglob("*.parquet")
        if not all(part in path.parts for part in partition_dirs)
    )


def test_range_read_is_half_open_in_utc_and_prunes_day_partitions(spark, warehouse):
    table = warehouse.ticks.create()
    times = [-0.000001, 0, 100, DAY - 0.000001, DAY]
    rows = [
        make_tick(n, at(time), ticker=None if n == 2 else "A")
        for n, time in enumerate(times)
    ]
    table.append(ticks(spark, [*rows, make_tick(9, None)]))

    def read_seqs(*args, **kwargs):
        return sorted(row.seq for row in table.between(*args, **kwargs).collect())

    assert (read_seqs(), read_seqs(start=at(100)), read_seqs(end=at(100))) == (
        [0, 1, 2, 3, 4],
        [2, 3, 4],
        [0, 1],
    )
    corrupt_files_except(table, "day=2025-03-05")
    non_utc_start = at(5 * 3600).replace(tzinfo=timezone(timedelta(hours=5)))
    with scoped_settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        assert (
            read_seqs(at(0), at(DAY)) == read_seqs(non_utc_start, at(DAY)) == [1, 2, 3]
        )
        assert (
            read_seqs(at(0), at(DAY), "A"),
            read_seqs(at(0), at(DAY), ""),
            read_seqs(at(DAY), at(0)),
        ) == ([1, 3], [], [])
    assert list(map(tuple, table.between(at(100), at(101)).collect())) == [rows[2]]


@pytest.mark.parametrize("ticker", ["BTCUSDT", "BTC/USDT", ""])
def test_ticker_filter_prunes_other_partitions(spark, warehouse, ticker):
    table = warehouse.candles.create()
    tickers = ["BTCUSDT", "btcusdt", "BTC/USDT", "", None]
    table.append(
        make_candle_df(
            spark, *(make_candle(start, name) for start in (0, DAY) for name in tickers)
        )
    )
    ticker_key = table.read().filter(f"ticker = '{ticker}'").first().ticker_key
    corrupt_files_except(table, "day=2025-03-06", f"ticker_key={ticker_key}")
    assert list(map(tuple, table.between(at(DAY), ticker=ticker).collect())) == [
        make_candle(DAY, ticker)
    ]


def test_range_read_prunes_hour_partitions(spark, warehouse):
    table = warehouse.table(
        warehouse.raw, "hourly", schemas.TICK_SCHEMA, "timestamp", by_hour=True
    ).create()
    table.append(
        ticks(spark, [make_tick(hour, at(hour * 3600)) for hour in (1, 2, 3, 26)])
    )
    corrupt_files_except(table, "day=2025-03-05", "hour=2")
    assert [row.seq for row in table.between(at(2 * 3600), at(3 * 3600)).collect()] == [
        2
    ]
    with pytest.raises(ValueError, match="no event time"):
        warehouse.last_prices.between()


def test_history_rollup_is_consistent_before_during_and_after_expiry(spark, warehouse):
    table = warehouse.ticks.create()
    history = warehouse.trade_history.create()
    journal = warehouse.journal("expiry")
    trades = [
        (10, 2.0, 1),
        (5, 3.0, 2),
        (70, 9.0, 4),
        (3600, 1.0, 8),
        (3601, 99.0, 0),
        (DAY, 5.0, 16),
    ]
    table.append(
        ticks(
            spark,
            [
                make_tick(seq, at(time), *rest)
                for seq, (time, *rest) in enumerate(trades)
            ],
        )
    )

    def assert_rollup(first_day_source):
        files_before = snapshot(table.location), snapshot(history.location)
        rollup_df = retention.roll_up_history(history, table).drop("ticker")
        assert sorted(map(tuple, rollup_df.collect())) == [
            ("1d", at(0), first_day_source, 3.0, 9.0, 1.0, 1.0, 15, 3),
            ("1d", at(DAY), "live", 5.0, 5.0, 5.0, 5.0, 16, 1),
            ("1h", at(0), first_day_source, 3.0, 9.0, 2.0, 9.0, 7, 2),
            ("1h", at(3600), first_day_source, 1.0, 1.0, 1.0, 1.0, 8, 1),
            ("1h", at(DAY), "live", 5.0, 5.0, 5.0, 5.0, 16, 1),
        ]
        assert files_before == (snapshot(table.location), snapshot(history.location))

    assert_rollup("live")
    with pytest.raises(RehearsedCrash):
        retention.expire(
            table, with_crash_after_write(history), journal, at(DAY).date()
        )
    assert table.rows().count() == len(trades)
    assert_rollup("history")
    retention.expire(table, history, journal, at(DAY).date())
    assert_rollup("history")
