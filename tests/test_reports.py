"""Test reports against hand-computed results for ties, null exchanges, NaN and boundaries. All data is synthetic."""

import math

import pytest

from tests.builders import (
    EPOCH,
    INF,
    NAN,
    START,
    at,
    make_trade_message,
    make_tick,
    encode_trade,
)
from tickloom.plans import get_named_queries
from tickloom.sources import datasets

DAY, NEXT_DAY = START.date(), at(86400).date()


@pytest.fixture
def report(spark, monkeypatch):
    """Return a function that runs a named query on the given datasets and returns its rows sorted by repr."""

    def run_query(name, **rows_by_dataset):
        def fake_read(_spark, _data_dir, dataset):
            return spark.createDataFrame(
                rows_by_dataset.get(dataset, []), datasets.SCHEMAS[dataset]
            )

        monkeypatch.setattr(datasets, "read", fake_read)
        return sorted(
            map(tuple, get_named_queries()[name](spark, "unused").collect()), key=repr
        )

    return run_query


def log(*entries):
    """Build topic records on partition 0 from (seconds, value) pairs."""
    return [
        (0, offset, at(seconds), value)
        for offset, (seconds, value) in enumerate(entries)
    ]


def feed(*payloads):
    return [(seq, START, payload) for seq, payload in enumerate(payloads)]


def make_candle(start, prices=(2.0, 3.0, 1.0, 2.0), volume=5, ticker="A", length=60):
    return at(start), at(start + length), ticker, *prices, volume


def test_top_movers_break_ties_by_ticker_and_exclude_unchanged_prices(report):
    closes = {
        "a": 2.0,
        "B": 2.0,
        "C": 3.0,
        "D": 1.5,
        "E": 1.25,
        "F": 1.125,
        "FLAT": 1.0,
        "GONE": 9.0,
        "L": 0.5,
    }
    rows = [
        make_tick(2 * i + is_close, START, close if is_close else 1.0, 1, ticker)
        for i, (ticker, close) in enumerate(closes.items())
        for is_close in (1, 0)
    ]
    actual = report(
        "top_movers",
        trade_ticks=rows,
        instruments=[(ticker, ticker, ticker != "GONE") for ticker in closes],
    )
    ranked = [("gainer", rank, ticker) for rank, ticker in enumerate("CBaDE", 1)] + [
        ("loser", 1, "L")
    ]
    assert actual == [
        (DAY, side, rank, ticker, 1.0, closes[ticker], closes[ticker], 2)
        for side, rank, ticker in ranked
    ]


def test_spread_uses_last_price_per_exchange_and_minute(report):
    trades = [
        (0, 50.0, "b"),
        (59.999999, 100.0, "b"),
        (1, 100.0, "a"),
        (2, 101.0, "d"),
        (2, 101.0, "c"),
        (3, 1.0, None),
        (60, 7.0, "a"),
    ]
    rows = [
        make_tick(seq, at(time), price, exchange=exchange)
        for seq, (time, price, exchange) in enumerate(trades)
    ]
    assert report("cross_exchange_spread", trade_ticks=rows) == [
        ("BTCUSDT", START, 4, "a", 100.0, "c", 101.0, 100.0)
    ]


def test_daily_summary_distinguishes_null_exchange_from_subtotal(report):
    rows = [
        make_tick(1, START, 2.0, 1, "A", None),
        make_tick(2, at(86399.999999), 4.0, 3, "A", "X"),
        make_tick(3, START, NAN),
        make_tick(4, None),
    ]
    assert report("daily_market_summary", trade_ticks=rows) == [
        ("day", DAY, None, None, 2, 4, 14.0, None),
        ("exchange", DAY, "A", "X", 1, 3, 12.0, 4.0),
        ("exchange", DAY, "A", None, 1, 1, 2.0, 2.0),
        ("ticker", DAY, "A", None, 2, 4, 14.0, 3.5),
    ]


def test_rollup_counts_each_aligned_minute_candle_once(report):
    included = [
        make_candle(0, (4.0, 6.0, 3.0, 5.0), 7),
        make_candle(3540),
        make_candle(3600, (8.0, 9.0, 8.0, 9.0), 1),
    ]
    excluded = [
        make_candle(0, (1.0, NAN, 1.0, 1.0), 6),
        make_candle(10),
        make_candle(60, length=300),
        make_candle(120, volume=None),
    ]
    assert report("candle_rollup", stored_candles=included + excluded) == [
        ("1d", "A", START, 4.0, 9.0, 1.0, 9.0, 13, 3),
        ("1h", "A", START, 4.0, 6.0, 1.0, 2.0, 12, 2),
        ("1h", "A", at(3600), 8.0, 9.0, 8.0, 9.0, 1, 1),
    ]


def test_candle_audit_counts_each_violation_type(report):
    nan_candle = make_candle(10, (2.0, NAN, 1.0, 2.0))
    rows = [
        make_candle(0, (1.0, 3.0, 1.0, 3.0), 0),
        make_candle(0),
        nan_candle,
        nan_candle,
        make_candle(20, (0.0, 3.0, 1.0, 2.0)),
    ]
    rows += [
        make_candle(30, (4.0, 3.0, 1.0, 2.0), -1),
        make_candle(41),
        make_candle(50, length=300),
        make_candle(3, ticker=None, volume=-1),
    ]
    assert report("candle_table_audit", stored_candles=rows) == [
        (DAY, 9, 1, 2, 3, 1, 1, 2, 1)
    ]


def test_candles_by_exchange_keep_null_exchange_and_break_ties_by_seq(report):
    rows = [
        make_tick(2, START, 5.0, 2, exchange=None),
        make_tick(1, START, 6.0, 1, exchange=None),
        make_tick(3, at(59), 7.0, 1, exchange="X"),
    ]
    assert report(
        "candles_by_exchange",
        trade_ticks=[*rows, make_tick(4, at(1), INF, exchange="X")],
    ) == [
        ("BTCUSDT", "X", START, 7.0, 7.0, 7.0, 7.0, 1, 0.25),
        ("BTCUSDT", None, START, 6.0, 6.0, 5.0, 5.0, 3, 0.75),
    ]


def test_raw_vs_clean_candles_counts_differing_windows(report):
    # The first two trades share five windows. The trade at 500s and the group at 900-902s each have six of their own.
    trades = [
        (100, 2.0, 1),
        (110, 3.0, 0),
        (500, NAN, 1),
        (900, 2.0, 4),
        (901, 2.0, -1),
        (902, 2.0, 1),
    ]
    records = log(
        *(
            (0, encode_trade(at(time), price=price, size=size))
            for time, price, size in trades
        )
    )
    assert report("candles_raw_vs_clean", trade_records=records) == [
        ("BTCUSDT", DAY, 19, 1, 5, 6)
    ]


def test_dead_letter_triage_treats_price_bounds_as_inclusive(report):
    trades = [
        ("BTCUSDT", 0.00001),
        ("BTCUSDT", 1e6),
        ("ETHUSDT", NAN),
        ("ETHUSDT", NAN),
        ("btcusdt", 1.0),
        ("btcusdt", 1e6 + 1),
    ]
    rows = [(START, ticker, price, 1, "X", START) for ticker, price in trades] + [
        (START, "BTCUSDT", 1.0, 1, "X", at(10))
    ]
    actual = report("dead_letter_triage", dead_letters=rows)
    assert sorted(actual) == [
        (START, 6, 3, 2, 2, "ETHUSDT", 1),
        (at(10), 1, 0, 0, 1, None, 0),
    ]


def test_sanity_filter_report_uses_first_matching_drop_reason(report):
    trades = [
        (None, None, 0),
        ("A", None, None),
        ("A", 0.0, None),
        ("A", 1.0, None),
        ("A", 1.0, 0),
        ("", NAN, 1),
        ("A", INF, 1),
        ("A", 1.0, 1),
    ]
    rows = [
        make_tick(seq, None, price, size, ticker, None)
        for seq, (ticker, price, size) in enumerate(trades)
    ]
    drop_reasons = [
        "null_price",
        "null_size",
        "null_ticker",
        "price_not_positive",
        "size_not_positive",
    ]
    assert report("sanity_filter_report", trade_ticks=rows) == [
        (DAY, None, "kept", 3, 0.375),
        *((DAY, None, reason, 1, 0.125) for reason in drop_reasons),
    ]


def test_longer_audit_slots_divert_more_valid_trades(report):
    valid = encode_trade(START)
    invalid = encode_trade(START, price=NAN)
    records = log(
        (0, invalid),
        (0.999999, valid),
        (1, valid),
        (9, valid),
        (10, valid),
        (599, valid),
        (2, encode_trade(START, "X", size=0)),
    )
    assert sorted(report("audit_slot_loss", trade_records=records)) == [
        (1, 5, 1, 6, 2, 1),
        (5, 4, 1, 6, 3, 2),
        (10, 3, 1, 6, 4, 3),
        (30, 2, 1, 6, 5, 4),
        (60, 2, 1, 6, 5, 4),
        (600, 1, 1, 6, 6, 5),
    ]


def test_order_flow_requires_boolean_side_flag(report):
    valid_messages = [
        make_trade_message(START, quantity="0.5", m=False),
        make_trade_message(at(59.999), quantity="1.5", m=True),
        make_trade_message(at(60), quantity="2", m=True),
    ]
    invalid_messages = [
        make_trade_message(START, M=True),
        make_trade_message(START, m="true"),
        make_trade_message(START, quantity="0", m=True),
    ]
    actual = report(
        "order_flow", feed_messages=feed(*valid_messages, *invalid_messages)
    )
    assert actual == [
        ("BTCUSDT", START, 1, 1, 0.5, 1.5, 0.25),
        ("BTCUSDT", at(60), 0, 1, 0.0, 2.0, 0.0),
    ]


def test_truncation_loss_at_unit_quantity_boundary(report):
    payloads = [
        make_trade_message(START, price="10", quantity=quantity)
        for quantity in ("0.5", "1", "2.5", "-3", "0")
    ]
    assert report("feed_truncation_loss", feed_messages=feed(*payloads)) == [
        ("BTCUSDT", DAY, 3, 1, 4.0, 3, 0.75, 5.0)
    ]


def test_record_frame_census_parses_headers_only(report):
    trades = log(
        (0, None),
        (0, b"\0\0\0\1"),
        (0, b"\1\0\0\1\7x"),
        (0, b"\0\0\0\1\7"),
        (86399, b"\0\0\0\1\7abc"),
    )
    assert report(
        "record_frame_census",
        trade_records=trades,
        news_records=log((86400, b"\0\xff\xff\xff\xffx")),
    ) == [
        ("news", NEXT_DAY, 2**32 - 1, 1, 1, 1),
        ("trades", DAY, -1, 3, None, None),
        ("trades", DAY, 263, 2, 3, 3),
    ]


def test_window_ending_exactly_at_watermark_is_dropped(report):
    # Trade 3's windows end at 10 to 60 seconds. Trade 2 arrives in the first micro-batch.
    rows = [
        make_tick(1, at(60), received=at(100)),
        make_tick(2, START, received=at(109)),
        make_tick(3, START, received=at(110)),
        make_tick(4, None),
    ]
    expected = [
        (0, 3, 1, 0, 6),
        (10, 3, 0, 1, 5),
        (30, 3, 0, 1, 3),
        *((delay, 3, 0, 0, 0) for delay in (120, 600, 3600)),
    ]
    assert sorted(report("watermark_delay_loss", trade_ticks=rows)) == expected


def test_volatility_skips_empty_bars_and_resets_at_midnight(report):
    trades = [
        (0, 9.0),
        (299.999999, 1.0),
        (300, math.e**3),
        (5000, math.e**-1),
        (86400, 50.0),
    ]
    actual = report(
        "realized_volatility",
        trade_ticks=[
            make_tick(seq, at(time), price) for seq, (time, price) in enumerate(trades)
        ],
    )
    assert actual == [
        ("BTCUSDT", DAY, 2, pytest.approx(5), pytest.approx(4)),
        ("BTCUSDT", NEXT_DAY, 0, None, None),
    ]


def test_sentiment_counts_each_headline_once_and_ignores_out_of_range_scores(report):
    news_items = [
        ("a", "$btc or BTCUSDT", -1.0),
        ("A", "BTC/USDT", 1.0),
        ("a", "btc", 0.75),
        ("a", "Btc", NAN),
        ("a", "BTC", 1.5),
        ("b", "BTCX, eth", None),
    ]
    headlines = [(i, *item, START) for i, item in enumerate(news_items)]
    actual = report(
        "news_ticker_sentiment",
        news_headlines=headlines,
        instruments=[("BTCUSDT", "BTC", False), ("ETHUSDT", "ETH", True)],
    )
    assert actual == [
        ("BTCUSDT", DAY, 5, 2, 3, 1, 0.25),
        ("ETHUSDT", DAY, 1, 1, 0, 0, None),
    ]


def test_partition_health_reports_stalled_partitions_and_cross_partition_retries(
    report,
):
    first = encode_trade(START)
    second = encode_trade(at(1))
    records = [
        (0, 0, at(2), first),
        (0, 1, at(4), second),
        (0, 2, at(5), None),
        (1, 0, at(2), first),
        (1, 1, at(3600), b""),
    ]
    assert report("topic_partition_health", trade_records=records) == [
        ("trades", 0, START, 3, 0.75, 1, 0, 2_000_000, 3_000_000),
        ("trades", 0, at(3600), 0, 0.0, 0, 0, None, None),
        ("trades", 1, START, 1, 0.25, 0, 1, 2_000_000, 2_000_000),
        ("trades", 1, at(3600), 1, 1.0, 1, 0, None, None),
    ]


def test_markout_uses_last_trade_as_of_horizon(report):
    trades = [
        (0, "100", False),
        (0, "100", True),
        (0, "100", False),
        (1, "50", True),
        (1, "200", True),
    ]
    actual = report(
        "trade_markouts",
        feed_messages=feed(
            *(
                make_trade_message(at(time), price=price, m=side)
                for time, price, side in trades
            )
        ),
    )
    assert actual == [
        ("BTCUSDT", DAY, 1, 3, 2, 1, pytest.approx(10_000 * math.log(2) / 3))
    ]


AUDIT_RECORDS = log(
    (0, encode_trade(START, price=0.00001)),
    (9.999999, encode_trade(START, "junk", size=0)),
    (10, encode_trade(START, "ETHUSDT", 1e6)),
    (11, encode_trade(START, "btcusdt", NAN)),
    (19, encode_trade(START, price=1000000.5)),
    (25, None),
    (3600, encode_trade(START, price=0.0)),
)


def test_audit_report_counts_violations_per_rule_and_slot_excluding_dropped_trades(
    report,
):
    assert report("batch_audit_report", trade_records=AUDIT_RECORDS) == [
        (at(0), "price_range", 1, 0, True, True),
        (at(0), "ticker_allowed", 1, 0, True, True),
        (at(10), "price_range", 3, 2, False, False),
        (at(10), "ticker_allowed", 3, 1, False, False),
    ]


def test_reconciliation_assigns_one_outcome_per_record(report):
    actual = report("ingest_reconciliation", trade_records=AUDIT_RECORDS)
    assert actual == [(at(0), 6, 1, 1, 1, 3, 1, 1), (at(3600), 1, 0, 1, 0, 0, 0, 0)]


def test_multi_resolution_candles_include_window_start_and_break_ties_by_seq(report):
    rows = [
        make_tick(2, at(0), 4.0, 1),
        make_tick(1, at(0), 2.0, 3),
        make_tick(3, at(60), 1.0, 4),
        make_tick(4, at(300), 9.0, 2),
    ]
    actual = [
        row[:1] + row[2:]
        for row in report(
            "candles_multi_resolution", trade_ticks=[*rows, make_tick(5, at(1), INF)]
        )
    ]
    assert actual == [
        ("1d", at(0), 2.0, 9.0, 1.0, 9.0, 10, 4, 3.2),
        ("1h", at(0), 2.0, 9.0, 1.0, 9.0, 10, 4, 3.2),
        ("1m", at(0), 2.0, 4.0, 2.0, 4.0, 4, 2, 2.5),
        ("1m", at(60), 1.0, 1.0, 1.0, 1.0, 4, 1, 1.0),
        ("1m", at(300), 9.0, 9.0, 9.0, 9.0, 2, 1, 9.0),
        ("5m", at(0), 2.0, 4.0, 1.0, 1.0, 8, 3, 1.75),
        ("5m", at(300), 9.0, 9.0, 9.0, 9.0, 2, 1, 9.0),
    ]


def test_price_reaction_window_excludes_start_and_includes_end(report):
    trades = [
        (0, 2.0, 1),
        (0, 4.0, 1),
        (0.000001, 5.0, 10),
        (900, 6.0, 20),
        (900.000001, 7.0, 40),
    ]
    news_items = [
        ("$btc up", 0.5, 0),
        ("BTCUSDT, btc", None, 9999),
        ("Btc", -1.0, -901),
        ("BTCX", 1.0, 0),
    ]
    actual = report(
        "news_price_reaction",
        trade_ticks=[
            make_tick(seq, at(time), *rest) for seq, (time, *rest) in enumerate(trades)
        ],
        news_headlines=[
            (i, "wire", headline, score, at(time))
            for i, (headline, score, time) in enumerate(news_items)
        ],
        instruments=[("BTCUSDT", "BTC", False)],
    )
    assert actual == [
        (0, "BTCUSDT", 0.5, 4.0, 6.0, 30, 1.5),
        (1, "BTCUSDT", None, 7.0, None, 0, None),
        (2, "BTCUSDT", -1.0, None, None, 0, None),
    ]


def test_archive_envelope_encodes_fields_in_order_and_floors_timestamp_to_millis(
    report,
):
    rows = [
        (1, 64, at(0.0019, EPOCH), b"\0\0\0\1\xff"),
        (2, 0, at(-0.0001, EPOCH), None),
        (3, 1, EPOCH, b""),
    ]
    assert report("topic_archive", trade_records=rows) == [
        (
            1,
            64,
            at(0.001, EPOCH),
            True,
            5,
            "00000001FF",
            "0000000109 02 8001 02 01 0A 020A00000001FF".replace(" ", ""),
        ),
        (
            2,
            0,
            at(-0.001, EPOCH),
            False,
            -1,
            None,
            "0000000109 04 00 01 00 01 00".replace(" ", ""),
        ),
        (3, 1, EPOCH, False, 0, "", "0000000109 06 02 00 00 00 0200".replace(" ", "")),
    ]


def test_stream_drift_reports_stale_and_missing_windows_for_late_trade(report):
    trades = [(0, 5, 2.0), (1, 1000, 9.0), (86400, 15, 1.0)]
    records = log(
        *(
            (arrival_time, encode_trade(at(event_time), "A", price))
            for arrival_time, event_time, price in trades
        )
    )
    assert sorted(report("candle_stream_drift", trade_records=records)) == [
        *(
            (at(start), "A", "stale", 2.0, 2.0, 2.0, 2.0, 1, 2.0, 2.0, 1.0, 1.0, 2)
            for start in range(-40, 10, 10)
        ),
        (at(10), "A", "missing", None, None, None, None, None, 1.0, 1.0, 1.0, 1.0, 1),
    ]
