"""Tests for streaming jobs on real file streams: late data, restarts and crashes. Invalid inputs are synthetic."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    EPOCH,
    NAN,
    START,
    FileStreamFeeder,
    at,
    make_trade_message,
    encode_news,
    make_tick,
    encode_trade,
)
from tests.jobs import run, stored
from tickloom import schemas
from tickloom.operators import records
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import candles, trades
from tickloom.streaming.drills import await_crash, with_crash_after_write
from tickloom.streaming.feed import start_feed
from tickloom.streaming.ingest import (
    IngestTables,
    start_evolving_landing,
    start_ingest,
    start_landing,
)
from tickloom.streaming.runner import AVAILABLE_NOW


@pytest.fixture
def tick_feed(spark, tmp_path):
    return FileStreamFeeder(spark, tmp_path / "ticks", schemas.TICK_SCHEMA)


def crash_then_recover(start_job, stream, table, checkpoint):
    assert await_crash(
        start_job(
            stream, with_crash_after_write(table), checkpoint, trigger=AVAILABLE_NOW
        )
    )
    run(start_job, stream, table, checkpoint)


def state_rows(query):
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_late_trades_count_only_in_open_windows(warehouse, topic, checkpoint):
    midnight = datetime(2024, 1, 1)
    batches = [
        [(25, 103, 2), (5, 100, 1), (59.999999, 101, 3), (60, 110, 4)],
        [(1, 99, 5)],
        [(210, 120, 6)],
        [(2, 1, 100), (45, 200, 7)],
        [(600, 130, 1)],
    ]
    counts = []
    for batch in batches:
        topic.add_values(
            [
                encode_trade(at(time, midnight), "BTC/USDT", price, size)
                for time, price, size in batch
            ]
        )
        query = run(
            candles.start_candles, topic.stream(), warehouse.candles, checkpoint
        )
        counts.append(warehouse.candles.rows().count())
    assert counts == [0, 0, 9, 9, 18]
    assert state_rows(query) == 6

    expected = {
        (-50, -40): (99, 100, 99, 100, 6),
        (-30, -20, -10): (99, 103, 99, 103, 8),
        (0,): (99, 103, 99, 101, 11),
        (10, 20): (103, 110, 101, 110, 9),
        (30, 50): (101, 110, 101, 110, 7),
        (40,): (200, 200, 101, 110, 14),
        (60,): (110, 110, 110, 110, 4),
        (160, 170, 180, 190, 200, 210): (120, 120, 120, 120, 6),
    }
    assert stored(
        warehouse.candles, "window_start", "open", "high", "low", "close", "volume"
    ) == sorted(
        (at(start, midnight), *values)
        for starts, values in expected.items()
        for start in starts
    )


def test_replayed_batch_does_not_duplicate_candles(warehouse, topic, checkpoint):
    topic.add_values([encode_trade(at(0)), encode_trade(at(1000))])
    run(candles.start_candles, topic.stream(), warehouse.candles, checkpoint)
    topic.add_values([encode_trade(at(2000))])
    run(candles.start_candles, topic.stream(), warehouse.candles, checkpoint)
    # Delete the commit file so Spark treats the batch that wrote the last candles as incomplete and replays it.
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()
    run(candles.start_candles, topic.stream(), warehouse.candles, checkpoint)
    assert stored(warehouse.candles, "window_start") == [
        (at(start + step),) for start in (-50, 950) for step in range(0, 60, 10)
    ]


def test_processing_time_query_stays_active_and_uses_custom_window(
    warehouse, topic, checkpoint
):
    options = {
        "window": "1 hour",
        "slide": "1 hour",
        "delay": "1 second",
        "trigger": "100 milliseconds",
    }
    query = candles.start_candles(
        topic.stream(), warehouse.candles, checkpoint, **options
    )
    try:
        for time in (10, 3601):
            topic.add_values([encode_trade(at(time))])
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert stored(warehouse.candles, "window_start", "window_end") == [
        (at(0), at(3600))
    ]


def test_ingest_routes_whole_batch_slots_and_reports_rejected_records(
    warehouse, topic, checkpoint
):
    tables = IngestTables.of(warehouse)
    topic.add_values(
        [encode_trade(at(0), size=1), encode_trade(at(0), "JUNK", size=0), b"junk"],
        at(0),
    )
    topic.add_values(
        [encode_trade(at(0), size=2), encode_trade(at(-86400), price=NAN, size=3)],
        at(10),
    )
    run(start_ingest, topic.stream(), tables, checkpoint)
    assert (stored(tables.trades, "size"), stored(tables.dead_letters, "size")) == (
        [(1,)],
        [(2,), (3,)],
    )
    assert stored(tables.undecodable, "status", "value") == [("bad_header", b"junk")]
    report = tables.diverted_batches.rows().first()
    assert (report.batch_start, report.checked) == (at(10), 2)
    assert dict(report.violations) == {"price_range": 1, "ticker_allowed": 0}


def test_invalid_trade_dead_letters_whole_micro_batch_without_batch_slots(
    warehouse, topic, checkpoint
):
    tables = IngestTables.of(warehouse)
    topic.add_values([encode_trade(at(0))], at(0))
    topic.add_values([encode_trade(at(0), "AAPL")], at(500))
    run(start_ingest, topic.stream(), tables, checkpoint, batch_slot=None)
    assert (tables.trades.rows().count(), tables.dead_letters.rows().count()) == (0, 2)


def test_ingest_writes_no_files_for_empty_batch(warehouse, topic, checkpoint):
    tables = IngestTables.of(warehouse)
    for values in ([], [encode_trade(at(0), size=0)]):
        topic.add_values(values)
        run(start_ingest, topic.stream(), tables, checkpoint)
    assert (
        tables.trades.read().inputFiles()
        == tables.dead_letters.read().inputFiles()
        == []
    )


def test_strict_ingest_fails_before_writing(warehouse, topic, checkpoint):
    topic.add_values([encode_trade(at(0)), None])
    with pytest.raises(StreamingQueryException, match="damaged record: null_value"):
        run(
            start_ingest,
            topic.stream(),
            IngestTables.of(warehouse),
            checkpoint,
            strict=True,
        )
    assert warehouse.trades.is_empty()


@pytest.mark.parametrize(
    "dying", ["trades", "dead_letters", "diverted_batches", "undecodable"]
)
def test_ingest_recovers_from_crash_after_any_write(
    warehouse, topic, checkpoint, dying
):
    tables = IngestTables.of(warehouse)
    duplicate_trade = encode_trade(at(0))
    topic.add_values([duplicate_trade])
    run(start_ingest, topic.stream(), tables, checkpoint)
    topic.add_values([duplicate_trade, duplicate_trade, None], at(10))
    topic.add_values([duplicate_trade, encode_trade(at(0), "AAPL")], at(20))
    crashing_tables = replace(
        tables, **{dying: with_crash_after_write(getattr(tables, dying))}
    )
    assert await_crash(
        start_ingest(topic.stream(), crashing_tables, checkpoint, trigger=AVAILABLE_NOW)
    )
    for _ in range(2):
        run(start_ingest, topic.stream(), tables, checkpoint)
        assert [table.rows().count() for table in vars(tables).values()] == [3, 2, 1, 1]


def test_ingest_completes_partially_committed_write(warehouse, topic, checkpoint):
    tables = IngestTables.of(warehouse)
    topic.add_values(
        [encode_trade(at(0)), encode_trade(at(86400)), encode_trade(at(86400))]
    )
    crashing_tables = replace(tables, trades=with_crash_after_write(tables.trades))
    assert await_crash(
        start_ingest(topic.stream(), crashing_tables, checkpoint, trigger=AVAILABLE_NOW)
    )
    for path in Path(
        tables.trades.location.removeprefix("file:"), "day=2025-03-06"
    ).glob("*.parquet"):
        path.unlink()
    run(start_ingest, topic.stream(), tables, checkpoint)
    assert stored(tables.trades, "timestamp") == [(at(0),), (at(86400),), (at(86400),)]


def test_feed_rejects_invalid_messages_and_publishes_exactly_once_after_crash(
    spark, warehouse, tmp_path, checkpoint
):
    message_feed = FileStreamFeeder(
        spark, tmp_path / "landed", schemas.FEED_MESSAGE_SCHEMA
    )
    output_topic = FolderTopic(spark, str(tmp_path / "out"))
    rejected = warehouse.rejected_messages
    message_feed.add(
        [
            (1, START, make_trade_message(START)),
            (2, START, "{"),
            (3, START, make_trade_message(START)),
        ]
    )
    options = {"exchange": "VENUE", "schema_id": 9, "trigger": AVAILABLE_NOW}
    assert await_crash(
        start_feed(
            message_feed.stream(),
            output_topic,
            with_crash_after_write(rejected),
            checkpoint,
            **options,
        )
    )
    message_feed.add([(4, START, make_trade_message(START))])
    start_feed(
        message_feed.stream(), output_topic, rejected, checkpoint, **options
    ).awaitTermination()
    published = (
        records.decode_trades(output_topic.read())
        .select("log_offset", "schema_id", "exchange", "size")
        .collect()
    )
    assert sorted(map(tuple, published)) == [
        (offset, 9, "VENUE", 2) for offset in (1, 3, 4)
    ]
    assert stored(rejected, "msg_id", "status", "payload") == [(2, "not_object", "{")]


def test_strict_feed_publishes_nothing_from_batch_with_invalid_message(
    spark, warehouse, tmp_path, checkpoint
):
    message_feed = FileStreamFeeder(
        spark, tmp_path / "landed", schemas.FEED_MESSAGE_SCHEMA
    )
    output_topic = FolderTopic(spark, str(tmp_path / "out"))
    message_feed.add([(1, START, make_trade_message(START)), (2, START, "{")])
    with pytest.raises(StreamingQueryException, match="bad message: not_object 2"):
        run(
            start_feed,
            message_feed.stream(),
            output_topic,
            warehouse.rejected_messages,
            checkpoint,
            strict=True,
        )
    assert output_topic.read().isEmpty()


@pytest.mark.parametrize(
    "start, expected",
    [("latest", ["second", "third"]), ("earliest", ["first", "second", "third"])],
)
def test_start_position_applies_only_to_new_checkpoint(
    spark, warehouse, topic, checkpoint, start, expected
):
    for headline, position in (
        ("first", start),
        ("second", "latest"),
        ("third", "earliest"),
    ):
        topic.add_values([encode_news(START, headline)])
        subscription = FolderTopic(spark, topic.path).subscribe(checkpoint, position)
        run(
            start_landing,
            subscription,
            warehouse.news,
            warehouse.undecodable_news,
            checkpoint,
            schema=schemas.NEWS_AVRO_SCHEMA,
        )
    assert stored(warehouse.news, "headline") == [(headline,) for headline in expected]


def test_restart_with_newer_schema_evolves_table(warehouse, topic, checkpoint):
    table = warehouse.versioned_trades
    known_schemas = {263: schemas.TRADE_AVRO_SCHEMA}
    old_record = encode_trade(START) + b"\x02\x02x"
    new_record = encode_trade(START, schema_id=271)
    for extra_schemas in ({}, {271: schemas.SEGMENTED_TRADE_AVRO_SCHEMA}):
        topic.add_values(
            [old_record, new_record + b"\x02\x02x", new_record + b"\x00", new_record]
        )
        run(
            start_evolving_landing,
            topic.stream(),
            table,
            warehouse.undecodable_trades,
            checkpoint,
            known=known_schemas | extra_schemas,
        )
    landed_rows = (
        table.read()
        .orderBy("log_offset")
        .select("log_offset", "schema_id", "segment")
        .collect()
    )
    assert list(map(tuple, landed_rows)) == [
        (0, 263, None),
        (4, 263, None),
        (5, 271, "x"),
        (6, 271, None),
    ]
    assert Counter(stored(warehouse.undecodable_trades, "status")) == {
        ("unknown_schema",): 3,
        ("bad_body",): 1,
    }


def test_deduplication_keeps_state_across_restarts_and_evicts_old_trades(
    warehouse, topic, checkpoint
):
    table = warehouse.distinct_trades
    nan_price_trade = encode_trade(at(1), price=NAN)
    topic.add_values(
        [
            encode_trade(at(0)),
            encode_trade(at(0), schema_id=271) + b"\x00",
            nan_price_trade,
        ]
    )
    crash_then_recover(trades.start_deduplication, topic.stream(), table, checkpoint)
    topic.add_values(
        [
            encode_trade(at(0)),
            encode_trade(at(0), size=2),
            nan_price_trade.replace(b"\x00\xf8\x7f", b"\x01\xf8\xff"),
        ]
    )
    run(trades.start_deduplication, topic.stream(), table, checkpoint)
    topic.add_values([encode_trade(at(600))])
    query = run(trades.start_deduplication, topic.stream(), table, checkpoint)
    assert stored(table, "timestamp", "size") == [
        (at(0), 1),
        (at(0), 2),
        (at(1), 1),
        (at(600), 1),
    ]
    assert state_rows(query) == 1


def test_deduplication_keeps_trades_at_or_before_epoch(warehouse, topic, checkpoint):
    timestamps = [at(-1000, EPOCH), EPOCH, START]
    topic.add_values([encode_trade(timestamp) for timestamp in timestamps * 2])
    run(
        trades.start_deduplication,
        topic.stream(),
        warehouse.distinct_trades,
        checkpoint,
    )
    assert stored(warehouse.distinct_trades, "timestamp") == [
        (timestamp,) for timestamp in timestamps
    ]


def test_live_candles_are_readable_before_window_closes_and_idempotent_on_replay(
    warehouse, topic, checkpoint
):
    table = warehouse.live_candles
    columns = ("open", "close", "volume", "trades")
    topic.add_values(
        [encode_trade(at(5), price=2.0), encode_trade(at(5 * 86400), price=9.0)]
    )
    run(candles.start_live_candles, topic.stream(), table, checkpoint)
    assert Counter(stored(table, *columns)) == {
        (2.0, 2.0, 1, 1): 6,
        (9.0, 9.0, 1, 1): 6,
    }
    topic.add_values([encode_trade(at(1), price=1.0, size=4)])
    crash_then_recover(candles.start_live_candles, topic.stream(), table, checkpoint)
    assert Counter(stored(table, *columns)) == {
        (1.0, 2.0, 5, 2): 6,
        (9.0, 9.0, 1, 1): 6,
    }


def test_live_candles_rewrite_only_affected_hour_partition(
    warehouse, topic, checkpoint
):
    table = warehouse.live_candles
    topic.add_values([encode_trade(at(hour * 3600 + 600)) for hour in range(4)])
    run(candles.start_live_candles, topic.stream(), table, checkpoint)
    files_before = set(table.read().inputFiles())
    topic.add_values([encode_trade(at(2 * 3600 + 601))])
    run(candles.start_live_candles, topic.stream(), table, checkpoint)
    assert [
        Path(path).parent.name for path in files_before - set(table.read().inputFiles())
    ] == ["hour=2"]
    assert Counter(stored(table, "trades")) == {(1,): 18, (2,): 6}


def test_windows_and_sessions_before_epoch_are_kept(
    spark, warehouse, topic, tick_feed, tmp_path
):
    pre_epoch = at(-7195, EPOCH)
    topic.add_values([encode_trade(pre_epoch), encode_trade(START)])
    tick_feed.add([make_tick(1, pre_epoch), make_tick(2, START)])
    headline_feed = FileStreamFeeder(spark, tmp_path / "news", schemas.HEADLINE_SCHEMA)
    headline_feed.add(
        [(1, "wire", "BTC", 0.5, pre_epoch), (2, "wire", "", None, START)]
    )
    instruments_df = spark.createDataFrame(
        [("BTCUSDT", "BTC", True)], schemas.INSTRUMENT_SCHEMA
    )
    run(
        candles.start_candles,
        topic.stream(),
        warehouse.candles,
        warehouse.checkpoint("candles"),
    )
    run(
        candles.start_hourly_candles,
        tick_feed.stream(),
        warehouse.hourly_candles,
        warehouse.checkpoint("hours"),
    )
    run(
        trades.start_sessions,
        tick_feed.stream(),
        warehouse.trading_sessions,
        warehouse.checkpoint("sessions"),
    )
    input_dfs = tick_feed.stream(), headline_feed.stream(), instruments_df
    run(
        candles.start_news_candles,
        *input_dfs,
        warehouse.news_candles,
        warehouse.checkpoint("news"),
    )
    assert stored(warehouse.candles, "window_end") == [
        (at(5 + 10 * step, pre_epoch),) for step in range(6)
    ]
    assert (
        stored(warehouse.hourly_candles, "bar_start")
        == stored(warehouse.news_candles, "hour_start")
        == [(at(-5, pre_epoch),)]
    )
    assert stored(warehouse.trading_sessions, "first_at", "last_at") == [
        (pre_epoch, pre_epoch)
    ]


def test_late_trade_is_counted_but_does_not_update_last_price(
    warehouse, tick_feed, checkpoint
):
    tick_feed.add([make_tick(1, at(100), 5.0, exchange=None)])
    run(trades.start_last_prices, tick_feed.stream(), warehouse.last_prices, checkpoint)
    tick_feed.add([make_tick(2, at(0), 6.0, exchange=None)])
    crash_then_recover(
        trades.start_last_prices, tick_feed.stream(), warehouse.last_prices, checkpoint
    )
    assert stored(warehouse.last_prices, "exchange", "price", "trades") == [
        (None, 5.0, 2)
    ]


def test_price_alerts_track_previous_price_across_empty_batches_and_crashes(
    warehouse, tick_feed, checkpoint
):
    table = warehouse.price_alerts
    for batch in (
        [make_tick(1, at(10), 100.0)],
        [],
        [make_tick(2, at(5), 500.0, received=at(11)), make_tick(3, at(12), 104.0)],
    ):
        tick_feed.add(batch)
        run(trades.start_price_alerts, tick_feed.stream(), table, checkpoint)
    tick_feed.add(
        [make_tick(4, at(12), 110.0, received=at(13)), make_tick(5, at(14), 100.0)]
    )
    crash_then_recover(trades.start_price_alerts, tick_feed.stream(), table, checkpoint)
    assert stored(table, "seq", "previous_price") == [(4, 104.0), (5, 110.0)]


def test_session_gap_is_inclusive_across_restart(warehouse, tick_feed, checkpoint):
    for batch in (
        [make_tick(1, at(0))],
        [make_tick(2, at(300)), make_tick(3, at(600.000001)), make_tick(4, at(5000))],
    ):
        tick_feed.add(batch)
        query = run(
            trades.start_sessions,
            tick_feed.stream(),
            warehouse.trading_sessions,
            checkpoint,
        )
    assert stored(warehouse.trading_sessions, "first_at", "trades") == [
        (at(0), 2),
        (at(600.000001), 1),
    ]
    assert state_rows(query) == 1


def test_hourly_candle_spans_restarts_and_evicts_its_state(
    warehouse, tick_feed, checkpoint
):
    for batch in (
        [make_tick(1, at(0), 1.0, 5), make_tick(2, at(1800), 2.0)],
        [make_tick(3, at(3599), 3.0), make_tick(4, at(3720))],
    ):
        tick_feed.add(batch)
        query = run(
            candles.start_hourly_candles,
            tick_feed.stream(),
            warehouse.hourly_candles,
            checkpoint,
        )
    assert stored(
        warehouse.hourly_candles, "open", "close", "minutes", "peak_minute_volume"
    ) == [(1.0, 3.0, 3, 5)]
    assert state_rows(query) == 1


def test_news_candles_wait_for_watermark_of_slower_stream(
    spark, warehouse, tick_feed, tmp_path, checkpoint
):
    headline_feed = FileStreamFeeder(spark, tmp_path / "news", schemas.HEADLINE_SCHEMA)
    table = warehouse.news_candles
    instruments_df = spark.createDataFrame(
        [("BTCUSDT", "BTC", True)], schemas.INSTRUMENT_SCHEMA
    )
    job_args = (
        tick_feed.stream(),
        headline_feed.stream(),
        instruments_df,
        table,
        checkpoint,
    )
    tick_feed.add(
        [make_tick(1, at(0)), make_tick(2, at(3600)), make_tick(3, at(90000))]
    )
    news_items = [
        ("BTC and $btc", 0.5, 3599),
        ("BTCUSDT", NAN, 3599),
        ("btc", None, 3719),
        ("", None, 3720),
    ]
    counts = []
    query = candles.start_news_candles(*job_args, trigger="100 milliseconds")
    try:
        for headline_id, (headline, score, time) in enumerate(news_items):
            headline_feed.add([(headline_id, "wire", headline, score, at(time))])
            query.processAllAvailable()
            counts.append(table.rows().count())
    finally:
        query.stop()
    assert counts == [0, 0, 0, 1]

    tick_feed.add([make_tick(4, at(90001))])
    headline_feed.add([(9, "wire", "", None, at(7320))])
    run(candles.start_news_candles, *job_args)
    assert stored(table, "hour_start", "headlines", "mean_score") == [
        (at(0), 2, 0.5),
        (at(3600), 1, None),
    ]


@pytest.mark.parametrize("gap", ["5 minutes", "4 minutes 60 seconds"])
def test_sessions_for_hot_ticker_are_merged_from_pre_aggregated_rows(
    warehouse, tick_feed, checkpoint, gap
):
    dense_ticks = [make_tick(n, at(n), 1.0 + n, 2) for n in range(700)]
    tick_feed.add(
        [
            *dense_ticks,
            make_tick(700, at(999), 0.5, 3),
            make_tick(701, at(1299.000001), 4.0, 5),
            make_tick(702, at(5000)),
        ]
    )
    query = run(
        trades.start_sessions,
        tick_feed.stream(),
        warehouse.trading_sessions,
        checkpoint,
        gap=gap,
    )
    assert stored(
        warehouse.trading_sessions,
        "first_at",
        "last_at",
        "trades",
        "volume",
        "high",
        "low",
    ) == [
        (at(0), at(999), 701, 1403, 700.0, 0.5),
        (at(1299.000001), at(1299.000001), 1, 5, 4.0, 4.0),
    ]
    # The average event time covers only the pre-aggregated rows that were sorted, not all input trades.
    avg_event_time = datetime.fromisoformat(query.recentProgress[0].eventTime["avg"])
    min_event_time = datetime.fromisoformat(query.recentProgress[0].eventTime["min"])
    assert gap != "5 minutes" or (avg_event_time - min_event_time).total_seconds() > 400
