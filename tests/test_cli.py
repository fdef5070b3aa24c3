"""End-to-end CLI tests, from raw feed messages to warehouse tables."""

import uuid

import pytest

from tests.builders import (
    FileStreamFeeder,
    at,
    make_trade_message,
    make_tick,
    ticks,
    encode_trade,
)
from tickloom import cli, schemas
from tickloom.sources.topics import FolderTopic
from tickloom.sources.warehouse import Warehouse


@pytest.fixture
def site(spark, tmp_path):
    """Return an isolated warehouse and a function that runs CLI commands against it."""
    suffix = uuid.uuid4().hex
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), f"raw_{suffix}", f"cleaned_{suffix}"
    )
    warehouse_args = [
        "--warehouse",
        warehouse.root,
        "--raw-namespace",
        warehouse.raw,
        "--cleaned-namespace",
        warehouse.cleaned,
    ]
    return warehouse, lambda *args: cli.main([*map(str, args), *warehouse_args])


def test_pipeline_loads_messages_and_recovers_dead_letters(spark, tmp_path, site):
    warehouse, run_cli = site
    feeder = FileStreamFeeder(spark, tmp_path / "landed", schemas.FEED_MESSAGE_SCHEMA)
    topic = tmp_path / "topic"
    events = [(0, "SOLUSDT"), (100, "sol-usdt"), (1000, "SOLUSDT")]
    feeder.add(
        [
            (seconds, at(seconds), make_trade_message(at(seconds), ticker))
            for seconds, ticker in events
        ]
    )
    spark.createDataFrame(
        [("SOLUSDT", "SOL", True)], schemas.INSTRUMENT_SCHEMA
    ).write.parquet(str(tmp_path / "instruments"))

    run_cli(
        "feed", "--messages", feeder.path, "--topic", topic, "--partitions", 3, "--once"
    )
    assert sorted(
        row[:2] for row in FolderTopic(spark, str(topic)).read().collect()
    ) == [(0, 0), (1, 0), (1, 1)]
    run_cli(
        "ingest",
        "--topic",
        topic,
        "--start",
        "earliest",
        "--tickers",
        "SOLUSDT",
        "--once",
    )
    run_cli(
        "candles",
        "--topic",
        topic,
        "--start",
        "earliest",
        "--slide",
        "1 minute",
        "--once",
    )
    tables = warehouse.trades, warehouse.dead_letters, warehouse.candles
    assert [table.rows().count() for table in tables] == [2, 1, 2]

    run_cli("recover", "--instruments", tmp_path / "instruments")
    run_cli("compact")
    run_cli("backfill", "--days", "2025-03-05", "2025-03-05", "--slide", "1 minute")
    assert len(warehouse.trades.read().inputFiles()) == 1
    assert [row.ticker for row in warehouse.candles.rows().collect()] == ["SOLUSDT"] * 3


def test_load_skips_trades_already_ingested_from_topic(spark, tmp_path, site):
    warehouse, run_cli = site
    source = str(tmp_path / "trade_ticks.parquet")
    topic = str(tmp_path / "topic")
    ticks(
        spark, [make_tick(1, at(0), ticker="ANY"), make_tick(2, at(0), exchange=None)]
    ).write.parquet(source)
    cli.main(["publish", "trades", "--source", source, "--topic", topic])
    run_cli("ingest", "--topic", topic, "--start", "earliest", "--no-rules", "--once")
    assert warehouse.trades.rows().count() == 1
    run_cli("load", "--source", source)
    assert warehouse.trades.rows().count() == 2

    cli.main(
        [
            "query",
            "candles_sliding",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 12


def test_guarded_jobs_on_mirrored_topic_produce_readable_state_and_tables(
    spark, tmp_path, topic, site
):
    (warehouse, run_cli), mirror = site, str(tmp_path / "mirror")
    for arrival_seconds, event_seconds in ((0, 0), (86_400, 86_400), (86_401, 10**9)):
        topic.add_values([encode_trade(at(event_seconds))], at(arrival_seconds))
    mirror_args = [
        "--destination",
        mirror,
        "--destination-partitions",
        "2",
        "--checkpoint",
        str(tmp_path / "mirroring"),
    ]
    cli.main(["mirror", "--topic", topic.path, *mirror_args, "--once"])
    stream_args = (
        "--topic",
        mirror,
        "--start",
        "earliest",
        "--once",
        "--record-progress",
    )
    run_cli("candles", *stream_args, "--guard-clocks", "--slide", "1 minute")
    run_cli("ingest", *stream_args, "--whole-slots")
    run_cli("expire", "--before", "2025-03-06")

    def collect_output(*args):
        output_dir = tmp_path / uuid.uuid4().hex
        run_cli(*args, "--output", output_dir)
        return spark.read.parquet(str(output_dir)).collect()

    assert [row.window_start for row in collect_output("inspect")] == [at(86_400)]
    assert [
        row.window_start
        for row in collect_output("read", "candles", "--end", "2025-03-05T00:00:01")
    ] == [at(0)]
    assert [
        row.reason
        for row in collect_output("read", "mistimed_trades", "--ticker", "BTCUSDT")
    ] == ["future"]
    assert [
        (row.accepted, row.held) for row in collect_output("read", "ingest_ledger")
    ] == [(1, 2)]
    assert {row.job for row in collect_output("read", "job_progress")} == {
        "candles",
        "ingest",
    }
    assert [
        (row.origin, row.volume)
        for row in collect_output("history", "--resolutions", "1d")
    ] == [("history", 1)]


def test_repair_includes_late_trade_after_checkpoint_handover(tmp_path, topic, site):
    warehouse, run_cli = site
    job_args = (
        "candles",
        "--topic",
        topic.path,
        "--start",
        "earliest",
        "--slide",
        "1 minute",
        "--guard-clocks",
        "--once",
    )
    topic.add_values([encode_trade(at(1), price=2.0), encode_trade(at(600))], at(600))
    run_cli(*job_args)
    topic.add_values([encode_trade(at(0), price=5.0)], at(601))
    old_checkpoint = warehouse.checkpoint("candles")
    new_checkpoint = str(tmp_path / "wide")
    cli.main(
        [
            "handover",
            "--topic",
            topic.path,
            "--checkpoint",
            old_checkpoint,
            "--new-checkpoint",
            new_checkpoint,
        ]
    )
    run_cli(*job_args, "--checkpoint", new_checkpoint, "--state-partitions", 3)
    run_cli("repair", "--topic", topic.path)
    assert [row[3:] for row in warehouse.candles.rows().collect()] == [
        (5.0, 5.0, 2.0, 2.0, 2)
    ]
