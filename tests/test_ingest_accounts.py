"""Tests for audit slots spanning micro-batches, the ingest ledger and the progress log. Bad inputs are synthetic."""

from dataclasses import replace

import pytest

from tests.builders import START, at, encode_news, encode_trade
from tests.jobs import run, stored
from tickloom import schemas
from tickloom.streaming import progress
from tickloom.streaming.candles import start_candles
from tickloom.streaming.drills import await_crash, with_crash_after_write
from tickloom.streaming.ingest import IngestTables, start_ingest, start_landing
from tickloom.streaming.runner import IMMEDIATE_TRIGGER, AVAILABLE_NOW

LEDGER_COUNT_COLUMNS = (
    "batch_id",
    "records",
    "undecodable",
    "dropped",
    "accepted",
    "dead_lettered",
    "held",
)


def trade_with_size(size, ticker="BTCUSDT"):
    return encode_trade(START, ticker, size=size)


def sizes(table):
    return [size for (size,) in stored(table, "size")]


@pytest.mark.parametrize("dying", [None, "ledger", "dead_letters"])
def test_slot_spanning_micro_batches_is_audited_once_across_restarts_and_crashes(
    warehouse, topic, checkpoint, dying
):
    tables = IngestTables.of(warehouse)
    ledger = warehouse.ingest_ledger
    batches = [
        {0: [trade_with_size(1), trade_with_size(0)], 10: [trade_with_size(2), None]},
        {14: []},
        {19.999999: [trade_with_size(3, "JUNK"), trade_with_size(4)]},
        {20: [b"junk"]},
        {21: [trade_with_size(5)], 30: [trade_with_size(6)]},
    ]
    for batch_index, batch in enumerate(batches):
        for seconds, values in batch.items():
            topic.add_values(values, at(seconds))
        if dying and batch_index in (2, 3):
            failing_sinks = {"tables": tables, "ledger": with_crash_after_write(ledger)}
            if dying == "dead_letters":
                failing_tables = replace(
                    tables, dead_letters=with_crash_after_write(tables.dead_letters)
                )
                failing_sinks = {"tables": failing_tables, "ledger": ledger}
            query = start_ingest(
                topic.stream(),
                checkpoint=checkpoint,
                whole_slots=True,
                trigger=AVAILABLE_NOW,
                **failing_sinks
            )
            assert await_crash(query) == (dying == "ledger" or batch_index == 3)
        run(
            start_ingest,
            topic.stream(),
            tables,
            checkpoint,
            whole_slots=True,
            ledger=ledger,
        )
    assert stored(ledger, *LEDGER_COUNT_COLUMNS) == [
        (0, 4, 1, 1, 1, 0, 1),
        (2, 2, 0, 0, 0, 0, 3),
        (3, 1, 1, 0, 0, 3, 0),
        (4, 2, 0, 0, 1, 0, 1),
    ]
    assert (sizes(tables.trades), sizes(tables.dead_letters)) == ([1, 5], [2, 3, 4])
    assert stored(tables.diverted_batches, "batch_start", "checked") == [(at(10), 3)]
    assert set(stored(tables.dead_letters, "processed_at")) == set(
        stored(tables.diverted_batches, "processed_at")
    )


def test_live_job_buffers_latest_slot_and_final_run_without_trigger_flushes_it(
    warehouse, topic, checkpoint
):
    tables = IngestTables.of(warehouse)
    topic.add_values([trade_with_size(1)], at(0))
    topic.add_values([trade_with_size(2)], at(10))
    query = start_ingest(topic.stream(), tables, checkpoint, trigger=IMMEDIATE_TRIGGER)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sizes(tables.trades) == [1]
    topic.add_values([trade_with_size(3)], at(11))
    run(start_ingest, topic.stream(), tables, checkpoint)
    assert sizes(tables.trades) == [1, 2, 3]


def test_landing_quarantines_fully_undecodable_batch_without_running_an_aggregation(
    spark, warehouse, topic, checkpoint, monkeypatch
):
    tables = warehouse.news, warehouse.undecodable_news
    with monkeypatch.context() as patcher:
        patcher.setattr(type(topic.stream()), "agg", None)
        for values in ([encode_news(START)], [None, b"junk"], []):
            topic.add_values(values)
            run(
                start_landing,
                topic.stream(),
                *tables,
                checkpoint,
                schema=schemas.NEWS_AVRO_SCHEMA
            )
    assert [table.rows().count() for table in tables] == [1, 2]


@pytest.mark.parametrize("every_seconds", [0, 60])
def test_progress_log_has_one_row_per_micro_batch(
    spark, warehouse, topic, checkpoint, every_seconds
):
    progress_table = warehouse.job_progress
    with progress.recording_progress(progress_table, every_seconds):
        for values in (
            [trade_with_size(1), trade_with_size(0), None],
            [trade_with_size(2)],
        ):
            topic.add_values(values)
            run(start_ingest, topic.stream(), IngestTables.of(warehouse), checkpoint)
        run(
            start_candles,
            topic.stream(),
            warehouse.candles,
            warehouse.checkpoint("candles"),
        )
    assert stored(
        progress_table, "job", "batch_id", "input_rows", "state_rows", "counts"
    ) == [
        ("candles", 0, 4, 6, {"trades": 3}),
        ("candles", 1, 0, 6, {}),
        ("ingest", 0, 3, 0, {"records": 3, "undecodable": 1, "dropped": 1}),
        ("ingest", 1, 1, 0, {"records": 1, "undecodable": 0, "dropped": 0}),
    ]
    assert ("ingest", "records", 4) in map(
        tuple, progress.totals(progress_table).collect()
    )
