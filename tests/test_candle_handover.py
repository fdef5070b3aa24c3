"""Test the candle job's checkpoint migration against a pure Python reference. All trades are synthetic."""

import math

import pytest

from tests.builders import START, at, encode_trade
from tests.jobs import local, run, snapshot, stored
from tests.test_candle_job import ReferenceCandleJob, listed, generate_random_batch
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.candle_state import migrate_checkpoint
from tickloom.streaming.candles import ClockSkewGuard, start_candles, read_open_candles
from tickloom.streaming.drills import await_crash, with_crash_after_write
from tickloom.streaming.runner import AVAILABLE_NOW


@pytest.mark.parametrize("window, slide, max_lead", [(60, 10, 2), (30, 30, math.inf)])
def test_consecutive_migrations_preserve_candles(
    spark, warehouse, topic, window, slide, max_lead
):
    reference = ReferenceCandleJob(window, slide, max_lead=max_lead)
    guard = ClockSkewGuard(warehouse.mistimed_trades.create())
    options = {
        "window": f"{window} seconds",
        "slide": f"{slide} seconds",
        "guard": guard if max_lead == 2 else None,
    }
    source = FolderTopic(spark, topic.path)
    old_checkpoint = None
    for batch_index, num_partitions in enumerate([2, 5, 1]):
        reference.deliver(topic, generate_random_batch(batch_index))
        new_checkpoint = warehouse.checkpoint(f"candles_{batch_index}")
        records_df = (
            migrate_checkpoint(source, old_checkpoint, new_checkpoint)
            if old_checkpoint
            else source.subscribe(new_checkpoint, "earliest")
        )
        query = run(
            start_candles,
            records_df,
            warehouse.candles,
            new_checkpoint,
            state_partitions=num_partitions,
            **options,
        )
        assert (
            query.lastProgress.stateOperators[0].numShufflePartitions == num_partitions
        )
        old_checkpoint = new_checkpoint
    assert listed(warehouse.candles.rows()) == reference.candles(final=True)
    assert listed(read_open_candles(spark, old_checkpoint)) == reference.candles(
        final=False
    )
    side_rows = stored(
        guard.side_table, "log_offset", "reason", "missed_windows", "timestamp_us"
    )
    assert side_rows == (sorted(reference.aside) if options["guard"] else [])


def test_crash_blocks_migration_and_restart_counts_migrated_windows_once(
    spark, warehouse, topic, checkpoint
):
    reference = ReferenceCandleJob()
    source = FolderTopic(spark, topic.path)
    table = warehouse.candles
    new_checkpoint = warehouse.checkpoint("new")
    reference.deliver(topic, generate_random_batch(0))
    run(
        start_candles,
        source.subscribe(checkpoint, "earliest"),
        table,
        checkpoint,
        state_partitions=2,
    )
    snapshot_before = snapshot(checkpoint)
    records_df = migrate_checkpoint(source, checkpoint, new_checkpoint)
    assert snapshot_before.items() <= snapshot(checkpoint).items()

    reference.deliver(topic, generate_random_batch(60))
    failing_query = start_candles(
        records_df,
        with_crash_after_write(table),
        new_checkpoint,
        state_partitions=3,
        trigger=AVAILABLE_NOW,
    )
    assert await_crash(failing_query)
    with pytest.raises(ValueError, match="finished micro-batch"):
        migrate_checkpoint(source, new_checkpoint, warehouse.checkpoint("third"))
    run(start_candles, source.subscribe(new_checkpoint), table, new_checkpoint)
    assert listed(table.rows()) == reference.candles(final=True)


def test_rejects_unsafe_restarts_and_migrations(spark, warehouse, topic, checkpoint):
    source = FolderTopic(spark, topic.path)
    new_checkpoint = warehouse.checkpoint("new")
    topic.add([(0, 5, START, encode_trade(START))])
    run(
        start_candles,
        source.subscribe(checkpoint, "earliest"),
        warehouse.candles,
        checkpoint,
        state_partitions=1,
    )
    records_df = migrate_checkpoint(source, checkpoint, new_checkpoint)
    for existing_checkpoint in (checkpoint, new_checkpoint):
        with pytest.raises(ValueError, match="holds windows of"):
            start_candles(
                records_df, warehouse.candles, existing_checkpoint, slide="20 seconds"
            )
    with pytest.raises(ValueError, match="not new"):
        migrate_checkpoint(source, checkpoint, new_checkpoint)
    (local(new_checkpoint) / "inherited_watermark").unlink()
    with pytest.raises(ValueError, match="interrupted"):
        start_candles(records_df, warehouse.candles, new_checkpoint)
    topic.add([(0, 4, at(1), encode_trade(START))])
    with pytest.raises(ValueError, match="no offsets divide"):
        migrate_checkpoint(source, checkpoint, warehouse.checkpoint("third"))
