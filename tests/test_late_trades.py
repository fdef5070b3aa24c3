"""Tests for candle repair against a pure-Python reference run with no late trades. All trades are synthetic."""

import pytest

from tests.builders import FileStreamFeeder, at, to_epoch_micros
from tests.jobs import run
from tests.test_candle_job import (
    EXTREME_TIMESTAMPS,
    SECOND,
    ReferenceCandleJob,
    listed,
    generate_random_batch,
)
from tickloom import schemas
from tickloom.maintenance.late_trades import repair_candles, find_stale_windows
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.candles import ClockSkewGuard, start_candles
from tickloom.streaming.drills import RehearsedCrash, with_crash_after_write
from tickloom.streaming.windows import SlidingWindows


@pytest.mark.parametrize("window, slide", [(60, 10), (25, 7)])
def test_repair_retried_after_crash_matches_candles_from_all_trades(
    spark, warehouse, topic, checkpoint, tmp_path, window, slide
):
    stream_reference = ReferenceCandleJob(window, slide, max_lead=2)
    batch_reference = ReferenceCandleJob(window, slide, max_lead=2)
    table = warehouse.candles
    guard = ClockSkewGuard(warehouse.mistimed_trades)
    options = {"window": f"{window} seconds", "slide": f"{slide} seconds"}
    edge_timestamps = enumerate(
        [*EXTREME_TIMESTAMPS, -1, to_epoch_micros(at(-9000))], 1000
    )
    second_batch = generate_random_batch(1) + [
        (timestamp_us, 0, offset, "", 1.0, 1, at(700))
        for offset, timestamp_us in edge_timestamps
    ]
    for rows in (generate_random_batch(0), second_batch):
        stream_reference.deliver(topic, rows)
        run(
            start_candles,
            topic.stream(),
            table,
            checkpoint,
            guard=guard,
            state_partitions=2,
            **options,
        )
    batch_reference.deliver(
        FileStreamFeeder(spark, tmp_path / "at once", schemas.RECORD_SCHEMA),
        generate_random_batch(0) + second_batch,
    )
    assert (
        listed(table.rows())
        == stream_reference.candles(final=True)
        != batch_reference.candles(final=True)
    )

    records_df = FolderTopic(spark, topic.path).read()
    journal = warehouse.journal("repair")
    assert repair_candles(
        records_df, table, guard, journal, since=at(701), **options
    ).isEmpty()
    with pytest.raises(RehearsedCrash):
        repair_candles(
            records_df, with_crash_after_write(table), guard, journal, **options
        )
    repair_candles(records_df, table, guard, journal, **options)
    assert listed(table.rows()) == batch_reference.candles(final=True)


def test_only_windows_missed_by_late_trades_are_stale(spark):
    rows = [
        ("A", "late", 65 * SECOND, 2),
        ("A", "late", 70 * SECOND, 2),
        ("B", "late", -1, 1),
        ("A", "future", 0, 6),
    ]
    mistimed_df = spark.createDataFrame(
        rows, "ticker string, reason string, timestamp_us bigint, missed_windows int"
    )
    stale_windows = find_stale_windows(
        mistimed_df, SlidingWindows("1 minute", "10 seconds")
    ).collect()
    assert sorted((ticker, start // SECOND) for ticker, start in stale_windows) == [
        ("A", 10),
        ("A", 20),
        ("A", 30),
        ("B", -60),
    ]
