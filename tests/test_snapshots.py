"""Tests for snapshot reads during concurrent appends and table maintenance. All data is synthetic."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import UTC, timedelta, timezone

import pytest

from tests.builders import at, make_tick, ticks
from tests.jobs import stored
from tests.test_concurrent_writes import read_column_values
from tests.test_tables import DAY, make_candle, make_candle_df
from tickloom.maintenance import compaction, retention
from tickloom.sources import files
from tickloom.sources.journal import IncompleteMaintenanceError
from tickloom.streaming.drills import RehearsedCrash, with_crash_after_write


def read_now(table, *bounds):
    with table.snapshot(*bounds) as snapshot:
        return read_column_values(snapshot)


def test_snapshot_is_isolated_from_concurrent_appends_and_blocks_only_compaction(
    spark, warehouse
):
    table = warehouse.ticks.create()
    assert read_now(table) == []
    table.append(ticks(spark, [make_tick(1, at(0)), make_tick(2, None)]))
    with ThreadPoolExecutor(2) as executor, table.snapshot() as snapshot:
        executor.submit(
            table.append, ticks(spark, [make_tick(3, at(0)), make_tick(4, at(DAY))])
        ).result(timeout=120)
        assert executor.submit(read_now, table).result(timeout=120) == [1, 2, 3, 4]
        compaction_future = executor.submit(
            compaction.compact, table, warehouse.journal("ticks")
        )
        assert not wait([compaction_future], timeout=3).done
        assert not files.exists(spark, files.join(table.location, ".journals"))
        assert read_column_values(snapshot) == [1, 2] and [
            row.seq for row in snapshot.between(at(0), at(2 * DAY)).collect()
        ] == [1]
    compaction_future.result()
    assert read_now(table) == [1, 2, 3, 4] and len(table.read().inputFiles()) == 3


def test_multi_partition_append_is_atomic_for_readers(spark, warehouse, monkeypatch):
    table = warehouse.ticks.create()
    original_move = files.move
    read_futures = []
    with ThreadPoolExecutor(1) as executor:

        def move_and_start_reader(spark, path, destination):
            original_move(spark, path, destination)
            if "/day=" in destination and not read_futures:
                read_futures.append(executor.submit(read_now, table))
                wait(read_futures, timeout=3)

        monkeypatch.setattr(files, "move", move_and_start_reader)
        table.append(ticks(spark, [make_tick(1, at(0)), make_tick(2, at(DAY))]))
    assert read_futures[0].result() == [1, 2]


def test_snapshot_selects_whole_utc_days_and_preserves_partition_column_types(
    spark, warehouse
):
    table = warehouse.ticks.create()
    candles = warehouse.candles.create()
    table.append(
        ticks(
            spark,
            [
                make_tick(1, at(0)),
                make_tick(2, at(DAY)),
                make_tick(3, at(2 * DAY)),
                make_tick(4, None),
            ],
        )
    )
    non_utc_bound = (
        at(DAY + 60).replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=-8)))
    )
    assert read_now(table, non_utc_bound) == [2, 3] and read_now(
        table, None, non_utc_bound
    ) == [1, 2]
    candles.append(make_candle_df(spark, make_candle(0)))
    with candles.snapshot() as snapshot:
        assert snapshot.read().dtypes == candles.read().dtypes and stored(
            snapshot, "*"
        ) == stored(candles, "*")
        assert snapshot.between(ticker=snapshot.rows().first().ticker).count() == 1


def test_snapshots_of_both_tables_raise_until_crashed_expiry_is_rerun(spark, warehouse):
    table = warehouse.ticks.create()
    history = warehouse.trade_history
    journal = warehouse.journal("retention")
    table.append(ticks(spark, [make_tick(1, at(0))]))
    with pytest.raises(RehearsedCrash):
        retention.expire(
            table, with_crash_after_write(history), journal, at(DAY).date()
        )
    for affected_table in (table, history):
        with pytest.raises(IncompleteMaintenanceError, match="expiry"):
            read_now(affected_table)
    retention.expire(table, history, journal, at(DAY).date())
    with table.snapshot() as live_snapshot, history.snapshot() as history_snapshot:
        assert live_snapshot.is_empty() and read_column_values(
            history_snapshot, "volume"
        ) == [1]


def test_expiry_blocked_on_one_table_does_not_block_readers_of_the_other(
    spark, warehouse
):
    table = warehouse.ticks.create()
    history = warehouse.trade_history.create()
    table.append(ticks(spark, [make_tick(1, at(0))]))
    with ThreadPoolExecutor(2) as executor, history.snapshot():
        expiry_future = executor.submit(
            retention.expire,
            table,
            history,
            warehouse.journal("retention"),
            at(DAY).date(),
        )
        assert not wait([expiry_future], timeout=3).done
        assert executor.submit(read_now, table).result(timeout=60) == [1]
    expiry_future.result()
    assert read_now(table) == [] and read_column_values(history, "volume") == [1]


def test_snapshot_is_read_only_and_prevents_self_deadlock(spark, warehouse):
    table = warehouse.ticks.create()
    with table.snapshot() as snapshot:
        with pytest.raises(ValueError, match="cannot be changed"):
            snapshot.append(ticks(spark, [make_tick(1, at(0))]))
        with pytest.raises(RuntimeError, match="wait for itself"):
            compaction.compact(table, warehouse.journal("ticks"))
    with table.upkeep():
        assert read_now(table) == []
