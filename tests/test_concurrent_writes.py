"""Tests for leases and for appends concurrent with other appends or table maintenance. All rows are synthetic."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from functools import partial

import pytest

from tests.builders import at, make_tick, ticks, encode_trade
from tests.jobs import local, run, stored
from tests.test_tables import DAY, make_candle, make_candle_df
from tickloom.maintenance import candles, compaction, retention, trades
from tickloom.session import scoped_settings
from tickloom.sources import files, leases
from tickloom.sources.journal import IncompleteMaintenanceError
from tickloom.sources.tables import Table
from tickloom.streaming.candles import start_candles
from tickloom.streaming.drills import RehearsedCrash, with_crash_after_write
from tickloom.streaming.ingest import IngestTables, start_ingest


@pytest.fixture
def threads():
    with ThreadPoolExecutor(6) as pool:
        yield pool


@pytest.fixture
def while_replacing(monkeypatch, threads):
    """Start a job just before the next partition overwrite and assert that it blocks on a lease."""
    blocked = threading.Event()
    has_rival = leases._Lease.has_rival
    replace_partitions = Table.replace_partitions
    monkeypatch.setattr(
        leases._Lease, "has_rival", lambda lease: has_rival(lease) and not blocked.set()
    )
    futures = []

    def schedule_job(job, non_conflicting_job=lambda: None):
        def replace_after_job_blocks(table, *args, **kwargs):
            if not futures:
                threads.submit(non_conflicting_job).result(timeout=120)
                assert not blocked.is_set()
                futures.append(threads.submit(job))
                assert blocked.wait(120) and not futures[0].done()
            replace_partitions(table, *args, **kwargs)

        monkeypatch.setattr(Table, "replace_partitions", replace_after_job_blocks)
        return lambda: futures[0].result(timeout=120)

    return schedule_job


def read_column_values(table, column="seq"):
    return [value for (value,) in stored(table, column)]


def test_overlapping_leases_are_mutually_exclusive_and_cleaned_up(
    spark, tmp_path, threads
):
    active_holders, holder_counts = [], []

    def acquire_repeatedly(resources):
        for _ in range(3):
            with leases.hold(spark, str(tmp_path), resources), leases.hold(
                spark, str(tmp_path), ["b"]
            ):
                active_holders.append(resources)
                time.sleep(0.02)
                holder_counts.append(len(active_holders))
                active_holders.pop()

    list(
        threads.map(
            acquire_repeatedly, [["a", "b"], ["b"], ["b", "c"], [leases.ALL_RESOURCES]]
        )
    )
    assert holder_counts == [1] * 12 and not list(tmp_path.iterdir())


def test_renewed_lease_outlives_ttl_and_expired_lease_rejects_writes(
    spark, warehouse, tmp_path, threads
):
    def acquire_lease():
        with leases.hold(spark, str(tmp_path)):
            pass

    table = warehouse.ticks.create()
    with scoped_settings(spark, {leases.LEASE_SECONDS_KEY: "3"}):
        with leases.hold(spark, str(tmp_path)):
            contender = threads.submit(acquire_lease)
            assert not wait([contender], timeout=4).done
            leases.check_held_leases()
        contender.result(timeout=60)
        with pytest.MonkeyPatch.context() as patcher:
            patcher.setattr(leases._Lease, "_keep_renewing", lambda lease: None)
            with table.holding(), pytest.raises(leases.LeaseLostError):
                time.sleep(3)
                table.replace_partitions(ticks(spark, [make_tick(1, at(0))]))
    assert table.is_empty()


def test_stale_lease_blocks_table_only_until_it_expires(spark, warehouse):
    table = warehouse.ticks.create()
    start_time = time.time()
    # Simulate the stale leases left by a killed compaction job.
    lease_dirs = [
        local(table.location) / ".leases" / kind / "claim-dead"
        for kind in ("days", "upkeep")
    ]
    for lease_dir in lease_dirs:
        lease_dir.mkdir(parents=True)
        (lease_dir / "terms").write_text(
            json.dumps({"names": [leases.ALL_RESOURCES], "seconds": 4})
        )
    table.append(ticks(spark, [make_tick(1, at(0))]))
    assert time.time() - start_time >= 4
    table.append(ticks(spark, [make_tick(2, at(0))]))
    compaction.compact(table, warehouse.journal("ticks"))
    assert (
        read_column_values(table) == [1, 2]
        and len(table.read().inputFiles()) == 1
        and all(d.exists() for d in lease_dirs)
    )


def test_concurrent_appends_lose_no_rows_and_replays_are_idempotent(
    spark, warehouse, threads
):
    table = warehouse.ticks.create()
    batches = [
        ticks(
            spark,
            [
                make_tick(3 * n, at(0)),
                make_tick(3 * n + 1, at(DAY)),
                make_tick(3 * n + 2, None),
            ],
        )
        for n in range(5)
    ]
    futures = [threads.submit(table.append, batch) for batch in batches[:4]]
    futures += [threads.submit(table.append_missing, batches[4]) for _ in range(2)]
    for future in futures:
        future.result()
    assert read_column_values(table) == list(range(15))


def test_compaction_blocks_writes_only_to_the_partition_being_replaced(
    spark, warehouse, topic, checkpoint, while_replacing
):
    table = warehouse.trades
    for size in (1, 2):
        trades.load_trades(ticks(spark, [make_tick(size, at(0), size=size)]), table)
    topic.add_values([encode_trade(at(0), size=3)])
    await_job = while_replacing(
        lambda: run(
            start_ingest, topic.stream(), IngestTables.of(warehouse), checkpoint
        ),
        non_conflicting_job=lambda: trades.load_trades(
            ticks(spark, [make_tick(4, at(DAY), size=4)]), table
        ),
    )
    compaction.compact(table, warehouse.journal("trades"))
    await_job()
    assert (
        read_column_values(table, "size") == [1, 2, 3, 4]
        and len(table.read().inputFiles()) == 3
    )


@pytest.mark.parametrize("upkeep", ["merge", "backfill"])
def test_candle_job_loses_no_rows_during_merge_or_backfill(
    spark, warehouse, topic, checkpoint, while_replacing, upkeep
):
    table = warehouse.candles.create()
    table.append(make_candle_df(spark, make_candle(0)))
    topic.add_values([encode_trade(at(600), price=7.0), encode_trade(at(6000))])
    await_job = while_replacing(
        lambda: run(start_candles, topic.stream(), table, checkpoint, slide="1 minute")
    )
    if upkeep == "merge":
        candles.merge_candles(
            make_candle_df(spark, make_candle(0, price=5.0)),
            table,
            warehouse.journal("candles"),
        )
    else:
        candles.backfill_candles(
            ticks(spark, [make_tick(1, at(0), 5.0)]),
            table,
            slide="1 minute",
            days=[at(0).date()] * 2,
        )
    await_job()
    assert stored(table, "window_start", "close") == [(at(0), 5.0), (at(600), 7.0)]


def test_trade_appended_during_expiry_is_retained(spark, warehouse, while_replacing):
    table = warehouse.ticks.create()
    history = warehouse.trade_history
    table.append(ticks(spark, [make_tick(1, at(0))]))
    await_job = while_replacing(
        lambda: table.append(ticks(spark, [make_tick(2, at(1))]))
    )
    retention.expire(table, history, warehouse.journal("retention"), at(DAY).date())
    await_job()
    assert read_column_values(table) == [2] and read_column_values(
        history, "volume"
    ) == [1]


def test_trades_appended_between_failed_expiry_and_retry_are_counted_once(
    spark, warehouse, monkeypatch
):
    table = warehouse.ticks.create()
    history = warehouse.trade_history
    journal = warehouse.journal("retention")
    cutoff = at(2 * DAY).date()
    clear_day = Table.clear_day

    def append_trades(size):
        table.append(
            ticks(
                spark,
                [make_tick(size + day, at(day * DAY), size=size) for day in range(2)],
            )
        )

    def clear_day_then_crash(*args):
        clear_day(*args)
        raise RehearsedCrash

    append_trades(1)
    with pytest.raises(RehearsedCrash):
        retention.expire(table, with_crash_after_write(history), journal, cutoff)
    append_trades(10)
    with monkeypatch.context() as patcher, pytest.raises(RehearsedCrash):
        patcher.setattr(Table, "clear_day", clear_day_then_crash)
        retention.expire(table, history, journal, cutoff)
    append_trades(100)
    retention.expire(table, history, journal, cutoff)
    assert read_column_values(table) == [] and read_column_values(
        history, "volume"
    ) == [111, 111]


def test_other_maintenance_is_rejected_until_failed_compaction_is_retried(
    spark, warehouse
):
    table = warehouse.ticks.create()
    history = warehouse.trade_history
    expire = partial(
        retention.expire, table, history, warehouse.journal("retention"), at(DAY).date()
    )
    for seq in (1, 2):
        table.append(ticks(spark, [make_tick(seq, at(0))]))
    with pytest.raises(RehearsedCrash):
        compaction.compact(with_crash_after_write(table), warehouse.journal("ticks"))
    table.append(ticks(spark, [make_tick(3, at(0))]))
    with pytest.raises(IncompleteMaintenanceError, match="compaction"):
        expire()
    compaction.compact(table, warehouse.journal("ticks"))
    expire()
    assert read_column_values(table) == [] and read_column_values(
        history, "volume"
    ) == [3]


def test_managed_table_supports_idempotent_appends(spark, warehouse):
    table = replace(warehouse.ticks, location=None).create()
    for _ in range(2):
        table.append_missing(ticks(spark, [make_tick(1, at(0)), make_tick(2, None)]))
    assert read_column_values(table) == [1, 2]


def test_new_readers_queue_behind_waiting_writer_unless_already_holding_a_lease(
    spark, tmp_path, threads
):
    lease_dir = tmp_path / "leases"
    acquisition_order = []

    def acquire_lease(holder, shared):
        with leases.hold(spark, str(lease_dir), shared=shared):
            acquisition_order.append(holder)

    def acquire_while_holding_another_lease():
        with leases.hold(spark, str(tmp_path / "elsewhere"), shared=True):
            acquire_lease("reader of two tables", True)

    with leases.hold(spark, str(lease_dir), shared=True):
        writer = threads.submit(acquire_lease, "writer", False)
        deadline = time.monotonic() + 60
        while not any(
            '"waiting": true' in str(files.read_text(spark, str(path)))
            for path in lease_dir.glob("*/terms")
        ):
            assert time.monotonic() < deadline
            time.sleep(0.05)
        reader = threads.submit(acquire_lease, "reader", True)
        threads.submit(acquire_while_holding_another_lease).result(timeout=60)
        assert not wait([reader, writer], timeout=1).done
    assert not wait([reader, writer], timeout=60).not_done
    assert acquisition_order == [
        "reader of two tables",
        "writer",
        "reader",
    ] and not list(lease_dir.iterdir())
