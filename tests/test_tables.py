"""Tests for table layout and batch write jobs: idempotency, partial failures and partition isolation."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.builders import START, at, make_tick, ticks
from tests.jobs import corrupt_files
from tickloom import schemas
from tickloom.maintenance import candles, compaction, retention, trades
from tickloom.operators import quality
from tickloom.operators.candles import build_volume_bars
from tickloom.sources import scratch
from tickloom.sources.tables import find_missing_rows
from tickloom.streaming.drills import RehearsedCrash, with_crash_after_write

DAY = 86400


def get_table_path(table) -> Path:
    return Path(table.location.removeprefix("file:"))


def list_data_files(table) -> set[str]:
    return set(table.read().inputFiles())


def collect_sorted_rows(table, *columns):
    return sorted(
        (
            tuple(row)
            for row in table.rows().select(*columns or table.columns).collect()
        ),
        key=repr,
    )


def make_candle(start, ticker="BTCUSDT", price=1.0):
    return at(start), at(start + 60), ticker, price, price, price, price, 1


def make_candle_df(spark, *rows):
    return spark.createDataFrame(rows, schemas.CANDLE_SCHEMA)


def test_any_ticker_round_trips_through_partitioning(spark, warehouse):
    tickers = [
        "BTCUSDT",
        "btcusdt",
        "",
        " ",
        "BTC/USDT",
        "币",
        "X" * 400,
        "007",
        "__HIVE_DEFAULT_PARTITION__",
        None,
    ]
    table = warehouse.candles.create()
    table.append(make_candle_df(spark, *(make_candle(0, ticker) for ticker in tickers)))
    assert collect_sorted_rows(table, "ticker") == sorted(
        ((ticker,) for ticker in tickers), key=repr
    )
    assert (get_table_path(table) / "day=2025-03-05" / "ticker_key=BTCUSDT").is_dir()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_recreated_table_recovers_existing_rows(spark, warehouse, file_format):
    table = replace(warehouse, format=file_format).trades
    trades.load_trades(ticks(spark, [make_tick(1, at(0)), make_tick(2, None)]), table)
    spark.sql(f"DROP TABLE {table.name}")
    assert table.create().rows().count() == 2


def test_day_filter_prunes_other_partitions(spark, warehouse):
    table = warehouse.trades
    trades.load_trades(
        ticks(spark, [make_tick(1, at(0)), make_tick(2, at(DAY))]), table
    )
    for path in (get_table_path(table) / "day=2025-03-06").glob("*.parquet"):
        path.write_bytes(b"made-up garbage that no reader could open")
    assert len(table.read().filter("day = '2025-03-05'").collect()) == 1


def test_load_appends_only_missing_rows_including_duplicates(spark, warehouse):
    table = warehouse.trades
    rows = [
        make_tick(1, at(0)),
        make_tick(2, at(0)),
        make_tick(3, None, exchange=None),
        make_tick(4, at(0), size=0),
    ]
    trades.load_trades(ticks(spark, rows), table)
    rows_before = collect_sorted_rows(table)
    trades.load_trades(ticks(spark, rows), table)
    assert collect_sorted_rows(table) == rows_before and len(rows_before) == 3
    trades.load_trades(
        ticks(spark, [*rows, make_tick(5, at(0)), make_tick(6, at(DAY))]), table
    )
    assert table.rows().count() == 5


def test_uncommitted_output_from_killed_writer_is_ignored(spark, warehouse):
    table = warehouse.trades
    trades.load_trades(ticks(spark, [make_tick(1, at(0))]), table)
    # Simulate the files Hadoop's output committer leaves between task commit and job commit.
    shutil.copytree(
        get_table_path(table) / "day=2025-03-05",
        get_table_path(table) / "_temporary/0/task_1_0001_m_000000/day=2025-03-06",
    )
    trades.load_trades(ticks(spark, [make_tick(2, at(1))]), table)
    assert table.create().rows().count() == 2


def test_create_rejects_table_name_registered_at_another_location(warehouse, tmp_path):
    other_warehouse = replace(warehouse, root=str(tmp_path / "a folder"))
    other_warehouse.trades.create().create()
    with pytest.raises(ValueError, match="already exists"):
        warehouse.trades.create()


def test_transactional_format_is_written_through_catalog(spark, warehouse):
    table = replace(warehouse, format="iceberg").ticks
    df = ticks(spark, [make_tick(1, START)])
    with patch.object(type(df), "writeTo", autospec=True) as write_to:
        table.append(df)
        table.replace_partitions(df)
    writes = [(call.args[0].columns, call.args[1]) for call in write_to.call_args_list]
    assert table.location is None and writes == [([*df.columns, "day"], table.name)] * 2
    assert [name for name, _, _ in write_to.return_value.method_calls] == [
        "append",
        "overwritePartitions",
    ]


def test_find_missing_rows_preserves_large_duplicate_counts(spark):
    df = spark.range(250_003).select(F.lit("same").alias("name"))
    assert find_missing_rows(df, df.limit(2), ["name"]).count() == 250_001


def test_quarantine_is_idempotent(spark, warehouse):
    ticks_df = ticks(spark, [make_tick(1, at(0)), make_tick(2, None, 2e6, ticker="X")])
    tables = warehouse.accepted_ticks, warehouse.quarantined_ticks
    for _ in range(2):
        trades.quarantine_invalid_ticks(ticks_df, quality.DEFAULT_RULES, *tables)
    assert collect_sorted_rows(tables[0], "seq") == [(1,)]
    assert collect_sorted_rows(tables[1], "seq", "reasons") == [
        (2, "price_range,ticker_allowed")
    ]


def test_dead_letter_replay_is_idempotent(spark, warehouse):
    tables = warehouse.trades, warehouse.rejected_trades
    trades.load_trades(ticks(spark, [make_tick(1, at(0))]), tables[0])
    dead_letters = [
        (0, "btc/usdt"),
        (1, " BTC-USDT"),
        (1, "BTCUSDT"),
        (2, "aapl"),
        (2, "aapl"),
    ]
    dead_letters = spark.createDataFrame(
        [(at(time), ticker, 100.0, 1, "VENUE", START) for time, ticker in dead_letters],
        schemas.STORED_TRADE_SCHEMA,
    )

    def replay():
        outcomes = (
            trades.replay_dead_letters(dead_letters, quality.DEFAULT_RULES, *tables)
            .orderBy("timestamp")
            .collect()
        )
        return [(row.copies, row.outcome) for row in outcomes], [
            collect_sorted_rows(table) for table in tables
        ]

    first_outcomes, rows_after_first = replay()
    second_outcomes, rows_after_second = replay()
    assert first_outcomes == [(1, "present"), (2, "inserted"), (2, "rejected")]
    assert second_outcomes == [(1, "present"), (2, "present"), (2, "rejected")]
    assert rows_after_first == rows_after_second
    assert (
        collect_sorted_rows(tables[0], "ticker") == [("BTCUSDT",)] * 2
        and collect_sorted_rows(tables[1], "ticker") == [("aapl",)] * 2
    )


def test_backfill_fully_overwrites_only_affected_days(spark, warehouse):
    table = warehouse.candles.create()
    table.append(
        make_candle_df(
            spark,
            make_candle(500, "STALE"),
            make_candle(500),
            make_candle(3 * DAY, "OTHER"),
        )
    )
    for _ in range(2):
        candles.backfill_candles(ticks(spark, [make_tick(1, at(3600), 7.0)]), table)
        assert collect_sorted_rows(table, "ticker", "close") == [
            ("BTCUSDT", 7.0)
        ] * 6 + [("OTHER", 1.0)]


def test_single_day_backfill_reads_past_midnight_and_preserves_adjacent_days(
    spark, warehouse
):
    table = warehouse.candles.create()
    table.append(
        make_candle_df(
            spark, make_candle(-500, price=9.0), make_candle(DAY + 500, price=9.0)
        )
    )
    trades.load_trades(
        ticks(spark, [make_tick(1, at(0), 1.0), make_tick(2, at(DAY), 2.0)]),
        warehouse.trades,
    )
    candles.backfill_from_table(
        warehouse.trades, table, days=(date(2025, 3, 5), date(2025, 3, 5))
    )
    assert collect_sorted_rows(table, "close") == [(1.0,)] + [(2.0,)] * 5 + [(9.0,)] * 2


def test_merge_is_idempotent_and_preserves_other_partitions(spark, warehouse):
    table = warehouse.candles.create()
    journal = warehouse.journal("candles")
    table.append(
        make_candle_df(
            spark,
            make_candle(0),
            make_candle(0, price=2.0),
            make_candle(10),
            make_candle(0, "ETHUSDT"),
            make_candle(0, None),
        )
    )
    unaffected_files = {
        path for path in list_data_files(table) if "BTCUSDT" not in path
    }
    updates_df = make_candle_df(
        spark, make_candle(0, price=5.0), make_candle(20, price=5.0)
    )
    actions = (
        candles.merge_candles(updates_df, table, journal)
        .orderBy("window_start")
        .collect()
    )
    assert [row.action for row in actions] == ["updated", "inserted"]
    merged_rows = collect_sorted_rows(table)
    assert sorted(row[3] for row in merged_rows) == [1.0, 1.0, 1.0, 5.0, 5.0]
    candles.merge_candles(updates_df, table, journal)
    assert collect_sorted_rows(
        table
    ) == merged_rows and unaffected_files < list_data_files(table)


def test_merge_recovers_unmatched_rows_after_crash_during_partition_overwrite(
    spark, warehouse
):
    table = warehouse.candles.create()
    journal = warehouse.journal("candles")
    updates_df = make_candle_df(spark, make_candle(0, price=5.0))
    table.append(make_candle_df(spark, make_candle(0), make_candle(10)))
    with pytest.raises(RehearsedCrash):
        candles.merge_candles(updates_df, with_crash_after_write(table), journal)
    shutil.rmtree(get_table_path(table) / "day=2025-03-05")
    candles.merge_candles(updates_df, table, journal)
    assert collect_sorted_rows(table, "close") == [(1.0,), (5.0,)]


@pytest.fixture
def fragmented(spark, warehouse):
    table = warehouse.table(
        warehouse.raw, "ticks", schemas.TICK_SCHEMA, "timestamp"
    ).create()
    for _ in range(3):
        table.append(
            ticks(
                spark,
                [make_tick(seq, at(0)) for seq in range(20)]
                + [make_tick(20, at(DAY)), make_tick(21, None)],
            )
        )
    return table


def count_files_per_day(table):
    return sorted(
        row.files for row in compaction.count_partition_files(table).collect()
    )


def test_compaction_preserves_rows_and_is_idempotent(warehouse, fragmented):
    rows_before = collect_sorted_rows(fragmented)
    journal = warehouse.journal("ticks")
    file_counts = compaction.compact(fragmented, journal)
    assert collect_sorted_rows(fragmented) == rows_before
    summary = compaction.summarize_tick_table(fragmented, file_counts).collect()
    assert [(row.files_before, row.files_after) for row in summary] == [(3, 1)] * 3
    compacted_files = list_data_files(fragmented)
    compaction.compact(fragmented, journal)
    assert list_data_files(fragmented) == compacted_files


def test_compaction_by_day_and_ticker_skips_unfragmented_partitions(spark, warehouse):
    table = warehouse.candles.create()
    tickers = ["BTCUSDT", "btc/usdt", "", None]
    table.append(make_candle_df(spark, make_candle(0, "LONE")))
    unfragmented_files = list_data_files(table)
    for start in (0, 10, DAY, DAY + 10):
        table.append(
            make_candle_df(spark, *(make_candle(start, ticker) for ticker in tickers))
        )
    rows_before = collect_sorted_rows(table)
    compaction.compact(table, warehouse.journal("candles"), bytes_at_once=1)
    assert (
        collect_sorted_rows(table) == rows_before
        and count_files_per_day(table) == [1] * 9
        and unfragmented_files <= list_data_files(table)
    )


def test_compaction_does_not_read_unfragmented_partitions(spark, warehouse):
    table = warehouse.candles.create()
    table.append(
        make_candle_df(
            spark, make_candle(0, "LONE"), (None, *make_candle(0, "LONE")[1:])
        )
    )
    corrupt_files(get_table_path(table).rglob("*.parquet"))
    edge_case_rows = [
        make_candle(0, None),
        make_candle(0, ""),
        (None,) * len(table.columns),
    ]
    for _ in range(2):
        table.append(make_candle_df(spark, *edge_case_rows))
    compaction.compact(table, warehouse.journal("candles"))
    compacted_rows = (
        table.read().filter("ticker_key != 'LONE'").select(*table.columns).collect()
    )
    assert (
        sorted(map(tuple, compacted_rows), key=repr)
        == sorted(2 * edge_case_rows, key=repr)
        and count_files_per_day(table) == [1] * 5
    )


def test_target_file_size_determines_file_count(warehouse, fragmented):
    max_partition_bytes = max(
        row.bytes for row in compaction.count_partition_files(fragmented).collect()
    )
    compaction.compact(
        fragmented,
        warehouse.journal("ticks"),
        target_file_bytes=max_partition_bytes - 1,
    )
    assert count_files_per_day(fragmented) == [1, 1, 2]


def test_compaction_rerun_restores_lost_partition_and_keeps_later_appends(
    spark, warehouse, fragmented
):
    rows_before = collect_sorted_rows(fragmented)
    journal = warehouse.journal("ticks")
    old_files = list_data_files(fragmented)
    with pytest.raises(RehearsedCrash):
        compaction.compact(with_crash_after_write(fragmented), journal)
    # Simulate the worst-case crash: a partition's old files are deleted but the new ones are not in place yet.
    for path in list_data_files(fragmented) - old_files:
        shutil.rmtree(Path(path.removeprefix("file:")).parent)
    appended_rows = [
        make_tick(100, at(0)),
        make_tick(101, at(DAY)),
        make_tick(102, None),
    ]
    fragmented.append(ticks(spark, appended_rows))
    compaction.compact(fragmented, journal)
    assert collect_sorted_rows(fragmented) == sorted(
        rows_before + appended_rows, key=repr
    )
    assert count_files_per_day(fragmented) == [1, 1, 1]


def test_compaction_aborts_without_changing_files_on_staged_copy_mismatch(
    warehouse, fragmented
):
    journal = warehouse.journal("ticks")
    files_before = list_data_files(fragmented)
    corrupting_journal = SimpleNamespace(
        folder=journal.folder,
        open_entries=journal.open_entries,
        write=lambda label, df: journal.write(
            label, df.withColumn("price", F.lit(0.5))
        ),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(fragmented, corrupting_journal)
    assert list_data_files(fragmented) == files_before


def journal_with_copy_hook(journal, after_write):
    def write(label, df):
        entry = journal.write(label, df)
        after_write()
        return entry

    return SimpleNamespace(
        folder=journal.folder, open_entries=journal.open_entries, write=write
    )


def test_compaction_does_not_reread_small_files_after_staging(spark, warehouse):
    table = warehouse.candles.create()
    edge_case_rows = [
        make_candle(0, None, None),
        make_candle(0, ""),
        make_candle(0),
        make_candle(0),
        (None,) * len(table.columns),
    ]
    for _ in range(2):
        table.append(make_candle_df(spark, *edge_case_rows))
    rows_before = collect_sorted_rows(table)
    small_files = list(get_table_path(table).rglob("*.parquet"))

    def corrupt_small_files():
        # Zero-fill each file so its size is unchanged but any read fails.
        for path in small_files:
            path.write_bytes(bytes(path.stat().st_size))

    compaction.compact(
        table, journal_with_copy_hook(warehouse.journal("candles"), corrupt_small_files)
    )
    assert (
        collect_sorted_rows(table) == rows_before
        and count_files_per_day(table) == [1] * 4
    )


def test_compaction_keeps_null_timestamp_duplicate_appended_during_staging(
    spark, warehouse, fragmented
):
    rows_before = collect_sorted_rows(fragmented)
    pending_rows = [make_tick(21, None)]

    def append_once():
        if pending_rows:
            fragmented.append(ticks(spark, [pending_rows.pop()]))

    compaction.compact(
        fragmented, journal_with_copy_hook(warehouse.journal("ticks"), append_once)
    )
    assert collect_sorted_rows(fragmented) == sorted(
        [*rows_before, make_tick(21, None)], key=repr
    )
    assert count_files_per_day(fragmented) == [1, 1, 1]


def test_compaction_skips_empty_files(spark, warehouse):
    table = warehouse.candles.create()
    for _ in range(2):
        make_candle_df(spark).write.mode("append").parquet(
            f"{table.location}/day=2025-03-05/ticker_key=BTCUSDT"
        )
    compaction.compact(table, warehouse.journal("candles"))
    assert collect_sorted_rows(table) == [] and count_files_per_day(table) == [2]


def test_expiry_recovers_from_crash_merges_late_trades_and_preserves_other_days(
    spark, warehouse
):
    table = warehouse.ticks.create()
    history = warehouse.trade_history
    journal = warehouse.journal("retention")
    table.append(ticks(spark, [make_tick(4, at(2 * DAY)), make_tick(5, None)]))
    retained_files = list_data_files(table)
    cutoff = at(2 * DAY).date()
    table.append(
        ticks(
            spark,
            [
                make_tick(1, at(10), 2.0),
                make_tick(2, at(20), 3.0),
                make_tick(3, at(DAY), size=0),
            ],
        )
    )
    with pytest.raises(RehearsedCrash):
        retention.expire(table, with_crash_after_write(history), journal, cutoff)
    retention.expire(table, history, journal, cutoff)
    assert list_data_files(table) == retained_files and collect_sorted_rows(
        history, "open", "close", "volume"
    ) == [(2.0, 3.0, 2)]

    table.append(ticks(spark, [make_tick(6, at(5), 1.0)]))
    assert [
        row.removed
        for row in retention.expire(table, history, journal, cutoff).collect()
    ] == [1]
    history_files = list_data_files(history)
    assert (
        retention.expire(table, history, journal, cutoff).isEmpty()
        and list_data_files(history) == history_files
    )
    assert list_data_files(table) == retained_files and collect_sorted_rows(
        history, "open", "close", "volume"
    ) == [(1.0, 3.0, 3)]


def test_expiry_of_ingested_trades_breaks_ties_by_processing_time(spark, warehouse):
    table = warehouse.trades.create()
    history = warehouse.trade_history
    rows = [
        (START, "BTCUSDT", price, 1, "VENUE", at(processing_time))
        for price, processing_time in ((3.0, 10), (1.0, 20))
    ]
    table.append(spark.createDataFrame(rows, schemas.STORED_TRADE_SCHEMA))
    retention.expire(table, history, warehouse.journal("retention"), at(DAY).date())
    assert collect_sorted_rows(table) == [] and collect_sorted_rows(
        history, "open", "close", "volume"
    ) == [(3.0, 1.0, 2)]


def test_scratch_dir_is_created_under_shared_dir(spark):
    with scratch.ScratchDir(spark) as scratch_dir:
        assert scratch_dir.materialize(spark.range(3)).count() == 3
        assert Path(scratch_dir.path()).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not Path(scratch_dir.path()).exists()


def test_owning_scratch_cleans_up_files_materialized_by_operators(spark):
    with scratch.owning_scratch(spark):
        bars_df = build_volume_bars(ticks(spark, [make_tick(1, START)]))
        scratch_files = [
            Path(path.removeprefix("file:")) for path in bars_df.inputFiles()
        ]
        assert (
            bars_df.count() == 1
            and scratch_files
            and all(path.exists() for path in scratch_files)
        )
    assert not any(path.exists() for path in scratch_files)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_compaction_writes_at_most_one_large_file_per_task(spark, warehouse):
    table = warehouse.table(
        warehouse.raw, "ticks", schemas.TICK_SCHEMA, "timestamp"
    ).create()
    num_days = spark.sparkContext.defaultParallelism + 2
    for _ in range(2):
        table.append(
            ticks(
                spark,
                [make_tick(day, at(day * DAY)) for day in range(num_days)]
                + [make_tick(num_days, None)],
            )
        )
    max_partition_bytes = max(
        row.bytes for row in compaction.count_partition_files(table).collect()
    )
    compaction.compact(
        table, warehouse.journal("ticks"), target_file_bytes=max_partition_bytes
    )
    task_ids = [Path(path).name.split("-")[1] for path in list_data_files(table)]
    assert len(set(task_ids)) == len(task_ids) == num_days + 1


def test_compaction_does_not_launch_one_task_per_partition_dir(spark, warehouse):
    table = warehouse.candles.create()
    spark_context = spark.sparkContext
    num_partitions = 40 + 4 * spark_context.defaultParallelism
    for start in (0, 10):
        table.append(
            make_candle_df(
                spark, *(make_candle(start, f"T{i}") for i in range(num_partitions))
            )
        )
    spark_context.setJobGroup(table.name, "compaction")
    try:
        summary = compaction.summarize_candle_table(
            table, compaction.compact(table, warehouse.journal("candles"))
        ).collect()
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    assert [(row.candles, row.files_before, row.files_after) for row in summary] == [
        (2, 2, 1)
    ] * num_partitions
    tracker = spark_context.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(table.name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert (
        max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)
        < num_partitions
    )
