"""Test the candle job's state, watermark and clock skew guard against a pure Python reference. All trades are synthetic."""

import math
import random
from collections import defaultdict
from dataclasses import replace

import pytest

from tests.builders import (
    INF,
    NAN,
    START,
    FileStreamFeeder,
    at,
    to_epoch_micros,
    make_tick,
    encode_trade,
)
from tests.jobs import local, run, snapshot, stored
from tickloom import schemas
from tickloom.operators.slices import preaggregate_trades
from tickloom.sources.datasets import stream_files
from tickloom.streaming import candles, trades
from tickloom.streaming.candles import ClockSkewGuard, start_candles, read_open_candles
from tickloom.streaming.drills import await_crash, with_crash_after_write
from tickloom.streaming.ingest import IngestTables, start_ingest
from tickloom.streaming.runner import AVAILABLE_NOW

SECOND, NOW = 10**6, to_epoch_micros(START)
CANDLE_COLUMNS = (
    "unix_micros(window_start)",
    "ticker",
    "open",
    "high",
    "low",
    "close",
    "volume",
)
EXTREME_TIMESTAMPS = [
    -(2**63),
    -(9 * 10**18),
    -62_135_596_800 * SECOND,
    4 * 10**17,
    92 * 10**17,
    2**63 - 1,
]


class ReferenceCandleJob:
    """Pure Python candle job for (event time, partition, offset, ticker, price, size, arrival time) tuples."""

    def __init__(self, window=60, slide=10, delay=120, max_lead=math.inf):
        self.window, self.slide, self.delay, self.max_lead = (
            SECOND * n for n in (window, slide, delay, max_lead)
        )
        self.windows = defaultdict(list)
        self.aside = []
        self.mark = -math.inf

    def deliver(self, topic, rows):
        topic.add(
            [
                (partition, offset, arrival_time, encode_trade(event_time, *fields))
                for event_time, partition, offset, *fields, arrival_time in rows
            ]
        )
        max_event_time = -math.inf
        for event_time, partition, offset, ticker, price, size, arrival_time in rows:
            is_future = event_time > to_epoch_micros(arrival_time) + self.max_lead
            window_starts = range(
                event_time - event_time % self.slide,
                event_time - self.window,
                -self.slide,
            )
            accepted_starts = [
                start
                for start in window_starts
                if not is_future and start + self.window > self.mark
            ]
            for start in accepted_starts:
                self.windows[start, ticker].append(
                    (event_time, partition, offset, price, size)
                )
            if len(accepted_starts) < len(window_starts):
                self.aside.append(
                    (
                        offset,
                        "future" if is_future else "late",
                        len(window_starts) - len(accepted_starts),
                        event_time,
                    )
                )
            max_event_time = (
                max_event_time if is_future else max(max_event_time, event_time)
            )
        self.mark = max(self.mark, max_event_time - self.delay)

    def candles(self, final):
        result = []
        for (start, ticker), window_trades in self.windows.items():
            prices = [row[3] for row in sorted(window_trades)]
            sorted_prices = sorted(prices, key=lambda price: (math.isnan(price), price))
            if (start + self.window <= self.mark) == final and -(
                2**63
            ) <= start < 2**63 - self.window:
                result.append(
                    (
                        start,
                        ticker,
                        prices[0],
                        sorted_prices[-1],
                        sorted_prices[0],
                        prices[-1],
                        sum(r[4] for r in window_trades),
                    )
                )
        return sorted(map(repr, result))


def listed(df):
    return sorted(repr(tuple(row)) for row in df.selectExpr(*CANDLE_COLUMNS).collect())


def generate_random_batch(batch_index, count=80):
    rng, rows = random.Random(batch_index), []
    for offset in range(batch_index * count, (batch_index + 1) * count):
        arrival_time = at(100 * batch_index + 600)
        event_time = (
            to_epoch_micros(arrival_time)
            + rng.choice([2, 2, 5000, *range(-300, 0, 5)]) * SECOND
            + rng.choice([0, 0, 1, -1])
        )
        ticker = rng.choice(["A", "b"])
        price = rng.choice([1.0, 2.0, 3.0, -4.0, 5.0] * 9 + [NAN, INF])
        rows.append(
            (
                event_time,
                rng.choice([0, 1, 2**40]),
                offset,
                ticker,
                price,
                rng.randint(-2, 2**33),
                arrival_time,
            )
        )
    return rows


def test_state_has_one_row_per_open_window_regardless_of_partition_count(
    spark, warehouse, topic, checkpoint
):
    assert read_open_candles(spark, checkpoint).isEmpty()
    for i in range(4):
        topic.add(
            [
                (4 * n + i, n << 40, START, encode_trade(START, price=4.0 * n + i))
                for n in range(50)
            ]
        )
    query = run(start_candles, topic.stream(), warehouse.candles, checkpoint)
    assert spark.read.format("statestore").load(checkpoint).count() == 6
    assert (
        "rocksdbCommitFlushLatency"
        in query.lastProgress.stateOperators[0].customMetrics
    )
    assert list(local(checkpoint).glob("state/**/*.changelog"))
    assert {row[3:] for row in read_open_candles(spark, checkpoint).collect()} == {
        (0.0, 199.0, 0.0, 199.0, 200)
    }


@pytest.mark.parametrize(
    "window, slide, delay, max_lead",
    [(60, 10, 120, 2), (25, 7, 33, 2), (60, 10, 120, math.inf)],
)
def test_tables_and_state_match_reference_across_restarts(
    spark, warehouse, topic, checkpoint, window, slide, delay, max_lead
):
    reference = ReferenceCandleJob(window, slide, delay, max_lead)
    guard = ClockSkewGuard(warehouse.mistimed_trades.create())
    options = {
        "window": f"{window} seconds",
        "slide": f"{slide} seconds",
        "delay": f"{delay} seconds",
    }
    options["guard"], expected_by_batch = guard if max_lead == 2 else None, {}
    for batch_index in range(3):
        reference.deliver(topic, generate_random_batch(batch_index))
        query = run(
            start_candles, topic.stream(), warehouse.candles, checkpoint, **options
        )
        expected_by_batch[query.lastProgress.batchId] = reference.candles(final=False)
        assert listed(warehouse.candles.rows()) == reference.candles(final=True)
    snapshot_before = snapshot(checkpoint)
    assert {
        batch_id: listed(read_open_candles(spark, checkpoint, batch_id))
        for batch_id in expected_by_batch
    } == expected_by_batch
    assert snapshot_before.items() <= snapshot(checkpoint).items()
    side_rows = stored(
        guard.side_table, "log_offset", "reason", "missed_windows", "timestamp_us"
    )
    assert side_rows == (sorted(reference.aside) if options["guard"] else [])
    assert not side_rows or {row[1] for row in side_rows} == {"late", "future"}


def test_state_row_counting_does_not_affect_output_and_can_be_enabled_later(
    spark, warehouse, topic, checkpoint
):
    reference = ReferenceCandleJob(max_lead=2)
    guard = ClockSkewGuard(warehouse.mistimed_trades)
    state_row_counts = []
    for batch_index, count_state in enumerate([False, False, True]):
        rows = generate_random_batch(batch_index)
        reference.deliver(topic, rows + rows[:5])
        topic.add(
            [(9, 2 * batch_index, START, None), (9, 2 * batch_index + 1, START, b"")]
        )
        options = {"guard": guard, "state_partitions": 2, "count_state": count_state}
        query = run(
            start_candles, topic.stream(), warehouse.candles, checkpoint, **options
        )
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert state_row_counts == [0, 0, len(reference.candles(final=False))]
    assert listed(warehouse.candles.rows()) == reference.candles(final=True)
    assert listed(read_open_candles(spark, checkpoint)) == reference.candles(
        final=False
    )
    assert stored(
        guard.side_table, "log_offset", "reason", "missed_windows", "timestamp_us"
    ) == sorted(reference.aside)


def test_late_data_handling_is_unchanged_for_back_to_back_batches(
    spark, warehouse, topic, checkpoint
):
    reference = ReferenceCandleJob(max_lead=2)
    guard = ClockSkewGuard(warehouse.mistimed_trades)
    for batch_index in range(3):
        reference.deliver(topic, generate_random_batch(batch_index))
    records_df = stream_files(spark, topic.path, schemas.RECORD_SCHEMA, max_files=1)
    run(start_candles, records_df, warehouse.candles, checkpoint, guard=guard)
    assert listed(warehouse.candles.rows()) == reference.candles(final=True)
    assert stored(
        guard.side_table, "log_offset", "reason", "missed_windows", "timestamp_us"
    ) == sorted(reference.aside)


@pytest.mark.parametrize("dying", ["candles", "side table"])
def test_batch_replay_is_idempotent_for_both_tables(
    warehouse, topic, checkpoint, dying
):
    reference = ReferenceCandleJob(max_lead=2)
    guard = ClockSkewGuard(warehouse.mistimed_trades)
    table = warehouse.candles
    reference.deliver(topic, generate_random_batch(0))
    run(start_candles, topic.stream(), table, checkpoint, guard=guard)
    reference.deliver(topic, generate_random_batch(1))
    crash_kwargs = {"table": with_crash_after_write(table), "guard": guard}
    if dying == "side table":
        crash_kwargs = {
            "table": table,
            "guard": replace(
                guard, side_table=with_crash_after_write(guard.side_table)
            ),
        }
    assert await_crash(
        start_candles(
            topic.stream(), checkpoint=checkpoint, trigger=AVAILABLE_NOW, **crash_kwargs
        )
    )
    run(start_candles, topic.stream(), table, checkpoint, guard=guard)
    assert listed(table.rows()) == reference.candles(final=True)
    assert stored(
        guard.side_table, "log_offset", "reason", "missed_windows", "timestamp_us"
    ) == sorted(reference.aside)


@pytest.mark.parametrize("max_lead", [2, math.inf])
def test_extreme_timestamps_are_assigned_to_correct_windows(
    spark, warehouse, topic, checkpoint, max_lead
):
    reference = ReferenceCandleJob(max_lead=max_lead)
    guard = ClockSkewGuard(warehouse.mistimed_trades) if max_lead == 2 else None
    for batch_index, now in enumerate([START, at(600)]):
        events = enumerate(
            [*EXTREME_TIMESTAMPS, to_epoch_micros(now)], 10 * batch_index
        )
        reference.deliver(
            topic,
            [
                (event_time, 0, offset, "A", 1.0, 1, now)
                for offset, event_time in events
            ],
        )
        run(start_candles, topic.stream(), warehouse.candles, checkpoint, guard=guard)
    assert listed(warehouse.candles.rows()) == reference.candles(final=True)
    assert listed(read_open_candles(spark, checkpoint)) == reference.candles(
        final=False
    )
    if guard:
        assert stored(
            guard.side_table, "log_offset", "reason", "missed_windows", "timestamp_us"
        ) == sorted(reference.aside)


def test_other_jobs_tolerate_extreme_timestamps(spark, warehouse, topic, tmp_path):
    topic.add_values([encode_trade(event_time) for event_time in EXTREME_TIMESTAMPS])
    run(
        trades.start_deduplication,
        topic.stream(),
        warehouse.distinct_trades,
        warehouse.checkpoint("distinct"),
    )
    run(
        start_ingest,
        topic.stream(),
        IngestTables.of(warehouse),
        warehouse.checkpoint("ingest"),
    )
    run(
        candles.start_live_candles,
        topic.stream(),
        warehouse.live_candles,
        warehouse.checkpoint("live"),
    )
    for table in (warehouse.distinct_trades, warehouse.trades):
        assert stored(table, "unix_micros(timestamp)") == [
            (event_time,) for event_time in EXTREME_TIMESTAMPS
        ]
    assert warehouse.live_candles.rows().count() == 6 * 4

    feeder = FileStreamFeeder(spark, tmp_path / "ticks", schemas.TICK_SCHEMA)
    feeder.add([make_tick(1, START)])
    valid_df = spark.read.parquet(feeder.path)
    far_future_df = valid_df.drop("timestamp").selectExpr(
        "*", f"timestamp_micros({2**62 + 2**60}) AS timestamp"
    )
    far_future_df.write.mode("append").parquet(feeder.path)
    run(
        trades.start_sessions,
        feeder.stream(),
        warehouse.trading_sessions,
        warehouse.checkpoint("sessions"),
    )
    assert stored(warehouse.trading_sessions, "first_at") == [(START,)]


def test_volume_is_exact_within_long_range_and_null_on_overflow(
    warehouse, topic, checkpoint
):
    sizes = {"FITS": [2**63 - 1, 2**63 - 1, -(2**63)], "OVER": [2**63 - 1, 1]}
    topic.add_values(
        [
            encode_trade(START, ticker, size=size)
            for ticker in sizes
            for size in sizes[ticker]
        ]
    )
    topic.add_values([encode_trade(at(1000))])
    run(start_candles, topic.stream(), warehouse.candles, checkpoint, slide="1 minute")
    assert stored(warehouse.candles, "ticker", "volume") == [
        ("FITS", 2**63 - 2),
        ("OVER", None),
    ]


def test_rejects_duration_not_aligned_to_clock_resolution(warehouse, topic, checkpoint):
    with pytest.raises(ValueError, match="multiple of 4 milliseconds"):
        start_candles(
            topic.stream(), warehouse.candles, checkpoint, delay="10 milliseconds"
        )


def test_preaggregation_ignores_nulls_and_emits_one_row_per_ticker_and_slice(spark):
    rows = [(0, n, at(n / 100), "HOT", float(n), 1) for n in range(2000)] + [
        (0, 0, None, "HOT", 1.0, 1)
    ]
    rows += [
        (0, 1, at(1), None, None, None),
        (0, 2, at(2), "A", None, 3),
        (0, 3, at(3), "A", NAN, None),
    ]
    schema = f"{schemas.POSITION_SCHEMA}, timestamp timestamp, ticker string, price double, size bigint"
    aggregated_df = preaggregate_trades(
        spark.createDataFrame(rows, schema).coalesce(1), 10 * SECOND
    )
    actual = aggregated_df.selectExpr(
        "ticker", "first_trade.price", "high", "low", "bigint(volume)", "trades"
    ).collect()
    expected = [
        ("HOT", 0.0, 999.0, 0.0, 1000, 1000),
        ("HOT", 1000.0, 1999.0, 1000.0, 1000, 1000),
    ]
    expected += [(None, None, None, None, None, 1), ("A", None, NAN, NAN, 3, 2)]
    assert sorted(repr(tuple(row)) for row in actual) == sorted(map(repr, expected))
