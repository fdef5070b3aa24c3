"""Tests for folder topics: batches, contiguous offsets, starting from latest, mirroring and archiving. All data is synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import START, FileStreamFeeder, at, make_trade_message, encode_news
from tests.jobs import local, run, snapshot, corrupt_files, stored
from tickloom import schemas
from tickloom.maintenance import archive
from tickloom.sources import files
from tickloom.sources.offsets import HighWaterMark
from tickloom.sources.topics import Batch, FolderTopic
from tickloom.streaming.drills import await_crash, with_crash_after_publish
from tickloom.streaming.feed import start_feed
from tickloom.streaming.ingest import start_landing
from tickloom.streaming.mirror import start_mirror, translate_offsets
from tickloom.streaming.runner import AVAILABLE_NOW


@pytest.fixture
def out(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "out"))


def item(partition, offset, headline="", seconds=0):
    return partition, offset, at(seconds), encode_news(START, headline)


def records(spark, *rows):
    return spark.createDataFrame(rows, schemas.RECORD_SCHEMA)


def ingest_headlines(warehouse, subscription, checkpoint):
    run(
        start_landing,
        subscription,
        warehouse.news,
        warehouse.undecodable_news,
        checkpoint,
        schema=schemas.NEWS_AVRO_SCHEMA,
    )
    return [headline for (headline,) in stored(warehouse.news, "headline")]


def positions(topic):
    positions_df = topic.read(with_sources=True).select(
        "partition_id", "log_offset", "source_partition", "source_offset"
    )
    return sorted(map(tuple, positions_df.collect()))


@pytest.mark.parametrize("unopened", [1, 6000])
def test_latest_skips_backlog_files_and_reads_new_batches_regardless_of_timestamp(
    spark, warehouse, out, checkpoint, unopened
):
    out.publish(records(spark, item(0, 5, "backlog", 5)))
    batch_dir = next(local(out.path).glob("batch-*"))
    corrupt_files(
        [
            *batch_dir.glob("*.parquet"),
            *(batch_dir / f"never opened {i}.parquet" for i in range(unopened)),
        ]
    )
    subscription = out.subscribe(checkpoint, "latest")
    out.publish(records(spark, item(0, 0, "published later")))
    FileStreamFeeder(spark, Path(out.path, "loose"), schemas.RECORD_SCHEMA).add(
        [item(0, 0, "moved in")]
    )
    assert ingest_headlines(warehouse, subscription, checkpoint) == [
        "moved in",
        "published later",
    ]
    assert len(subscription._jdf.queryExecution().analyzed().toString()) < 3000
    assert Path(checkpoint, "subscription.json").stat().st_size < 100


def test_latest_detects_new_records_in_external_files_by_offset_time_or_partition(
    spark, warehouse, topic, checkpoint
):
    topic.add(
        [item(0, 900, "backlog", 10), item(1, 7, "backlog", 20), item(1, 3, "backlog")]
    )
    source = FolderTopic(spark, topic.path)
    source.subscribe(checkpoint, "latest")
    topic.add(
        [
            item(1, 8, "next offset"),
            item(0, 2, "newer", 21),
            item(5, 0, "new partition"),
            item(0, 8, "behind"),
        ]
    )
    assert ingest_headlines(warehouse, source.subscribe(checkpoint), checkpoint) == [
        "new partition",
        "newer",
        "next offset",
    ]
    topic.add([item(1, 9, "while stopped")])
    assert ingest_headlines(warehouse, source.subscribe(checkpoint), checkpoint)[
        3:
    ] == ["while stopped"]


def test_high_water_mark_is_pushed_down_and_skips_backlog_with_thousands_of_partitions(
    spark, tmp_path
):
    backlog_df = spark.range(6000).selectExpr(
        "id % 2000 AS partition_id", "id AS log_offset", "now() AS appended_at"
    )
    topic = FolderTopic(spark, str(tmp_path))
    topic.publish(backlog_df.selectExpr("*", "X'00' AS value").repartition(1))
    mark = HighWaterMark.from_json(HighWaterMark().raised_by(topic.read()).to_json())
    assert mark.offsets == {partition: 4000 + partition for partition in range(2000)}
    assert topic.read().filter(mark.is_passed()).isEmpty()

    uniform_mark = replace(mark, offsets=dict.fromkeys(mark.offsets, 5999))
    new_records_df = topic.read().filter(uniform_mark.is_passed())
    assert new_records_df.collect() == []
    scan = new_records_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_publish_is_idempotent_without_listing_topic_or_reading_records(
    spark, out, monkeypatch
):
    out = replace(out, partitions=2)
    for batch_id in range(5):
        out.publish(
            records(spark, item(batch_id, batch_id)),
            Batch("one", batch_id, f"note {batch_id}"),
        )
    corrupt_files(local(out.path).glob("batch-*/*.parquet"))
    before = snapshot(out.path)
    listed_paths = []
    list_names = files.list_names
    monkeypatch.setattr(
        files,
        "list_names",
        lambda spark, path: listed_paths.append(path) or list_names(spark, path),
    )
    for replayed_id in (4, 0):
        out.publish(records(spark, item(0, 9)), Batch("one", replayed_id))
    assert snapshot(out.path) == before and out.last_batch("one") == Batch(
        "one", 4, "note 4"
    )
    out.publish(records(spark, item(0, 9), item(-1, 9)), Batch("other", 0))
    latest_batch_df = spark.read.parquet(str(max(local(out.path).glob("batch-*"))))
    assert sorted(
        (row.partition_id, row.log_offset) for row in latest_batch_df.collect()
    ) == [(0, 3), (1, 2)]
    assert (
        all(path.endswith(".leases") for path in listed_paths)
        and out.last_batch("unknown") is None
    )
    with pytest.raises(ValueError, match="partitions=2"):
        replace(out, partitions=3).publish(records(spark, item(0, 0)))


def test_publish_is_atomic_and_concurrent_publishers_keep_offsets_contiguous(
    spark, out
):
    out = replace(out, partitions=3)

    def make_records(start_offset, value_expr="X'00'"):
        return spark.range(start_offset, start_offset + 300).selectExpr(
            "id AS log_offset", "now() appended_at", f"{value_expr} AS value"
        )

    with pytest.raises(Exception, match="made-up failure"):
        out.publish(
            make_records(0, "if(id = 299, raise_error('made-up failure'), X'00')")
        )
    assert out.read().isEmpty()
    with ThreadPoolExecutor(3) as pool:
        list(
            pool.map(
                lambda n: out.publish(make_records(300 * n), Batch(f"job {n}", 0)),
                [0, 1, 1],
            )
        )
    actual = positions(out)
    assert [row[:2] for row in actual] == [
        (partition, offset) for partition in range(3) for offset in range(200)
    ]
    assert sorted(row[3] for row in actual) == list(range(600))


def test_mirror_is_exactly_once_after_crash_and_translates_consumer_offsets(
    spark, topic, out, checkpoint
):
    rng, out = random.Random(1), replace(out, partitions=4)
    rows = [
        (rng.choice([0, 0, 0, 4, 5]), n, at(n // 7), rng.choice([None, b"", b"\xff"]))
        for n in range(700)
    ]
    for batch in (rows[:350], [], rows[350:]):
        topic.add(rng.sample(batch, len(batch)))
        assert await_crash(
            start_mirror(
                topic.stream(),
                with_crash_after_publish(out),
                checkpoint,
                trigger=AVAILABLE_NOW,
            )
        )
        run(start_mirror, topic.stream(), out, checkpoint)
    before_rerun = snapshot(out.path)
    run(start_mirror, topic.stream(), out, checkpoint)
    sorted_rows = sorted(rows, key=lambda row: (row[2], *row[:2]))
    expected = [
        (p, n, *row[:2])
        for p in range(4)
        for n, row in enumerate(r for r in sorted_rows if r[0] % 4 == p)
    ]
    assert positions(out) == expected and snapshot(out.path) == before_rerun
    assert [row.value for row in out.read(True).orderBy("source_offset").collect()] == [
        row[3] for row in rows
    ]

    first_unread = min(
        offset
        for _, offset, src_partition, src_offset in expected
        if src_partition == 4 and src_offset >= 100
    )
    assert translate_offsets(out, {0: 700, 4: 100, 5: 700}) == {
        0: first_unread,
        1: sum(r[0] == 5 for r in rows),
    }
    assert translate_offsets(out, {}) == {0: 0, 1: 0}


def test_feed_writes_multiple_partitions_and_handles_fully_rejected_batch(
    spark, warehouse, tmp_path, out, checkpoint
):
    feeder = FileStreamFeeder(spark, tmp_path / "landed", schemas.FEED_MESSAGE_SCHEMA)
    out = replace(out, partitions=2)
    for batch in (
        [(1, START, "{")],
        [(n, START, make_trade_message(START)) for n in (30, 10, 21)],
    ):
        feeder.add(batch)
        run(start_feed, feeder.stream(), out, warehouse.rejected_messages, checkpoint)
    assert positions(out) == [(0, 0, 0, 10), (0, 1, 0, 30), (1, 0, 0, 21)]
    assert stored(warehouse.rejected_messages, "msg_id") == [(1,)]


def test_archive_rerun_appends_only_new_records(spark, out):
    rows = [item(0, 1), item(1, 5), (1, 6, START, None)]
    archive.archive(records(spark, *rows), out)
    before_rerun = snapshot(out.path)
    archive.archive(records(spark, *rows), out)
    assert snapshot(out.path) == before_rerun
    rows += [item(0, 2), item(2, 0)]
    for _ in range(2):
        archive.archive(records(spark, *rows), out)
    restored_df = archive.restore(out.read()).select(
        *schemas.LOG_POSITION_FIELDS, "appended_at", "value"
    )
    assert sorted(map(tuple, restored_df.collect())) == sorted(rows)
