"""Tests for consumer start positions, lag and migration to a mirrored topic. All records are synthetic."""

import json
from datetime import timedelta

import pytest

from tests.builders import FileStreamFeeder, at
from tests.jobs import run
from tests.test_topics import item, ingest_headlines, records
from tickloom import cli, schemas
from tickloom.session import scoped_settings
from tickloom.sources.topics import FolderTopic, KafkaTopic
from tickloom.streaming import runner
from tickloom.streaming.drills import RehearsedCrash, await_crash
from tickloom.streaming.mirror import migrate_consumer, start_mirror


def consume(source, checkpoint, start="earliest"):
    run(
        runner.start,
        source.subscribe(checkpoint, start),
        lambda batch: batch.rows.count(),
        checkpoint,
    )


def lag(source, checkpoint):
    return sorted(map(tuple, source.lag(checkpoint).collect()))


@pytest.mark.parametrize(
    ("start", "expected"), [(at(10), ["b", "c"]), ({0: 6, 1: 9, 7: 0}, ["b", "d"])]
)
def test_starting_timestamp_or_offsets_persist_across_restarts(
    spark, warehouse, topic, checkpoint, start, expected
):
    topic.add(
        [
            item(0, 5, "a", 9),
            item(0, 6, "b", 10),
            item(1, 8, "c", 11),
            item(2, 0, "d", 0),
        ]
    )
    source = FolderTopic(spark, topic.path)
    assert (
        ingest_headlines(warehouse, source.subscribe(checkpoint, start), checkpoint)
        == expected
    )
    topic.add([item(1, 9, "e", 12), item(0, 4, "before the start", 1)])
    assert ingest_headlines(
        warehouse, source.subscribe(checkpoint, "earliest"), checkpoint
    ) == [*expected, "e"]


@pytest.mark.parametrize("start", [at(10), {0: 6}])
def test_start_position_filter_is_pushed_down_to_scan(
    spark, tmp_path, checkpoint, start
):
    source = FolderTopic(spark, str(tmp_path / "out"))
    source.publish(records(spark, item(0, 5, seconds=9)))
    source.subscribe(checkpoint, start)
    filtered_df = source.read().filter(source._subscribed(checkpoint))
    assert filtered_df.collect() == []
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_cli_start_positions_are_parsed_and_mapped_to_kafka_options():
    kafka = KafkaTopic(None, "broker", "trades")
    start_time = cli.start_position("1970-01-01T01:00:02+01:00")
    assert kafka._starting(start_time)["startingTimestamp"] == "2000"
    assert (
        kafka._starting(start_time + timedelta(microseconds=1))["startingTimestamp"]
        == "2001"
    )
    offsets = kafka._starting(cli.start_position("0=5,1=70"))["startingOffsets"]
    assert (
        json.loads(offsets) == {"trades": {"0": 5, "1": 70}}
        and cli.start_position("latest") == "latest"
    )
    with pytest.raises(ValueError):
        cli.start_position("newest")


def test_lag_includes_uncommitted_batches(spark, tmp_path, checkpoint):
    topic = FileStreamFeeder(spark, tmp_path / "a topic", schemas.RECORD_SCHEMA)
    source = FolderTopic(spark, topic.path)
    assert lag(source, checkpoint) == []
    topic.add([item(0, 3, seconds=1), item(1, 0, seconds=2)])
    assert lag(source, checkpoint) == [(0, 4, 3, 1, at(1)), (1, 1, 0, 1, at(2))]
    consume(source, checkpoint)
    topic.add([item(0, 7, seconds=6), item(0, 9, seconds=5)])

    def fail_batch(batch):
        raise RehearsedCrash

    assert await_crash(
        runner.start(
            source.subscribe(checkpoint), fail_batch, checkpoint, runner.AVAILABLE_NOW
        )
    )
    assert lag(source, checkpoint) == [(0, 10, 7, 2, at(5)), (1, 1, 1, 0, None)]
    consume(source, checkpoint)
    cli.main(
        [
            "lag",
            "--topic",
            topic.path,
            "--checkpoint",
            checkpoint,
            "--output",
            str(tmp_path / "lag"),
        ]
    )
    lag_rows = spark.read.parquet(str(tmp_path / "lag")).collect()
    assert sorted(map(tuple, lag_rows)) == [(0, 10, 10, 0, None), (1, 1, 1, 0, None)]


def test_lag_excludes_skipped_backlog_and_offsets_are_read_from_compacted_log(
    spark, tmp_path, checkpoint
):
    source = FolderTopic(spark, str(tmp_path / "out"), max_files_per_batch=1)
    source.publish(records(spark, item(0, 0), item(1, 0)).coalesce(1))
    source.subscribe(checkpoint, "latest")
    for offset in (1, 2):
        source.publish(records(spark, item(0, offset, seconds=offset)).coalesce(1))
    assert lag(source, checkpoint) == [(0, 3, 1, 2, at(1)), (1, 1, 1, 0, None)]
    with scoped_settings(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
    ):
        consume(source, checkpoint)
    assert list(
        tmp_path.glob("checkpoint/sources/0/*.compact")
    ) and source.resume_offsets(checkpoint) == {0: 3, 1: 1}


def test_consumer_migrates_to_mirror_without_data_loss(
    spark, warehouse, topic, tmp_path, checkpoint
):
    source = FolderTopic(spark, topic.path)
    mirror = FolderTopic(spark, str(tmp_path / "mirror"), partitions=2)
    topic.add(
        [
            item(0, 40, "read", 1),
            item(2, 7, "read, but behind an unread one", 3),
            item(1, 5, "read", 1),
        ]
    )
    consume(source, checkpoint)
    topic.add([item(0, 41, "unread", 2), item(3, 0, "new partition", 4)])
    run(start_mirror, topic.stream(), mirror, str(tmp_path / "mirroring"))
    new_checkpoint = str(tmp_path / "moved")
    headlines = ingest_headlines(
        warehouse,
        migrate_consumer(source, checkpoint, mirror, new_checkpoint),
        new_checkpoint,
    )
    assert headlines == ["new partition", "read, but behind an unread one", "unread"]
    assert mirror.resume_offsets(new_checkpoint) == {0: 3, 1: 2}
