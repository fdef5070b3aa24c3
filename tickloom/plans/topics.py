"""Named queries that read, write and validate the topics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.maintenance import archive
from tickloom.maintenance.publishing import publish_table
from tickloom.operators import records
from tickloom.operators.gaps import find_sequence_gaps
from tickloom.operators.health import compute_partition_health
from tickloom.plans import sql_parts as sql
from tickloom.plans.inputs import replay_records_by_day, replay_records_split_by_time
from tickloom.sources import datasets
from tickloom.sources.scratch import ScratchDir
from tickloom.sources.topics import FolderTopic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import drills
from tickloom.streaming.ingest import start_evolving_landing, start_landing
from tickloom.streaming.mirror import migrate_consumer, start_mirror
from tickloom.streaming.runner import IMMEDIATE_TRIGGER, AVAILABLE_NOW

SUBSCRIBED_AT = datetime(2025, 3, 9, tzinfo=UTC)
UPGRADED_AT = datetime(2025, 3, 8, tzinfo=UTC)
STOPPED_AT = datetime(2025, 3, 6, tzinfo=UTC)
MIRROR_PARTITIONS = 4


def trade_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record of the trade topic, flagging malformed records with an error status."""
    decoded_df = records.decode_trades(datasets.read(spark, data_dir, "trade_records"))
    return decoded_df.select(
        *schemas.LOG_POSITION_FIELDS, "status", "schema_id", *schemas.TRADE_FIELDS
    )


TRADE_DECODE_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT partition_id, log_offset,
    CASE WHEN r.is_null THEN 'null_value' WHEN r.schema_id IS NULL THEN 'bad_header'
        WHEN NOT r.decodes THEN 'bad_body' ELSE 'ok' END AS status,
    r.schema_id, make_timestamp(d.us) AS "timestamp", d.ticker, d.price, d.size, d.exchange
FROM records r LEFT JOIN decoded d USING (partition_id, log_offset)
"""


def record_frame_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schema ids and malformed frames per topic and day."""
    trades_df = datasets.read(spark, data_dir, "trade_records").withColumn(
        "topic", F.lit("trades")
    )
    news_df = datasets.read(spark, data_dir, "news_records").withColumn(
        "topic", F.lit("news")
    )
    return records.summarize_frames(trades_df.unionByName(news_df), by=["topic"])


RECORD_FRAME_CENSUS_SQL = f"""
SELECT topic, {sql.day_of("epoch_us(appended_at)")} AS day, coalesce({sql.SCHEMA_ID}, -1) AS schema_id,
    count(*) AS records, CAST(sum(octet_length(value) - 5) FILTER ({sql.IS_FRAMED}) AS BIGINT) AS body_bytes,
    max(octet_length(value) - 5) FILTER ({sql.IS_FRAMED}) AS max_body_bytes
FROM (SELECT 'trades' AS topic, * FROM trade_records UNION ALL SELECT 'news', * FROM news_records)
GROUP BY ALL
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from a dump of the trade topic."""
    return find_sequence_gaps(
        datasets.read(spark, data_dir, "trade_records"),
        "partition_id",
        "log_offset",
        "appended_at",
    )


TOPIC_OFFSET_GAPS_SQL = """
SELECT partition_id, lag(log_offset) OVER w + 1 AS first_missing, log_offset - 1 AS last_missing,
    log_offset - lag(log_offset) OVER w - 1 AS missing,
    make_timestamp(epoch_us(lag(appended_at) OVER w)) AS before_at, make_timestamp(epoch_us(appended_at)) AS after_at
FROM trade_records WINDOW w AS (PARTITION BY partition_id ORDER BY log_offset) QUALIFY missing > 0
"""


def trades_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ticks and return each tick's serialized record, flagging rejected ticks as unpublished."""
    topic = FolderTopic(spark, ScratchDir(spark, "topic").path())
    ticks_df = datasets.read(spark, data_dir, "trade_ticks")
    rejected_df = publish_table(
        ticks_df, topic, schemas.TRADE_AVRO_SCHEMA, schemas.TRADE_SCHEMA_ID, "seq"
    )
    published_df = topic.read().select(
        F.col("log_offset").alias("seq"),
        F.lit(True).alias("published"),
        F.hex("value").alias("value_hex"),
    )
    return published_df.unionByName(
        rejected_df.select("seq", F.lit(False).alias("published")),
        allowMissingColumns=True,
    )


TRADES_PUBLISH_SQL = f"""
WITH {sql.TICKS_CTE}
SELECT seq, value_hex IS NOT NULL AS published, value_hex FROM (SELECT seq, {sql.TRADE_HEX} AS value_hex FROM ticks)
"""


def news_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the headlines and return each headline's serialized record from the topic."""
    topic = FolderTopic(spark, ScratchDir(spark, "topic").path())
    headlines_df = datasets.read(spark, data_dir, "news_headlines")
    publish_table(
        headlines_df, topic, schemas.NEWS_AVRO_SCHEMA, schemas.NEWS_SCHEMA_ID, "news_id"
    )
    return topic.read().select(
        F.col("log_offset").alias("news_id"), F.hex("value").alias("value_hex")
    )


NEWS_PUBLISH_SQL = f"""
SELECT news_id, '0000000108' || {sql.encode_text_hex("source")} || {sql.encode_text_hex("headline")}
    || if(sentiment_score IS NULL, '00', '02' || {sql.encode_float_hex("sentiment_score", "FLOAT")})
    || {sql.encode_long_hex("epoch_us(created_at)")} AS value_hex
FROM news_headlines
"""


def news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the news topic into the news table and read the table back."""
    warehouse = Warehouse.scratch(spark)
    start_landing(
        datasets.read_stream(spark, data_dir, "news_records"),
        warehouse.news,
        warehouse.undecodable_news,
        warehouse.checkpoint("news"),
        schema=schemas.NEWS_AVRO_SCHEMA,
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    return warehouse.news.rows()


NEWS_INGEST_SQL = f"""
WITH {sql.DECODED_NEWS_CTE}
SELECT partition_id, log_offset, source, headline, sentiment_score, make_timestamp(us) AS created_at FROM decoded_news
"""


def topic_tail_from_latest(
    spark: SparkSession, data_dir: str, subscribed_at: datetime = SUBSCRIBED_AT
) -> DataFrame:
    """Subscribe from the latest offsets as of ``subscribed_at`` and ingest only subsequent records.

    The job is stopped while those records arrive, then resumes from its checkpoint to read them.
    """
    warehouse = Warehouse.scratch(spark)
    replay = replay_records_split_by_time(spark, data_dir, subscribed_at)
    topic = FolderTopic(spark, replay.path)
    checkpoint = warehouse.checkpoint("tail")
    for batch_id in (0, 1):
        replay.release(batch_id)
        start_landing(
            topic.subscribe(checkpoint, start="latest"),
            warehouse.landed_trades,
            warehouse.undecodable_trades,
            checkpoint,
            schema=schemas.TRADE_AVRO_SCHEMA,
            trigger=AVAILABLE_NOW,
        ).awaitTermination()
    return warehouse.landed_trades.rows()


TOPIC_TAIL_FROM_LATEST_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT partition_id, log_offset, make_timestamp(us) AS "timestamp", ticker, price, size, exchange
FROM decoded WHERE appended_us >= {sql.to_epoch_micros(SUBSCRIBED_AT)}
"""


def topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the trade topic in Avro envelopes, then restore every record using only the archive."""
    archive_topic = FolderTopic(spark, ScratchDir(spark, "archive").path())
    archive.archive(datasets.read(spark, data_dir, "trade_records"), archive_topic)
    restored_df = archive.restore(archive_topic.read())
    binary_cols = ("value", "envelope")
    return restored_df.withColumns(
        {f"{name}_hex": F.hex(name) for name in binary_cols}
    ).drop(*binary_cols)


TOPIC_ARCHIVE_SQL = f"""
SELECT partition_id, log_offset, make_timestamp(millis * 1000) AS appended_at, framed, value_length,
    hex(value) AS value_hex,
    '0000000109' || {sql.encode_long_hex("partition_id")} || {sql.encode_long_hex("log_offset")} || {sql.encode_long_hex("millis")}
        || if(framed, '01', '00') || {sql.encode_long_hex("value_length")}
        || if(value IS NULL, '00', '02' || {sql.encode_long_hex("value_length")} || hex(value)) AS envelope_hex
FROM (
    SELECT *, {sql.floor_to("epoch_us(appended_at)", 1000)} // 1000 AS millis, {sql.IS_FRAMED} AS framed,
        CAST(coalesce(octet_length(value), -1) AS INT) AS value_length
    FROM trade_records
)
"""


def topic_mirror(
    spark: SparkSession, data_dir: str, num_partitions: int = MIRROR_PARTITIONS
) -> DataFrame:
    """Mirror the trade topic in daily batches and return each record's source and mirror position.

    The mirror has four partitions by default. The job crashes after its first publish, before committing it,
    and is restarted. A final run is a no-op.
    """
    replay = replay_records_by_day(spark, data_dir)
    scratch = ScratchDir(spark, "mirror")
    mirror = FolderTopic(spark, scratch.path("topic"), partitions=num_partitions)
    checkpoint = scratch.path("checkpoint")
    days = replay.waiting or [0]
    crashing_mirror = drills.with_crash_after_publish(mirror)
    replay.release(days[0])
    drills.await_crash(
        start_mirror(
            replay.stream(), crashing_mirror, checkpoint, trigger=AVAILABLE_NOW
        )
    )
    replay.feed(
        start_mirror(replay.stream(), mirror, checkpoint, trigger=IMMEDIATE_TRIGGER),
        days,
    )
    start_mirror(
        replay.stream(), mirror, checkpoint, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return mirror.read(with_sources=True).selectExpr(
        "source_partition AS partition_id",
        "source_offset AS log_offset",
        "appended_at",
        "partition_id AS mirror_partition",
        "log_offset AS mirror_offset",
        "hex(value) AS value_hex",
    )


TOPIC_MIRROR_SQL = f"""
SELECT partition_id, log_offset, make_timestamp(epoch_us(appended_at)) AS appended_at, mirror_partition,
    row_number() OVER (PARTITION BY mirror_partition ORDER BY appended_at, partition_id, log_offset) - 1
        AS mirror_offset,
    hex(value) AS value_hex
FROM (SELECT *, partition_id - {sql.floor_to("partition_id", MIRROR_PARTITIONS)} AS mirror_partition FROM trade_records)
"""


def topic_consumer_lag(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Compute per-partition lag for a consumer stopped at ``stopped_at``, from its checkpoint and the topic."""
    topic, checkpoint, _ = _run_consumer_until(spark, data_dir, stopped_at)
    return topic.lag(checkpoint)


TOPIC_CONSUMER_LAG_SQL = f"""
SELECT partition_id, max(log_offset) + 1 AS end_offset,
    coalesce(min(log_offset) FILTER (waits), max(log_offset) + 1) AS resume_offset, count(*) FILTER (waits) AS unread,
    make_timestamp(min(epoch_us(appended_at)) FILTER (waits)) AS oldest_unread_at
FROM (SELECT *, epoch_us(appended_at) >= {sql.to_epoch_micros(STOPPED_AT)} AS waits FROM trade_records) GROUP BY ALL
"""


def topic_consumer_failover(
    spark: SparkSession, data_dir: str, stopped_at: datetime = STOPPED_AT
) -> DataFrame:
    """Fail over a consumer stopped at ``stopped_at`` to a mirror and return the trades ingested from each topic."""
    topic, checkpoint, source_df = _run_consumer_until(spark, data_dir, stopped_at)
    standby = Warehouse.scratch(spark)
    mirror = FolderTopic(
        spark, ScratchDir(spark, "mirror").path(), partitions=MIRROR_PARTITIONS
    )
    mirror_checkpoint = standby.checkpoint("mirror")
    failover_checkpoint = standby.checkpoint("landing")
    start_mirror(
        topic.subscribe(mirror_checkpoint, "earliest"),
        mirror,
        mirror_checkpoint,
        trigger=AVAILABLE_NOW,
    ).awaitTermination()
    mirror_df = _ingest_trades(
        migrate_consumer(topic, checkpoint, mirror, failover_checkpoint),
        standby,
        failover_checkpoint,
    )
    return source_df.select(F.lit("source").alias("topic"), "*").unionByName(
        mirror_df.withColumn("topic", F.lit("mirror"))
    )


TOPIC_CONSUMER_FAILOVER_SQL = f"""
WITH {sql.DECODED_CTE}, mirrored AS (
    SELECT partition_id, log_offset, mirror_partition, mirror_offset,
        min(mirror_offset) FILTER (log_offset >= resume_offset) OVER (PARTITION BY mirror_partition) AS first_unread
    FROM ({TOPIC_MIRROR_SQL}) JOIN ({TOPIC_CONSUMER_LAG_SQL}) USING (partition_id)
)
SELECT 'source' AS topic, partition_id, log_offset, make_timestamp(us) AS "timestamp", ticker, price, size, exchange
FROM decoded WHERE appended_us < {sql.to_epoch_micros(STOPPED_AT)}
UNION ALL
SELECT 'mirror', mirror_partition, mirror_offset, make_timestamp(us), ticker, price, size, exchange
FROM decoded JOIN mirrored USING (partition_id, log_offset) WHERE mirror_offset >= first_unread
"""


def trade_schema_evolution(
    spark: SparkSession, data_dir: str, upgraded_at: datetime = UPGRADED_AT
) -> DataFrame:
    """Ingest the trade topic, restarting the job at ``upgraded_at`` with support for a newer schema."""
    warehouse = Warehouse.scratch(spark)
    replay = replay_records_split_by_time(spark, data_dir, upgraded_at)
    table = warehouse.versioned_trades
    checkpoint = warehouse.checkpoint("landing")
    initial_schemas = {schemas.TRADE_SCHEMA_ID: schemas.TRADE_AVRO_SCHEMA}
    upgraded_schemas = {
        **initial_schemas,
        schemas.SEGMENTED_TRADE_SCHEMA_ID: schemas.SEGMENTED_TRADE_AVRO_SCHEMA,
    }
    for batch_id, known_schemas in enumerate((initial_schemas, upgraded_schemas)):
        replay.release(batch_id)
        start_evolving_landing(
            replay.stream(),
            table,
            warehouse.undecodable_trades,
            checkpoint,
            known=known_schemas,
            trigger=AVAILABLE_NOW,
        ).awaitTermination()
    return table.read().drop("day")


TRADE_SCHEMA_EVOLUTION_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.SEGMENTED_CTE}
SELECT partition_id, log_offset, schema_id, make_timestamp(us) AS "timestamp", ticker, price, size, exchange, segment
FROM (
    SELECT * FROM decoded WHERE schema_id = 263
    UNION ALL BY NAME SELECT * FROM segmented WHERE schema_id = 271 AND appended_us >= {sql.to_epoch_micros(UPGRADED_AT)}
)
"""


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts, retries and append lag per topic, partition and hour to detect skew or stalls."""
    trades_df = compute_partition_health(
        datasets.read(spark, data_dir, "trade_records"),
        schemas.TRADE_AVRO_SCHEMA,
        "timestamp",
    )
    news_df = compute_partition_health(
        datasets.read(spark, data_dir, "news_records"),
        schemas.NEWS_AVRO_SCHEMA,
        "created_at",
    )
    return trades_df.select(F.lit("trades").alias("topic"), "*").unionByName(
        news_df.withColumn("topic", F.lit("news"))
    )


TOPIC_PARTITION_HEALTH_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.DECODED_NEWS_CTE}, lags AS (
    SELECT *, {sql.floor_to("epoch_us(appended_at)", sql.HOUR)} AS hour_us, epoch_us(appended_at) - us AS lag_us,
        row_number() OVER (PARTITION BY topic, value ORDER BY appended_at, partition_id, log_offset) AS copy
    FROM (
        SELECT 'trades' AS topic, r.*, us FROM trade_records r LEFT JOIN decoded USING (partition_id, log_offset)
        UNION ALL SELECT 'news', r.*, us FROM news_records r LEFT JOIN decoded_news USING (partition_id, log_offset)
    )
)
SELECT topic, partition_id, make_timestamp(hour_us) AS hour_start, count(copy) AS records,
    count(copy) / any_value(total) AS share, count(copy) - count(us) AS undecodable,
    count(us) FILTER (copy > 1) AS retries, quantile_disc(lag_us, 0.5) AS median_lag_us, max(lag_us) AS max_lag_us
FROM (SELECT DISTINCT topic, partition_id FROM lags)
    JOIN (SELECT topic, hour_us, count(*) AS total FROM lags GROUP BY ALL) USING (topic)
    LEFT JOIN lags USING (topic, partition_id, hour_us)
GROUP BY ALL
"""


def _run_consumer_until(
    spark: SparkSession, data_dir: str, stopped_at: datetime
) -> tuple[FolderTopic, str, DataFrame]:
    """Consume trades up to ``stopped_at`` and return the full topic, the checkpoint and the ingested trades."""
    warehouse = Warehouse.scratch(spark)
    replay = replay_records_split_by_time(spark, data_dir, stopped_at)
    topic = FolderTopic(spark, replay.path)
    checkpoint = warehouse.checkpoint("landing")
    replay.release(0)
    ingested_df = _ingest_trades(
        topic.subscribe(checkpoint, "earliest"), warehouse, checkpoint
    )
    replay.release(1)
    return topic, checkpoint, ingested_df


def _ingest_trades(
    stream_df: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataFrame:
    tables = warehouse.landed_trades, warehouse.undecodable_trades
    query = start_landing(
        stream_df,
        *tables,
        checkpoint,
        schema=schemas.TRADE_AVRO_SCHEMA,
        trigger=AVAILABLE_NOW,
    )
    query.awaitTermination()
    return warehouse.landed_trades.rows()
