"""The feed job: normalize exchange messages and publish them as framed trade records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.operators import feed, records
from tickloom.sources.tables import Table
from tickloom.sources.topics import Topic
from tickloom.streaming import runner


def start_feed(
    messages: DataFrame,
    topic: Topic,
    rejected: Table,
    checkpoint: str,
    *,
    schema: str = schemas.TRADE_AVRO_SCHEMA,
    schema_id: int = schemas.TRADE_SCHEMA_ID,
    exchange: str = feed.DEFAULT_EXCHANGE,
    strict: bool = False,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Publish each valid message in a stream as a trade, and write invalid messages to ``rejected``.

    With ``strict``, the first invalid message fails the job before its micro-batch is published.
    """
    rejected.create()
    is_valid = records.is_ok()
    # Only invalid messages need their raw payload in the cached micro-batch.
    trades = feed.normalize(messages, exchange, strict).select(
        "msg_id",
        "received_at",
        "status",
        F.when(~is_valid, F.col("payload")).alias("payload"),
        *schemas.TRADE_FIELDS,
    )

    def process_batch(batch: runner.MicroBatch) -> None:
        def publish_trades(valid_df: DataFrame) -> None:
            encoded_df = records.encode(valid_df, schema, schema_id)
            batch.publish(
                topic,
                encoded_df.withColumnsRenamed(
                    {"msg_id": "log_offset", "received_at": "appended_at"}
                ),
            )

        if strict:
            # Materialize the batch first: a broker would keep any records sent before an invalid message is reached.
            batch.rows.count()
        batch.split(is_valid, publish_trades, rejected)

    observed_df = trades.observe(
        "feed", F.count("*").alias("messages"), F.count_if(~is_valid).alias("rejected")
    )
    return runner.start(observed_df, process_batch, checkpoint, trigger, cache=True)
