"""Archive a topic's records, including malformed ones, in envelopes from which they can be restored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions import frames
from tickloom.operators import records
from tickloom.sources.offsets import HighWaterMark
from tickloom.sources.topics import Batch, Topic


def archive(
    topic_records: DataFrame,
    target: Topic,
    schema: str = schemas.ENVELOPE_AVRO_SCHEMA,
    schema_id: int = schemas.ENVELOPE_SCHEMA_ID,
    source: str = "trades",
) -> None:
    """Publish an envelope per record. ``schema`` may use the record's columns plus ``framed`` and ``value_length``.

    A directory-backed target stores a high-water mark for the ``source`` topic, so a rerun archives only
    the records past that mark and is a no-op if there are none.
    """
    last_batch = target.last_batch(source)
    high_water_mark = (
        HighWaterMark.from_json(last_batch.note) if last_batch else HighWaterMark()
    )
    new_records = topic_records.filter(high_water_mark.is_passed())
    value = F.col("value")
    new_high_water_mark = high_water_mark.raised_by(new_records)
    if new_high_water_mark == high_water_mark:
        return
    with_metadata = new_records.withColumns(
        {
            "framed": frames.has_header(value),
            "value_length": F.coalesce(F.octet_length(value), F.lit(-1)),
        }
    )
    envelopes = records.encode(with_metadata, schema, schema_id, name="envelope")
    batch = Batch(
        source,
        last_batch.number + 1 if last_batch else 0,
        new_high_water_mark.to_json(),
    )
    target.publish(envelopes.withColumn("value", F.col("envelope")), batch)


def restore(
    archived: DataFrame, schema: str = schemas.ENVELOPE_AVRO_SCHEMA
) -> DataFrame:
    """Return each archived ``envelope`` with its decoded fields. A malformed envelope fails the job."""
    envelopes = archived.select(F.col("value").alias("envelope"))
    return records.decode(envelopes, schema, strict=True, column="envelope").drop(
        "status", "schema_id"
    )
