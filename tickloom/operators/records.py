"""Serialize and deserialize a topic's framed Avro records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions import avro, frames
from tickloom.functions.clock import utc_day
from tickloom.functions.columns import evaluate_once

STATUS_OK = "ok"


def decode(
    records: DataFrame, schema: str, strict: bool = False, column: str = "value"
) -> DataFrame:
    """Decode each record, adding ``status``, ``schema_id`` and the schema's fields.

    ``status`` is ``ok``, ``null_value``, ``bad_header`` or ``bad_body``; the fields are null
    unless it is ``ok``. Every record is read with ``schema`` regardless of the schema id in its
    header, and trailing bytes are ignored. With ``strict``, a malformed record fails the job.
    """
    value, record = F.col(column), F.col("_record")
    error_status = _frame_error_status(value).otherwise("bad_body")
    decoded = avro.from_avro(frames.strip_header(value), schema)
    if strict:
        position_cols = [
            name for name in schemas.LOG_POSITION_FIELDS if name in records.columns
        ]
        decoded = F.coalesce(
            decoded,
            F.raise_error(
                F.concat_ws(" ", F.lit("damaged record:"), error_status, *position_cols)
            ),
        )
    return records.select("*", evaluate_once(decoded).alias("_record")).select(
        *records.columns,
        F.when(record.isNull(), error_status).otherwise(STATUS_OK).alias("status"),
        frames.schema_id(value).alias("schema_id"),
        "_record.*",
    )


def decode_by_schema_id(
    records: DataFrame, schemas_by_id: Mapping[int, str]
) -> DataFrame:
    """Like ``decode``, but select the schema by each record's header id. ``status`` may also be ``unknown_schema``.

    The fields of all schemas are merged by name, and are null where a record's schema does not define them.
    """
    value = F.col("value")
    header_schema_id = frames.schema_id(F.col("value"))
    decoded = records
    columns_by_field: dict[str, list[Column]] = {}
    for schema_id, schema in schemas_by_id.items():
        body = F.when(header_schema_id == schema_id, frames.strip_header(value))
        decoded = decoded.withColumn(
            f"_{schema_id}", evaluate_once(avro.from_avro(body, schema))
        )
        for field in avro.parse_schema(schema):
            columns_by_field.setdefault(field.name, []).append(
                F.col(f"_{schema_id}")[field.name]
            )
    is_decoded = reduce(
        or_, (F.isnotnull(f"_{schema_id}") for schema_id in schemas_by_id)
    )
    status = (
        _frame_error_status(value)
        .when(is_decoded, STATUS_OK)
        .when(header_schema_id.isin(*schemas_by_id), "bad_body")
        .otherwise("unknown_schema")
    )
    fields = (
        F.coalesce(*columns).alias(name) for name, columns in columns_by_field.items()
    )
    return decoded.select(
        *records.columns,
        status.alias("status"),
        header_schema_id.alias("schema_id"),
        *fields,
    )


def _frame_error_status(value: Column) -> Column:
    return F.when(value.isNull(), "null_value").when(
        ~frames.has_header(value), "bad_header"
    )


def decode_trades(
    records: DataFrame, schema: str = schemas.TRADE_AVRO_SCHEMA, strict: bool = False
) -> DataFrame:
    """Decode trade topic records and cast price and size to the table column types."""
    column_types = {"price": "double", "size": "bigint"}
    return decode(records, schema, strict).withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in column_types.items()}
    )


def extract_valid_trades(
    records: DataFrame, schema: str = schemas.TRADE_AVRO_SCHEMA, strict: bool = False
) -> DataFrame:
    """Return the successfully decoded trades with their log position and append time."""
    decoded = decode_trades(records, schema, strict).filter(is_ok())
    return decoded.select(
        *schemas.LOG_POSITION_FIELDS, "appended_at", *schemas.TRADE_FIELDS
    )


def is_ok() -> Column:
    return F.col("status") == STATUS_OK


def encode(
    df: DataFrame, schema: str, schema_id: int, name: str = "value"
) -> DataFrame:
    """Encode each row as a framed Avro record in column ``name``, or null if a required field is null."""
    return df.select(
        "*",
        evaluate_once(frames.add_header(avro.to_avro(schema), schema_id)).alias(name),
    )


def find_unencodable_rows(df: DataFrame, schema: str) -> DataFrame:
    """Return the rows that ``schema`` cannot encode, listing their null required fields in ``missing_fields``."""
    required_fields = [
        field.name for field in avro.parse_schema(schema) if field.null_branch is None
    ]
    missing_fields = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in required_fields))
    )
    return df.filter(
        reduce(or_, map(F.isnull, required_fields), F.lit(False))
    ).withColumn("missing_fields", missing_fields)


def summarize_frames(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate record counts and body sizes per day and schema id, without decoding. Id -1 means no header."""
    value = F.col("value")
    body_bytes = F.when(
        frames.has_header(value), F.octet_length(value) - frames.HEADER_BYTES
    ).cast("bigint")
    return records.groupBy(
        *by,
        utc_day("appended_at").alias("day"),
        F.coalesce(frames.schema_id(value), F.lit(-1)).alias("schema_id"),
    ).agg(
        F.count("*").alias("records"),
        F.sum(body_bytes).alias("body_bytes"),
        F.max(body_bytes).alias("max_body_bytes"),
    )
