"""Tests for the Avro codec and record framing. All malformed records are synthetic."""

import json
import math
import struct
from datetime import datetime
from unittest.mock import MagicMock, patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import START, text, encode_trade, encode_varint
from tickloom import schemas
from tickloom.functions import avro
from tickloom.operators import records
from tickloom.sources.topics import KafkaTopic, kafka_records

EVENT_TIME = datetime(2024, 1, 1, 0, 0, 5)
# Reference record bodies, as serialized by the Apache Avro Java library.
KNOWN_TRADES = [
    (
        (EVENT_TIME, "BTCUSDT", 42000.5, 3, "BINANCE"),
        "0E42544355534454000000001082E440060E42494E414E434580ADEB86E2F58606",
    ),
    ((datetime(1970, 1, 1), "€", -1.0, -65, ""), "06E282AC000000000000F0BF81010000"),
]
KNOWN_NEWS = [
    (("wire", "Up", 0.5, EVENT_TIME), "0877697265045570020000003F80ADEB86E2F58606"),
    (("wire", "Up", None, EVENT_TIME), "08776972650455700080ADEB86E2F58606"),
]
KNOWN_ENCODINGS = [
    (
        schemas.TRADE_AVRO_SCHEMA,
        schemas.TRADE_SCHEMA,
        schemas.TRADE_FIELDS,
        KNOWN_TRADES,
    ),
    (schemas.NEWS_AVRO_SCHEMA, schemas.NEWS_SCHEMA, schemas.NEWS_FIELDS, KNOWN_NEWS),
]
TRADE_FIELDS = avro.parse_schema(schemas.TRADE_AVRO_SCHEMA)


def values(spark, payloads):
    return spark.createDataFrame([(value,) for value in payloads], "value binary")


def double(number):
    return struct.pack("<d", math.nan if math.isnan(number) else number)


def record_schema(*types):
    return json.dumps(
        {
            "type": "record",
            "fields": [
                {"name": f"f{i}", "type": avro_type}
                for i, avro_type in enumerate(types)
            ],
        }
    )


@pytest.mark.parametrize(
    "schema, columns, fields, known", KNOWN_ENCODINGS, ids=["trades", "news"]
)
def test_encode_and_decode_match_apache_avro(spark, schema, columns, fields, known):
    rows = [row for row, _ in known]
    framed_hex = [f"0000000107{body}" for _, body in known]
    encoded = records.encode(spark.createDataFrame(rows, columns), schema, 263)
    assert [row[0] for row in encoded.select(F.hex("value")).collect()] == framed_hex
    decoded = records.decode(values(spark, map(bytes.fromhex, framed_hex)), schema)
    assert [tuple(row) for row in decoded.select(*fields).collect()] == rows


def test_malformed_records_get_error_status_without_affecting_other_rows(spark):
    valid_record = encode_trade(START)
    header = b"\x00\x00\x00\x01\x07"
    after_ticker = valid_record[5 + len(text("BTCUSDT")) :]
    cases = [
        (valid_record, "ok", 263),
        (None, "null_value", None),
        (b"", "bad_header", None),
        (valid_record[:4], "bad_header", None),
        (b"\x01" + valid_record[1:], "bad_header", None),
        (header, "bad_body", 263),
        (valid_record[:-1], "bad_body", 263),
        (valid_record + b"extra", "ok", 263),
        (header + encode_varint(-3) + after_ticker, "bad_body", 263),
        (header + encode_varint(2**62) + after_ticker, "bad_body", 263),
        (header + b"\x04\xc3\x28" + after_ticker, "bad_body", 263),
        (header + b"\x06\xed\xa0\x80" + after_ticker, "bad_body", 263),
        (header + b"\xff" * 30, "bad_body", 263),
        (encode_trade(START, schema_id=2**32 - 1), "ok", 2**32 - 1),
    ]
    decoded = records.decode(
        values(spark, [case[0] for case in cases]).coalesce(1),
        schemas.TRADE_AVRO_SCHEMA,
    ).collect()
    assert [(row.status, row.schema_id) for row in decoded] == [
        case[1:] for case in cases
    ]
    assert [row.ticker for row in decoded] == [
        "BTCUSDT" if case[1] == "ok" else None for case in cases
    ]


def test_strict_decoding_fails_even_if_no_field_is_selected(spark):
    decoded = records.decode(
        values(spark, [encode_trade(START), b"\x00\x00"]),
        schemas.TRADE_AVRO_SCHEMA,
        strict=True,
    )
    with pytest.raises(PySparkException, match="damaged record: bad_header"):
        decoded.count()


def test_row_with_null_required_field_is_reported_as_unencodable(spark):
    df = spark.createDataFrame(
        [(START, None, 1.0, None, "X"), (START, "", 0.0, 0, "")], schemas.TRADE_SCHEMA
    )
    assert [
        row.value is None
        for row in records.encode(df, schemas.TRADE_AVRO_SCHEMA, 1).collect()
    ] == [True, False]
    unencodable_rows = records.find_unencodable_rows(
        df, schemas.TRADE_AVRO_SCHEMA
    ).collect()
    assert [row.missing_fields for row in unencodable_rows] == [["ticker", "size"]]


def test_union_supports_null_in_either_branch(spark):
    schema = record_schema(["string", "null"], ["null", "long"])
    df = spark.createDataFrame([("a", None), (None, -1)], "f0 string, f1 bigint")
    encoded = records.encode(df, schema, 0).select("value")
    assert [bytes(row.value[5:]) for row in encoded.collect()] == [
        b"\x00\x02a\x00",
        b"\x02\x02\x01",
    ]
    assert records.decode(encoded, schema).select("f0", "f1").collect() == df.collect()
    assert (
        records.decode(values(spark, [b"\x00" * 5 + b"\x04\x00"]), schema)
        .first()
        .status
        == "bad_body"
    )


@pytest.mark.parametrize(
    "kind, spark_type, known, damaged",
    [
        ("int", "int", {-(2**31): "ffffffff0f", 1: "02"}, "8080808010"),
        ("boolean", "boolean", {False: "00", True: "01"}, "02"),
        (
            ["null", "bytes"],
            "binary",
            {None: "00", b"": "0200", b"\xff\x00": "0204ff00"},
            "0204ff",
        ),
        (
            {"type": "long", "logicalType": "timestamp-millis"},
            "timestamp",
            {
                datetime(1969, 12, 31, 23, 59, 59, 999000): "01",
                datetime(1970, 1, 1, 0, 0, 1): "d00f",
            },
            "feffffffffffffffff01",
        ),
    ],
)
def test_additional_scalar_types_round_trip(spark, kind, spark_type, known, damaged):
    schema = json.dumps(
        {"type": "record", "name": "One", "fields": [{"name": "field", "type": kind}]}
    )
    encoded = spark.createDataFrame(
        [(value,) for value in known], f"field {spark_type}"
    ).select(avro.to_avro(schema))
    assert [body.hex() for (body,) in encoded.collect()] == list(known.values())
    bodies_df = spark.createDataFrame(
        [(bytes.fromhex(body),) for body in [*known.values(), damaged]], "body binary"
    )
    decoded = [
        row
        for (row,) in bodies_df.select(avro.from_avro(bodies_df.body, schema)).collect()
    ]
    assert decoded == [*((value,) for value in known), None]


@pytest.mark.parametrize(
    "kind", [{"type": "array", "items": "long"}, ["long", "string"], "fixed"]
)
def test_parse_schema_rejects_unsupported_types(kind):
    with pytest.raises(ValueError, match="unsupported"):
        avro.parse_schema(record_schema(kind))


LONGS = st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.text(max_size=200), st.floats(), LONGS, st.text(max_size=5), LONGS
        ),
        min_size=1,
    )
)
def test_batch_encoding_matches_row_encoding_and_round_trips(rows):
    types = [pa.binary(), pa.float64(), pa.int64(), pa.binary(), pa.int64()]
    columns = [
        pa.array(column, arrow_type) for column, arrow_type in zip(zip(*rows), types)
    ]
    bodies = avro._encode(columns, TRADE_FIELDS)
    assert bodies.to_pylist() == [
        text(ticker)
        + double(price)
        + encode_varint(size)
        + text(exchange)
        + encode_varint(timestamp)
        for ticker, price, size, exchange, timestamp in rows
    ]
    reencoded = avro._encode(avro._decode(bodies, TRADE_FIELDS).flatten(), TRADE_FIELDS)
    assert reencoded.equals(bodies)


@settings(deadline=None)
@given(st.lists(st.none() | st.binary(max_size=40), min_size=1))
def test_batch_decoding_matches_row_decoding_for_arbitrary_bytes(bodies):
    batch_decoded = avro._decode(
        pa.array([b"skipped", *bodies], pa.binary()).slice(1), TRADE_FIELDS
    ).to_pylist()
    row_decoded = [
        avro._decode(pa.array([body], pa.binary()), TRADE_FIELDS).to_pylist()[0]
        for body in bodies
    ]
    assert repr(batch_decoded) == repr(row_decoded)


def test_kafka_rows_map_to_record_schema(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = kafka_records(
        spark.createDataFrame([(None, b"x", "trades", 2, 9, START)], kafka_schema)
    )
    assert records_df.dtypes == spark.createDataFrame([], schemas.RECORD_SCHEMA).dtypes
    assert tuple(records_df.first()) == (2, 9, START, b"x")
    with pytest.raises(ValueError, match="start must be"):
        KafkaTopic(spark, "broker", "trades").subscribe("unused", start="middle")


def test_kafka_connector_receives_topic_starting_offsets_and_custom_options():
    spark, df = MagicMock(), MagicMock()
    topic = KafkaTopic(spark, "broker:9092", "trades", {"maxOffsetsPerTrigger": "5"})
    common_options = {
        "kafka.bootstrap.servers": "broker:9092",
        "maxOffsetsPerTrigger": "5",
    }
    with patch("tickloom.sources.topics.kafka_records"):
        topic.subscribe("unused")
    topic.publish(df)
    spark.readStream.format.assert_called_once_with("kafka")
    spark.readStream.format().options.assert_called_once_with(
        subscribe="trades", startingOffsets="latest", **common_options
    )
    df.select.assert_called_once_with("value")
    df.select().write.format("kafka").options.assert_called_once_with(
        topic="trades", **common_options
    )
