"""Avro schemas for the topics and Spark schemas for the datasets."""

import json

# Schema ids written in each record's frame header.
TRADE_SCHEMA_ID = 263
NEWS_SCHEMA_ID = 264
ENVELOPE_SCHEMA_ID = 265
SEGMENTED_TRADE_SCHEMA_ID = 271

_TIMESTAMP_AVRO_TYPE = {"type": "long", "logicalType": "timestamp-micros"}

# Wire formats of the two topics. Field order and types must match what producers send.
_TRADE_AVRO_FIELDS = [
    {"name": "ticker", "type": "string"},
    {"name": "price", "type": "double"},
    {"name": "size", "type": "long"},
    {"name": "exchange", "type": "string"},
    {"name": "timestamp", "type": _TIMESTAMP_AVRO_TYPE},
]
_SEGMENT_AVRO_FIELD = {"name": "segment", "type": ["null", "string"], "default": None}
TRADE_AVRO_SCHEMA = json.dumps(
    {"type": "record", "name": "Trade", "fields": _TRADE_AVRO_FIELDS}
)
SEGMENTED_TRADE_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Trade",
        "fields": [*_TRADE_AVRO_FIELDS, _SEGMENT_AVRO_FIELD],
    }
)
NEWS_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "NewsItem",
        "fields": [
            {"name": "source", "type": "string"},
            {"name": "headline", "type": "string"},
            {"name": "sentiment_score", "type": ["null", "float"], "default": None},
            {"name": "created_at", "type": _TIMESTAMP_AVRO_TYPE},
        ],
    }
)
# Envelope used to archive a record from any topic.
ENVELOPE_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Envelope",
        "fields": [
            {"name": "partition_id", "type": "long"},
            {"name": "log_offset", "type": "long"},
            {
                "name": "appended_at",
                "type": {"type": "long", "logicalType": "timestamp-millis"},
            },
            {"name": "framed", "type": "boolean"},
            {"name": "value_length", "type": "int"},
            {"name": "value", "type": ["null", "bytes"], "default": None},
        ],
    }
)

TRADE_FIELDS = ("timestamp", "ticker", "price", "size", "exchange")
NEWS_FIELDS = ("source", "headline", "sentiment_score", "created_at")
CANDLE_FIELDS = (
    "window_start",
    "window_end",
    "ticker",
    "open",
    "high",
    "low",
    "close",
    "volume",
)
LOG_POSITION_FIELDS = ("partition_id", "log_offset")

TRADE_SCHEMA = (
    "timestamp timestamp, ticker string, price double, size bigint, exchange string"
)
NEWS_SCHEMA = (
    "source string, headline string, sentiment_score float, created_at timestamp"
)
POSITION_SCHEMA = "partition_id bigint, log_offset bigint"

TICK_SCHEMA = f"seq bigint, {TRADE_SCHEMA}, received_at timestamp"
STORED_TRADE_SCHEMA = f"{TRADE_SCHEMA}, processed_at timestamp"
RECORD_SCHEMA = f"{POSITION_SCHEMA}, appended_at timestamp, value binary"
SOURCE_POSITION_SCHEMA = "source_partition bigint, source_offset bigint"
FEED_MESSAGE_SCHEMA = "msg_id bigint, received_at timestamp, payload string"
HEADLINE_SCHEMA = f"news_id bigint, {NEWS_SCHEMA}"
INSTRUMENT_SCHEMA = "ticker string, base_code string, is_active boolean"
CANDLE_SCHEMA = (
    "window_start timestamp, window_end timestamp, ticker string, "
    "open double, high double, low double, close double, volume bigint"
)
