"""Tests for parsing exchange messages. All payloads are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from tests.builders import START, make_trade_message
from tickloom import schemas
from tickloom.operators import feed


def messages(spark, payloads):
    return spark.createDataFrame(
        [(msg_id, START, payload) for msg_id, payload in enumerate(payloads)],
        schemas.FEED_MESSAGE_SCHEMA,
    )


def payload(s='"X"', p='"1"', q='"1"', E="1000", extra=""):
    return f'{{"s":{s},"p":{p},"q":{q},"E":{E}{extra}}}'


def test_parses_message_into_trade(spark):
    raw_json = '{"e":"trade","E":1704067205123,"s":"BTC\\u00c9 ","p":"42000.50","q":"3.9","t":7,"T":8,"m":false,"M":true}'
    row = feed.normalize(messages(spark, [raw_json]), exchange="VENUE").first()
    assert row[3:] == (
        "ok",
        datetime(2024, 1, 1, 0, 0, 5, 123000),
        "BTCÉ ",
        42000.5,
        3,
        "VENUE",
        3.9,
        7,
        False,
    )


def test_assigns_first_matching_status(spark):
    valid = payload()
    payloads_by_status = {
        "not_object": [
            *(
                None,
                "",
                " ",
                "null",
                "7",
                '"text"',
                "<html>",
                f"[{valid}]",
                valid[:-1],
                valid.replace('"', "'"),
            ),
            *(
                valid + suffix
                for suffix in ("x", "}", "]", "]}", ",", valid, f",{valid}")
            ),
            *(
                valid + suffix
                for suffix in (
                    '],"ended":true}',
                    '],"x":[1',
                    f'],"values":[{valid},{valid}',
                )
            ),
            *(
                payload(p="NaN"),
                payload(E="01"),
                payload(extra=","),
                payload(extra=',"x":[1,}'),
                payload(s='"\\q"'),
            ),
        ],
        "missing_key": [
            "{}",
            valid.replace('"p"', '"P"'),
            valid.replace('"E"', '"e"'),
            payload(s="null", p='"abc"'),
        ],
        "bad_value": [
            *(payload(s=s) for s in ("5", "true", "{}", '["X"]')),
            *(
                payload(E=E)
                for E in (
                    '"1000"',
                    "1000.0",
                    "1e3",
                    "true",
                    "9223372036854775807",
                    "1" + "0" * 30,
                )
            ),
            *(
                payload(p=p)
                for p in (
                    '"abc"',
                    '""',
                    '"NaN"',
                    '"Infinity"',
                    '"1e999"',
                    '"1d"',
                    '"0x1p3"',
                    "true",
                    "[1]",
                )
            ),
            *(
                payload(q=q)
                for q in ('"1e19"', '"9223372036854775808"', '"1\\n"', '"1,5"')
            ),
        ],
        "ok": [
            f" \n{valid}\t",
            payload(s='""', p="-1.5E+2", q="1e-999999999", E="-1"),
            payload(extra=',"t":{"a":1,"a":2},"m":{"a":1,"a":2}'),
            payload(
                extra=',"fills":[{"p":null,"s":1,"s":2}],"ended":false,"malformed":"x"'
            ),
        ],
    }
    cases = [
        (raw_json, status)
        for status, payloads in payloads_by_status.items()
        for raw_json in payloads
    ]
    rows = (
        feed.normalize(messages(spark, [raw_json for raw_json, _ in cases]))
        .orderBy("msg_id")
        .collect()
    )
    assert [(row.payload, row.status) for row in rows] == cases
    assert all(
        (row.status == "ok") == (row[field] is not None)
        for row in rows
        for field in schemas.TRADE_FIELDS
    )


def test_truncates_quantities_toward_zero(spark):
    expected_sizes = {
        '"0.75"': 0,
        '"-1.5"': -1,
        "2.999": 2,
        '"1.25e2"': 125,
        '"9007199254740993.9"': 9007199254740993,
    }
    expected_sizes |= {
        '"0.99999999999999999999"': 0,
        "-2.99999999999999999999": -2,
        '"0.0199999999999999999999E+3"': 19,
    }
    expected_sizes |= {
        '"123456789e10"': 1234567890000000000,
        '"99999999999999999999e-20"': 0,
    }
    rows = (
        feed.normalize(messages(spark, [payload(q=q) for q in expected_sizes]))
        .orderBy("msg_id")
        .collect()
    )
    assert [row.size for row in rows] == list(expected_sizes.values())


def test_quoted_and_unquoted_numbers_keep_full_precision(spark):
    numbers = [
        "9.9999999999999999999e-1",
        "9007199254740993e0",
        "-9223372036854775808.9",
        "0.9" + "9" * 1200,
        "-0",
    ]
    numbers += [
        "922337203685477580.79E+1",
        "1" + "0" * 45 + "e-44",
        "12345678901234567891234567890123456789.99e-20",
    ]
    formatters = [
        payload,
        lambda q: payload(q=f'"{q}"'),
        lambda q: f'{{"E":1,"s":"X","p":1, "\\u0071"\n:\t{q} }}',
    ]
    parsed_df = feed.normalize(
        messages(spark, [formatter(q=q) for q in numbers for formatter in formatters])
    ).orderBy("msg_id")
    assert [row.size for row in parsed_df.collect()] == [
        int(Decimal(q)) for q in numbers for _ in formatters
    ]


def test_object_with_duplicate_keys_is_bad_value_in_any_required_field(spark):
    payloads = [payload(**{key: '{"a":1,"a":2}'}) for key in "spqE"]
    assert [
        row.status for row in feed.normalize(messages(spark, payloads)).collect()
    ] == ["bad_value"] * 4


def test_preserves_key_like_strings_and_rejects_malformed_numbers(spark):
    tickers = ['"q":1,', '\\"q":1e3}', '"s":"', ":quoted", "q", "$1"]
    payloads = [
        payload(s=json.dumps(ticker), extra=',"x\\"q":7,"y":{"q":8,"s":"Y"}')
        for ticker in tickers
    ]
    payloads += [payload(q=q) for q in ("01", "1.", ".5", "+1", "1e", "- 1", "1 2")] + [
        payload(E='":1"')
    ]
    rows = feed.normalize(messages(spark, payloads)).orderBy("msg_id").collect()
    assert [(row.ticker, row.size) for row in rows[:6]] == [
        (ticker, 1) for ticker in tickers
    ]
    assert [row.status for row in rows[6:]] == ["not_object"] * 7 + ["bad_value"]


def test_strict_mode_raises_with_status_and_message_id(spark):
    with pytest.raises(PySparkException, match="bad message: missing_key 1"):
        feed.normalize(
            messages(spark, [make_trade_message(START), "{}"]), strict=True
        ).collect()
