"""Parse exchange JSON messages into trades and build reports on the feed."""

from __future__ import annotations

import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_start, utc_day
from tickloom.functions.columns import evaluate_once, sum_where
from tickloom.operators.gaps import find_sequence_gaps
from tickloom.operators.quality import PRICE_RANGE, RangeRule
from tickloom.operators.records import STATUS_OK, is_ok

DEFAULT_EXCHANGE = "BINANCE"

# Message keys: symbol, price, quantity and event time in milliseconds.
_MESSAGE_SCHEMA = "struct<s: string, p: string, q: string, E: string>"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}])"
# Match key p or q with an unquoted number, and key s or E with an opening quote. Keys may be Unicode-escaped.
_UNQUOTED_AMOUNT_PATTERN = rf'((?:[pq]|\\u007[01])(")\s*+:)\s*+({_JSON_NUMBER_PATTERN})'
_OPENING_QUOTE_PATTERN = r'((?:[sE]|\\u00(?:73|45))"\s*+(:))\s*+"'
_QUOTED_MARKER = ":"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_DECIMAL_PARTS_PATTERN = r"\A([+-]?)(\d*+)\.?(\d*+)[eE]?(.*)"
# Decimals with up to this many digits round-trip through a double without losing precision.
_MAX_EXACT_DIGITS = 15
# Epoch milliseconds of the years 1 to 9999, the range of a Spark timestamp.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def normalize(
    messages: DataFrame, exchange: str = DEFAULT_EXCHANGE, strict: bool = False
) -> DataFrame:
    """Parse each ``payload`` into trade columns and add a ``status`` column.

    ``status`` is ``ok``, ``not_object``, ``missing_key`` or ``bad_value``; the other new columns
    are null unless it is ``ok``. ``size`` is the quantity truncated toward zero, so a trade of less than
    one unit gets size 0; ``quantity`` keeps the fractional part. ``trade_number`` and ``seller_started``
    are optional. With ``strict``, an invalid message fails the job.
    """
    # Each step is evaluated once, which also keeps the generated code small enough to compile.
    message = F.col("_message")
    fields = F.col("_read")
    sentinel = secrets.token_hex(8)
    raw_quantity = message["q"]
    fields_expr = F.struct(
        F.when(message["E"].rlike(r"\A-?\d{1,18}\z"), message["E"])
        .cast("bigint")
        .alias("millis"),
        F.when(
            message["s"].startswith(_QUOTED_MARKER), F.substr(message["s"], F.lit(2))
        ).alias("ticker"),
        _parse_decimal(message["p"]).alias("price"),
        _parse_decimal(raw_quantity).alias("quantity"),
    )
    parsed = (
        messages.withColumn(
            "_parsed",
            evaluate_once(
                _parse_with_sentinels(_preserve_raw_values(F.col("payload")), sentinel)
            ),
        )
        .withColumn(
            "_message",
            evaluate_once(_extract_single_object(F.col("_parsed"), sentinel)),
        )
        .withColumn("_read", evaluate_once(fields_expr))
        .withColumn(
            "size", evaluate_once(_truncate_quantity(raw_quantity, fields["quantity"]))
        )
    )

    is_valid = (
        fields["ticker"].isNotNull()
        & fields["millis"].between(*_MILLIS_RANGE)
        & (F.abs(fields["price"]) < float("inf"))
        & F.isnotnull("size")
    )
    has_keys = reduce(and_, (message[key].isNotNull() for key in "spqE"))
    error = (
        F.when(message.isNull(), "not_object")
        .when(~has_keys, "missing_key")
        .otherwise("bad_value")
    )
    if strict:
        error = F.raise_error(F.concat_ws(" ", F.lit("bad message:"), error, "msg_id"))
    trade_cols = {
        "timestamp": F.timestamp_millis(fields["millis"]),
        "ticker": fields["ticker"],
        "price": fields["price"],
        "size": F.col("size"),
        "exchange": F.lit(exchange),
        "quantity": fields["quantity"],
        "trade_number": _parse_optional_field("t", "bigint"),
        "seller_started": _parse_optional_field("m", "boolean"),
    }
    return parsed.withColumn(
        "status", evaluate_once(F.when(is_valid, STATUS_OK).otherwise(error))
    ).select(
        *messages.columns,
        "status",
        *(F.when(is_ok(), value).alias(name) for name, value in trade_cols.items()),
    )


def compute_truncation_loss(messages: DataFrame) -> DataFrame:
    """Compute the trades and quantity lost by truncating quantities to whole units, per ticker and day."""
    is_zero_size = F.col("size") == 0
    return (
        _get_valid_trades(messages)
        .groupBy("ticker", utc_day("timestamp").alias("day"))
        .agg(
            F.count("*").alias("trades"),
            F.count_if(is_zero_size).alias("zeroed"),
            F.sum("quantity").alias("quantity"),
            F.sum("size").alias("kept_size"),
            (F.sum("size") / F.sum("quantity")).alias("kept_share"),
            sum_where(is_zero_size, F.col("price") * F.col("quantity")).alias(
                "zeroed_turnover"
            ),
        )
    )


def order_flow(messages: DataFrame) -> DataFrame:
    """Aggregate buyer- and seller-initiated trade counts and quantities per ticker and minute."""
    is_sell = F.col("seller_started")
    buy_quantity = F.col("buy_quantity")
    sell_quantity = F.col("sell_quantity")
    return (
        _with_side(_get_valid_trades(messages))
        .groupBy(
            "ticker", interval_start("timestamp", "1 minute").alias("minute_start")
        )
        .agg(
            F.count_if(~is_sell).alias("buys"),
            F.count_if(is_sell).alias("sells"),
            sum_where(~is_sell, F.col("quantity")).alias("buy_quantity"),
            sum_where(is_sell, F.col("quantity")).alias("sell_quantity"),
        )
        .withColumn("buy_share", buy_quantity / (buy_quantity + sell_quantity))
    )


def find_trade_number_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of exchange trade numbers that are missing from each ticker's valid messages."""
    trade_numbers = (
        normalize(messages)
        .withColumn("trade_number", evaluate_once(F.col("trade_number")))
        .filter(F.col("trade_number").isNotNull())
        .groupBy("ticker", "trade_number")
        .agg(F.min("timestamp").alias("timestamp"))
    )
    return find_sequence_gaps(trade_numbers, "ticker", "trade_number", "timestamp")


def get_trades_with_side(
    messages: DataFrame, price_range: RangeRule = PRICE_RANGE
) -> DataFrame:
    """Return trades with a positive quantity, a price within ``price_range`` and a known aggressor side."""
    return _with_side(
        _get_valid_trades(messages).filter(
            F.col("price").between(price_range.low, price_range.high)
        )
    )


def _with_side(trades: DataFrame) -> DataFrame:
    side = F.col("seller_started")
    return trades.withColumn("seller_started", evaluate_once(side)).filter(
        side.isNotNull()
    )


def _get_valid_trades(messages: DataFrame) -> DataFrame:
    return normalize(messages).filter("price > 0 AND quantity > 0")


def _preserve_raw_values(payload: Column) -> Column:
    """Rewrite a payload so that its values can be parsed as strings without losing information.

    Spark would convert an unquoted number through a double, so amounts are quoted. It also parses 12 and "12"
    identically, so a quoted symbol or event time is prefixed with a marker. Quotes inside a JSON string are always
    escaped, so both patterns match only after a key, and neither changes whether a payload is valid JSON.
    """
    # Apply both rewrites in one pass: an amount reuses its key's closing quote, and the marker is the key's colon.
    return F.regexp_replace(
        payload,
        f'"(?:{_UNQUOTED_AMOUNT_PATTERN}|{_OPENING_QUOTE_PATTERN})',
        '"$1$4"$3$2$5',
    )


def _parse_with_sentinels(payload: Column, sentinel: str) -> Column:
    """Parse a payload between two unguessable sentinel objects, since Spark ignores content after a JSON value."""
    sentinel_json = f'{{"p":"{sentinel}"}}'
    wrapped = F.concat(
        F.lit(f'{{"values":[{sentinel_json},'), payload, F.lit(f",{sentinel_json}]}}")
    )
    return F.from_json(
        wrapped,
        f"values array<{_MESSAGE_SCHEMA}>, malformed string",
        _STRICT_JSON_OPTIONS,
    )


def _extract_single_object(parsed: Column, sentinel: str) -> Column:
    before, message, after = (F.get(parsed["values"], index) for index in range(3))
    return F.when(
        parsed["malformed"].isNull()
        & (before["p"] == sentinel)
        & (after["p"] == sentinel),
        message,
    )


def _parse_optional_field(key: str, spark_type: str) -> Column:
    """Parse an optional key separately, so it cannot invalidate the message and is only evaluated if selected."""
    wrapped = F.array(F.from_json("payload", f"{key} variant")[key])
    return F.transform(wrapped, lambda value: _parse_typed_value(value, spark_type))[0]


def _parse_typed_value(value: Column, spark_type: str) -> Column:
    """Cast a JSON variant to ``spark_type`` if it already has that type, otherwise return null."""
    return F.when(
        F.schema_of_variant(value) == spark_type.upper(), value.cast(spark_type)
    )


def _parse_decimal(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text).cast("double")


def _truncate_quantity(text: Column, quantity: Column) -> Column:
    """Truncate a quantity toward zero, using its raw text when the double may have been rounded."""
    sign, integer, fraction, exponent = (
        F.regexp_extract(text, _DECIMAL_PARTS_PATTERN, group) for group in range(1, 5)
    )
    point_pos = F.length(integer) + F.coalesce(exponent.try_cast("int"), F.lit(0))
    truncated = F.concat(
        sign,
        F.lit("0"),
        F.rpad(F.concat(integer, fraction), F.greatest(point_pos, F.lit(0)), "0"),
    )
    magnitude = F.abs(quantity)
    is_safe_cast = (magnitude < 0.5) | (
        (F.length(text) <= _MAX_EXACT_DIGITS) & (magnitude < 10.0**_MAX_EXACT_DIGITS)
    )
    return F.when(is_safe_cast, quantity.cast("bigint")).when(
        magnitude <= 2.0**63, truncated.try_cast("bigint")
    )
