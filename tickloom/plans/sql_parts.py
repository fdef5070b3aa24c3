"""DuckDB SQL fragments shared by the named queries.

Timestamps are handled as epoch microseconds so that no statement depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_epoch_micros(dt: datetime) -> int:
    return int(dt.timestamp()) * SECOND + dt.microsecond


def floor_to(micros: str, interval: int | str) -> str:
    return f"({micros} - (({micros}) % {interval} + {interval}) % {interval})"


def day_of(micros: str) -> str:
    return f"CAST(make_timestamp({micros}) AS DATE)"


def ohlcv(order_by: str = "us, seq") -> str:
    return f"""first(price ORDER BY {order_by}) AS "open", max(price) AS high, min(price) AS low,
        last(price ORDER BY {order_by}) AS "close", CAST(sum(size) AS BIGINT) AS volume"""


def explode_windows(relation: str) -> str:
    """Explode each row of ``relation`` into one row per one-minute sliding window containing it, adding ``start_us``."""
    window_starts = f"unnest(list_transform(range(6), lambda back: {floor_to('us', 10 * SECOND)} - back * {10 * SECOND}))"
    return f"(SELECT *, {window_starts} AS start_us FROM {relation})"


WINDOW_BOUNDS = f"make_timestamp(start_us) AS window_start, make_timestamp(start_us + {MINUTE}) AS window_end"
LOG_ORDER = "us, partition_id, log_offset"
PASSES_SANITY_FILTER = (
    "coalesce(ticker IS NOT NULL AND (price > 0 OR isnan(price)) AND size > 0, false)"
)
IS_INVALID_PRICE = "(isnan(price) OR price < 0.00001 OR price > 1000000)"
IS_INVALID_TICKER = "(ticker NOT IN ('BTCUSDT', 'ETHUSDT'))"

TICKS_CTE = """ticks AS (
    SELECT seq, epoch_us("timestamp") AS us, ticker, price, size, exchange, epoch_us(received_at) AS received_us
    FROM trade_ticks
)"""

USABLE_CTE = f"""{TICKS_CTE}, usable AS (
    SELECT * FROM ticks WHERE ticker IS NOT NULL AND us IS NOT NULL AND price > 0 AND isfinite(price) AND size > 0
)"""


def bars_cte(interval: int) -> str:
    return f"""{USABLE_CTE}, bars AS (
    SELECT ticker, {floor_to("us", interval)} AS bar_us, {ohlcv()}, count(*) AS trades FROM usable GROUP BY ALL
)"""


HOURLY_RETURNS_CTE = f"""{bars_cte(HOUR)}, hourly_returns AS (
    SELECT now.ticker, now.bar_us, ln(now.close / earlier.close) AS log_return
    FROM bars now JOIN bars earlier ON now.ticker = earlier.ticker AND now.bar_us = earlier.bar_us + {HOUR}
)"""

ASCII_UPPERCASE_ARGS = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

MENTIONS_CTE = f"""worded AS (
    SELECT *, regexp_extract_all(translate(headline, {ASCII_UPPERCASE_ARGS}), '[A-Z0-9]+') AS words FROM news_headlines
), mentions AS (
    SELECT news_id, ticker, source, sentiment_score, epoch_us(created_at) AS created_us,
        CASE WHEN NOT isnan(sentiment_score) AND sentiment_score BETWEEN -1 AND 1
            THEN CAST(sentiment_score AS DOUBLE) END AS score
    FROM worded JOIN instruments
        ON list_has_any(words, [translate(base_code, {ASCII_UPPERCASE_ARGS}), translate(ticker, {ASCII_UPPERCASE_ARGS})])
)"""

_DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"

MESSAGES_CTE = f"""objects AS (
    SELECT msg_id, epoch_us(received_at) AS received_us,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM feed_messages
), fields AS (
    SELECT *,
        CASE WHEN json_type(body, '$.s') = 'VARCHAR' THEN body ->> '$.s' END AS ticker,
        CASE WHEN json_type(body, '$.E') LIKE '%BIGINT' THEN TRY_CAST(body ->> '$.E' AS BIGINT) END AS millis,
        CASE WHEN regexp_full_match(body ->> '$.p', {_DECIMAL_PATTERN}) THEN TRY_CAST(body ->> '$.p' AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(body ->> '$.q', {_DECIMAL_PATTERN}) THEN TRY_CAST(body ->> '$.q' AS DOUBLE) END AS quantity,
        CASE WHEN json_type(body, '$.t') LIKE '%BIGINT' THEN TRY_CAST(body ->> '$.t' AS BIGINT) END AS trade_number,
        CASE WHEN json_type(body, '$.m') = 'BOOLEAN' THEN (body ->> '$.m') = 'true' END AS seller_started
    FROM objects
), messages AS (
    SELECT *, TRY_CAST(trunc(quantity) AS BIGINT) AS size, TRY(millis * 1000) AS us,
        CASE WHEN body IS NULL THEN 'not_object'
            WHEN list_count(body ->> ['$.s', '$.p', '$.q', '$.E']) < 4 THEN 'missing_key'
            WHEN ticker IS NOT NULL AND us IS NOT NULL AND isfinite(price) AND size IS NOT NULL THEN 'ok'
            ELSE 'bad_value' END AS status
    FROM fields
), good AS (SELECT * FROM messages WHERE status = 'ok')"""

IS_FRAMED = (
    "coalesce(octet_length(value) >= 5 AND starts_with(hex(value), '00'), false)"
)
SCHEMA_ID = (
    f"CASE WHEN {IS_FRAMED} THEN CAST('0x' || substr(hex(value), 3, 8) AS BIGINT) END"
)


def _reverse_hex_bytes(hex_expr: str) -> str:
    return f"array_to_string(list_reverse(regexp_extract_all({hex_expr}, '..')), '')"


def _read_long(relation: str, column: str) -> str:
    """Consume a zigzag varint from the hex string column ``rest``. If the read fails, ``rest`` is null."""
    return f"""(
        SELECT * EXCLUDE (rest, digits, zigzag),
            TRY_CAST(if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS BIGINT) AS {column},
            CASE WHEN zigzag < 18446744073709551616 THEN substr(rest, length(digits) + 1) END AS rest
        FROM (
            SELECT *, list_sum(list_transform(range(length(digits) // 2),
                lambda i: CAST(CAST('0x' || substr(digits, 2 * i + 1, 2) AS INT) & 127 AS HUGEINT) << (7 * i)))
                    AS zigzag
            FROM (SELECT *, regexp_extract(rest, '^([89A-F].){{0,9}}[0-7].') AS digits FROM {relation})
        ))"""


def _read_bytes(relation: str, column: str, num_bytes: str, decode_expr: str) -> str:
    """Consume ``num_bytes`` bytes from ``rest`` and decode their hex ``digits`` with ``decode_expr``."""
    return f"""(
        SELECT * EXCLUDE (rest, digits),
            CASE WHEN {column} IS NOT NULL OR digits = '' THEN substr(rest, length(digits) + 1) END AS rest
        FROM (
            SELECT *, TRY({decode_expr}) AS {column}
            FROM (SELECT *, CASE WHEN {num_bytes} BETWEEN 0 AND length(rest) // 2
                THEN substr(rest, 1, 2 * {num_bytes}) END AS digits FROM {relation})
        ))"""


def _read_text(relation: str, column: str) -> str:
    return _read_bytes(
        _read_long(relation, f"{column}_bytes"),
        column,
        f"{column}_bytes",
        "decode(unhex(digits))",
    )


def _read_float(relation: str, column: str, num_bytes: str, sql_type: str) -> str:
    float_expr = (
        f"CAST(CAST(unhex({_reverse_hex_bytes('digits')}) AS BIT) AS {sql_type})"
    )
    return _read_bytes(
        relation, column, num_bytes, f"CASE WHEN digits <> '' THEN {float_expr} END"
    )


def _select_record_bodies(table: str) -> str:
    return f"""(
        SELECT partition_id, log_offset, epoch_us(appended_at) AS appended_us, value IS NULL AS is_null,
            {SCHEMA_ID} AS schema_id, CASE WHEN {IS_FRAMED} THEN substr(hex(value), 11) END AS rest
        FROM {table})"""


_TRADE_BODY = _read_float(
    _read_text(_select_record_bodies("trade_records"), "ticker"), "price", "8", "DOUBLE"
)
_TRADE_BODY = _read_long(_read_text(_read_long(_TRADE_BODY, "size"), "exchange"), "us")

DECODED_CTE = f"""records AS MATERIALIZED (SELECT *, rest IS NOT NULL AS decodes FROM {_TRADE_BODY}),
decoded AS (SELECT * FROM records WHERE decodes)"""

_SEGMENT = _read_text(
    f"(SELECT * FROM {_read_long('decoded', 'branch')} WHERE branch = 1)", "segment"
)
SEGMENTED_CTE = f"""segmented AS (
    SELECT * FROM {_read_long("decoded", "branch")} WHERE branch = 0
    UNION ALL BY NAME SELECT * FROM {_SEGMENT} WHERE rest IS NOT NULL
)"""

_NEWS_BODY = _read_long(
    _read_text(_read_text(_select_record_bodies("news_records"), "source"), "headline"),
    "branch",
)
_NEWS_BODY = _read_float(
    _NEWS_BODY,
    "sentiment_score",
    "(CASE branch WHEN 0 THEN 0 WHEN 1 THEN 4 END)",
    "FLOAT",
)

DECODED_NEWS_CTE = f"decoded_news AS (SELECT * FROM {_read_long(_NEWS_BODY, 'us')} WHERE rest IS NOT NULL)"


def routed(relation: str, arrival_col: str) -> str:
    """Build a CTE of the rows that pass the sanity filter, each with the ``destination`` of its ten-second batch."""
    return f"""routed AS (
    SELECT *, {floor_to(arrival_col, 10 * SECOND)} AS batch_us,
        if(bool_or({IS_INVALID_PRICE} OR {IS_INVALID_TICKER}) OVER (PARTITION BY {floor_to(arrival_col, 10 * SECOND)}),
            'dead_letter_trades', 'market_trades') AS destination
    FROM {relation} WHERE {PASSES_SANITY_FILTER}
)"""


def encode_long_hex(expr: str) -> str:
    zigzag = (
        f"if({expr} < 0, -2 * CAST({expr} AS HUGEINT) - 1, 2 * CAST({expr} AS HUGEINT))"
    )
    shifted = f"list_filter(list_transform(range(10), lambda i: {zigzag} >> (7 * i)), lambda rest, i: i = 1 OR rest > 0)"
    hex_bytes = f"list_transform({shifted}, lambda rest: printf('%02X', CAST(rest % 128 AS INT) + if(rest > 127, 128, 0)))"
    return f"CASE WHEN {expr} IS NOT NULL THEN array_to_string({hex_bytes}, '') END"


def encode_text_hex(expr: str) -> str:
    return f"{encode_long_hex(f'strlen({expr})')} || hex({expr})"


def encode_float_hex(expr: str, sql_type: str) -> str:
    canonical = f"if(isnan({expr}), CAST('nan' AS {sql_type}), {expr})"
    return _reverse_hex_bytes(f"hex(CAST(CAST({canonical} AS BIT) AS BLOB))")


TRADE_HEX = " || ".join(
    [
        "'0000000107'",
        encode_text_hex("ticker"),
        encode_float_hex("price", "DOUBLE"),
        encode_long_hex("size"),
        encode_text_hex("exchange"),
        encode_long_hex("us"),
    ]
)
