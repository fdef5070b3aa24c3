"""Builders for small test inputs. All data is synthetic, including the malformed records."""

from __future__ import annotations

import json
import math
import random
import struct
from datetime import datetime, timedelta

from tickloom import schemas
from tickloom.sources import datasets

EPOCH = datetime(1970, 1, 1)
START = datetime(2025, 3, 5)
NAN, INF = float("nan"), float("inf")


def at(seconds: float, start: datetime = START) -> datetime:
    return start + timedelta(seconds=seconds)


def to_epoch_micros(timestamp: datetime | int) -> int:
    """Convert to epoch microseconds. Integers pass through, since ``datetime`` cannot cover the range of a long."""
    return (
        timestamp
        if isinstance(timestamp, int)
        else (timestamp - EPOCH) // timedelta(microseconds=1)
    )


def encode_varint(number: int) -> bytes:
    remaining = (number << 1) ^ (number >> 63)
    encoded = b""
    while remaining > 0x7F:
        encoded += bytes([remaining & 0x7F | 0x80])
        remaining >>= 7
    return encoded + bytes([remaining])


def text(value: str) -> bytes:
    return encode_varint(len(value.encode())) + value.encode()


def encode_trade(
    event_time, ticker="BTCUSDT", price=100.0, size=1, exchange="VENUE", schema_id=263
) -> bytes:
    """Encode a trade with its schema ID header, independently of the library's encoder."""
    body = (
        text(ticker)
        + struct.pack("<d", price)
        + encode_varint(size)
        + text(exchange)
        + encode_varint(to_epoch_micros(event_time))
    )
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def encode_news(event_time, headline="Up", score=None, source="wire") -> bytes:
    encoded_score = b"\x00" if score is None else b"\x02" + struct.pack("<f", score)
    return (
        b"\x00\x00\x00\x01\x08"
        + text(source)
        + text(headline)
        + encoded_score
        + encode_varint(to_epoch_micros(event_time))
    )


def make_tick(
    seq,
    event_time,
    price=100.0,
    size=1,
    ticker="BTCUSDT",
    exchange="VENUE",
    received=None,
) -> tuple:
    return (
        seq,
        event_time,
        ticker,
        price,
        size,
        exchange,
        received or event_time or START,
    )


def ticks(spark, rows):
    return spark.createDataFrame(rows, schemas.TICK_SCHEMA)


def make_trade_message(
    event_time, ticker="BTCUSDT", price="100.5", quantity="2.5", **extra_fields
) -> str:
    return json.dumps(
        {
            "e": "trade",
            "E": to_epoch_micros(event_time) // 1000,
            "s": ticker,
            "p": price,
            "q": quantity,
            **extra_fields,
        }
    )


def generate_random_walk_ticks(
    tickers, steps, spacing_seconds, seed=0, skip=0.2, start=START
) -> list[tuple]:
    """Generate ticks on a time grid with random gaps, with returns correlated through a common market factor."""
    rng, rows = random.Random(seed), []
    prices = {ticker: 10.0 ** rng.randint(-2, 4) for ticker in tickers}
    for step in range(steps):
        market_return = rng.gauss(0, 0.01)
        for index, ticker in enumerate(tickers):
            prices[ticker] *= math.exp(
                market_return * (index % 3) + rng.gauss(0, 0.005)
            )
            if rng.random() >= skip:
                event_time = at(step * spacing_seconds + rng.random(), start)
                rows.append(
                    make_tick(
                        len(rows),
                        event_time,
                        prices[ticker],
                        rng.randint(1, 500),
                        ticker,
                    )
                )
    return rows


class FileStreamFeeder:
    """A file stream source that a test appends to one Parquet file at a time."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.path = str(folder)
        self.schema = schema
        self.count = 0
        folder.mkdir(exist_ok=True)

    def add(self, rows) -> None:
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.mode(
            "append"
        ).parquet(self.path)

    def add_values(self, values, appended_at=START) -> None:
        self.add(
            [
                (0, self.count + index, appended_at, value)
                for index, value in enumerate(values)
            ]
        )
        self.count += len(values)

    def stream(self):
        return datasets.stream_files(self.spark, self.path, self.schema)


def generate_edge_case_datasets(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate every dataset with many ties, boundary values, nulls and duplicates. A third of trades are identical."""
    rng = random.Random(seed)
    symbols = ["BTCUSDT"] * 8 + ["ETHUSDT"] * 4 + ["SOLUSDT", "btc-usdt", "", "币/USDT"]
    venues = ["A", "A", "B", "b", "", "Ö"]

    def random_timestamp():
        base_time = rng.choice(
            [datetime(2025, 3, 6), datetime(2025, 3, 9), datetime(2025, 3, 5, 12)]
        )
        return base_time + timedelta(
            seconds=rng.randint(-90, 90) * 10,
            microseconds=rng.choice([0, 0, 0, 1, -1, 4321]),
        )

    def random_trade():
        if rng.random() < 1 / 3:
            return datetime(2025, 3, 5, 12), "BTCUSDT", 100.0, 7, "A"
        price = rng.choice(
            [94.0, 99.5, 100.0, 100.0, 101.25, 105.0, 120.0] * 6
            + [0.0, -1.0, NAN, INF, 1e-6, 1e6, 2e6]
        )
        size = rng.choice([1, 2, 300, 999, 1000] * 4 + [0, -5, 3_000_000_000])
        return random_timestamp(), rng.choice(symbols), price, size, rng.choice(venues)

    def with_nulls(values):
        return tuple(None if rng.random() < 0.02 else value for value in values)

    def random_arrival_time(event_time):
        return event_time + timedelta(
            seconds=rng.choice([-3, 0, 0, 0, 1, 45, 125, 700, 4000])
        )

    trades = [random_trade() for _ in range(900)]
    sequence_numbers = rng.sample(range(-(2**39), 2**39, 2**29 + 1), len(trades))
    tick_rows = [
        (seq, *with_nulls(row), random_arrival_time(row[0]))
        for seq, row in zip(sequence_numbers, trades)
    ]
    listed_tickers = ["BTCUSDT", "ETHUSDT", "SOLUSDT", "ADAUSDT", "XRPUSDT", "DOTUSDT"]
    for row in generate_random_walk_ticks(
        listed_tickers[3:] + ["UNLISTED", "SOLUSDT"],
        70,
        3600,
        seed,
        0.1,
        datetime(2025, 3, 6, 6),
    ):
        tick_rows.append((2**40 + row[0], *row[1:]))

    def maybe_corrupt(value):
        corrupted = [
            None,
            b"",
            value[:4],
            value[:5],
            value[:-1],
            b"\x01" + value[1:],
            value[:6] + b"\xff" + value[7:],
        ]
        return (
            rng.choice(corrupted)
            if rng.random() < 0.05
            else value + rng.choice([b"", b"", b"\x02x"])
        )

    def to_topic_records(values):
        offsets = rng.sample(
            range(2**20 - len(values), 2**20 + len(values) // 4), len(values)
        )
        return [
            (offset % 2 * 2**33, offset, appended_at, value)
            for offset, (appended_at, value) in zip(offsets, values)
        ]

    def make_payload(trade_id, row):
        extra_fields = rng.choice(
            [{"t": trade_id, "m": trade_id % 3 == 0}] * 6
            + [{"T": trade_id, "M": True}, {"t": "1", "m": 1}]
        )
        message = make_trade_message(
            row[0],
            row[1],
            rng.choice([str(row[2]), "1.5e2", 7]),
            row[3] * 0.75,
            **extra_fields,
        )
        malformed_messages = [
            None,
            "",
            message[:20],
            f"[{message}]",
            message + "}",
            message.replace('"q"', '"Q"'),
            message.replace('"s": "', '"s": 1, "x": "'),
        ]
        return rng.choice(malformed_messages) if rng.random() < 0.05 else message

    headlines = [
        "$btc and BTCUSDT rally",
        "Eth/usdt slips\tas SOL soars",
        "BTCX is no match",
        "",
        "ſol 📈 adausdt",
        "btc btc",
    ]
    scores = [None, NAN, -1.0, 1.0, 1.5, 0.25, -0.5, 0.0]
    news = [
        (
            rng.choice("ab"),
            rng.choice(headlines),
            rng.choice(scores),
            random_timestamp(),
        )
        for _ in range(120)
    ]
    # The latest headline mentions no ticker, but it still advances the news stream's event time.
    news.append(("a", "", None, datetime(2025, 3, 9, 5)))

    def random_candle():
        start = random_timestamp().replace(microsecond=0) + timedelta(
            seconds=rng.choice([0] * 9 + [3])
        )
        end = start + timedelta(seconds=rng.choice([60] * 9 + [300]))
        prices = [rng.choice([1.0, 2.0, 3.0] * 5 + [0.0, NAN, INF]) for _ in range(4)]
        return (
            start,
            end,
            *with_nulls((rng.choice(symbols), *prices, rng.choice([5, 5, 9, 0, -1]))),
        )

    candles = [random_candle() for _ in range(400)]
    dead_letters = [
        (*row, datetime(2025, 3, 9, rng.randint(0, 9)))
        for row in trades[:200] + [random_trade() for _ in range(100)]
    ]
    return {
        "trade_ticks": tick_rows,
        "trade_records": to_topic_records(
            [
                (random_arrival_time(row[0]), maybe_corrupt(encode_trade(*row)))
                for row in trades
            ]
        ),
        "feed_messages": [
            (
                index,
                random_arrival_time(row[0]),
                make_payload(rng.randint(2**20 - 200, 2**20 + 200), row),
            )
            for index, row in enumerate(trades)
        ],
        "dead_letters": dead_letters + dead_letters[:20],
        "stored_candles": candles + candles[:30],
        "news_headlines": [(index, *item) for index, item in enumerate(news)],
        "news_records": to_topic_records(
            [
                (
                    item[3],
                    maybe_corrupt(encode_news(item[3], item[1], item[2], item[0])),
                )
                for item in news
            ]
        ),
        "instruments": [
            (ticker, ticker[:3], ticker != "XRPUSDT") for ticker in listed_tickers
        ]
        + [("BTCEUR", "BTC", True)],
    }


def write_datasets(spark, folder, rows_by_name) -> None:
    """Write each dataset as a directory of several Parquet files."""
    for name, schema in datasets.SCHEMAS.items():
        df = spark.createDataFrame(rows_by_name.get(name, []), schema)
        df.repartition(3).write.parquet(datasets.location(str(folder), name))
