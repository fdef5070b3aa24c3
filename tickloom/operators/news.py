"""Match news headlines to the instruments they mention and measure the subsequent price reaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import interval_start, micros, add_micros, utc_day
from tickloom.functions.columns import ascii_upper, ascii_words, explode_salts, salt
from tickloom.operators.bars import build_time_bars
from tickloom.operators.series import assign_range_blocks, with_preceding_aggregates
from tickloom.sources.scratch import ScratchDir, materialize


def valid_sentiment_score() -> Column:
    """Return the publisher's sentiment score if it is between -1 and 1, otherwise null."""
    score = F.col("sentiment_score").cast("double")
    return F.when(score.between(-1, 1), score)


def extract_ticker_mentions(headlines: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return one row per news item and instrument whose base code or ticker is a word in the headline.

    Words are runs of ASCII letters and digits, matched case-insensitively. There is no shuffle or
    state beyond the join, so ``headlines`` may be a streaming DataFrame.
    """
    code = ascii_upper("base_code")
    symbol_lookup = instruments.select(
        "ticker",
        code.alias("code"),
        F.explode(F.array_distinct(F.array(code, ascii_upper("ticker")))).alias("word"),
    )
    is_preferred_match = (F.col("word") == F.col("code")) | ~F.array_contains(
        "words", F.col("code")
    )
    # Use explode_outer so Spark does not infer a filter and push it below a stream's watermark.
    return (
        headlines.withColumn("words", F.array_distinct(ascii_words("headline")))
        .withColumn("word", F.explode_outer("words"))
        .join(symbol_lookup, "word")
        .filter(is_preferred_match)
        .select(*headlines.columns, "ticker")
    )


def compute_daily_sentiment(headlines: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate headline counts, distinct sources and sentiment scores per ticker and day."""
    return (
        extract_ticker_mentions(headlines, instruments)
        .groupBy("ticker", utc_day("created_at").alias("day"))
        .agg(
            F.count("*").alias("headlines"),
            F.count_distinct("source").alias("sources"),
            F.count(valid_sentiment_score()).alias("scored"),
            F.count_if(valid_sentiment_score() < 0).alias("negative"),
            F.avg(valid_sentiment_score()).alias("mean_score"),
        )
    )


def compute_price_reaction(
    headlines: DataFrame,
    instruments: DataFrame,
    trades: DataFrame,
    horizon: str = "15 minutes",
) -> DataFrame:
    """Return the last price before each mention, and the last price and volume in the ``horizon`` after it.

    A range join of headlines to trades would fan out rows. Instead, an as-of join looks up the
    last price and cumulative volume at the start and end of each horizon.
    """
    mentions = extract_ticker_mentions(headlines, instruments).select(
        "news_id", "ticker", "sentiment_score", "created_at"
    )
    mentions = materialize(mentions.withColumn("salt", salt("news_id")))
    join_keys = ["ticker", "created_at", "salt"]
    is_end = F.col("is_end")
    lookup_times = (
        mentions.select(*join_keys)
        .distinct()
        .withColumn("is_end", F.explode(F.lit([False, True])))
        .withColumn(
            "at", add_micros("created_at", F.when(is_end, micros(horizon)).otherwise(0))
        )
    )

    def boundary_value(value: Column, at_end: bool) -> Column:
        return F.max(F.when(is_end == at_end, value))

    volume_after = boundary_value(F.col("volume_to_date"), True) - boundary_value(
        F.col("volume_to_date"), False
    )
    reactions = (
        join_trades_as_of(lookup_times, trades)
        .groupBy(*join_keys)
        .agg(
            boundary_value(F.col("last_price"), False).alias("price_before"),
            F.when(volume_after > 0, boundary_value(F.col("last_price"), True)).alias(
                "price_after"
            ),
            volume_after.alias("volume_after"),
        )
    )
    return mentions.join(reactions, join_keys).select(
        "news_id",
        "ticker",
        "sentiment_score",
        "price_before",
        "price_after",
        "volume_after",
        (F.col("price_after") / F.col("price_before")).alias("ratio"),
    )


def join_trades_as_of(lookup_times: DataFrame, trades: DataFrame) -> DataFrame:
    """Add ``last_price`` and ``volume_to_date`` for each row's ticker as of its ``at`` timestamp, inclusive.

    Trades are pre-aggregated to one row per second, then merged with the lookup times in time
    order. Only seconds with a lookup time strictly inside them keep full timestamp resolution.
    """
    # Shift back one microsecond so a trade on a second boundary falls in the second ending there.
    shifted_trades = trades.withColumn("timestamp", add_micros("timestamp", -1))
    second = interval_start("at", "1 second")
    split_seconds = (
        lookup_times.filter(F.col("at") != second)
        .select("ticker", second.alias("second"))
        .distinct()
    )
    split_seconds = materialize(
        split_seconds.select(
            "*", explode_salts().alias("salt"), F.lit(True).alias("cut")
        )
    )
    shifted_trades = shifted_trades.withColumns(
        {"second": interval_start("timestamp", "1 second"), "salt": salt("seq")}
    )
    shifted_trades = shifted_trades.join(
        split_seconds, ["ticker", "second", "salt"], "left"
    )

    keyed_trades = shifted_trades.withColumn(
        "instant", F.when(F.col("cut"), add_micros("timestamp", 1))
    )
    bars = build_time_bars(keyed_trades, "1 second", by=["instant"]).select(
        "ticker",
        F.coalesce("instant", add_micros("bar_start", micros("1 second"))).alias("at"),
        "close",
        "volume",
    )
    timeline = bars.withColumn("asked", F.lit(False)).unionByName(
        lookup_times.withColumn("asked", F.lit(True)), allowMissingColumns=True
    )
    timeline = assign_range_blocks(
        timeline, ["ticker"], ["at", "asked"], ScratchDir(trades.sparkSession)
    )
    bar_close = F.when(~F.col("asked"), F.struct("at", "close"))
    return (
        with_preceding_aggregates(
            timeline,
            ["ticker"],
            ["at", "asked"],
            last=(F.max, bar_close),
            before=(F.sum, F.col("volume")),
        )
        .filter("asked")
        .withColumns(
            {
                "last_price": F.col("last.close"),
                "volume_to_date": F.coalesce("before", F.lit(0)),
            }
        )
        .select(*lookup_times.columns, "last_price", "volume_to_date")
    )
