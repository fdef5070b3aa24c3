"""Named queries on the exchange feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.clock import utc_day
from tickloom.operators import feed, impact, records
from tickloom.plans import sql_parts as sql
from tickloom.sources import datasets
from tickloom.sources.topics import FolderTopic
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import progress
from tickloom.streaming.feed import start_feed
from tickloom.streaming.platform import run_platform
from tickloom.streaming.runner import AVAILABLE_NOW


def feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw feed message into a trade, or report its rejection reason in ``status``."""
    messages = datasets.read(spark, data_dir, "feed_messages")
    return feed.normalize(messages).select("msg_id", "status", *schemas.TRADE_FIELDS)


FEED_NORMALIZE_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT msg_id, messages.status, make_timestamp(good.us) AS "timestamp", good.ticker, good.price, good.size,
    CASE WHEN good.status = 'ok' THEN 'BINANCE' END AS exchange
FROM messages LEFT JOIN good USING (msg_id)
"""


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed job and decode the trades it published to the topic."""
    warehouse = Warehouse.scratch(spark)
    topic = FolderTopic(spark, warehouse.path("topics", "trades"))
    messages = datasets.read_stream(spark, data_dir, "feed_messages")
    checkpoint = warehouse.checkpoint("feed")
    start_feed(
        messages, topic, warehouse.rejected_messages, checkpoint, trigger=AVAILABLE_NOW
    ).awaitTermination()
    published = records.decode_trades(topic.read(), strict=True)
    return published.select(*schemas.TRADE_FIELDS, F.hex("value").alias("value_hex"))


FEED_TO_TOPIC_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT make_timestamp(us) AS "timestamp", ticker, price, size, exchange, {sql.TRADE_HEX} AS value_hex
FROM (SELECT *, 'BINANCE' AS exchange FROM good)
"""


def feed_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed, ingest and candle jobs together and summarize the three output tables per day and ticker."""
    warehouse = Warehouse.scratch(spark)
    topic = FolderTopic(spark, warehouse.path("topics", "trades"))
    run_platform(
        datasets.read_stream(spark, data_dir, "feed_messages"),
        topic,
        warehouse,
        trigger=AVAILABLE_NOW,
    )

    candles = warehouse.candles.rows().select(
        utc_day("window_start").alias("day"),
        "ticker",
        F.col("volume").alias("size"),
        F.col("high").alias("price"),
    )
    combined = candles.withColumn("destination", F.lit("market_candles"))
    for table in (warehouse.trades, warehouse.dead_letters):
        combined = combined.unionByName(
            table.read().select(
                *candles.columns, F.lit(table.short_name).alias("destination")
            )
        )
    return combined.groupBy("destination", "day", "ticker").agg(
        F.count("*").alias("row_count"),
        F.sum("size").alias("total_size"),
        F.max("price").alias("max_price"),
    )


FEED_TO_TABLES_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.routed("good", "received_us")}, stored AS (
    SELECT destination, us, ticker, size, price FROM routed
    UNION ALL
    SELECT 'market_candles', start_us, ticker, sum(size), max(price) FROM {sql.explode_windows("good")}
    WHERE start_us + {sql.MINUTE} <= (SELECT max(us) FROM good) - {2 * sql.MINUTE}
    GROUP BY start_us, ticker
)
SELECT destination, {sql.day_of("us")} AS day, ticker, count(*) AS row_count,
    CAST(sum(size) AS BIGINT) AS total_size, max(price) AS max_price
FROM stored GROUP BY ALL
"""


def stream_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed, ingest and candle jobs together and sum each job's micro-batch metrics."""
    warehouse = Warehouse.scratch(spark)
    topic = FolderTopic(spark, warehouse.path("topics", "trades"))
    with progress.recording_progress(warehouse.job_progress):
        run_platform(
            datasets.read_stream(spark, data_dir, "feed_messages"),
            topic,
            warehouse,
            trigger=AVAILABLE_NOW,
        )
    return progress.totals(warehouse.job_progress)


STREAM_JOB_METRICS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT 'feed' AS job, unnest(['messages', 'rejected']) AS metric,
    unnest([count(*), count(*) FILTER (status <> 'ok')]) AS total
FROM messages HAVING count(*) > 0
UNION ALL
SELECT 'ingest', unnest(['records', 'undecodable', 'dropped']), unnest([count(*), 0, count(*) FILTER (NOT {sql.PASSES_SANITY_FILTER})])
FROM good HAVING count(*) > 0
UNION ALL
SELECT 'candles', 'trades', count(*) FROM good HAVING count(*) > 0
"""


def feed_trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the exchange's trade ID sequence so that the missing trades can be backfilled."""
    return feed.find_trade_number_gaps(datasets.read(spark, data_dir, "feed_messages"))


FEED_TRADE_ID_GAPS_SQL = f"""
WITH {sql.MESSAGES_CTE}, seen AS (
    SELECT ticker, trade_number, min(us) AS us FROM good WHERE trade_number IS NOT NULL GROUP BY ALL
)
SELECT ticker, lag(trade_number) OVER w + 1 AS first_missing, trade_number - 1 AS last_missing,
    trade_number - lag(trade_number) OVER w - 1 AS missing,
    make_timestamp(lag(us) OVER w) AS before_at, make_timestamp(us) AS after_at
FROM seen WINDOW w AS (PARTITION BY ticker ORDER BY trade_number) QUALIFY missing > 0
"""


def feed_truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the trades and quantity lost when the feed truncates quantities to integers."""
    return feed.compute_truncation_loss(datasets.read(spark, data_dir, "feed_messages"))


FEED_TRUNCATION_LOSS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT ticker, {sql.day_of("us")} AS day, count(*) AS trades, count(*) FILTER (good.quantity < 1) AS zeroed,
    sum(good.quantity) AS quantity, CAST(sum(size) AS BIGINT) AS kept_size,
    sum(size) / sum(good.quantity) AS kept_share,
    sum(if(good.quantity < 1, price * good.quantity, 0)) AS zeroed_turnover
FROM good WHERE price > 0 AND good.quantity > 0 GROUP BY ALL
"""


def order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare buyer-initiated and seller-initiated order flow per ticker and minute."""
    return feed.order_flow(datasets.read(spark, data_dir, "feed_messages"))


ORDER_FLOW_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT ticker, make_timestamp({sql.floor_to("us", sql.MINUTE)}) AS minute_start,
    count(*) FILTER (NOT seller_started) AS buys, count(*) FILTER (seller_started) AS sells,
    sum(if(seller_started, 0, quantity)) AS buy_quantity, sum(if(seller_started, quantity, 0)) AS sell_quantity,
    sum(if(seller_started, 0, quantity)) / sum(quantity) AS buy_share
FROM good WHERE price > 0 AND quantity > 0 AND seller_started IS NOT NULL GROUP BY ALL
"""


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute markouts (price moves in the aggressor's favour) at horizons from one second to five minutes."""
    return impact.compute_markouts(
        feed.get_trades_with_side(datasets.read(spark, data_dir, "feed_messages"))
    )


TRADE_MARKOUTS_SQL = f"""
WITH {sql.MESSAGES_CTE}, sided AS (
    SELECT * FROM good WHERE seller_started IS NOT NULL AND quantity > 0 AND NOT {sql.IS_INVALID_PRICE}
), targets AS (
    SELECT *, us + horizon_seconds * {sql.SECOND}::BIGINT AS target_us
    FROM (SELECT *, unnest([1, 10, 60, 300]) AS horizon_seconds FROM sided)
    WHERE target_us <= (SELECT max(us) FROM sided)
), marked AS (
    SELECT t.*, 10000 * ln(p.later / t.price) * if(seller_started, -1, 1) AS markout
    FROM targets t ASOF JOIN (SELECT ticker, us, arg_max(price, msg_id) AS later FROM sided GROUP BY ALL) p
        ON t.ticker = p.ticker AND t.target_us >= p.us
)
SELECT ticker, {sql.day_of("us")} AS day, horizon_seconds, count(*) AS trades,
    count(*) FILTER (markout > 0) AS gained, count(*) FILTER (markout < 0) AS lost, avg(markout) AS mean_bps
FROM marked GROUP BY ALL
"""
