"""Command-line interface for the jobs: ``python -m tickloom JOB --help``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.maintenance import (
    candles,
    compaction,
    late_trades,
    publishing,
    retention,
    trades,
)
from tickloom.operators import quality
from tickloom.operators.candles import RESOLUTIONS, SLIDE, WINDOW
from tickloom.operators.feed import DEFAULT_EXCHANGE
from tickloom.plans import get_named_queries
from tickloom.session import get_session
from tickloom.sources.datasets import stream_files
from tickloom.sources.scratch import owning_scratch
from tickloom.sources.topics import (
    START_POSITIONS,
    FolderTopic,
    KafkaTopic,
    StartPosition,
    Topic,
)
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import candle_state, runner
from tickloom.streaming.candles import (
    MAX_LEAD,
    ClockSkewGuard,
    start_candles,
    read_open_candles,
)
from tickloom.streaming.feed import start_feed
from tickloom.streaming.ingest import IngestTables, start_ingest, start_landing
from tickloom.streaming.mirror import start_mirror
from tickloom.streaming.platform import run_platform
from tickloom.streaming.progress import recording_progress

_TABLES = (
    "trades",
    "dead_letters",
    "news",
    "candles",
    "mistimed_trades",
    "ingest_ledger",
    "job_progress",
)


def run_feed(spark: SparkSession, args: Namespace) -> None:
    """Parse landed exchange messages and publish them to a topic as trade records."""
    start_feed(
        stream_files(spark, args.messages, schemas.FEED_MESSAGE_SCHEMA),
        _build_topic(spark, args),
        _build_warehouse(spark, args).rejected_messages,
        _resolve_checkpoint(spark, args),
        schema=args.schema or schemas.TRADE_AVRO_SCHEMA,
        schema_id=args.schema_id or schemas.TRADE_SCHEMA_ID,
        exchange=args.exchange,
        strict=args.strict,
        trigger=args.trigger,
    ).awaitTermination()


def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate each batch from the trade topic and route it to the trade or dead-letter table."""
    start_ingest(
        _subscribe(spark, args),
        IngestTables.of(_build_warehouse(spark, args)),
        _resolve_checkpoint(spark, args),
        schema=args.schema or schemas.TRADE_AVRO_SCHEMA,
        rules=_build_rules(args),
        batch_slot=args.batch_slot,
        whole_slots=args.whole_slots,
        ledger=_build_warehouse(spark, args).ingest_ledger,
        strict=args.strict,
        trigger=args.trigger,
    ).awaitTermination()


def run_candles(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the trade topic into sliding-window candles and append finalized ones to the candle table."""
    start_candles(
        _subscribe(spark, args),
        _build_warehouse(spark, args).candles,
        _resolve_checkpoint(spark, args),
        schema=args.schema or schemas.TRADE_AVRO_SCHEMA,
        window=args.window,
        slide=args.slide,
        delay=args.delay,
        guard=(
            ClockSkewGuard(_build_warehouse(spark, args).mistimed_trades, args.max_lead)
            if args.guard_clocks
            else None
        ),
        state_partitions=args.state_partitions,
        count_state=args.record_progress,
        strict=args.strict,
        trigger=args.trigger,
    ).awaitTermination()


def run_inspect(spark: SparkSession, args: Namespace) -> None:
    """List the open candles in the candle job's checkpoint."""
    checkpoint = args.checkpoint or _build_warehouse(spark, args).checkpoint("candles")
    _write_or_show(read_open_candles(spark, checkpoint, args.batch), args)


def run_handover(spark: SparkSession, args: Namespace) -> None:
    """Migrate a stopped candle job to a new checkpoint, which may use a different number of state partitions."""
    candle_state.migrate_checkpoint(
        FolderTopic(spark, args.topic), args.checkpoint, args.new_checkpoint
    )


def run_repair(spark: SparkSession, args: Namespace) -> None:
    """Repair candles to include the late trades quarantined by the candle job's clock skew guard."""
    warehouse = _build_warehouse(spark, args)
    checkpoint = args.checkpoint or warehouse.checkpoint("candles")
    window_config = candle_state.read_window_config(spark, checkpoint)
    if window_config is None:
        raise ValueError(f"no candle job has run from {checkpoint}")
    actions_df = late_trades.repair_candles(
        FolderTopic(spark, args.topic).read(),
        warehouse.candles,
        ClockSkewGuard(warehouse.mistimed_trades, args.max_lead),
        warehouse.journal("repair"),
        schema=args.schema or schemas.TRADE_AVRO_SCHEMA,
        window=window_config.length,
        slide=window_config.slide,
        since=args.since,
    )
    actions_df.groupBy("action").count().show()


def run_mirror(spark: SparkSession, args: Namespace) -> None:
    """Mirror a topic to a folder topic with a different partition count and contiguous offsets."""
    source = _build_topic(spark, args).subscribe(args.checkpoint, args.start)
    destination = FolderTopic(
        spark, args.destination, partitions=args.destination_partitions
    )
    start_mirror(
        source, destination, args.checkpoint, trigger=args.trigger
    ).awaitTermination()


def run_lag(spark: SparkSession, args: Namespace) -> None:
    """Report a job's consumer lag for each partition of a folder topic."""
    _write_or_show(FolderTopic(spark, args.topic).lag(args.checkpoint), args)


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Run the feed, ingest and candle jobs together."""
    messages_df = stream_files(spark, args.messages, schemas.FEED_MESSAGE_SCHEMA)
    topic = _build_topic(spark, args)
    warehouse = _build_warehouse(spark, args)
    run_platform(
        messages_df,
        topic,
        warehouse,
        rules=_build_rules(args),
        exchange=args.exchange,
        trigger=args.trigger,
    )


def run_news(spark: SparkSession, args: Namespace) -> None:
    """Ingest the news topic into the news table."""
    warehouse = _build_warehouse(spark, args)
    start_landing(
        _subscribe(spark, args),
        warehouse.news,
        warehouse.undecodable_news,
        _resolve_checkpoint(spark, args),
        schema=args.schema or schemas.NEWS_AVRO_SCHEMA,
        strict=args.strict,
        trigger=args.trigger,
    ).awaitTermination()


def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of trades or news items to a topic."""
    schema, schema_id, id_column = {
        "trades": (schemas.TRADE_AVRO_SCHEMA, schemas.TRADE_SCHEMA_ID, "seq"),
        "news": (schemas.NEWS_AVRO_SCHEMA, schemas.NEWS_SCHEMA_ID, "news_id"),
    }[args.kind]
    source_df = spark.read.parquet(args.source)
    topic = _build_topic(spark, args)
    publishing.publish_table(
        source_df, topic, args.schema or schema, args.schema_id or schema_id, id_column
    )


def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load a Parquet table of trades into the trade table."""
    trades.load_trades(
        spark.read.parquet(args.source), _build_warehouse(spark, args).trades
    )


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the candle table by day from the trade table or a Parquet table of ticks."""
    warehouse = _build_warehouse(spark, args)
    options = {
        "window": args.window,
        "slide": args.slide,
        "days": args.days and tuple(args.days),
    }
    if args.source:
        candles.backfill_candles(
            spark.read.parquet(args.source), warehouse.candles, **options
        )
    else:
        candles.backfill_from_table(warehouse.trades, warehouse.candles, **options)


def run_recover(spark: SparkSession, args: Namespace) -> None:
    """Replay dead letters into the trade table if they pass row-level validation after ticker repair."""
    warehouse = _build_warehouse(spark, args)
    rules = quality.build_instrument_rules(spark.read.parquet(args.instruments))
    dead_letters_df = warehouse.dead_letters.create().rows()
    outcomes_df = trades.replay_dead_letters(
        dead_letters_df, rules, warehouse.trades, warehouse.rejected_trades
    )
    outcomes_df.groupBy("outcome").count().show()


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files into fewer, larger ones."""
    warehouse = _build_warehouse(spark, args)
    compaction.compact(
        getattr(warehouse, args.table),
        warehouse.journal(args.table),
        args.file_megabytes << 20,
    )


def run_expire(spark: SparkSession, args: Namespace) -> None:
    """Downsample trades before a cutoff date to one-minute candles, then delete those trades."""
    warehouse = _build_warehouse(spark, args)
    retention.expire(
        warehouse.trades,
        warehouse.trade_history,
        warehouse.journal("retention"),
        args.before,
    )


def run_history(spark: SparkSession, args: Namespace) -> None:
    """Roll up the candles of expired days and the retained trades into coarse candles for the full history."""
    warehouse = _build_warehouse(spark, args)
    with warehouse.trades.create().snapshot() as live_trades, warehouse.trade_history.create().snapshot() as history:
        _write_or_show(
            retention.roll_up_history(history, live_trades, args.resolutions), args
        )


def run_read(spark: SparkSession, args: Namespace) -> None:
    """Read a table filtered by event-time range and, optionally, by ticker."""
    with getattr(_build_warehouse(spark, args), args.table).create().snapshot(
        args.start, args.end
    ) as table:
        _write_or_show(table.between(args.start, args.end, args.ticker), args)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of datasets."""
    with owning_scratch(spark):
        _write_or_show(get_named_queries()[args.name](spark, args.data), args)


def start_position(text: str) -> StartPosition:
    """Parse ``latest``, ``earliest``, an ISO timestamp, or per-partition offsets such as ``0=120,1=87``."""
    if "=" in text:
        return {
            int(partition): int(offset)
            for partition, offset in (pair.split("=") for pair in text.split(","))
        }
    return text if text in START_POSITIONS else datetime.fromisoformat(text)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom",
        description="Market-trade ingest, candles and analytics on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    streaming_options = (
        _add_warehouse_options,
        _add_topic_options,
        _add_trigger_options,
        _add_progress_option,
    )
    add_job(
        "feed",
        run_feed,
        *streaming_options,
        _add_message_options,
        _add_job_options,
        _add_schema_options,
        _add_schema_id_option,
    )
    add_job("all", run_all, *streaming_options, _add_message_options, _add_rule_options)
    add_job(
        "news",
        run_news,
        *streaming_options,
        _add_job_options,
        _add_schema_options,
        _add_start_option,
    )

    command = add_job(
        "ingest",
        run_ingest,
        *streaming_options,
        _add_job_options,
        _add_schema_options,
        _add_start_option,
        _add_rule_options,
    )
    command.add_argument(
        "--batch-slot",
        default=quality.BATCH_SLOT,
        help="arrival time that one audit batch covers",
    )
    command.add_argument(
        "--whole-micro-batch", dest="batch_slot", action="store_const", const=None
    )
    command.add_argument(
        "--whole-slots",
        action=BooleanOptionalAction,
        help="hold back the newest slot; on by default unless --once",
    )

    command = add_job(
        "candles",
        run_candles,
        *streaming_options,
        _add_job_options,
        _add_schema_options,
        _add_start_option,
        _add_window_options,
    )
    command.add_argument(
        "--delay",
        default=runner.DEFAULT_WATERMARK_DELAY,
        help="how long a window waits for late trades",
    )
    command.add_argument(
        "--guard-clocks",
        action="store_true",
        help="set future-dated and late trades aside",
    )
    command.add_argument(
        "--max-lead",
        default=MAX_LEAD,
        help="how far a guarded trade may be dated after its arrival",
    )
    command.add_argument(
        "--state-partitions",
        type=int,
        help="of a new checkpoint; by default the session's",
    )

    command = add_job("handover", run_handover)
    command.add_argument("--topic", required=True, help="folder of the topic")
    command.add_argument(
        "--checkpoint", required=True, help="of the stopped candle job"
    )
    command.add_argument("--new-checkpoint", required=True)

    command = add_job("repair", run_repair, _add_warehouse_options, _add_schema_options)
    command.add_argument("--topic", required=True, help="folder of the topic")
    command.add_argument(
        "--checkpoint", help="by default that of the candle job in the warehouse"
    )
    command.add_argument(
        "--max-lead", default=MAX_LEAD, help="as given to the candle job"
    )
    command.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="only for trades that came from this time on",
    )

    command = add_job(
        "inspect", run_inspect, _add_warehouse_options, _add_output_option
    )
    command.add_argument(
        "--checkpoint", help="by default that of the candle job in the warehouse"
    )
    command.add_argument(
        "--batch", type=int, help="number of a micro-batch; by default the last"
    )

    command = add_job(
        "mirror",
        run_mirror,
        _add_topic_options,
        _add_trigger_options,
        _add_start_option,
    )
    command.add_argument("--destination", required=True, help="folder of the new topic")
    command.add_argument("--destination-partitions", required=True, type=int)
    command.add_argument("--checkpoint", required=True)
    command.set_defaults(start="earliest")

    command = add_job("lag", run_lag, _add_output_option)
    command.add_argument("--topic", required=True, help="folder of the topic")
    command.add_argument("--checkpoint", required=True, help="of the job that reads it")

    command = add_job(
        "publish",
        run_publish,
        _add_topic_options,
        _add_schema_options,
        _add_schema_id_option,
    )
    command.add_argument("kind", choices=("trades", "news"))
    command.add_argument("--source", required=True)

    add_job("load", run_load, _add_warehouse_options).add_argument(
        "--source", required=True
    )
    add_job("recover", run_recover, _add_warehouse_options).add_argument(
        "--instruments", required=True
    )

    command = add_job(
        "backfill", run_backfill, _add_warehouse_options, _add_window_options
    )
    command.add_argument("--source")
    command.add_argument(
        "--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )

    command = add_job("compact", run_compact, _add_warehouse_options)
    command.add_argument("--table", choices=_TABLES, default="trades")
    command.add_argument(
        "--file-megabytes", type=int, default=compaction.TARGET_FILE_BYTES >> 20
    )

    command = add_job("expire", run_expire, _add_warehouse_options)
    command.add_argument(
        "--before", required=True, type=date.fromisoformat, metavar="DAY"
    )

    command = add_job(
        "history", run_history, _add_warehouse_options, _add_output_option
    )
    command.add_argument(
        "--resolutions", nargs="+", choices=RESOLUTIONS, default=["1h", "1d"]
    )

    command = add_job("read", run_read, _add_warehouse_options, _add_output_option)
    command.add_argument("table", choices=_TABLES)
    command.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="first event time; in UTC unless it has a zone",
    )
    command.add_argument(
        "--end", type=datetime.fromisoformat, help="first event time to leave out"
    )
    command.add_argument("--ticker")

    command = add_job("query", run_query, _add_output_option)
    command.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    command.add_argument("--data", required=True, help="folder that holds the datasets")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = get_session(f"tickloom {args.job}")
    record_progress = getattr(args, "record_progress", False)
    with (
        recording_progress(_build_warehouse(spark, args).job_progress)
        if record_progress
        else nullcontext()
    ):
        args.run(spark, args)


def _add_warehouse_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--warehouse",
        required=True,
        help="root folder of tables, checkpoints and journals",
    )
    command.add_argument("--raw-namespace", default=Warehouse.raw)
    command.add_argument("--cleaned-namespace", default=Warehouse.cleaned)
    command.add_argument("--table-format", default=Warehouse.format)


def _add_topic_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--topic", required=True, help="a folder, or a topic name with --kafka-servers"
    )
    command.add_argument("--kafka-servers")
    command.add_argument(
        "--kafka-option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )
    command.add_argument(
        "--max-files", type=int, help="of a folder topic, per micro-batch"
    )
    command.add_argument(
        "--partition-id",
        type=int,
        default=0,
        help="of a folder topic; one per publisher",
    )
    command.add_argument(
        "--partitions",
        type=int,
        help="have a folder topic number what is published, in so many",
    )


def _add_trigger_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--trigger", default=runner.DEFAULT_TRIGGER, help="time between micro-batches"
    )
    command.add_argument(
        "--once",
        dest="trigger",
        action="store_const",
        const=runner.AVAILABLE_NOW,
        help="stop when caught up",
    )


def _add_progress_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--record-progress", action="store_true", help="log each micro-batch to a table"
    )


def _add_output_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are printed",
    )


def _add_job_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--checkpoint", help="by default a folder in the warehouse, named after the job"
    )
    command.add_argument(
        "--strict", action="store_true", help="stop at the first bad input"
    )


def _add_message_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--messages", required=True, help="Parquet file or folder of landed messages"
    )
    command.add_argument("--exchange", default=DEFAULT_EXCHANGE)


def _add_schema_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--schema",
        type=lambda path: Path(path).read_text(),
        help="Avro schema file of the topic",
    )


def _add_schema_id_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--schema-id", type=int, help="id to put in each record's header"
    )


def _add_start_option(command: ArgumentParser) -> None:
    help_text = "where a new checkpoint begins: latest, earliest, a time of appending, or offsets such as 0=120,1=87"
    command.add_argument(
        "--start", type=start_position, default="latest", help=help_text
    )


def _add_window_options(command: ArgumentParser) -> None:
    command.add_argument("--window", default=WINDOW)
    command.add_argument("--slide", default=SLIDE)


def _add_rule_options(command: ArgumentParser) -> None:
    bounds = quality.PRICE_RANGE.low, quality.PRICE_RANGE.high
    command.add_argument(
        "--price-range", nargs=2, type=float, default=bounds, metavar=("LOW", "HIGH")
    )
    command.add_argument("--tickers", nargs="+", default=quality.TICKER_ALLOWED.allowed)
    command.add_argument("--no-rules", action="store_true", help="accept every batch")


def _build_rules(args: Namespace) -> list[quality.Rule]:
    if args.no_rules:
        return []
    low, high = args.price_range
    return [
        replace(quality.PRICE_RANGE, low=low, high=high),
        replace(quality.TICKER_ALLOWED, allowed=args.tickers),
    ]


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _build_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        args.raw_namespace,
        args.cleaned_namespace,
        args.table_format,
    )


def _resolve_checkpoint(spark: SparkSession, args: Namespace) -> str:
    return args.checkpoint or _build_warehouse(spark, args).checkpoint(args.job)


def _build_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.kafka_servers:
        return KafkaTopic(
            spark, args.kafka_servers, args.topic, dict(args.kafka_option)
        )
    return FolderTopic(
        spark, args.topic, args.partition_id, args.max_files, args.partitions
    )


def _subscribe(spark: SparkSession, args: Namespace) -> DataFrame:
    return _build_topic(spark, args).subscribe(
        _resolve_checkpoint(spark, args), args.start
    )
