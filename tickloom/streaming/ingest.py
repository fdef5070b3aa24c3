"""Streaming jobs that ingest a topic into tables: audited trades, unfiltered trades and news."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import schemas
from tickloom.functions.clock import instant
from tickloom.functions.columns import sum_where
from tickloom.operators import quality, records
from tickloom.sources.tables import Table
from tickloom.sources.warehouse import Warehouse
from tickloom.streaming import runner

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestTables:
    """Output tables of the ingest job."""

    trades: Table
    dead_letters: Table
    diverted_batches: Table
    undecodable: Table

    @classmethod
    def of(cls, warehouse: Warehouse) -> IngestTables:
        return cls(
            warehouse.trades,
            warehouse.dead_letters,
            warehouse.diverted_batches,
            warehouse.undecodable_trades,
        )


def start_ingest(
    topic_records: DataFrame,
    tables: IngestTables,
    checkpoint: str,
    *,
    schema: str = schemas.TRADE_AVRO_SCHEMA,
    rules: Sequence[quality.Rule] = quality.DEFAULT_RULES,
    batch_slot: str | None = quality.BATCH_SLOT,
    whole_slots: bool | None = None,
    ledger: Table | None = None,
    strict: bool = False,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Decode, filter and audit trade records, routing each batch as a whole to the trades or dead-letter table.

    A batch is the records appended to the topic in the same ``batch_slot``, so processing a backlog
    dead-letters no more than real-time processing would. With no slot, it is the whole micro-batch.
    Trades that fail the sanity filter are dropped. With ``strict``, an undecodable record fails the
    job instead of being quarantined.

    With ``whole_slots``, trades in the latest slot are buffered in the checkpoint until a record from a later
    slot arrives, so a slot that spans micro-batches is audited as one batch. This is the default with a
    processing-time trigger; an available-now run audits everything it has read. If given, ``ledger`` gets
    one row per micro-batch, reusing the counts computed for the audit.
    """
    for table in filter(None, (*vars(tables).values(), ledger)):
        table.create()
    # Spark fixes this timestamp per micro-batch and reuses it on replay, so it identifies rows already written.
    decoded_df = _drop_decoded_payloads(
        records.decode_trades(topic_records, schema, strict)
    )
    decoded_df = decoded_df.withColumn("processed_at", F.current_timestamp())
    if batch_slot:
        decoded_df = quality.with_batch_start(decoded_df, batch_slot)
    else:
        decoded_df = decoded_df.withColumn("batch_start", F.col("processed_at"))
    whole_slots = bool(batch_slot and (trigger if whole_slots is None else whole_slots))
    validator = _TradeValidator(
        tables,
        rules,
        whole_slots,
        runner.BatchJournal(decoded_df.sparkSession, checkpoint),
        ledger,
    )
    dropped_count = F.count_if(records.is_ok()) - F.count_if(
        quality.passes_sanity_filter()
    )
    observed_df = decoded_df.observe(
        "ingest", *_record_count_metrics(), dropped_count.alias("dropped")
    )
    return runner.start(observed_df, validator, checkpoint, trigger, cache=True)


def start_landing(
    topic_records: DataFrame,
    table: Table,
    undecodable: Table,
    checkpoint: str,
    *,
    schema: str,
    strict: bool = False,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Append decoded records to ``table`` without filtering, and those that fail to decode to ``undecodable``."""
    decoded_df = _drop_decoded_payloads(records.decode(topic_records, schema, strict))
    return _start_raw_ingest(
        decoded_df, table.create(), undecodable.create(), checkpoint, trigger
    )


def start_evolving_landing(
    topic_records: DataFrame,
    table: Table,
    undecodable: Table,
    checkpoint: str,
    *,
    known: Mapping[int, str],
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Like ``start_landing``, but decode each record with the ``known`` schema matching the schema ID in its header.

    Fields missing from ``table`` are added to it, so restarting with a newer schema evolves the table schema.
    Records with unknown schema IDs are quarantined with their raw bytes, like corrupt records.
    """
    decoded_df = records.decode_by_schema_id(topic_records, known)
    new_fields = decoded_df.drop(
        *topic_records.columns, "status", "schema_id", *table.columns
    ).schema
    evolved_table = (
        replace(table, schema=f"{table.schema}, {new_fields.toDDL()}")
        if new_fields
        else table
    )
    return _start_raw_ingest(
        _drop_decoded_payloads(decoded_df),
        evolved_table.widen(),
        undecodable.create(),
        checkpoint,
        trigger,
    )


def _start_raw_ingest(
    decoded_df: DataFrame,
    table: Table,
    undecodable: Table,
    checkpoint: str,
    trigger: str | None,
) -> StreamingQuery:
    def write_batch(batch: runner.MicroBatch) -> None:
        batch.split(
            records.is_ok(), lambda valid_df: batch.append(table, valid_df), undecodable
        )

    return runner.start(
        decoded_df.observe("landing", *_record_count_metrics()),
        write_batch,
        checkpoint,
        trigger,
        cache=True,
    )


def _record_count_metrics() -> list[Column]:
    return [
        F.count("*").alias("records"),
        F.count_if(~records.is_ok()).alias("undecodable"),
    ]


@dataclass(frozen=True)
class _TradeValidator:
    """Audits a micro-batch together with the trades that the previous one buffered in ``waiting``."""

    tables: IngestTables
    rules: Sequence[quality.Rule]
    whole_slots: bool
    waiting: runner.BatchJournal
    ledger: Table | None

    def __call__(self, batch: runner.MicroBatch) -> None:
        df = batch.rows.withColumn("is_new", F.lit(True))
        if buffered := self.waiting.find(batch.id - 1):
            df = df.unionByName(
                buffered.rows().withColumn("is_new", F.lit(False)),
                allowMissingColumns=True,
            )
        arrival_time = F.when(F.col("is_new"), F.col("appended_at"))
        audit_df = quality.audit_batches(
            df,
            self.rules,
            ["batch_start"],
            processed_at=F.max("processed_at"),
            first_appended_at=F.min(arrival_time),
            last_appended_at=F.max(arrival_time),
            records=F.count_if("is_new"),
            undecodable=F.count_if(~records.is_ok()),
        ).persist()
        try:
            timestamps, counts = self._account(audit_df)
            # Buffered trades take the processed_at of the micro-batch that audits them.
            overrides = {"processed_at": timestamps["processed_at"]} if buffered else {}
            self._store(
                batch,
                df.withColumns(overrides),
                audit_df.withColumns(overrides),
                timestamps["open_slot"],
                counts,
            )
        finally:
            audit_df.unpersist()
        logger.log(
            logging.WARNING if counts["dead_lettered"] else logging.INFO,
            "micro-batch %d: %s",
            batch.id,
            counts,
        )
        if self.ledger and any(
            count for name, count in counts.items() if name != "held"
        ):
            ledger_cols = {
                name: F.lit(value)
                for name, value in dict(
                    counts, job_id=batch.job_id, batch_id=batch.id
                ).items()
            }
            batch.append(
                self.ledger,
                df.sparkSession.range(0, 1, 1, 1).withColumns(ledger_cols | timestamps),
            )

    def _account(self, audit_df: DataFrame) -> tuple[dict[str, Column], dict[str, int]]:
        """Return the micro-batch's timestamps, including the ``open_slot`` to buffer, and record counts by outcome."""
        passed = F.col("passed")
        checked = F.col("checked")
        time_aggs = {
            "processed_at": F.max,
            "first_appended_at": F.min,
            "last_appended_at": F.max,
        }
        count_aggs = {
            "records": F.sum("records"),
            "undecodable": F.sum("undecodable"),
            "dropped": F.sum(F.col("rows") - F.col("undecodable") - checked),
            "accepted": sum_where(passed, checked),
            "dead_lettered": sum_where(~passed, checked),
        }
        totals = audit_df.agg(
            *(
                F.unix_micros(agg_fn(name)).alias(name)
                for name, agg_fn in time_aggs.items()
            ),
            *(total.alias(name) for name, total in count_aggs.items()),
            F.max(F.struct(F.unix_micros("batch_start"), passed, checked)).alias(
                "newest_slot"
            ),
        ).first()
        counts = {**{name: totals[name] or 0 for name in count_aggs}, "held": 0}
        open_slot = None
        if (
            self.whole_slots
            and totals.newest_slot
            and totals.newest_slot[0] is not None
        ):
            open_slot, would_pass, counts["held"] = totals.newest_slot
            counts["accepted" if would_pass else "dead_lettered"] -= counts["held"]
        return {
            **{name: instant(totals[name]) for name in time_aggs},
            "open_slot": instant(open_slot),
        }, counts

    def _store(
        self,
        batch: runner.MicroBatch,
        df: DataFrame,
        audit_df: DataFrame,
        open_slot: Column,
        counts: Mapping[str, int],
    ) -> None:
        in_open_slot = F.coalesce(F.col("batch_start") == open_slot, F.lit(False))
        ready_df = df.filter(~in_open_slot)
        audit_df = audit_df.filter(~in_open_slot)
        # The audit results are already materialized, so Spark knows their size and broadcasts them if small.
        accepted_df, dead_letter_df = quality.route_by_verdict(
            ready_df, audit_df, ["batch_start"]
        )
        if counts["accepted"]:
            batch.append(self.tables.trades, accepted_df)
        if counts["dead_lettered"]:
            batch.append(self.tables.dead_letters, dead_letter_df)
            batch.append(self.tables.diverted_batches, audit_df.filter("NOT passed"))
        if counts["undecodable"]:
            batch.append(self.tables.undecodable, batch.rows.filter(~records.is_ok()))
        if counts["held"]:
            self.waiting.write(
                batch.id, quality.filter_sane_trades(df.filter(in_open_slot))
            )


def _drop_decoded_payloads(decoded_df: DataFrame) -> DataFrame:
    """Null out the raw bytes of successfully decoded records to keep the cached micro-batch small."""
    return decoded_df.withColumn("value", F.when(~records.is_ok(), F.col("value")))
