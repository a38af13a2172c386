"""Plans that propagate corrections across zones, reconcile the zones and repair discrepancies."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from millrace.jobs import repair
from millrace.jobs.ingest import EventIngestor, is_accepted
from millrace.jobs.live_marts import maintain_payment_states
from millrace.jobs.refine import keep_first_copies, mirror_refined
from millrace.operators.decode import with_record
from millrace.operators.reconcile import reconcile
from millrace.plans.fragments import live_raw_sql
from millrace.plans.refining import refined_sql
from millrace.plans.topics import topic_schemas
from millrace.schemas import (
    RAW_KEY,
    RAW_TRANSACTION,
    REFINED_EVENT,
    REFINED_TRANSACTION,
    TENANT_COLUMN,
)
from millrace.sources.files import read_table, stream_table, table_path
from millrace.sources.topics import ParquetTopicSource
from millrace.streaming.sinks import AVAILABLE_NOW
from millrace.tables.lake import Lake
from millrace.tables.table import Table

_TOPIC = "Transaction"


def propagate_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current payments after propagating raw updates and deletes through the refined and event tables.

    Each of the three tables publishes a change feed, which the next table consumes.
    """
    lake = Lake.scratch(spark)
    payments_table = "curated.payment"
    raw_changes = stream_table(spark, data_dir, "raw_transaction_feed")
    mirror_refined(lake, raw_changes, trigger=AVAILABLE_NOW).awaitTermination()
    refined_changes = lake.follow(REFINED_TRANSACTION.name, REFINED_EVENT)
    keep_first_copies(lake, refined_changes, trigger=AVAILABLE_NOW).awaitTermination()
    event_changes = lake.follow(REFINED_EVENT, payments_table)
    maintain_payment_states(
        lake,
        event_changes,
        payments_table,
        AVAILABLE_NOW,
        REFINED_EVENT,
        change_feed=True,
    ).awaitTermination()
    return lake.read(payments_table)


CORRECTED_PAYMENTS_SQL = f"""
WITH events AS (
    SELECT * FROM {refined_sql(live_raw_sql())} WHERE clientId <> ''
    QUALIFY transaction_eventId IS NULL OR 1 = row_number() OVER (
        PARTITION BY transaction_eventId ORDER BY _kafka_partition, _kafka_offset))
SELECT clientId, transaction_id, count(*) OVER payment AS events, min(transaction_time) OVER payment AS first_time,
    _kafka_partition, _kafka_offset, transaction_eventId, transaction_state, transaction_time, transaction_homeAmount
FROM events WHERE transaction_id IS NOT NULL
WINDOW payment AS (PARTITION BY clientId, transaction_id)
QUALIFY 1 = row_number() OVER (
    payment ORDER BY transaction_time DESC NULLS LAST, _kafka_offset DESC, _kafka_partition DESC)
"""


def _read_audit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTopicSource(spark, table_path(data_dir, "audit_topic_log")).read(
        _TOPIC
    )


def zone_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicated or orphaned payment messages across the topic and the raw and refined zones."""
    decoded = with_record(
        _read_audit_messages(spark, data_dir),
        topic_schemas(spark, data_dir).latest(_TOPIC).schema,
    )
    feeds = (
        read_table(spark, data_dir, name)
        for name in ("audit_raw_feed", "audit_refined_feed")
    )
    return reconcile(decoded, is_accepted(), *feeds)


def zone_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair restored copies of the raw and refined tables; return each message's repair action and final values."""
    lake = Lake.scratch(spark)
    # Drop the required-column constraints: the corrupted tables contain empty client IDs, which they would reject.
    raw, refined = (
        lake.table(replace(spec, required=()))
        for spec in (RAW_TRANSACTION, REFINED_TRANSACTION)
    )
    repair.restore_table(raw, read_table(spark, data_dir, "audit_raw_feed"))
    repair.restore_table(refined, read_table(spark, data_dir, "audit_refined_feed"))
    ingestor = EventIngestor(lake, _TOPIC, topic_schemas(spark, data_dir))
    raw_repairs = repair.repair_raw(ingestor, _read_audit_messages(spark, data_dir))
    refined_repairs = repair.repair_refined(ingestor.table, refined)

    def join_current_values(
        zone: str, repairs: DataFrame, table: Table, *value_columns: str
    ) -> DataFrame:
        join_keys = list(table.spec.key)
        # Empty client IDs are stored in the null partition. These tables have no true null IDs, so coalescing is safe.
        values = table.read().select(
            *join_keys,
            coalesce(TENANT_COLUMN, lit("")).alias(TENANT_COLUMN),
            *value_columns,
        )
        key_renames = dict(zip(join_keys, RAW_KEY, strict=True))
        return (
            repairs.join(values, join_keys, "left")
            .withColumnsRenamed(key_renames)
            .select(lit(zone).alias("zone"), "*")
        )

    refined_columns = (
        "transaction_date",
        "transaction_state",
        "transaction_homeAmount",
    )
    return join_current_values("raw", raw_repairs, ingestor.table).unionByName(
        join_current_values("refined", refined_repairs, refined, *refined_columns),
        allowMissingColumns=True,
    )
