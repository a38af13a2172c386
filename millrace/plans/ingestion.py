"""From the topic log to raw tables, and on through all zones."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull
from pyspark.sql.types import StructType

from millrace.functions import wire
from millrace.functions.avro import record_type
from millrace.functions.conversions import is_non_empty
from millrace.functions.times import utc_date
from millrace.jobs.ingest import (
    PLATFORM_TOPICS,
    CdcIngestor,
    EventIngestor,
    IngestSettings,
    TopicIngestor,
    create_ingestors,
)
from millrace.jobs.live_marts import maintain_daily_events
from millrace.jobs.refine import append_refined, refined_spec
from millrace.jobs.replicate import replicate
from millrace.operators.decode import (
    RECORD,
    decode_events,
    select_record_columns,
    with_writer_record,
)
from millrace.operators.flatten import conform_to_schema
from millrace.plans.fragments import current_documents_sql, cdc_envelopes_sql
from millrace.plans.topics import topic_log, topic_schemas
from millrace.schemas import (
    CARDS,
    KAFKA_METADATA_SCHEMA,
    RAW_KEY,
    RAW_TRANSACTION,
    REFINED_KEY,
    REFINED_TRANSACTION,
    TENANT_COLUMN,
)
from millrace.session import materialize
from millrace.sources.registry import TopicSchema
from millrace.streaming.sinks import AVAILABLE_NOW, await_all, write_stream
from millrace.tables.lake import Lake
from millrace.tables.spec import (
    ConstraintViolationError,
    SchemaMismatchError,
    TableSpec,
)

_AVAILABLE_NOW_SETTINGS = IngestSettings(trigger=AVAILABLE_NOW)


def _ingest_event_topic(
    spark: SparkSession, data_dir: str, topic: str = "Transaction"
) -> EventIngestor:
    registry = topic_schemas(spark, data_dir)
    landing = EventIngestor(
        Lake.scratch(spark), topic, registry, _AVAILABLE_NOW_SETTINGS
    )
    landing.follow(topic_log(spark, data_dir)).awaitTermination()
    return landing


def _ingest_cdc_topic(spark: SparkSession, data_dir: str, topic: str) -> CdcIngestor:
    landing = CdcIngestor(Lake.scratch(spark), topic, _AVAILABLE_NOW_SETTINGS)
    landing.follow(topic_log(spark, data_dir)).awaitTermination()
    return landing


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """``raw.transaction`` after the payment topic has been streamed into it."""
    return _ingest_event_topic(spark, data_dir).table.read()


def ingest_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """``raw.cdc_client`` after the clients' change topic has been streamed into it."""
    return _ingest_cdc_topic(spark, data_dir, "Client").table.read()


RAW_CLIENT_CHANGES_SQL = f"""SELECT * FROM {cdc_envelopes_sql("topic = 'Client'")}"""


def _count_ingested_rows(landing: TopicIngestor) -> DataFrame:
    refused = landing.quarantine.read() if isinstance(landing, EventIngestor) else None
    rejected = lit(0) if refused is None else refused.agg(count("*")).scalar()
    return (
        landing.table.read()
        .agg(count("*").alias("written"))
        .select(
            lit(landing.topic).alias("topic"),
            lit(PLATFORM_TOPICS[landing.topic]).alias("data_type"),
            lit(landing.table.spec.name).alias("table_name"),
            "written",
            rejected.cast("bigint").alias("rejected"),
        )
    )


def ingest_configured_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written and rejected per configured topic, after all have been ingested twice.

    The topics stream side by side, each with its own checkpoint, so the second run adds nothing.
    """
    lake = Lake.scratch(spark)
    log = topic_log(spark, data_dir)
    registry = topic_schemas(spark, data_dir)
    landings = create_ingestors(
        lake, PLATFORM_TOPICS, registry, _AVAILABLE_NOW_SETTINGS
    )
    for _ in range(2):
        await_all(landing.follow(log) for landing in landings)
    return reduce(DataFrame.unionByName, map(_count_ingested_rows, landings))


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each payment message was quarantined, and its fields if its own schema recovers it."""
    retried = _ingest_event_topic(spark, data_dir).replay_rejects()
    shown = ("clientId", "clientTransactionId", "clientPaymentSourceId", "data")
    return retried.select(*RAW_KEY, "outcome", *(f"{RECORD}.{name}" for name in shown))


def not_null_constraint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's decoded payments offered as one write to a table that requires the client id.

    One row without it has the whole write refused; the other days are stored all the same.
    """
    schema = topic_schemas(spark, data_dir).latest("Transaction").schema
    decoded = decode_events(topic_log(spark, data_dir).read("Transaction"), schema)
    table = Lake.scratch(spark).table(replace(RAW_TRANSACTION, schema=decoded.schema))
    write_date = utc_date("timestamp").alias("write_date")
    events = materialize(decoded.select("*", write_date), partition_by=["write_date"])
    offers = events.groupBy("write_date").agg(
        count("*").alias("offered"),
        count_if(~is_non_empty(col(TENANT_COLUMN))).alias("violations"),
    )

    def is_accepted(day: date) -> bool:
        try:
            table.append(events.where(col("write_date") == day).drop("write_date"))
        except ConstraintViolationError:
            return False
        return True

    accepted = [
        day
        for (day,) in sorted(offers.select("write_date").collect())
        if is_accepted(day)
    ]
    return offers.join(
        table.read().groupBy(write_date).count(), "write_date", "left"
    ).select(
        *offers.columns,
        col("write_date").isin(accepted).alias("accepted"),
        zeroifnull("count").alias("stored"),
    )


def _raw_schema(version: TopicSchema) -> StructType:
    return StructType(
        [*KAFKA_METADATA_SCHEMA.fields, *record_type(version.schema).fields]
    )


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts streamed version by version into a table that may gain columns and one that may not.

    The second refuses every version that has new fields.
    """
    lake = Lake.scratch(spark)
    log = topic_log(spark, data_dir)
    topic = "Receipt"
    versions = topic_schemas(spark, data_dir).versions(topic)

    def stored(merge_schema: bool) -> DataFrame:
        name = "raw.receipt_evolving" if merge_schema else "raw.receipt_fixed"
        lake.table(TableSpec(name, _raw_schema(versions[0])))
        for version in versions:
            checkpoint = f"{lake.checkpoint(name)}-{version.version}"
            messages = log.follow(topic, checkpoint)
            written = messages.where(wire.schema_id(col("value")) == version.schema_id)
            readable = with_writer_record(written, [version]).where(
                col(RECORD).isNotNull()
            )
            try:
                stream = write_stream(
                    select_record_columns(readable),
                    lake,
                    name,
                    checkpoint,
                    merge_schema=merge_schema,
                    trigger=AVAILABLE_NOW,
                )
            except SchemaMismatchError:
                if merge_schema:
                    raise
            else:
                stream.awaitTermination()
        return conform_to_schema(lake.read(name), _raw_schema(versions[-1])).select(
            lit(merge_schema).alias("merge_schema"),
            *RAW_KEY,
            "receiptLinkingKey",
            "total",
            "taxRate",
            "paperless",
        )

    return stored(merge_schema=True).unionByName(stored(merge_schema=False))


def topic_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and amounts per client, day and state, by way of the raw and the refined table.

    Each of the three streams follows the change feed of the table before it.
    """
    raw = _ingest_event_topic(spark, data_dir)
    lake = raw.lake
    refined = REFINED_TRANSACTION.name
    mart = "curated.daily_event"
    append_refined(
        lake, lake.follow(raw.table.spec.name, refined), trigger=AVAILABLE_NOW
    ).awaitTermination()
    maintain_daily_events(
        lake, lake.follow(refined, mart), mart, AVAILABLE_NOW
    ).awaitTermination()
    return lake.read(mart)


def refine_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refined row per receipt line, streamed from the receipt topic by the jobs that serve payments."""
    raw = _ingest_event_topic(spark, data_dir, "Receipt")
    lake = raw.lake
    spec = refined_spec(raw.lake, "receipt")
    append_refined(
        lake, lake.follow(raw.table.spec.name, spec.name), spec, AVAILABLE_NOW
    ).awaitTermination()
    of_receipt = (
        TENANT_COLUMN,
        "receiptLinkingKey",
        "issuedAt",
        "channel",
        "total",
        "taxRate",
        "paperless",
    )
    of_line = ("lines_sku", "lines_description", "lines_quantity", "lines_unitPrice")
    return lake.read(spec.name).select(
        *REFINED_KEY, "line_no", "_kafka_timestamp", *of_receipt, *of_line
    )


def cdc_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current cards, replicated from their change topic by way of a raw table."""
    raw = _ingest_cdc_topic(spark, data_dir, "PaymentSource")
    events = raw.lake.follow(raw.table.spec.name, CARDS.table_name)
    replicate(raw.lake, events, CARDS, AVAILABLE_NOW).awaitTermination()
    return raw.lake.read(CARDS.table_name).drop("last_offset")


CURRENT_CARDS_SQL = f"""
SELECT id AS card_id, clientId, paymentSourceProduct, last4Digits, status,
    try_cast(dailyLimit AS BIGINT) AS dailyLimit
FROM {current_documents_sql(cdc_envelopes_sql("topic = 'PaymentSource'"), {f.name: f.path for f in CARDS.fields})}
"""
