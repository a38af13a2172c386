"""Ingest topics into the raw zone through streaming, backfills and quarantine replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from millrace.functions import wire
from millrace.functions.avro import record_type
from millrace.functions.conversions import is_non_empty
from millrace.functions.naming import table_name_for
from millrace.operators.decode import (
    PERMISSIVE,
    RECORD,
    select_record_columns,
    parse_cdc_envelopes,
    with_record,
    with_writer_record,
)
from millrace.operators.flatten import validate_unique_column_names
from millrace.operators.joins import semi_join, anti_join
from millrace.schemas import (
    KAFKA_METADATA_SCHEMA,
    KAFKA_MESSAGE_SCHEMA,
    RAW_CDC_CLIENT,
    RAW_KEY,
    RAW_TRANSACTION,
    TENANT_COLUMN,
)
from millrace.session import materialize
from millrace.sources.registry import SchemaRegistry
from millrace.sources.topics import EARLIEST, TopicSource
from millrace.streaming.sinks import DEFAULT_TRIGGER, cached, start_idempotent_writes
from millrace.tables.lake import Lake
from millrace.tables.spec import SMALL_FILES_PER_MERGE, TableSpec
from millrace.tables.table import Table

EVENT, CDC = "event", "cdc"
DATA_TYPES = (EVENT, CDC)

# The platform's topics and their data types.
PLATFORM_TOPICS = {
    "Transaction": EVENT,
    "Receipt": EVENT,
    "Client": CDC,
    "PaymentSource": CDC,
}

RECOVERED = "recovered"

_REJECTS_SCHEMA = StructType(
    [*KAFKA_MESSAGE_SCHEMA.fields, StructField("outcome", StringType())]
)


@dataclass(frozen=True)
class IngestSettings:
    """Settings for topic ingestion.

    Attributes:
        trigger: The interval between micro-batches, or ``available-now``.
        starting_offsets: The offsets to start from when the stream has no checkpoint.
        mode: ``PERMISSIVE`` quarantines a corrupt event; ``FAILFAST`` stops the job.
        merge_schema: Whether to add columns from a newer event schema to the raw table.
        cdc_prefix: The table name prefix for CDC topics.
        compact_at: The number of small files per partition that triggers compaction in new tables; 0 disables it.
    """

    trigger: str = DEFAULT_TRIGGER
    starting_offsets: str = EARLIEST
    mode: str = PERMISSIVE
    merge_schema: bool = True
    cdc_prefix: str = "cdc_"
    compact_at: int = SMALL_FILES_PER_MERGE


def is_accepted() -> Column:
    """Return a predicate for decoded events that belong in the raw table rather than in quarantine."""
    return is_non_empty(col(RECORD)[TENANT_COLUMN])


def _drop_already_stored(df: DataFrame, table: Table) -> DataFrame:
    """Drop rows whose raw key is already in the table, scanning only files in the input's offset range."""
    min_offset, max_offset = df.agg(F.min("offset"), F.max("offset")).first()
    stored_in_range = table.read().where(
        col("offset").between(lit(min_offset), lit(max_offset))
    )
    return anti_join(df, semi_join(stored_in_range, df, RAW_KEY), RAW_KEY)


class TopicIngestor(ABC):
    """Base class for ingesting a topic into its raw table. Run only one of its jobs at a time."""

    def __init__(
        self, lake: Lake, topic: str, spec: TableSpec, settings: IngestSettings
    ):
        self.lake = lake
        self.topic = topic
        self.settings = settings
        self.table = lake.table(replace(spec, compact_at=settings.compact_at))
        self.table.spec.accepting(spec.schema, settings.merge_schema)

    @abstractmethod
    def land(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Write a batch of messages to the raw zone."""

    @abstractmethod
    def backfill(self, messages: DataFrame) -> None:
        """Write the messages that aren't stored yet, leaving existing rows unchanged."""

    def follow(self, source: TopicSource) -> StreamingQuery:
        """Stream the topic into its table with exactly-once semantics."""
        checkpoint = self.lake.checkpoint(self.table.spec.name)
        messages = source.follow(self.topic, checkpoint, self.settings.starting_offsets)

        def write_batch(batch: DataFrame, batch_id: int, write_id: str) -> None:
            self.land(batch, write_id)

        return start_idempotent_writes(
            messages, write_batch, checkpoint, self.settings.trigger
        )


class CdcIngestor(TopicIngestor):
    """Ingests a topic of document CDC events. Every message is stored with its envelope parsed."""

    def __init__(
        self, lake: Lake, topic: str, settings: IngestSettings = IngestSettings()
    ):
        name = f"raw.{settings.cdc_prefix}{table_name_for(topic)}"
        super().__init__(lake, topic, replace(RAW_CDC_CLIENT, name=name), settings)

    def land(self, messages: DataFrame, write_id: str | None = None) -> None:
        self.table.append(parse_cdc_envelopes(messages), write_id)

    def backfill(self, messages: DataFrame) -> None:
        self.land(_drop_already_stored(materialize(messages), self.table))


class EventIngestor(TopicIngestor):
    """Ingests a topic of Avro events, decoding them with its latest schema.

    Messages that yield no client id are quarantined with their raw bytes in ``<name>_rejects``.
    """

    def __init__(
        self,
        lake: Lake,
        topic: str,
        registry: SchemaRegistry,
        settings: IngestSettings = IngestSettings(),
    ):
        self._versions = registry.versions(topic)
        schema = StructType(
            [
                *KAFKA_METADATA_SCHEMA.fields,
                *record_type(self._versions[-1].schema).fields,
            ]
        )
        validate_unique_column_names(schema.names)
        if TENANT_COLUMN not in schema.names:
            raise ValueError(
                f"the events of topic {topic} have no field {TENANT_COLUMN}"
            )
        name = f"raw.{table_name_for(topic)}"
        super().__init__(
            lake, topic, replace(RAW_TRANSACTION, name=name, schema=schema), settings
        )
        self.quarantine = lake.table(
            TableSpec(
                f"{name}_rejects",
                _REJECTS_SCHEMA,
                RAW_KEY,
                compact_at=settings.compact_at,
            )
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Add the decoded ``record`` column to the messages."""
        return with_record(messages, self._versions[-1].schema, self.settings.mode)

    def land(self, messages: DataFrame, write_id: str | None = None) -> None:
        accepted = is_accepted()
        decoded = self.decode(messages)
        rejected_payload_columns = {
            name: when(~accepted, col(name)) for name in ("key", "value")
        }
        with cached(decoded.withColumns(rejected_payload_columns)) as batch:
            events = select_record_columns(batch.where(accepted))
            self.table.append(events, write_id, self.settings.merge_schema)
            self.quarantine.append(batch.where(~accepted).drop(RECORD), write_id)

    def backfill(self, messages: DataFrame) -> None:
        self.land(
            _drop_already_stored(
                _drop_already_stored(materialize(messages), self.table), self.quarantine
            )
        )

    def replay_rejects(self) -> DataFrame:
        """Retry each quarantined message with the writer schema identified in its header.

        Recovered events move to the raw table idempotently; the rest stay quarantined with the
        failure reason. Returns every retried message with its ``outcome`` and, if recovered, its
        ``record``.
        """
        frame_status = wire.frame_status(col("value"))
        record = col(RECORD)
        outcome = (
            when(frame_status != wire.OK, frame_status)
            .when(col("writer_version").isNull(), "unknown_schema")
            .when(record.isNull(), "corrupt")
            .when(~is_non_empty(record[TENANT_COLUMN]), "no_client")
            .otherwise(RECOVERED)
        )
        is_recovered = col("outcome") == RECOVERED
        retried = materialize(
            with_writer_record(
                self.quarantine.read(), self._versions, use_defaults=False
            )
            .withColumn("outcome", outcome)
            .withColumn(RECORD, when(is_recovered, record))
        )
        self.table.append(
            select_record_columns(
                _drop_already_stored(retried.where(is_recovered), self.table)
            )
        )
        self.quarantine.restate(
            retried.where(~is_recovered).select(*_REJECTS_SCHEMA.names)
        )
        return retried


def create_ingestor(
    lake: Lake,
    data_type: str,
    topic: str,
    registry: SchemaRegistry | None = None,
    settings: IngestSettings = IngestSettings(),
) -> TopicIngestor:
    """Create the ingestor for an ``event`` or ``cdc`` topic. Event topics require a schema registry."""
    if data_type == CDC:
        return CdcIngestor(lake, topic, settings)
    if data_type != EVENT:
        raise ValueError(
            f"the data type must be one of {', '.join(DATA_TYPES)}, not {data_type!r}"
        )
    if registry is None:
        raise ValueError(f"the event topic {topic} needs registered schemas")
    return EventIngestor(lake, topic, registry, settings)


def create_ingestors(
    lake: Lake,
    topics: Mapping[str, str],
    registry: SchemaRegistry | None = None,
    settings: IngestSettings = IngestSettings(),
) -> list[TopicIngestor]:
    """Create ingestors from a mapping of topics to data types. Each must target a different table."""
    ingestors = [
        create_ingestor(lake, data_type, topic, registry, settings)
        for topic, data_type in topics.items()
    ]
    if len({ingestor.table.spec.name for ingestor in ingestors}) < len(ingestors):
        raise ValueError(
            f"two of the topics {', '.join(topics)} would land in the same table"
        )
    return ingestors
