"""Archive undecoded topic messages beyond the broker's retention period."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.topic_audits import summarize_offsets
from millrace.sources.topics import EARLIEST, TopicSource
from millrace.streaming.sinks import DEFAULT_TRIGGER, start_idempotent_writes
from millrace.tables.lake import Lake
from millrace.tables.spec import TableSpec

ARCHIVE_TABLE = "raw.message"


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def archive_messages(
    lake: Lake,
    source: TopicSource,
    topic: str | None = None,
    table_name: str = ARCHIVE_TABLE,
    starting_offsets: str = EARLIEST,
    trigger: str = DEFAULT_TRIGGER,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Append messages from one or all topics to a table exactly once, tagged with their ``batch_id``.

    ``<table_name>_progress`` records each batch's counts and offsets by topic and partition.
    ``after_batch`` is called with the batch id after each write; if it raises, the stream fails
    and replays that batch on restart.
    """
    checkpoint = lake.checkpoint(table_name)
    messages = source.follow(topic, checkpoint, starting_offsets)
    archive_table = lake.table(
        TableSpec(table_name, _with_batch_id(messages, 0).schema)
    )
    progress_table = lake.table(
        TableSpec(
            f"{table_name}_progress",
            _with_batch_id(summarize_offsets(messages), 0).schema,
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int, write_id: str) -> None:
        archive_table.append(_with_batch_id(batch_df, batch_id), write_id)
        progress_table.append(
            _with_batch_id(summarize_offsets(batch_df), batch_id), write_id
        )
        if after_batch:
            after_batch(batch_id)

    return start_idempotent_writes(messages, write_batch, checkpoint, trigger)


def get_archive_progress(lake: Lake, table_name: str = ARCHIVE_TABLE) -> DataFrame:
    """Summarize archived counts and offsets per topic partition, reading only the progress table."""
    return (
        lake.read(f"{table_name}_progress")
        .groupBy("topic", "partition")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("next_offset").alias("next_offset"),
            count("*").alias("batches"),
        )
    )
