"""Streaming table sinks that write each micro-batch exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.tables.keyed import DELETED
from millrace.tables.lake import Lake
from millrace.tables.locations import Location
from millrace.tables.spec import SMALL_FILES_PER_MERGE, TableSpec

# A trigger is a processing-time interval, or AVAILABLE_NOW to process all available data and stop.
DEFAULT_TRIGGER = "15 seconds"
AVAILABLE_NOW = "available-now"

APPEND = "append"
UPDATE = "update"
COMPLETE = "complete"


def _writer(
    stream: DataFrame, checkpoint: str, trigger: str, output_mode: str
) -> DataStreamWriter:
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    output_mode: str = APPEND,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its id. The last batch is replayed after a failure."""
    return (
        _writer(stream, checkpoint, trigger, output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all streaming queries to terminate. If one fails, stop the others and raise its error."""
    active_queries: list[StreamingQuery] = []
    try:
        active_queries.extend(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def start_idempotent_writes(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int, str], None],
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    output_mode: str = APPEND,
) -> StreamingQuery:
    """Call ``write_batch`` with each batch, its id and a write id that lets a table detect replays.

    Write ids are stable across restarts and differ between checkpoints.
    """
    writer_id = (
        Location(stream.sparkSession, checkpoint) / "start" / "writer.json"
    ).remember(lambda: uuid.uuid4().hex)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id, f"{writer_id}-{batch_id}")

    return start_foreach_batch(stream, process_batch, checkpoint, trigger, output_mode)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a batch and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def write_stream(
    stream: DataFrame,
    lake: Lake,
    table_name: str,
    checkpoint: str | None = None,
    *,
    storage_format: str = "parquet",
    output_mode: str = APPEND,
    merge_schema: bool = True,
    trigger: str = DEFAULT_TRIGGER,
    key: Sequence[str] = (),
    change_feed: bool = False,
    compact_at: int = SMALL_FILES_PER_MERGE,
) -> StreamingQuery:
    """Write a stream to the named table, creating the table if it doesn't exist.

    Args:
        checkpoint: Checkpoint location. Defaults to a directory alongside the table.
        storage_format: ``parquet`` or ``orc``. Any other format, such as a transactional table
            format installed on the cluster, is delegated to Spark's built-in table sink.
        output_mode: ``append`` appends each batch. ``complete`` overwrites the table with it.
            ``update`` upserts rows by ``key``, or deletes them where the stream's ``_deleted``
            column is true.
        merge_schema: Whether appends may add new columns to the table schema.
        change_feed: Whether a new table publishes appended or updated rows to a change feed.
        compact_at: Number of small files that triggers compaction in a new table; 0 disables it.
            Appends without compaction or a change feed use Spark's file sink directly, as they
            need nothing from this library.
    """
    checkpoint = checkpoint or lake.checkpoint(table_name)
    if output_mode == UPDATE:
        if not key or storage_format != "parquet":
            raise ValueError("output mode update needs a key and stores Parquet")
        keyed_table = lake.keyed(
            table_name, stream.drop(DELETED).schema, key, change_feed
        )
        return start_foreach_batch(
            stream, keyed_table.upsert, checkpoint, trigger, UPDATE
        )
    if output_mode not in (APPEND, COMPLETE):
        raise ValueError(f"unknown output mode {output_mode!r}")
    if output_mode == COMPLETE and change_feed:
        raise ValueError("output mode complete publishes no changes")

    table = lake.table(
        TableSpec(
            table_name,
            stream.schema,
            tuple(key),
            change_feed=change_feed,
            storage_format=storage_format,
            compact_at=compact_at,
            left_to_spark=output_mode == APPEND and not change_feed and not compact_at,
        )
    )
    spec = table.spec.accepting(stream.schema, merge_schema)
    if spec.left_to_spark:
        writer = _writer(table.fit(stream), checkpoint, trigger, output_mode)
        return writer.toTable(
            lake.catalog_name(table_name),
            spec.storage_format,
            partitionBy=spec.partition_by or None,
        )

    def write_batch(batch_df: DataFrame, batch_id: int, write_id: str) -> None:
        if table.has_taken(write_id):
            # A stateful query commits its state only if the replayed batch is evaluated.
            batch_df.write.format("noop").mode(APPEND).save()
        elif output_mode == APPEND:
            table.append(batch_df, write_id, merge_schema)
        else:
            table.restate(batch_df, write_id=write_id)

    return start_idempotent_writes(
        stream, write_batch, checkpoint, trigger, output_mode
    )
