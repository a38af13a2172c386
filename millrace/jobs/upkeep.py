"""Table maintenance: merging rows, vacuuming history and purging clients.

Merges and purges write to the table, so stop its stream while they run; a vacuum can run
concurrently. None of them deletes files: ``Lake.unused_folders`` lists what storage cleanup may remove.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from millrace.functions.times import from_epoch_micros
from millrace.operators.changes import CHANGE_TYPE, COMMIT_TIME, DELETE, diff_snapshots
from millrace.operators.documents import (
    EXISTS,
    ID,
    extract_document_writes,
    get_latest_writes,
)
from millrace.operators.flatten import conform_to_schema
from millrace.operators.joins import semi_join, anti_join, salted_join
from millrace.tables.feed import ChangeFeed
from millrace.tables.table import Table

RETENTION_HOURS = 168


def merge_rows(
    table: Table,
    to_delete: DataFrame,
    to_insert: DataFrame,
    write_id: str | None = None,
) -> None:
    """Delete and insert rows in a single write.

    ``to_delete`` needs only the partition columns and some or all of the key columns. Partitions with
    deletes are rewritten; insert-only partitions get new files. A key in both inputs is
    published as an update.
    """
    if not (partitions := table.partitions_of(to_delete)):
        table.append(to_insert, write_id)
        return
    join_key = [name for name in table.spec.key if name in to_delete.columns]
    schema = table.spec.accepting(to_insert.schema).schema
    stored = conform_to_schema(table.read(partitions), schema)
    to_insert = conform_to_schema(to_insert, schema)
    changes = diff_snapshots(
        semi_join(stored, to_delete, join_key), to_insert, table.spec.key
    )
    table.restate(
        anti_join(stored, to_delete, join_key).union(to_insert),
        partitions,
        changes,
        write_id,
    )


def vacuum(
    feed: ChangeFeed, retention_hours: float = RETENTION_HOURS
) -> datetime | None:
    """Drop superseded and deleted row versions older than the retention period, and return the cutoff.

    Retention is measured from the latest commit, so an idle table keeps its recent history.
    """
    if retention_hours < 0:
        raise ValueError("the retention can't be negative")
    latest_commit_micros = feed.read().agg(unix_micros(F.max(COMMIT_TIME))).first()[0]
    if latest_commit_micros is None:
        return None
    cutoff = from_epoch_micros(latest_commit_micros) - timedelta(hours=retention_hours)
    feed.vacuum(cutoff)
    return cutoff


def find_deleted_documents(events: DataFrame) -> DataFrame:
    """Return the ``_id`` of each document whose latest create, snapshot read or delete event is a delete."""
    return (
        get_latest_writes(extract_document_writes(events, []))
        .where(~col(EXISTS)["value"])
        .select(ID)
    )


def purge(table: Table, purge_keys: DataFrame) -> None:
    """Delete the rows that match a row of ``purge_keys`` on all its columns.

    If those are all partition columns, partitions are dropped and nothing is rewritten. A table with
    a change feed publishes deletes with only the columns that consumers need to retract the rows.
    """
    join_key = purge_keys.columns
    salt_columns = table.spec.key or table.spec.schema.names
    keys_with_partitions = (
        table.read()
        .select(*dict.fromkeys([*join_key, *table.spec.partition_by]))
        .distinct()
    )
    partitions = table.partitions_of(
        semi_join(keys_with_partitions, purge_keys, join_key)
    )
    if not partitions:
        return
    stored = table.read(partitions)
    if set(join_key) <= set(table.spec.partition_by):
        removed, retained = stored, stored.limit(0)
    else:
        removed = salted_join(
            stored, purge_keys, join_key, "left_semi", salt_columns, null_safe=True
        )
        retained = salted_join(
            stored, purge_keys, join_key, "left_anti", salt_columns, null_safe=True
        )
    table.restate(
        retained,
        partitions,
        removed.select(
            *table.spec.retraction_columns(), lit(DELETE).alias(CHANGE_TYPE)
        ),
    )
