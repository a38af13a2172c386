"""Snapshot-based change data capture for sources that only export full tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.functions.times import utc_date
from millrace.operators.changes import (
    CHANGE_COLUMNS,
    COMMIT_TIME,
    derive_changes_from_snapshots,
    get_live_rows,
)
from millrace.tables.lake import Lake
from millrace.tables.spec import TableSpec
from millrace.tables.table import Table


def capture_snapshots(
    lake: Lake,
    table_name: str,
    snapshots: DataFrame,
    key_columns: Sequence[str],
    date_column: str = "snapshot_date",
) -> Table:
    """Write the latest snapshot to a table and publish each snapshot's changes to its change feed.

    The feed resumes from the date of its last commit, so previously captured snapshots produce
    no changes and can be omitted from ``snapshots``.
    """
    table = lake.table(
        TableSpec(
            table_name,
            snapshots.drop(date_column).schema,
            tuple(key_columns),
            change_feed=True,
        )
    )
    feed = table.feed
    snapshot_date = col(date_column)
    last_version = feed.latest_version()
    if last_version >= 0:
        last_commit_date = lit(feed.read().agg(F.max(utc_date(COMMIT_TIME))).first()[0])
        baseline_snapshot = snapshots.where(snapshot_date == last_commit_date)
        if baseline_snapshot.isEmpty():
            baseline_snapshot = (
                get_live_rows(feed.read(), key_columns)
                .drop(*CHANGE_COLUMNS)
                .withColumn(date_column, last_commit_date)
            )
        snapshots = snapshots.where(snapshot_date > last_commit_date).unionByName(
            baseline_snapshot, allowMissingColumns=True
        )
    latest_date = snapshots.agg(F.max(snapshot_date)).first()[0]
    table.restate(
        snapshots.where(snapshot_date == latest_date).drop(date_column).distinct()
    )
    table.feed.publish(
        derive_changes_from_snapshots(snapshots, key_columns, date_column, last_version)
    )
    return table
