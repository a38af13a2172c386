"""Plans that produce and consume change feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from millrace.functions.times import timestamp_literal
from millrace.jobs import upkeep
from millrace.jobs.capture import capture_snapshots
from millrace.operators import changes
from millrace.operators.changes import (
    CHANGE_COLUMNS,
    CHANGE_TYPE,
    COMMIT_TIME,
    COMMIT_VERSION,
)
from millrace.plans.fragments import live_raw_sql, live_refined_sql, seconds_between
from millrace.schemas import RAW_KEY, REFINED_KEY, TENANT_COLUMN
from millrace.session import new_scratch_dir
from millrace.sources.files import read_table, stream_table
from millrace.streaming.sinks import AVAILABLE_NOW, write_stream
from millrace.tables.feed import ChangeFeed
from millrace.tables.lake import Lake

_RAW_FEED = "raw_transaction_feed"
_REFINED_FEED = "refined_transaction_feed"
_COMMIT_COLUMNS = (COMMIT_VERSION, CHANGE_TYPE, COMMIT_TIME)
_PAYMENT_COLUMNS = ("transaction_time", "transaction_state", "transaction_homeAmount")


def changes_from_timestamp(
    spark: SparkSession, data_dir: str, starting_timestamp: str = "2024-04-12 06:00:07"
) -> DataFrame:
    """Stream the refined table's change feed from a commit timestamp and return the changes received."""
    lake = Lake.scratch(spark)
    table_name = "refined.received_change"
    stream = changes.get_changes_since(
        stream_table(spark, data_dir, _REFINED_FEED), None, starting_timestamp
    )
    output_df = stream.select(
        *REFINED_KEY, *_COMMIT_COLUMNS, TENANT_COLUMN, *_PAYMENT_COLUMNS
    )
    write_stream(output_df, lake, table_name, trigger=AVAILABLE_NOW).awaitTermination()
    return lake.read(table_name)


CHANGES_FROM_TIMESTAMP_SQL = """
SELECT _kafka_partition, _kafka_offset, _commit_version, _change_type, _commit_timestamp, clientId,
    transaction_time, transaction_state, transaction_homeAmount
FROM refined_transaction_feed WHERE _commit_timestamp >= TIMESTAMPTZ '2024-04-12 06:00:07+00'
"""


def changes_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a change feed for the card table by diffing its full snapshots."""
    snapshots = read_table(spark, data_dir, "payment_source_snapshots")
    table = capture_snapshots(
        Lake.scratch(spark), "raw.card", snapshots, ["externalId"]
    )
    return table.feed.read().select(
        "externalId",
        *_COMMIT_COLUMNS,
        *snapshots.drop("snapshot_date", "externalId").columns,
    )


CAPTURED_CHANGES_SQL = """
WITH versions AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) - 1 AS v
    FROM (SELECT DISTINCT snapshot_date FROM payment_source_snapshots)
), cards AS (
    SELECT DISTINCT v, externalId,
        struct_pack(clientId, clientCustomerId, paymentSourceProduct, status, dailyLimit, replacesId) AS card
    FROM payment_source_snapshots JOIN versions USING (snapshot_date)
), pairs AS (
    SELECT v, externalId, was, card
    FROM (SELECT v + 1 AS v, externalId, card AS was FROM cards) FULL JOIN cards USING (v, externalId)
    WHERE was IS DISTINCT FROM card
), images AS (
    SELECT v, externalId, if(card IS NULL, 'delete', 'update_preimage') AS kind, was AS image
    FROM pairs WHERE was IS NOT NULL
    UNION ALL
    SELECT v, externalId, if(was IS NULL, 'insert', 'update_postimage'), card
    FROM pairs WHERE card IS NOT NULL
)
SELECT externalId, v AS _commit_version, kind AS _change_type,
    to_timestamp(epoch(snapshot_date)) AS _commit_timestamp, image.*
FROM images JOIN versions USING (v)
"""


def table_as_of(
    spark: SparkSession, data_dir: str, as_of_timestamp: str = "2024-04-15 00:00:00"
) -> DataFrame:
    """Return the refined table as of a past timestamp (time travel), for an audit or a restore."""
    snapshot = changes.get_rows_as_of(
        read_table(spark, data_dir, _REFINED_FEED).select(
            *REFINED_KEY,
            *_COMMIT_COLUMNS,
            TENANT_COLUMN,
            "clientCustomerId",
            "transaction_id",
            *_PAYMENT_COLUMNS,
        ),
        REFINED_KEY,
        as_of_timestamp,
    )
    return snapshot.drop(CHANGE_TYPE, COMMIT_TIME)


ROWS_AS_OF_SQL = f"""
SELECT _kafka_partition, _kafka_offset, _commit_version, clientId, clientCustomerId, transaction_id,
    transaction_time, transaction_state, transaction_homeAmount
FROM {live_refined_sql("_commit_timestamp <= TIMESTAMPTZ '2024-04-15 00:00:00+00'")}
"""


def changes_net(
    spark: SparkSession, data_dir: str, last_sync: str = "2024-04-11 00:00:00"
) -> DataFrame:
    """Compute net changes since the last sync: at most one insert, update or delete per refined row."""
    feed = read_table(spark, data_dir, _REFINED_FEED)
    return changes.compute_net_changes(
        feed, REFINED_KEY, col(COMMIT_TIME) <= timestamp_literal(last_sync)
    ).select(
        *REFINED_KEY,
        "net_change",
        *(
            col(f"{side}.transaction_state").alias(f"{side}_state")
            for side in ("old", "new")
        ),
        *(
            col(f"{side}.transaction_homeAmount").alias(f"{side}_amount")
            for side in ("old", "new")
        ),
    )


NET_CHANGES_SQL = f"""
WITH synced AS (
    SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp)
    FROM {live_refined_sql("_commit_timestamp <= TIMESTAMPTZ '2024-04-11 00:00:00+00'")}
), latest AS (
    SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp) FROM {live_refined_sql()}
)
SELECT _kafka_partition, _kafka_offset,
    CASE WHEN was IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END AS net_change,
    was.transaction_state AS old_state, now.transaction_state AS new_state,
    was.transaction_homeAmount AS old_amount, now.transaction_homeAmount AS new_amount
FROM (SELECT _kafka_partition, _kafka_offset, synced AS was FROM synced)
FULL JOIN (SELECT _kafka_partition, _kafka_offset, latest AS now FROM latest)
    USING (_kafka_partition, _kafka_offset)
WHERE was IS DISTINCT FROM now
"""


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes in each commit to the raw payment table, with the resulting row count."""
    return changes.summarize_commits(
        read_table(spark, data_dir, _RAW_FEED), TENANT_COLUMN
    )


COMMIT_HISTORY_SQL = f"""
SELECT *, (sum(inserted - deleted) OVER commits)::BIGINT AS rows_after,
    {seconds_between("lag(committed_at) OVER commits", "committed_at")} AS seconds_since_previous
FROM (
    SELECT _commit_version, max(_commit_timestamp) AS committed_at,
        count(*) FILTER (_change_type = 'insert') AS inserted,
        count(*) FILTER (_change_type = 'update_postimage') AS updated,
        count(*) FILTER (_change_type = 'delete') AS deleted,
        count(DISTINCT clientId) AS clients_touched
    FROM raw_transaction_feed GROUP BY _commit_version)
WINDOW commits AS (ORDER BY _commit_version)
"""


def vacuum_history(
    spark: SparkSession, data_dir: str, retention_hours: float = upkeep.RETENTION_HOURS
) -> DataFrame:
    """Run the weekly vacuum on a copy of the raw payment table's history and return the retained changes."""
    history = read_table(spark, data_dir, _RAW_FEED)
    row_schema = history.drop(*CHANGE_COLUMNS).schema
    feed = ChangeFeed(spark, new_scratch_dir(spark, "history"), row_schema, RAW_KEY)
    feed.publish(history)
    upkeep.vacuum(feed, retention_hours)
    return feed.read().select(
        *RAW_KEY, *_COMMIT_COLUMNS, TENANT_COLUMN, "clientTransactionId", "data"
    )


_CUTOFF_SQL = (
    "(SELECT max(_commit_timestamp) - INTERVAL 168 HOURS FROM raw_transaction_feed)"
)
RETAINED_HISTORY_SQL = f"""
SELECT partition, "offset", _commit_version, _change_type, _commit_timestamp, clientId,
    clientTransactionId, data
FROM (
    SELECT * FROM raw_transaction_feed WHERE _commit_timestamp >= {_CUTOFF_SQL}
    UNION ALL SELECT * FROM {live_raw_sql(f"_commit_timestamp < {_CUTOFF_SQL}")})
"""


def history_retention(
    spark: SparkSession, data_dir: str, retention_hours: float = upkeep.RETENTION_HOURS
) -> DataFrame:
    """Dry-run the vacuum, counting stored and retained changes per client and change type."""
    history = read_table(spark, data_dir, _RAW_FEED).select(
        *RAW_KEY, TENANT_COLUMN, *CHANGE_COLUMNS
    )
    cutoff = history.agg(F.max(COMMIT_TIME) - timedelta(hours=retention_hours)).scalar()
    retained_df = changes.apply_retention(history, RAW_KEY, cutoff).withColumn(
        "is_kept", lit(True)
    )
    return (
        history.withColumn("is_kept", lit(False))
        .unionByName(retained_df)
        .groupBy(TENANT_COLUMN, CHANGE_TYPE)
        .agg(
            count_if(~col("is_kept")).alias("stored"), count_if("is_kept").alias("kept")
        )
    )


RETENTION_COUNTS_SQL = f"""
SELECT clientId, _change_type, stored, coalesce(kept, 0) AS kept
FROM (SELECT clientId, _change_type, count(*) AS stored FROM raw_transaction_feed GROUP BY ALL)
LEFT JOIN (SELECT clientId, _change_type, count(*) AS kept FROM ({RETAINED_HISTORY_SQL}) GROUP BY ALL)
    USING (clientId, _change_type)
"""
