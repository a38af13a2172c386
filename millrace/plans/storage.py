"""Plans that create, load, restate, purge and query the tables in each lake zone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, zeroifnull

from millrace.functions.conversions import is_non_empty
from millrace.functions.quoting import quote_literal, quote_identifier
from millrace.functions.times import timestamp_literal
from millrace.jobs import upkeep
from millrace.jobs.refine import catch_up, load_from_changes
from millrace.operators.changes import CHANGE_COLUMNS, COMMIT_TIME, is_insert
from millrace.operators.documents import ID
from millrace.plans.fragments import DOCUMENT_ID, live_refined_sql
from millrace.schemas import (
    PLATFORM_TABLES,
    RAW_KEY,
    REFINED_KEY,
    REFINED_TRANSACTION,
    TENANT_COLUMN,
)
from millrace.session import materialize
from millrace.sources.files import read_table, stream_table, table_path
from millrace.streaming.sinks import (
    AVAILABLE_NOW,
    COMPLETE,
    UPDATE,
    await_all,
    write_stream,
)
from millrace.tables.lake import Lake
from millrace.tables.spec import FILE_FORMATS, TableSpec


def _load_platform_tables(spark: SparkSession, data_dir: str) -> Lake:
    """Return a scratch lake with the platform tables loaded from the exports."""

    def read_inserts(feed_name: str) -> DataFrame:
        inserts = read_table(spark, data_dir, feed_name).where(
            is_insert() & is_non_empty(col(TENANT_COLUMN))
        )
        return inserts.drop(*CHANGE_COLUMNS)

    source_dfs = {
        "raw.transaction": read_inserts("raw_transaction_feed"),
        "raw.cdc_client": read_table(spark, data_dir, "raw_cdc_client"),
        "refined.transaction": read_inserts("refined_transaction_feed"),
    }
    lake = Lake.scratch(spark)
    for table in lake.create(PLATFORM_TABLES):
        table.append(source_dfs[table.spec.name])
    return lake


def create_zone_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the platform tables, rerun creation, and return catalog metadata and row counts."""
    lake = _load_platform_tables(spark, data_dir)

    def summarize_table(name: str) -> DataFrame:
        columns, partition_columns = lake.describe(name)
        return lake.read(name).agg(
            lit(name).alias("table_name"),
            lit(len(columns)).alias("column_count"),
            lit(",".join(partition_columns).lower()).alias("partition_columns"),
            count("*").alias("row_count"),
        )

    return reduce(
        DataFrame.union,
        (summarize_table(table.spec.name) for table in lake.create(PLATFORM_TABLES)),
    )


ZONE_TABLES_SQL = """
SELECT 'raw.transaction' AS table_name, 10 AS column_count, 'clientid' AS partition_columns,
    count(*) AS row_count
FROM raw_transaction_feed WHERE _change_type = 'insert' AND clientId <> ''
UNION ALL SELECT 'raw.cdc_client', 15, '', count(*) FROM raw_cdc_client
UNION ALL SELECT 'refined.transaction', 92, 'clientid,transaction_date', count(*)
FROM refined_transaction_feed WHERE _change_type = 'insert' AND clientId <> ''
"""


def zone_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the loaded platform tables: type, partition and required flags, non-null count."""
    lake = _load_platform_tables(spark, data_dir)

    def profile_columns(name: str) -> DataFrame:
        columns, partition_columns = lake.describe(name)
        structs_sql = ", ".join(
            f"struct({quote_literal(field.name)} AS column_name, '{field.dataType.simpleString()}' AS data_type, "
            f"{field.name in partition_columns} AS partitions, {not field.nullable} AS required, "
            f"count({quote_identifier(field.name)}) AS filled_rows)"
            for field in columns
        )
        return lake.read(name).selectExpr(
            f"{quote_literal(name)} AS table_name", f"inline(array({structs_sql}))"
        )

    return reduce(DataFrame.union, map(profile_columns, lake.names()))


_LOADED_SQL = {
    "raw.transaction": "raw_transaction_feed WHERE _change_type = 'insert' AND clientId <> ''",
    "raw.cdc_client": "raw_cdc_client",
    "refined.transaction": "refined_transaction_feed WHERE _change_type = 'insert' AND clientId <> ''",
}
ZONE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name,
        '{field.dataType.simpleString()}' AS data_type, {field.name in spec.partition_by} AS partitions,
        {field.name in spec.required} AS required, count("{field.name}") AS filled_rows
    FROM {_LOADED_SQL[spec.name]}"""
    for spec in PLATFORM_TABLES
    for field in spec.schema
)

_CLIENT_OVERVIEW = """
WITH active AS (
    SELECT DISTINCT clientId, externalId FROM {cards}
    WHERE status = 'ACTIVE' AND snapshot_date = (SELECT max(snapshot_date) FROM {cards})
), used AS (
    SELECT DISTINCT paymentSource_externalId AS card FROM {payments}
), counts AS (
    SELECT clientId, count(DISTINCT transaction_id) AS payments, 0 AS receipts, 0 AS active_cards,
        0 AS unused_cards
    FROM {payments} GROUP BY clientId
    UNION ALL
    SELECT clientId, 0, count(DISTINCT receiptLinkingKey), 0, 0 FROM {receipts} GROUP BY clientId
    UNION ALL
    SELECT clientId, 0, 0, count(*), count(*) - count(card)
    FROM active LEFT JOIN used ON externalId = card GROUP BY clientId
    UNION ALL
    SELECT clientId, 0, 0, 0, 0 FROM {cards}
)
SELECT clientId, max(payments) AS payments, max(receipts) AS receipts,
    max(active_cards) AS active_cards, max(unused_cards) AS unused_cards
FROM counts WHERE clientId IS NOT NULL GROUP BY clientId
"""
_EXPORT_TABLES = {
    "payments": "refined_transaction",
    "receipts": "raw_receipt",
    "cards": "payment_source_snapshots",
}
_ZONE_TABLE_NAMES = {
    "payments": "refined.payment_export",
    "receipts": "raw.receipt_export",
    "cards": "raw.card_export",
}


def zone_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments, receipts, and active and unused cards per client in one SQL query across two zones."""
    external_tables = {
        _ZONE_TABLE_NAMES[alias]: table_path(data_dir, name)
        for alias, name in _EXPORT_TABLES.items()
    }
    lake = Lake.scratch(spark)
    catalog_names = {
        alias: lake.catalog_name(name) for alias, name in _ZONE_TABLE_NAMES.items()
    }
    return lake.sql(_CLIENT_OVERVIEW.format(**catalog_names), external_tables)


CLIENT_OVERVIEW_SQL = """
WITH clients AS (
    SELECT clientId FROM refined_transaction UNION SELECT clientId FROM raw_receipt
    UNION SELECT clientId FROM payment_source_snapshots
), cards AS (
    SELECT * FROM payment_source_snapshots QUALIFY status = 'ACTIVE' AND snapshot_date = max(snapshot_date) OVER ())
SELECT clientId,
    (SELECT count(DISTINCT transaction_id) FROM refined_transaction WHERE clientId = c.clientId) AS payments,
    (SELECT count(DISTINCT receiptLinkingKey) FROM raw_receipt WHERE clientId = c.clientId) AS receipts,
    (SELECT count(DISTINCT externalId) FROM cards WHERE clientId = c.clientId) AS active_cards,
    (SELECT count(DISTINCT externalId) FROM cards ANTI JOIN refined_transaction ON externalId = paymentSource_externalId
        WHERE clientId = c.clientId) AS unused_cards
FROM clients AS c WHERE clientId IS NOT NULL
"""


def stream_sink_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream receipts into Parquet and ORC tables and count each receipt's occurrences per format."""
    lake = Lake.scratch(spark)
    receipts = stream_table(spark, data_dir, "raw_receipt")
    table_names = {
        storage_format: f"raw.receipt_{storage_format}"
        for storage_format in FILE_FORMATS
    }
    queries = [
        write_stream(
            receipts,
            lake,
            name,
            storage_format=storage_format,
            compact_at=0,
            trigger=AVAILABLE_NOW,
        )
        for storage_format, name in table_names.items()
    ]
    await_all(queries)
    output_dfs = [
        lake.read(name).withColumn("storage_format", lit(fmt))
        for fmt, name in table_names.items()
    ]
    return (
        reduce(DataFrame.union, output_dfs)
        .groupBy(
            "storage_format",
            *RAW_KEY,
            "timestamp",
            TENANT_COLUMN,
            "receiptLinkingKey",
            "data",
        )
        .agg(count("*").alias("copies"))
    )


STORED_RECEIPTS_SQL = """
SELECT unnest(['parquet', 'orc']) AS storage_format, *
FROM (
    SELECT partition, "offset", timestamp, clientId, receiptLinkingKey, data, count(*) AS copies
    FROM raw_receipt GROUP BY ALL)
"""


def stream_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append receipts to a catalog table with Spark's built-in file sink and return its rows."""
    lake, name = Lake.scratch(spark), "raw.receipt"
    receipts = stream_table(spark, data_dir, "raw_receipt")
    write_stream(
        receipts, lake, name, compact_at=0, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return lake.read(name)


APPENDED_RECEIPTS_SQL = "SELECT * FROM raw_receipt"


def stream_output_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write receipt counts per client in update and complete output modes; the two tables should match."""
    lake = Lake.scratch(spark)
    counts = (
        stream_table(spark, data_dir, "raw_receipt")
        .groupBy(TENANT_COLUMN)
        .agg(count("*").alias("receipts"))
    )
    table_names = {mode: f"curated.receipt_count_{mode}" for mode in (UPDATE, COMPLETE)}
    queries = [
        write_stream(
            counts,
            lake,
            name,
            output_mode=mode,
            key=[TENANT_COLUMN],
            trigger=AVAILABLE_NOW,
        )
        for mode, name in table_names.items()
    ]
    await_all(queries)
    output_dfs = [
        lake.read(name).select(lit(mode).alias("output_mode"), "*")
        for mode, name in table_names.items()
    ]
    return reduce(DataFrame.union, output_dfs)


RECEIPT_COUNTS_SQL = """
SELECT unnest(['update', 'complete']) AS output_mode, *
FROM (SELECT clientId, count(*) AS receipts FROM raw_receipt GROUP BY clientId)
"""


def _compare_row_counts(
    key_columns: list[str],
    flag_column: str,
    flagged_keys: DataFrame,
    counts_before: DataFrame,
    counts_after: DataFrame,
) -> DataFrame:
    """Return before and after row counts for each key with rows in either, marking those in ``flagged_keys``."""
    return (
        counts_before.withColumnRenamed("count", "rows_before")
        .unionByName(
            counts_after.withColumnRenamed("count", "rows_after"),
            allowMissingColumns=True,
        )
        .unionByName(
            flagged_keys.withColumn(flag_column, lit(True)), allowMissingColumns=True
        )
        .groupBy(*key_columns)
        .agg(
            zeroifnull(F.sum("rows_before")).alias("rows_before"),
            zeroifnull(F.sum("rows_after")).alias("rows_after"),
            (count(flag_column) > 0).alias(flag_column),
        )
        .where(col("rows_before") + col("rows_after") > 0)
    )


def partitioned_write(
    spark: SparkSession, data_dir: str, loaded_until: str = "2024-04-15"
) -> DataFrame:
    """Compare refined row counts per partition before and after applying changes from ``loaded_until`` on.

    ``rewritten`` marks the partitions affected by those changes; files in other partitions are unchanged.
    """
    changes = read_table(spark, data_dir, "refined_transaction_feed")
    table = Lake.scratch(spark).table(REFINED_TRANSACTION)
    partition_columns = list(table.spec.partition_by)
    is_applied = col(COMMIT_TIME) < timestamp_literal(loaded_until)
    load_from_changes(table, changes.where(is_applied))
    counts_before = materialize(table.read().groupBy(*partition_columns).count())
    affected_partitions = catch_up(table, changes, is_applied)
    return _compare_row_counts(
        partition_columns,
        "rewritten",
        affected_partitions,
        counts_before,
        table.read().groupBy(*partition_columns).count(),
    )


RESTATED_PARTITIONS_SQL = f"""
SELECT clientId, transaction_date, sum(was)::BIGINT AS rows_before, sum(now)::BIGINT AS rows_after,
    bool_or(was <> now) AS rewritten
FROM (
    SELECT clientId, transaction_date, sum(was) AS was, sum(1 - was) AS now
    FROM (
        SELECT *, 1 AS was FROM {live_refined_sql("_commit_timestamp < TIMESTAMPTZ '2024-04-15 00:00:00+00'")}
        UNION ALL SELECT *, 0 FROM {live_refined_sql()})
    WHERE clientId <> ''
    GROUP BY clientId, transaction_date, _kafka_partition, _kafka_offset, _commit_version)
GROUP BY clientId, transaction_date
"""


def purge_deleted_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per client in copies of the payment and receipt tables before and after purging deleted clients."""
    lake = Lake.scratch(spark)
    deleted_clients = upkeep.find_deleted_documents(
        read_table(spark, data_dir, "raw_cdc_client")
    )
    # An empty client ID is stored in the null partition, and these tables have no actual null client IDs.
    deleted_clients = materialize(
        deleted_clients.select(nullif(ID, lit("")).alias(TENANT_COLUMN))
    )

    def load_and_purge(
        source_name: str, target_name: str, key_columns: tuple[str, ...]
    ) -> DataFrame:
        source_df = read_table(spark, data_dir, source_name)
        table = lake.table(
            TableSpec(
                target_name,
                source_df.schema,
                key_columns,
                partition_by=(TENANT_COLUMN,),
                change_feed=True,
            )
        )
        table.restate(source_df)
        counts_before = materialize(table.read().groupBy(TENANT_COLUMN).count())
        upkeep.purge(table, deleted_clients)
        return _compare_row_counts(
            [TENANT_COLUMN],
            "purged",
            deleted_clients,
            counts_before,
            table.read().groupBy(TENANT_COLUMN).count(),
        ).select(
            lit(source_name).alias("table_name"),
            coalesce(TENANT_COLUMN, lit("")).alias(TENANT_COLUMN),
            "purged",
            "rows_before",
            "rows_after",
        )

    payment_counts = load_and_purge(
        "refined_transaction", "refined.transaction", REFINED_KEY
    )
    return payment_counts.union(load_and_purge("raw_receipt", "raw.receipt", RAW_KEY))


PURGED_ROWS_SQL = f"""
WITH deleted AS (
    SELECT id FROM (SELECT *, {DOCUMENT_ID} AS id FROM raw_cdc_client WHERE op <> 'u')
    WHERE id IS NOT NULL GROUP BY id HAVING last(op ORDER BY "offset", partition) = 'd')
SELECT table_name, clientId, clientId IN (FROM deleted) AS purged, n AS rows_before,
    if(clientId IN (FROM deleted), 0, n) AS rows_after
FROM (
    SELECT 'refined_transaction' AS table_name, clientId, count(*) AS n FROM refined_transaction GROUP BY ALL
    UNION ALL SELECT 'raw_receipt', clientId, count(*) FROM raw_receipt GROUP BY ALL)
"""
