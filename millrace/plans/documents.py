"""Plans that rebuild and audit client documents from their CDC events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.replicate import replicate
from millrace.marts import dimensions
from millrace.operators import document_audits
from millrace.operators.documents import ID
from millrace.plans.fragments import (
    CLIENT_STATES,
    CURRENT_CLIENTS,
    DOCUMENT_ID,
    as_json,
    day_of,
    extract_integer,
    extract_string,
)
from millrace.schemas import CLIENTS
from millrace.sources.files import read_table, stream_table
from millrace.streaming.sinks import AVAILABLE_NOW
from millrace.tables.lake import Lake


def _read_client_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_cdc_client")


def _rename_to_client_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(ID, CLIENTS.id_column)


def refine_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream client CDC events into the refined table and return the current clients."""
    lake = Lake.scratch(spark)
    events = stream_table(spark, data_dir, "raw_cdc_client")
    replicate(lake, events, CLIENTS, AVAILABLE_NOW).awaitTermination()
    return lake.read(CLIENTS.table_name)


CURRENT_CLIENTS_SQL = f"""
SELECT id AS client_id, name, tier, status, parent_id, city, "offset" AS last_offset
FROM {CURRENT_CLIENTS}
"""


def cdc_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a refined SCD Type 2 table with one validity period per client version."""
    versions = dimensions.build_client_history(_read_client_events(spark, data_dir))
    return Lake.scratch(spark).save("refined.client_history", versions).read()


CLIENT_VERSIONS_SQL = f"""
WITH states AS (
    SELECT *, CASE WHEN present THEN struct_pack(name, tier, status, city) END AS tracked
    FROM {CLIENT_STATES}
), turns AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY "offset", partition)
)
SELECT id AS client_id, (count(tracked) OVER applied)::INT AS version_no, name, tier, status, city,
    timestamp AS valid_from, lead(timestamp) OVER applied AS valid_to,
    NOT lead(present, 1, true) OVER applied AS ended_by_delete
FROM turns WINDOW applied AS (PARTITION BY id ORDER BY "offset", partition) QUALIFY present
"""


def cdc_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail with the old and new value of every client field that an event changed."""
    return _rename_to_client_id(
        document_audits.compute_field_changes(_read_client_events(spark, data_dir))
    )


def cdc_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client CDC events that cannot be applied or that indicate missing or redelivered events."""
    return _rename_to_client_id(
        document_audits.find_sequence_anomalies(_read_client_events(spark, data_dir))
    )


SEQUENCE_ANOMALIES_SQL = f"""
SELECT partition, "offset", id AS client_id,
    CASE WHEN coalesce(op, '') NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op' WHEN id IS NULL THEN 'no_id'
        WHEN op = 'c' AND existed THEN 'create_existing'
        WHEN op = 'u' AND NOT existed THEN 'update_missing'
        WHEN op = 'd' AND NOT existed THEN 'delete_missing'
        WHEN op = 'u' AND json_type({as_json("patch")}) IS DISTINCT FROM 'OBJECT' THEN 'bad_patch'
    END AS problem
FROM (
    SELECT *, coalesce(lag(CASE WHEN op <> 'u' THEN op <> 'd' END IGNORE NULLS)
        OVER (PARTITION BY id ORDER BY "offset", partition), false) AS existed
    FROM (
        SELECT DISTINCT *, {DOCUMENT_ID} AS id FROM raw_cdc_client
        WHERE value IS NOT NULL OR op IS NOT NULL))
WHERE problem IS NOT NULL
"""


def cdc_source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize client CDC events by source database transaction and check each transaction for gaps."""
    return document_audits.summarize_source_transactions(
        _read_client_events(spark, data_dir)
    )


SOURCE_TRANSACTIONS_SQL = f"""
SELECT source_transaction_id, count(*) AS messages, count(DISTINCT place) AS changes,
    count(DISTINCT key) AS documents, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
    changes > 0 AND list_sort(list_distinct(list(place))) = range(1, changes + 1) AS gapless
FROM (
    SELECT *, {extract_string("j", "$.id")} AS source_transaction_id, {extract_integer("j", "$.total_order")} AS place
    FROM (SELECT DISTINCT *, {as_json('"transaction"')} AS j FROM raw_cdc_client))
WHERE source_transaction_id IS NOT NULL GROUP BY source_transaction_id
"""


def cdc_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily volume and replication lag of client CDC events per source replica set."""
    return document_audits.compute_replication_lag(_read_client_events(spark, data_dir))


REPLICATION_LAG_SQL = f"""
SELECT replica_set, change_date, count(*) FILTER (op = 'c') AS creates,
    count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
    count(*) - count(delay) AS unknown_lag, avg(delay) AS mean_lag_ms, max(delay) AS max_lag_ms
FROM (
    SELECT op, {extract_string("j", "$.rs")} AS replica_set, {day_of("timestamp")} AS change_date,
        ts_ms - {extract_integer("j", "$.ts_ms")} AS delay
    FROM (SELECT DISTINCT *, {as_json("source")} AS j FROM raw_cdc_client WHERE op IN ('c', 'u', 'd')))
GROUP BY replica_set, change_date
"""


def mart_join_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment event to its client's tier and status as of the event time."""
    refined = read_table(spark, data_dir, "refined_transaction")
    return dimensions.join_payments_to_client_as_of(
        refined, _read_client_events(spark, data_dir)
    )


CLIENT_AT_PAYMENT_SQL = f"""
SELECT _kafka_partition, _kafka_offset, clientId, transaction_time,
    coalesce(present, false) AS client_known, CASE WHEN present THEN tier END AS client_tier,
    CASE WHEN present THEN status END AS client_status
FROM (SELECT DISTINCT _kafka_partition, _kafka_offset, clientId, transaction_time FROM refined_transaction)
ASOF LEFT JOIN (
    SELECT * FROM {CLIENT_STATES}
    QUALIFY 1 = row_number() OVER (PARTITION BY id, timestamp ORDER BY "offset" DESC, partition DESC)
) ON clientId = id AND transaction_time >= timestamp
"""


def client_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current client's position in the hierarchy, with payment counts rolled up over its subtree."""
    refined = read_table(spark, data_dir, "refined_transaction")
    return dimensions.build_client_hierarchy(
        _read_client_events(spark, data_dir), refined
    )


CLIENT_HIERARCHY_SQL = f"""
WITH RECURSIVE clients AS MATERIALIZED (
    SELECT id, parent_id, coalesce(own, 0) AS own FROM {CURRENT_CLIENTS}
    LEFT JOIN (SELECT clientId, count(DISTINCT transaction_id) AS own FROM refined_transaction GROUP BY 1)
        ON clientId = id
), descent AS (
    SELECT id, own, [id] AS line FROM clients
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM clients)
    UNION ALL
    SELECT child.id, child.own, list_append(line, child.id)
    FROM descent JOIN clients AS child ON child.parent_id = descent.id
), trees AS (
    SELECT id, count(*) AS tree_clients, sum(own)::BIGINT AS tree_payments
    FROM (SELECT unnest(line) AS id, own FROM descent) GROUP BY id
)
SELECT id AS client_id, line[1] AS root_id, (len(line) - 1)::INT AS depth,
    clients.own AS own_payments, tree_clients, tree_payments
FROM clients LEFT JOIN descent USING (id) LEFT JOIN trees USING (id)
"""
