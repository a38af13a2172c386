"""Data quality checks for the raw and refined zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from millrace.jobs.refine import separate_by_quality
from millrace.operators import quality
from millrace.operators.flatten import iter_leaf_paths
from millrace.plans.fragments import as_json, day_of, seconds_between
from millrace.plans.refining import leaf_sql, raw_inserts
from millrace.schemas import (
    PAYMENT_DATA_SCHEMA,
    REFINED_KEY,
    REFINED_TRANSACTION,
    TENANT_COLUMN,
)
from millrace.sources.files import read_table
from millrace.tables.lake import Lake


def json_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in the raw payloads and flag those that map to a refined column."""
    refined_columns = read_table(spark, data_dir, "refined_transaction").columns
    return quality.profile_json_paths(
        raw_inserts(spark, data_dir), "data", "timestamp", refined_columns
    )


JSON_PATHS_SQL = f"""
SELECT *, replace(path, '.', '_') IN {tuple(REFINED_TRANSACTION.schema.names)} AS mapped
FROM (
    SELECT replace(node.fullkey[3:], '"', '') AS path,
        CASE WHEN node.type = 'VARCHAR' THEN 'string'
            WHEN node.type IN ('BOOLEAN', 'ARRAY', 'NULL') THEN lower(node.type)
            ELSE 'number' END AS json_type,
        count(*) AS row_count, min(timestamp) AS first_seen
    FROM raw_transaction_feed, json_tree({as_json("data")}) AS node
    WHERE _change_type = 'insert' AND node.type <> 'OBJECT'
        AND node.fullkey LIKE '$.%' AND node.fullkey NOT LIKE '%[%'
    GROUP BY 1, 2)
"""


def conform_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw values that convert, are missing or fail conversion, per client and non-string column."""
    return quality.count_conversion_outcomes(
        raw_inserts(spark, data_dir), "data", PAYMENT_DATA_SCHEMA, TENANT_COLUMN
    )


CONVERSION_OUTCOMES_SQL = f"""
WITH inserts AS (
    SELECT clientId, {as_json("data")} AS j FROM raw_transaction_feed WHERE _change_type = 'insert')
""" + " UNION ALL ".join(
    f"""SELECT clientId, '{"_".join(path)}' AS column_name, count(*) - count({leaf_sql(path)}) AS missing,
        count({leaf_sql(path, data_type)}) AS converted, count(*) - missing - converted AS failed
    FROM inserts GROUP BY clientId"""
    for path, data_type in iter_leaf_paths(PAYMENT_DATA_SCHEMA)
    if data_type != StringType()
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each refined column: null, distinct and empty-string counts, and maximum length."""
    return quality.profile_columns(read_table(spark, data_dir, "refined_transaction"))


def _profile_sql(ordinal: int, field: StructField) -> str:
    name = field.name
    is_string = field.dataType == StringType()
    empty_count = f"count(*) FILTER ({name} = '')" if is_string else "NULL"
    max_length = f"max(length({name}))" if is_string else "NULL"
    return f"""SELECT '{name}' AS column_name, {ordinal} AS ordinal,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        {empty_count}::BIGINT AS empty_count, {max_length}::INT AS max_length FROM refined_transaction"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(ordinal, field)
    for ordinal, field in enumerate(REFINED_TRANSACTION.schema, start=1)
)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined refined rows with the data quality rules that each one failed."""
    refined = read_table(spark, data_dir, "refined_transaction")
    _, quarantine = separate_by_quality(Lake.scratch(spark), refined)
    return quarantine.read().select(*REFINED_KEY, TENANT_COLUMN, "broken_rules")


FAILED_RULES_SQL = f"""
SELECT DISTINCT _kafka_partition, _kafka_offset, clientId, concat_ws(',',
    CASE WHEN transaction_id IS NULL OR transaction_eventId IS NULL THEN 'no_id' END,
    CASE WHEN transaction_clientId <> clientId THEN 'client_mismatch' END,
    CASE WHEN transaction_time IS NULL OR transaction_time > _kafka_timestamp
        OR {seconds_between("transaction_time", "_kafka_timestamp")} > 365 * 86400 THEN 'bad_time' END,
    CASE WHEN transaction_homeAmount IS NULL OR transaction_homeAmount < 0
        OR NOT isfinite(transaction_homeAmount) THEN 'bad_amount' END,
    CASE WHEN coalesce(transaction_state, '')
        NOT IN ('AUTHORIZED', 'DECLINED', 'CLEARED', 'REVERSED', 'REFUNDED') THEN 'bad_state' END
) AS broken_rules
FROM refined_transaction WHERE broken_rules <> ''
"""


def zone_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingestion latency, in seconds, from Kafka to the raw and refined tables."""
    return quality.compute_ingestion_latency(
        read_table(spark, data_dir, "refined_transaction_feed")
    )


INGESTION_LATENCY_SQL = f"""
SELECT message_date, n AS messages,
    raws[(50 * n + 99) // 100] AS raw_p50, raws[(99 * n + 99) // 100] AS raw_p99,
    totals[(50 * n + 99) // 100] AS total_p50, totals[(99 * n + 99) // 100] AS total_p99,
    totals[n] AS total_max, over_minute
FROM (
    SELECT message_date, count(*) AS n, list_sort(list(raw)) AS raws,
        list_sort(list(total)) AS totals, count(*) FILTER (total > 60) AS over_minute
    FROM (
        SELECT {day_of("_kafka_timestamp")} AS message_date,
            {seconds_between("_kafka_timestamp", "_raw_commit_timestamp")} AS raw,
            {seconds_between("_kafka_timestamp", "_commit_timestamp")} AS total
        FROM refined_transaction_feed WHERE _change_type = 'insert'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY _kafka_partition, _kafka_offset ORDER BY _commit_version))
    GROUP BY message_date)
"""
