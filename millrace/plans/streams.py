"""Streaming plans that maintain the curated zone, each run until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs import live_join, live_marts, monitors
from millrace.jobs.refine import keep_first_copies
from millrace.plans.fragments import (
    CENTS,
    CURRENT_CLIENTS,
    DEDUPLICATED_EVENTS,
    day_of,
    live_refined_sql,
    seconds_between,
)
from millrace.schemas import REFINED_KEY, TENANT_COLUMN
from millrace.sources.files import read_table, stream_table
from millrace.streaming.sinks import AVAILABLE_NOW
from millrace.tables.lake import Lake

_REFINED_TABLE = "refined_transaction"
_REFINED_FEED = "refined_transaction_feed"


def run_job_to_completion(
    job: Callable[..., StreamingQuery],
    target_name: str,
    spark: SparkSession,
    data_dir: str,
    *source_names: str,
) -> DataFrame:
    """Run a streaming job over all available input and return its output table."""
    lake = Lake.scratch(spark)
    streams = (
        stream_table(spark, data_dir, source_name) for source_name in source_names
    )
    job(lake, *streams, name=target_name, trigger=AVAILABLE_NOW).awaitTermination()
    return lake.read(target_name)


def mart_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily counts and amounts per client, currency and state, retracting superseded rows."""
    return run_job_to_completion(
        live_marts.maintain_daily_totals,
        "curated.daily_total",
        spark,
        data_dir,
        _REFINED_FEED,
    )


DAILY_TOTALS_SQL = f"""
SELECT clientId, transaction_date, transaction_homeCurrency, transaction_state,
    sum(sign)::BIGINT AS events, sum(sign * {CENTS}) AS amount
FROM (
    SELECT *, if(_change_type IN ('insert', 'update_postimage'), 1, -1) AS sign
    FROM refined_transaction_feed)
GROUP BY ALL HAVING events <> 0
"""


def mart_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min/max amounts and distinct customers per client and merchant, over current rows only."""
    job = live_marts.maintain_merchant_extremes
    return run_job_to_completion(
        job, "curated.merchant_extreme", spark, data_dir, _REFINED_FEED
    )


MERCHANT_STATS_SQL = f"""
SELECT clientId, paymentStore_Merchant_id, count(*) AS events,
    min(transaction_homeAmount) FILTER (isfinite(transaction_homeAmount)) AS min_amount,
    max(transaction_homeAmount) FILTER (isfinite(transaction_homeAmount)) AS max_amount,
    count(DISTINCT clientCustomerId) AS customers, max(transaction_time) AS last_time
FROM {live_refined_sql()} GROUP BY ALL
"""


def mart_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join current payment rows to their client's latest name and tier, applying changes from both sides."""
    job = live_join.maintain_payments_with_clients
    return run_job_to_completion(
        job, "curated.payment_client", spark, data_dir, _REFINED_FEED, "raw_cdc_client"
    )


PAYMENTS_WITH_CLIENTS_SQL = f"""
SELECT _kafka_partition, _kafka_offset, clientId, transaction_id, transaction_state,
    transaction_homeAmount, id IS NOT NULL AS client_known, name AS client_name, tier AS client_tier
FROM {live_refined_sql()} LEFT JOIN {CURRENT_CLIENTS} ON clientId = id
"""


def payment_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest state of each payment, handling late, duplicate and out-of-order events."""
    latest_event_columns = (
        "transaction_eventId",
        "transaction_state",
        "transaction_time",
        "transaction_homeAmount",
    )
    payments = run_job_to_completion(
        live_marts.maintain_payment_states,
        "curated.payment",
        spark,
        data_dir,
        _REFINED_TABLE,
    )
    return payments.select(
        TENANT_COLUMN, "transaction_id", *latest_event_columns, "first_time"
    )


CURRENT_PAYMENTS_SQL = """
SELECT clientId, transaction_id, transaction_eventId, transaction_state, transaction_time,
    transaction_homeAmount, min(transaction_time) OVER payment AS first_time
FROM refined_transaction WHERE transaction_id IS NOT NULL
WINDOW payment AS (PARTITION BY clientId, transaction_id)
QUALIFY 1 = row_number() OVER (
    payment ORDER BY transaction_time DESC NULLS LAST, _kafka_offset DESC, _kafka_partition DESC)
"""


def merchant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension from records embedded in payment events, ignoring stale versions."""
    return run_job_to_completion(
        live_marts.maintain_merchants,
        "curated.merchant",
        spark,
        data_dir,
        _REFINED_TABLE,
    )


CURRENT_MERCHANTS_SQL = """
SELECT paymentStore_Merchant_id AS merchant_id, paymentStore_Merchant_name AS name,
    paymentStore_Merchant_status AS status, paymentStore_Merchant_website AS website,
    paymentStore_Merchant_address_city AS address_city,
    paymentStore_Merchant_address_countryCode AS address_countryCode,
    paymentStore_Merchant_lastModifiedDate AS lastModifiedDate,
    min(_kafka_timestamp) OVER merchant AS first_seen
FROM refined_transaction WHERE merchant_id IS NOT NULL WINDOW merchant AS (PARTITION BY merchant_id)
QUALIFY 1 = row_number() OVER (
    merchant ORDER BY lastModifiedDate DESC NULLS LAST, _kafka_offset DESC, _kafka_partition DESC)
"""

_EVENT_COLUMNS = (
    *REFINED_KEY,
    TENANT_COLUMN,
    "transaction_eventId",
    "transaction_id",
    "transaction_state",
    "transaction_time",
    "transaction_homeAmount",
)


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, dropping producer retries and replayed rows."""
    return run_job_to_completion(
        keep_first_copies, "refined.event", spark, data_dir, _REFINED_TABLE
    ).select(*_EVENT_COLUMNS)


DEDUPLICATED_EVENTS_SQL = (
    f"SELECT {', '.join(_EVENT_COLUMNS)} FROM {DEDUPLICATED_EVENTS}"
)


def stream_update_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals per card in update mode, writing only the totals that changed."""
    return run_job_to_completion(
        monitors.maintain_card_totals,
        "curated.card_total",
        spark,
        data_dir,
        _REFINED_TABLE,
    )


CARD_TOTALS_SQL = f"""
SELECT paymentSource_externalId, count(*) AS messages,
    count(*) FILTER (transaction_state = 'DECLINED') AS declines,
    coalesce(sum({CENTS}) FILTER (transaction_state = 'CLEARED'), 0) AS cleared_amount,
    max(transaction_time) AS last_time
FROM refined_transaction WHERE paymentSource_externalId IS NOT NULL GROUP BY ALL
"""


def stream_complete_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of card network, funding source and state by message count."""
    return run_job_to_completion(
        monitors.maintain_scoreboard,
        "curated.scoreboard",
        spark,
        data_dir,
        _REFINED_TABLE,
    )


TRAFFIC_RANKING_SQL = """
SELECT paymentSource_paymentSourceNetwork, paymentSource_paymentFundingSource, transaction_state,
    count(*) AS messages, max(_kafka_timestamp) AS last_seen,
    (rank() OVER (ORDER BY count(*) DESC))::INT AS place
FROM refined_transaction GROUP BY 1, 2, 3
"""


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authorizations and declines per client in hourly event-time windows, including late events."""
    return run_job_to_completion(
        monitors.maintain_hourly_volume,
        "curated.hourly_volume",
        spark,
        data_dir,
        _REFINED_TABLE,
    )


HOURLY_VOLUME_SQL = f"""
SELECT clientId, to_timestamp(floor(epoch(transaction_time) / 3600) * 3600) AS window_start,
    count(*) FILTER (transaction_state = 'AUTHORIZED') AS authorized,
    count(*) FILTER (transaction_state = 'DECLINED') AS declined,
    coalesce(sum({CENTS}) FILTER (transaction_state = 'AUTHORIZED'), 0) AS authorized_amount
FROM {DEDUPLICATED_EVENTS} WHERE transaction_state IN ('AUTHORIZED', 'DECLINED') AND transaction_time IS NOT NULL
GROUP BY ALL
"""


def stream_card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten-minute sliding windows in which a card had five or more payment attempts."""
    return run_job_to_completion(
        monitors.maintain_velocity_alerts,
        "curated.velocity_alert",
        spark,
        data_dir,
        _REFINED_TABLE,
    )


VELOCITY_ALERTS_SQL = """
SELECT paymentSource_externalId, to_timestamp((step - back) * 300) AS window_start,
    count(DISTINCT transaction_id) AS attempts,
    count(DISTINCT transaction_id) FILTER (transaction_state = 'DECLINED') AS declines
FROM (
    SELECT *, floor(epoch(transaction_time) / 300) AS step, unnest([0, 1]) AS back
    FROM refined_transaction
    WHERE transaction_state IN ('AUTHORIZED', 'DECLINED') AND paymentSource_externalId IS NOT NULL
        AND transaction_time IS NOT NULL)
GROUP BY ALL HAVING attempts >= 5
"""


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's authorizations with a maximum gap of 30 minutes."""
    return run_job_to_completion(
        monitors.maintain_sessions, "curated.session", spark, data_dir, _REFINED_TABLE
    )


SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, {seconds_between("lag(transaction_time) OVER customer", "transaction_time")} AS pause
    FROM refined_transaction
    WHERE transaction_state = 'AUTHORIZED' AND clientCustomerId IS NOT NULL
        AND transaction_time IS NOT NULL
    WINDOW customer AS (PARTITION BY clientId, clientCustomerId ORDER BY transaction_time)
)
SELECT clientId, clientCustomerId, min(transaction_time) AS session_start,
    max(transaction_time) AS session_end, count(DISTINCT transaction_id) AS payments,
    count(DISTINCT paymentStore_storeId) AS stores
FROM (
    SELECT *, count(*) FILTER (pause > 1800)
        OVER (PARTITION BY clientId, clientCustomerId ORDER BY transaction_time) AS trip
    FROM paused)
GROUP BY clientId, clientCustomerId, trip
"""


def stream_clearing_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join authorizations to the clearings that follow within three days."""
    return run_job_to_completion(
        monitors.maintain_clearings, "curated.clearing", spark, data_dir, _REFINED_TABLE
    )


CLEARING_PAIRS_SQL = f"""
WITH events AS {DEDUPLICATED_EVENTS}
SELECT a._kafka_partition AS auth_partition, a._kafka_offset AS auth_offset,
    c._kafka_partition AS clear_partition, c._kafka_offset AS clear_offset, a.clientId,
    a.transaction_id, a.transaction_time AS auth_time, c.transaction_time AS clear_time,
    a.transaction_homeAmount AS auth_amount, c.transaction_homeAmount AS clear_amount
FROM events AS a LEFT JOIN events AS c
    ON c.transaction_state = 'CLEARED' AND c.clientId = a.clientId AND c.transaction_id = a.transaction_id
    AND {seconds_between("a.transaction_time", "c.transaction_time")} BETWEEN 0 AND 72 * 3600
WHERE a.transaction_state = 'AUTHORIZED'
"""


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events more than an hour behind their Kafka partition's event-time high-water mark."""
    return run_job_to_completion(
        monitors.route_late_events,
        "refined.late_event",
        spark,
        data_dir,
        _REFINED_TABLE,
    )


LATE_EVENTS_SQL = f"""
SELECT _kafka_partition, _kafka_offset, clientId, transaction_time,
    max(transaction_time) FILTER (transaction_time <= _kafka_timestamp) OVER (
        PARTITION BY _kafka_partition ORDER BY _kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water,
    {seconds_between("transaction_time", "high_water")} AS seconds_behind
FROM (SELECT DISTINCT * FROM refined_transaction) QUALIFY seconds_behind > 3600
"""


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when cumulative spend first exceeded the daily limit, per card and day."""
    read_card_snapshots = partial(
        read_table, spark, data_dir, "payment_source_snapshots"
    )
    job = partial(monitors.maintain_limit_alerts, card_exports=read_card_snapshots)
    return run_job_to_completion(
        job, "curated.limit_alert", spark, data_dir, _REFINED_TABLE
    )


LIMIT_ALERTS_SQL = f"""
SELECT * EXCLUDE (place) FROM (
    SELECT paymentSource_externalId, {day_of("transaction_time")} AS alert_date, daily_limit,
        transaction_time AS crossed_at, sum({CENTS}) OVER card_day AS spent,
        row_number() OVER card_day AS place
    FROM {DEDUPLICATED_EVENTS} JOIN (
        SELECT externalId, last(dailyLimit ORDER BY snapshot_date) AS daily_limit
        FROM payment_source_snapshots GROUP BY externalId) ON externalId = paymentSource_externalId
    WHERE transaction_state = 'AUTHORIZED' AND transaction_time IS NOT NULL
    WINDOW card_day AS (
        PARTITION BY externalId, alert_date ORDER BY transaction_time, _kafka_partition, _kafka_offset))
WHERE spent > daily_limit
QUALIFY place = min(place) OVER (PARTITION BY paymentSource_externalId, alert_date)
"""
