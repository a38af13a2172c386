"""Batch reports over refined payments, receipts and the card registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.marts import cards, customers, dimensions, payments, receipts, spending
from millrace.plans.fragments import (
    CENTS,
    DEDUPLICATED_EVENTS,
    as_json,
    extract_integer,
    extract_number,
    seconds_between,
)
from millrace.plans.refining import receipt_lines_sql
from millrace.sources.files import read_table
from millrace.tables.lake import Lake


def read_refined_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "refined_transaction")


def mart_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cleared spend by currency, client, month and category group, with subtotals."""
    return spending.build_category_rollup(read_refined_payments(spark, data_dir))


CATEGORY_ROLLUP_SQL = f"""
SELECT (4 - grouping(clientId) - grouping(month_start) - grouping(category))::INT AS depth,
    currency, clientId, month_start, category, count(*) AS events, sum({CENTS}) AS amount,
    count(DISTINCT paymentSource_externalId) AS cards
FROM (
    SELECT *, transaction_homeCurrency AS currency, paymentStore_mcgCode AS category,
        date_trunc('month', transaction_date)::DATE AS month_start
    FROM {DEDUPLICATED_EVENTS} WHERE transaction_state = 'CLEARED')
GROUP BY currency, ROLLUP (clientId, month_start, category)
"""


def mart_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants by cleared spend for each client and month."""
    return spending.rank_top_merchants(read_refined_payments(spark, data_dir))


TOP_MERCHANTS_SQL = f"""
SELECT clientId, month_start,
    (row_number() OVER (rivals ORDER BY amount DESC, merchant_id))::INT AS place,
    merchant_id, events, amount, amount::DOUBLE / nullif(sum(amount) OVER rivals, 0)::DOUBLE AS share
FROM (
    SELECT clientId, date_trunc('month', transaction_date)::DATE AS month_start,
        paymentStore_Merchant_id AS merchant_id, count(*) AS events, sum({CENTS}) AS amount
    FROM {DEDUPLICATED_EVENTS}
    WHERE transaction_state = 'CLEARED' AND month_start IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY ALL)
WINDOW rivals AS (PARTITION BY clientId, month_start) QUALIFY place <= 5
"""


def mart_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cleared spend per client with trailing seven-day and month-to-date totals."""
    return spending.compute_rolling_spend(read_refined_payments(spark, data_dir))


ROLLING_SPEND_SQL = f"""
SELECT *,
    sum(amount) OVER (PARTITION BY clientId ORDER BY transaction_date
        RANGE INTERVAL 6 DAYS PRECEDING) AS amount_7d,
    sum(amount) OVER (PARTITION BY clientId, date_trunc('month', transaction_date)
        ORDER BY transaction_date) AS amount_mtd
FROM (
    SELECT clientId, transaction_date, sum({CENTS}) AS amount FROM {DEDUPLICATED_EVENTS}
    WHERE transaction_state = 'CLEARED' AND transaction_date IS NOT NULL GROUP BY ALL)
"""


def mart_currency_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily cross-currency volume and effective exchange rates per currency pair."""
    return spending.aggregate_currency_pairs(read_refined_payments(spark, data_dir))


CURRENCY_PAIRS_SQL = f"""
SELECT transaction_date, transaction_homeCurrency AS home_currency,
    transaction_merchantCurrency AS merchant_currency, count(*) AS events, sum(home) AS home_amount,
    sum(away) AS merchant_amount, sum(home) / sum(away) AS effective_rate,
    min(home / away) AS min_rate, max(home / away) AS max_rate
FROM (SELECT *, transaction_homeAmount AS home, transaction_merchantAmount AS away FROM {DEDUPLICATED_EVENTS})
WHERE transaction_state = 'CLEARED' AND home_currency <> merchant_currency
    AND isfinite(home) AND home > 0 AND isfinite(away) AND away > 0
GROUP BY ALL
"""


def mart_store_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct payments, stores and cards per quarter-degree grid cell."""
    return spending.aggregate_store_grid(read_refined_payments(spark, data_dir))


STORE_GRID_SQL = r"""
SELECT CASE WHEN located THEN floor(lat * 4)::INT END AS cell_lat,
    CASE WHEN located THEN floor(lon * 4)::INT END AS cell_lon,
    count(DISTINCT transaction_id) AS payments, count(DISTINCT paymentStore_storeId) AS stores,
    count(DISTINCT paymentSource_externalId) AS cards
FROM (
    SELECT *,
        try_cast(regexp_extract(paymentStore_Store_location_latitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS lat,
        try_cast(regexp_extract(paymentStore_Store_location_longitude, '^-?\d+(\.\d+)?$') AS DOUBLE) AS lon,
        abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0) AS located
    FROM refined_transaction)
GROUP BY ALL
"""


def mart_payment_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment with its authorization, clearing and refund milestones and amounts."""
    return payments.build_payment_lifecycles(read_refined_payments(spark, data_dir))


PAYMENT_LIFECYCLES_SQL = f"""
SELECT clientId, transaction_id,
    min(transaction_time) FILTER (state = 'AUTHORIZED') AS authorized_at,
    min(transaction_time) FILTER (state = 'CLEARED') AS cleared_at,
    {seconds_between("authorized_at", "cleared_at")} AS seconds_to_clear,
    coalesce(sum(cents) FILTER (state = 'AUTHORIZED'), 0) AS authorized_amount,
    coalesce(sum(cents) FILTER (state = 'CLEARED'), 0) AS cleared_amount,
    coalesce(sum(cents) FILTER (state = 'REFUNDED'), 0) AS refunded_amount,
    coalesce(arg_min(state, list_position(
        ['REFUNDED', 'REVERSED', 'CLEARED', 'AUTHORIZED', 'DECLINED'], state)), 'UNKNOWN') AS outcome
FROM (SELECT *, transaction_state AS state, {CENTS} AS cents FROM {DEDUPLICATED_EVENTS})
WHERE transaction_id IS NOT NULL GROUP BY clientId, transaction_id
"""


def mart_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly approval rates per client and payment method, with the previous week's rate."""
    return payments.compute_approval_rates(read_refined_payments(spark, data_dir))


APPROVAL_RATES_SQL = f"""
WITH weeks AS (
    SELECT clientId, paymentSource_paymentMethod AS method,
        date_trunc('week', transaction_date)::DATE AS week_start, count(*) AS attempts,
        count(*) FILTER (transaction_state = 'AUTHORIZED') AS approved,
        approved / attempts AS approval_rate
    FROM {DEDUPLICATED_EVENTS}
    WHERE transaction_state IN ('AUTHORIZED', 'DECLINED') AND transaction_date IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT w.*, p.approval_rate AS previous_rate
FROM weeks AS w LEFT JOIN weeks AS p ON p.clientId = w.clientId
    AND p.method IS NOT DISTINCT FROM w.method AND p.week_start = w.week_start - 7
"""


def mart_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's recency, frequency, net spend and most frequent merchant."""
    return customers.customer_summaries(read_refined_payments(spark, data_dir))


CUSTOMER_SUMMARIES_SQL = f"""
SELECT clientId, clientCustomerId, count(*) FILTER (bought) AS purchases,
    sum(if(bought, 1, -1) * {CENTS}) AS net_amount,
    min(transaction_date) FILTER (bought) AS first_date,
    max(transaction_date) FILTER (bought) AS last_date, count(DISTINCT seller) AS merchants,
    first(seller ORDER BY sales DESC, seller) AS top_merchant_id
FROM (
    SELECT *, transaction_state = 'CLEARED' AS bought,
        CASE WHEN bought THEN paymentStore_Merchant_id END AS seller,
        count(seller) OVER (PARTITION BY clientId, clientCustomerId, seller) AS sales
    FROM {DEDUPLICATED_EVENTS} WHERE transaction_state IN ('CLEARED', 'REFUNDED') AND clientCustomerId IS NOT NULL)
GROUP BY clientId, clientCustomerId HAVING purchases > 0
"""


def mart_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by week for each weekly cohort of new customers."""
    return customers.cohort_retention(read_refined_payments(spark, data_dir))


COHORT_RETENTION_SQL = """
WITH customers AS (
    SELECT clientId, list(DISTINCT date_trunc('week', transaction_date)::DATE) AS weeks,
        list_min(weeks) AS cohort_week
    FROM refined_transaction
    WHERE transaction_state = 'AUTHORIZED' AND clientCustomerId IS NOT NULL
        AND transaction_date IS NOT NULL
    GROUP BY clientId, clientCustomerId)
SELECT clientId, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
    count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM (SELECT clientId, cohort_week, unnest(weeks) AS week FROM customers)
JOIN (SELECT clientId, cohort_week, count(*) AS cohort_size FROM customers GROUP BY ALL)
    USING (clientId, cohort_week)
GROUP BY clientId, cohort_week, weeks_since, cohort_size
"""


def mart_recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions: weekly or monthly payments with the same customer, merchant and amount."""
    return customers.recurring_payments(read_refined_payments(spark, data_dir))


RECURRING_PAYMENTS_SQL = """
WITH days AS (
    SELECT DISTINCT clientId, clientCustomerId, paymentStore_Merchant_id AS merchant_id,
        transaction_merchantAmount AS amount, transaction_date AS paid
    FROM refined_transaction
    WHERE transaction_state = 'AUTHORIZED' AND clientCustomerId IS NOT NULL
        AND merchant_id IS NOT NULL AND paid IS NOT NULL AND isfinite(amount) AND amount > 0
), series AS (
    SELECT clientId, clientCustomerId, merchant_id, amount, count(*) AS payment_days,
        max(paid) AS last_date, quantile_disc(gap, 0.5)::INT AS usual
    FROM (
        SELECT *, paid - lag(paid) OVER (
            PARTITION BY clientId, clientCustomerId, merchant_id, amount ORDER BY paid) AS gap
        FROM days)
    GROUP BY ALL
)
SELECT clientId, clientCustomerId, merchant_id, amount,
    CASE WHEN usual BETWEEN 6 AND 8 THEN 'weekly' WHEN usual BETWEEN 28 AND 31 THEN 'monthly' END
        AS cadence,
    payment_days, last_date, last_date + usual AS next_date
FROM series WHERE payment_days >= 3 AND cadence IS NOT NULL
"""


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by shared card accounts, within and across clients."""
    return customers.linked_customers(read_refined_payments(spark, data_dir))


def mart_card_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate authorized spend by card registry status, including frozen, closed and unknown cards."""
    card_snapshots = read_table(spark, data_dir, "payment_source_snapshots")
    return cards.totals_by_card_status(
        read_refined_payments(spark, data_dir), card_snapshots
    )


REGISTER_CHECK_SQL = f"""
SELECT e.clientId, card.externalId IS NOT NULL AS registered, card.status AS card_status,
    count(*) AS events, sum({CENTS}) AS amount
FROM (
    SELECT *, (SELECT max(snapshot_date) FROM payment_source_snapshots
        WHERE snapshot_date <= transaction_date) AS in_force
    FROM {DEDUPLICATED_EVENTS} WHERE transaction_state = 'AUTHORIZED') AS e
LEFT JOIN (SELECT DISTINCT * FROM payment_source_snapshots) AS card
    ON card.snapshot_date = in_force AND card.externalId = paymentSource_externalId
GROUP BY ALL
"""


def card_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each card's replacement chain to the original card, to track history across reissues."""
    return cards.replacement_chains(
        read_table(spark, data_dir, "payment_source_snapshots")
    )


REPLACEMENT_CHAINS_SQL = """
WITH RECURSIVE cards AS MATERIALIZED (
    SELECT externalId, last(replacesId ORDER BY snapshot_date) AS replaced
    FROM payment_source_snapshots GROUP BY externalId
), chains AS (
    SELECT externalId, externalId AS original_id, 0 AS generation FROM cards
    WHERE replaced IS NULL OR replaced NOT IN (SELECT externalId FROM cards)
    UNION ALL
    SELECT cards.externalId, original_id, generation + 1
    FROM chains JOIN cards ON replaced = chains.externalId
)
SELECT externalId, original_id, generation,
    nullif(count(original_id) OVER (PARTITION BY original_id), 0) AS family_size
FROM cards LEFT JOIN chains USING (externalId)
"""


def mart_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments with receipts in a curated table, flagging unmatched rows and amount mismatches."""
    raw_receipts = read_table(spark, data_dir, "raw_receipt")
    matches = receipts.match_receipts_to_payments(
        read_refined_payments(spark, data_dir), raw_receipts
    )
    return Lake.scratch(spark).save("curated.receipt_match", matches).read()


_LATEST_RECEIPTS_SQL = """(
    SELECT clientId, receiptLinkingKey AS link_key, "offset", data FROM raw_receipt
    WHERE receiptLinkingKey IS NOT NULL QUALIFY 1 = row_number() OVER (
        PARTITION BY clientId, receiptLinkingKey ORDER BY "offset" DESC, partition DESC)
)"""


def _first_payments_sql(condition: str) -> str:
    return f"""(
    SELECT *, transaction_receiptLinkingKey AS link_key FROM refined_transaction
    WHERE transaction_receiptLinkingKey IS NOT NULL AND {condition} QUALIFY 1 = row_number() OVER (
        PARTITION BY clientId, transaction_receiptLinkingKey ORDER BY _kafka_partition, _kafka_offset)
)"""


RECEIPT_MATCHES_SQL = f"""
SELECT clientId, link_key, transaction_id, transaction_merchantAmount AS paid,
    {extract_number(as_json("data"), "$.total")} AS receipt_total,
    CASE WHEN "offset" IS NULL THEN 'no_receipt' WHEN _kafka_offset IS NULL THEN 'no_payment'
        WHEN NOT coalesce(isfinite(paid) AND isfinite(receipt_total), false) THEN 'unknown'
        WHEN abs(paid - receipt_total) < 0.005 THEN 'matched' ELSE 'differs' END AS outcome
FROM {_first_payments_sql("transaction_state = 'AUTHORIZED'")}
FULL JOIN {_LATEST_RECEIPTS_SQL} USING (clientId, link_key)
"""


def mart_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and revenue per merchant and product from receipt lines joined to payments."""
    raw_receipts = read_table(spark, data_dir, "raw_receipt")
    return receipts.aggregate_product_sales(
        raw_receipts, read_refined_payments(spark, data_dir)
    )


PRODUCT_SALES_SQL = f"""
SELECT paymentStore_Merchant_id AS merchant_id, currency, sku,
    count(DISTINCT (clientId, link_key)) AS receipts, sum(quantity)::BIGINT AS units,
    sum(quantity * price)::DECIMAL(38, 2) AS gross
FROM (
    SELECT clientId, link_key, json_extract_string({as_json("data")}, '$.currency') AS currency,
        line->>'$.sku' AS sku, {extract_integer("line", "$.quantity")} AS quantity,
        {extract_number("line", "$.unitPrice", "DECIMAL(18, 2)")} AS price
    FROM {receipt_lines_sql(_LATEST_RECEIPTS_SQL)})
LEFT JOIN {_first_payments_sql("true")} USING (clientId, link_key)
WHERE sku IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a curated SCD Type 2 table with one validity period per store version."""
    versions = dimensions.store_versions(read_refined_payments(spark, data_dir))
    return Lake.scratch(spark).save("curated.store_history", versions).read()


STORE_VERSIONS_SQL = """
WITH copies AS (
    SELECT paymentStore_Store_id AS store_id, paymentStore_Store_lastModifiedDate AS valid_from,
        last({
            name: paymentStore_Store_name, status: paymentStore_Store_status,
            address_address1: paymentStore_Store_address_address1,
            address_city: paymentStore_Store_address_city
        } ORDER BY _kafka_offset, _kafka_partition) AS store
    FROM refined_transaction WHERE store_id IS NOT NULL AND valid_from IS NOT NULL GROUP BY 1, 2
), turns AS (
    SELECT * FROM copies
    QUALIFY store IS DISTINCT FROM lag(store) OVER (PARTITION BY store_id ORDER BY valid_from)
)
SELECT store_id, (row_number() OVER versions)::INT AS version_no, store.*, valid_from,
    lead(valid_from) OVER versions AS valid_to
FROM turns WINDOW versions AS (PARTITION BY store_id ORDER BY valid_from)
"""
