"""Customer marts: purchase summaries, cohort retention, recurring payments, sessions and linked accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    get,
    lag,
    min_by,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from millrace.functions.conversions import is_non_empty
from millrace.functions.money import is_finite, total
from millrace.functions.times import MICROS_PER_SECOND, MINUTE, micros_between
from millrace.operators.events import (
    home_amount_cents,
    in_state,
    deduplicate_payment_events,
)
from millrace.operators.graphs import find_connected_components
from millrace.operators.joins import salted_join
from millrace.schemas import (
    AUTHORIZED,
    CLEARED,
    CUSTOMER_KEY,
    MERCHANT_ID_COLUMN,
    REFUNDED,
    TENANT_COLUMN,
)
from millrace.session import materialize

SESSION_GAP = 30 * MINUTE
TIME_BUCKET = "slot"

# Inclusive ranges of the median gap, in days, that classify a payment series as recurring.
CADENCES = {"weekly": (6, 8), "monthly": (28, 31)}
_MIN_RECURRENCES = 3


def customer_summaries(refined: DataFrame) -> DataFrame:
    """Return purchase count, net spend, first and last purchase date and top merchant for each customer with purchases."""
    purchase_date = when(in_state(CLEARED), col("transaction_date"))
    merchant_id = col(MERCHANT_ID_COLUMN)
    merchant_totals = (
        deduplicate_payment_events(
            refined,
            *CUSTOMER_KEY,
            MERCHANT_ID_COLUMN,
            "transaction_date",
            "transaction_homeAmount",
        )
        .where(in_state(CLEARED, REFUNDED) & col("clientCustomerId").isNotNull())
        .groupBy(*CUSTOMER_KEY, MERCHANT_ID_COLUMN)
        .agg(
            count_if(in_state(CLEARED)).alias("bought"),
            total(
                when(in_state(CLEARED), home_amount_cents()).otherwise(
                    -home_amount_cents()
                )
            ).alias("net"),
            F.min(purchase_date).alias("first"),
            F.max(purchase_date).alias("last"),
        )
    )
    has_merchant_purchase = merchant_id.isNotNull() & (col("bought") > 0)
    return (
        merchant_totals.groupBy(*CUSTOMER_KEY)
        .agg(
            F.sum("bought").alias("purchases"),
            total("net").alias("net_amount"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
            count_if(has_merchant_purchase).alias("merchants"),
            min_by(
                merchant_id,
                when(has_merchant_purchase, struct(-col("bought"), merchant_id)),
            ).alias("top_merchant_id"),
        )
        .where(col("purchases") > 0)
    )


def cohort_retention(refined: DataFrame) -> DataFrame:
    """Compute weekly retention per client, with customers grouped into cohorts by the week of their first payment."""
    week = trunc("transaction_date", "week")
    active_weeks = (
        refined.where(in_state(AUTHORIZED))
        .select(*CUSTOMER_KEY, week.alias("week"))
        .dropna(subset=["clientCustomerId", "week"])
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar week.
    cohort_week = F.min("week").over(Window.partitionBy(*CUSTOMER_KEY))
    cohort_size = F.max("active_customers").over(
        Window.partitionBy(TENANT_COLUMN, "cohort_week")
    )
    return (
        active_weeks.withColumn("cohort_week", cohort_week)
        .groupBy(
            TENANT_COLUMN,
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def recurring_payments(refined: DataFrame) -> DataFrame:
    """Detect weekly or monthly payments of the same amount from a customer to a merchant."""
    amount = col("transaction_merchantAmount")
    days = col("days")
    median_gap = col("median_gap")
    payment_series = (
        refined.where(in_state(AUTHORIZED) & is_finite(amount) & (amount > 0))
        .dropna(subset=["clientCustomerId", MERCHANT_ID_COLUMN, "transaction_date"])
        .groupBy(
            *CUSTOMER_KEY,
            col(MERCHANT_ID_COLUMN).alias("merchant_id"),
            amount.alias("amount"),
        )
        # The set has at most one entry per calendar day, however many rows the series has.
        .agg(sort_array(collect_set("transaction_date")).alias("days"))
        .where(size(days) >= _MIN_RECURRENCES)
    )
    gaps = transform(
        F.slice(days, 2, size(days)), lambda day, index: datediff(day, get(days, index))
    )
    lower_median = get(sort_array(gaps), shiftright(size(days) - 2, 1))
    cadence = coalesce(
        *(when(median_gap.between(*bounds), name) for name, bounds in CADENCES.items())
    )
    return (
        payment_series.withColumn("median_gap", lower_median)
        .select(
            *CUSTOMER_KEY,
            "merchant_id",
            "amount",
            cadence.alias("cadence"),
            size(days).cast("bigint").alias("payment_days"),
            array_max(days).alias("last_date"),
            date_add(array_max(days), median_gap).alias("next_date"),
        )
        .where(col("cadence").isNotNull())
    )


def sessionize(visits: DataFrame) -> DataFrame:
    """Group each customer's time-bucketed visits into sessions, splitting on gaps longer than ``SESSION_GAP``.

    Rows in the same time bucket always share a session, so the window only needs each bucket's first
    and last timestamp. This limits a customer's window partition to one row per bucket.
    """
    event_time = col("transaction_time")
    bucket_key = [*CUSTOMER_KEY, TIME_BUCKET]
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy(TIME_BUCKET)
    is_same_session = (
        micros_between(lag("last").over(customer_window), "first")
        <= SESSION_GAP * MICROS_PER_SECOND
    )
    session_starts = (
        visits.groupBy(*bucket_key)
        .agg(F.min(event_time).alias("first"), F.max(event_time).alias("last"))
        .withColumn("opening", when(is_same_session, None).otherwise(col("first")))
        .select(
            *bucket_key, F.max("opening").over(customer_window).alias("session_start")
        )
    )
    return (
        salted_join(
            visits,
            session_starts,
            bucket_key,
            "inner",
            spread_by=["transaction_id", "transaction_time"],
        )
        .groupBy(*CUSTOMER_KEY, "session_start")
        .agg(
            F.max(event_time).alias("session_end"),
            count_distinct("transaction_id").alias("payments"),
            count_distinct("paymentStore_storeId").alias("stores"),
        )
    )


def linked_customers(refined: DataFrame) -> DataFrame:
    """Group customers into connected components, linked directly or transitively by shared card accounts.

    Each group is identified by its smallest customer key. An account's holders are linked to its
    smallest holder rather than pairwise, so the edge count never exceeds the number of holders.
    """
    account = col("paymentSource_par")
    customer_accounts = materialize(
        refined.where(col("clientCustomerId").isNotNull())
        .select(*CUSTOMER_KEY, when(is_non_empty(account), account).alias("account"))
        .distinct()
        .select(struct(*CUSTOMER_KEY).alias("node"), "account")
    )
    account_holders = customer_accounts.where(col("account").isNotNull())
    account_stats = account_holders.groupBy("account").agg(
        F.min("node").alias("b"), count("*").alias("holders")
    )
    edges = salted_join(
        account_holders,
        account_stats.where(col("holders") > 1),
        ["account"],
        "inner",
        ["node"],
    )
    components = find_connected_components(edges.withColumnRenamed("node", "a"))
    customer_groups = (
        customer_accounts.select("node")
        .distinct()
        .join(components, "node", "left")
        .withColumn("leader", coalesce("leader", "node"))
    )
    non_root_counts = components.groupBy("leader").agg(count("*").alias("followers"))
    return salted_join(
        customer_groups, non_root_counts, ["leader"], "left", spread_by=["node"]
    ).select(
        "node.*",
        col("leader.clientId").alias("group_client_id"),
        col("leader.clientCustomerId").alias("group_customer_id"),
        (zeroifnull("followers") + 1).alias("group_size"),
    )
