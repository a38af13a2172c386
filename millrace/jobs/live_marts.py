"""Curated tables maintained incrementally from the refined zone: totals, extremes and current records.

The ``refined`` argument is a stream of either the refined table's changes or plain rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.money import total
from millrace.marts.dimensions import current_merchants
from millrace.marts.payments import PAYMENT_KEY, get_current_payments
from millrace.marts.spending import (
    DAILY_STATE_KEY,
    CLIENT_MERCHANT_KEY,
    aggregate_daily_state_totals,
    aggregate_merchant_stats,
)
from millrace.operators.changes import change_sign
from millrace.operators.events import home_amount_cents
from millrace.operators.joins import anti_join
from millrace.schemas import MERCHANT_ID_COLUMN, REFINED_TRANSACTION, TENANT_COLUMN
from millrace.streaming.incremental import (
    BatchUpdate,
    adjust_totals,
    maintain_materialized_view,
)
from millrace.streaming.ledgers import event_facts, live_row_facts
from millrace.streaming.sinks import DEFAULT_TRIGGER, UPDATE, write_stream
from millrace.streaming.state import maintain_aggregate
from millrace.tables.keyed import DELETED
from millrace.tables.lake import Lake


def maintain_daily_totals(
    lake: Lake,
    refined_changes: DataFrame,
    name: str = "curated.daily_total",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain row counts and amounts per client, day, currency and state from the refined change feed.

    Deletes and pre-images are subtracted, so corrections are retracted without reading any
    stored row. A group whose count returns to zero is removed.
    """
    key = [
        TENANT_COLUMN,
        "transaction_date",
        "transaction_homeCurrency",
        "transaction_state",
    ]
    totals = (
        refined_changes.groupBy(*key)
        .agg(
            F.sum(change_sign()).alias("events"),
            total(change_sign() * home_amount_cents()).alias("amount"),
        )
        .withColumn(DELETED, col("events") == 0)
    )
    return write_stream(
        totals, lake, name, output_mode=UPDATE, trigger=trigger, key=key
    )


def maintain_daily_events(
    lake: Lake,
    refined: DataFrame,
    name: str = "curated.daily_event",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain event counts and amounts per client, day and state, deduplicating resent events."""
    date_column = "transaction_date"
    fact_spec = event_facts(TENANT_COLUMN, date_column, "transaction_homeAmount")
    return maintain_materialized_view(
        lake,
        name,
        DAILY_STATE_KEY,
        refined,
        fact_spec,
        aggregate_daily_state_totals,
        adjust_totals,
        date_column,
        trigger,
    )


def _update_extremes(revision: BatchUpdate) -> DataFrame:
    """Recompute groups with a retracted row, and merge new rows into the other groups incrementally."""
    group_key = CLIENT_MERCHANT_KEY
    customer_key = [*CLIENT_MERCHANT_KEY, "clientCustomerId"]
    invalidated_groups = revision.hold(revision.displaced.select(*group_key).distinct())
    recomputed = revision.replacing(
        invalidated_groups,
        aggregate_merchant_stats(revision.facts(invalidated_groups, group_key)),
    )

    added = revision.entered
    customers = (
        added.where(col("clientCustomerId").isNotNull())
        .select(*customer_key)
        .distinct()
    )
    prior_facts = revision.ledger.table.look_up(
        customers, customer_key, before=revision.batch_id
    )
    double_count_adjustment = prior_facts.groupBy(*group_key).agg(
        (-count_distinct("clientCustomerId")).alias("customers")
    )
    merged = (
        aggregate_merchant_stats(added)
        .unionByName(revision.stored(added, group_key))
        .unionByName(double_count_adjustment, allowMissingColumns=True)
        .groupBy(*group_key)
        .agg(
            F.sum("events").alias("events"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
            F.sum("customers").alias("customers"),
            F.max("last_time").alias("last_time"),
        )
    )
    return recomputed.unionByName(
        anti_join(merged, invalidated_groups, group_key), allowMissingColumns=True
    )


def maintain_merchant_extremes(
    lake: Lake,
    refined_changes: DataFrame,
    name: str = "curated.merchant_extreme",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain minimums, maximums and distinct customer counts per client and merchant from the change feed.

    These aggregates can't be retracted by subtraction, so a group that loses a row is recomputed.
    """
    measure_columns = ("clientCustomerId", "transaction_homeAmount", "transaction_time")
    fact_spec = live_row_facts(
        *CLIENT_MERCHANT_KEY, *measure_columns, sorted_by=MERCHANT_ID_COLUMN
    )
    return maintain_materialized_view(
        lake,
        name,
        CLIENT_MERCHANT_KEY,
        refined_changes,
        fact_spec,
        aggregate_merchant_stats,
        _update_extremes,
        MERCHANT_ID_COLUMN,
        trigger,
    )


def maintain_payment_states(
    lake: Lake,
    refined: DataFrame,
    name: str = "curated.payment",
    trigger: str = DEFAULT_TRIGGER,
    source: str = REFINED_TRANSACTION.name,
    change_feed: bool = False,
) -> StreamingQuery:
    """Maintain one current row per payment; a late event never overwrites a newer one.

    When its first or latest event is deleted, a payment is recomputed from its remaining rows in the
    ``source`` table. A change feed needs each changed payment's pre-image, which costs a lookup.
    """
    return maintain_aggregate(
        lake,
        name,
        PAYMENT_KEY,
        refined,
        get_current_payments,
        source,
        trigger,
        change_feed,
    )


def maintain_merchants(
    lake: Lake,
    refined: DataFrame,
    name: str = "curated.merchant",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain the latest version of each merchant embedded in payment events."""
    return maintain_aggregate(
        lake,
        name,
        ["merchant_id"],
        refined,
        current_merchants,
        REFINED_TRANSACTION.name,
        trigger,
    )
