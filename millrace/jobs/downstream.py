"""Registry of the tables downstream of the refined payments, with the job and inputs for each."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace.jobs import live_join, live_marts, monitors, refine
from millrace.marts import (
    cards,
    customers,
    dimensions,
    models,
    payments,
    receipts,
    sketches,
    spending,
)
from millrace.operators import document_audits, quality
from millrace.operators.changes import CHANGE_COLUMNS, is_insert
from millrace.operators.refine import refine_receipts
from millrace.schemas import RAW_CDC_CLIENT, REFINED_TRANSACTION
from millrace.streaming.sinks import DEFAULT_TRIGGER
from millrace.tables.lake import Lake
from millrace.tables.table import Table

PAYMENTS = "payments"
PAYMENT_CHANGES = "payment changes"
CLIENT_EVENTS = "client events"
CARD_EXPORTS = "card exports"
RECEIPTS = "receipts"

# Updated incrementally by a stream that also receives the refined table's updates and deletes.
LIVE_TABLES = {
    "refined.event": (refine.keep_first_copies, PAYMENT_CHANGES),
    "refined.late_event": (monitors.route_late_events, PAYMENT_CHANGES),
    "curated.daily_total": (live_marts.maintain_daily_totals, PAYMENT_CHANGES),
    "curated.merchant_extreme": (
        live_marts.maintain_merchant_extremes,
        PAYMENT_CHANGES,
    ),
    "curated.payment_client": (
        live_join.maintain_payments_with_clients,
        PAYMENT_CHANGES,
        CLIENT_EVENTS,
    ),
    "curated.daily_event": (live_marts.maintain_daily_events, PAYMENT_CHANGES),
    "curated.payment": (live_marts.maintain_payment_states, PAYMENT_CHANGES),
    "curated.merchant": (live_marts.maintain_merchants, PAYMENT_CHANGES),
    "curated.card_total": (monitors.maintain_card_totals, PAYMENT_CHANGES),
    "curated.scoreboard": (monitors.maintain_scoreboard, PAYMENT_CHANGES),
    "curated.hourly_volume": (monitors.maintain_hourly_volume, PAYMENT_CHANGES),
    "curated.velocity_alert": (monitors.maintain_velocity_alerts, PAYMENT_CHANGES),
    "curated.limit_alert": (
        monitors.maintain_limit_alerts,
        PAYMENT_CHANGES,
        CARD_EXPORTS,
    ),
    "curated.clearing": (monitors.maintain_clearings, PAYMENT_CHANGES),
    "curated.session": (monitors.maintain_sessions, PAYMENT_CHANGES),
    "curated.active_customer": (monitors.maintain_active_customers, PAYMENT_CHANGES),
    "curated.heavy_store": (monitors.maintain_heavy_hitter_stores, PAYMENT_CHANGES),
}

# Fully refreshed by a batch job.
REBUILT_TABLES = {
    "refined.receipt_line": (refine_receipts, RECEIPTS),
    "refined.client_history": (dimensions.build_client_history, CLIENT_EVENTS),
    "refined.client_field_change": (
        document_audits.compute_field_changes,
        CLIENT_EVENTS,
    ),
    "curated.client_event_problem": (
        document_audits.find_sequence_anomalies,
        CLIENT_EVENTS,
    ),
    "curated.client_source_transaction": (
        document_audits.summarize_source_transactions,
        CLIENT_EVENTS,
    ),
    "curated.client_replication_lag": (
        document_audits.compute_replication_lag,
        CLIENT_EVENTS,
    ),
    "curated.client_hierarchy": (
        dimensions.build_client_hierarchy,
        CLIENT_EVENTS,
        PAYMENTS,
    ),
    "curated.payment_client_then": (
        dimensions.join_payments_to_client_as_of,
        PAYMENTS,
        CLIENT_EVENTS,
    ),
    "curated.store_history": (dimensions.store_versions, PAYMENTS),
    "curated.category_rollup": (spending.build_category_rollup, PAYMENTS),
    "curated.top_merchant": (spending.rank_top_merchants, PAYMENTS),
    "curated.rolling_spend": (spending.compute_rolling_spend, PAYMENTS),
    "curated.currency_pair": (spending.aggregate_currency_pairs, PAYMENTS),
    "curated.store_map": (spending.aggregate_store_grid, PAYMENTS),
    "curated.payment_lifecycle": (payments.build_payment_lifecycles, PAYMENTS),
    "curated.approval_rate": (payments.compute_approval_rates, PAYMENTS),
    "curated.amount_quantile": (sketches.estimate_amount_quantiles, PAYMENTS),
    "curated.daily_card_sketch": (sketches.build_daily_card_sketches, PAYMENTS),
    "curated.customer_summary": (customers.customer_summaries, PAYMENTS),
    "curated.cohort_retention": (customers.cohort_retention, PAYMENTS),
    "curated.recurring_payment": (customers.recurring_payments, PAYMENTS),
    "curated.linked_customer": (customers.linked_customers, PAYMENTS),
    "curated.customer_segment": (models.segment_customers, PAYMENTS),
    "curated.register_check": (cards.totals_by_card_status, PAYMENTS, CARD_EXPORTS),
    "curated.replacement_chain": (cards.replacement_chains, CARD_EXPORTS),
    "curated.receipt_match": (receipts.match_receipts_to_payments, PAYMENTS, RECEIPTS),
    "curated.product_sale": (receipts.aggregate_product_sales, RECEIPTS, PAYMENTS),
    "curated.column_profile": (quality.profile_columns, PAYMENTS),
    "curated.arrival_lag": (quality.compute_ingestion_latency, PAYMENT_CHANGES),
}


@dataclass(frozen=True)
class Inputs:
    """Input locations: two lake tables, plus two Parquet paths that only some jobs need."""

    lake: Lake
    client_events: str = RAW_CDC_CLIENT.name
    card_exports: str | None = None
    receipts: str | None = None

    def read(self, kind: str) -> DataFrame:
        if kind == PAYMENT_CHANGES:
            return self.lake.feed(REFINED_TRANSACTION.name).read()
        if kind in (PAYMENTS, CLIENT_EVENTS):
            return self.lake.read(self._table(kind))
        path = self.card_exports if kind == CARD_EXPORTS else self.receipts
        if path is None:
            raise ValueError(f"this job needs the path of the {kind}")
        return self.lake.spark.read.parquet(path)

    def follow(self, kind: str, target_table: str) -> DataFrame:
        changes = self.lake.follow(self._table(kind), target_table)
        return (
            changes
            if kind == PAYMENT_CHANGES
            else changes.where(is_insert()).drop(*CHANGE_COLUMNS)
        )

    def _table(self, kind: str) -> str:
        return self.client_events if kind == CLIENT_EVENTS else REFINED_TRANSACTION.name


def start_live_table(
    inputs: Inputs, table_name: str, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Start the streaming query that maintains one of the ``LIVE_TABLES``."""
    job, *input_kinds = LIVE_TABLES[table_name]
    sources = [
        (
            partial(inputs.read, kind)
            if kind == CARD_EXPORTS
            else inputs.follow(kind, table_name)
        )
        for kind in input_kinds
    ]
    return job(inputs.lake, *sources, name=table_name, trigger=trigger)


def rebuild_table(inputs: Inputs, table_name: str) -> Table:
    """Recompute and overwrite one of the ``REBUILT_TABLES``."""
    transform, *input_kinds = REBUILT_TABLES[table_name]
    return inputs.lake.save(table_name, transform(*map(inputs.read, input_kinds)))
