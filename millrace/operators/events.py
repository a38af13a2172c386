"""Deduplicate refined payment events by removing producer retries and replayed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, concat, concat_ws, lit

from millrace.functions.money import round_to_cents
from millrace.operators.ranking import get_max_rows
from millrace.schemas import REFINED_KEY

EVENT_KEY = "_event"


def with_event_key(refined_df: DataFrame) -> DataFrame:
    """Add the deduplication key ``_event``: the event ID, falling back to partition and offset."""
    event_id_key = concat(lit("#"), "transaction_eventId")
    return refined_df.withColumn(
        EVENT_KEY, coalesce(event_id_key, concat_ws(":", *REFINED_KEY))
    )


def dedup_order() -> list[Column]:
    """Return sort keys whose maximum is an event's first occurrence: lowest partition, then lowest offset."""
    return [bitwise_not(name) for name in REFINED_KEY]


def select_event_columns(refined_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the event key, partition, offset, state and the given columns, without deduplicating."""
    return with_event_key(refined_df).select(
        EVENT_KEY, *REFINED_KEY, "transaction_state", *columns
    )


def deduplicate_payment_events(
    refined_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return the first occurrence of each event with its partition, offset, state and the given columns.

    Apply filters after deduplication: duplicates can differ, and only the first is authoritative.
    """
    return get_max_rows(
        select_event_columns(refined_df, *columns), [EVENT_KEY], dedup_order()
    ).drop(EVENT_KEY)


def in_state(*states: str) -> Column:
    """Check whether ``transaction_state`` exactly matches one of the given states."""
    return col("transaction_state").isin(*states)


def home_amount_cents() -> Column:
    """Return the amount in the client's currency as exact cents."""
    return round_to_cents(col("transaction_homeAmount"))
