"""Card marts: totals, velocity alerts, daily limits and reports based on card registry exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
    window,
)

from millrace.functions.money import MONEY_TYPE, total
from millrace.functions.times import MINUTE, time_bucket_index, utc_date
from millrace.operators.changes import change_sign, max_change_by
from millrace.operators.events import (
    home_amount_cents,
    in_state,
    deduplicate_payment_events,
)
from millrace.operators.graphs import find_roots
from millrace.operators.joins import salted_join
from millrace.operators.ordered import (
    RunningAggregate,
    Sequencing,
    with_running_aggregates,
)
from millrace.schemas import (
    AUTHORIZED,
    CARD_ID_COLUMN,
    CLEARED,
    DECLINED,
    REFINED_KEY,
    TENANT_COLUMN,
)

VELOCITY_ALERT_THRESHOLD = 5


def _latest_export_value(card_exports: DataFrame, column_name: str) -> DataFrame:
    """Return a column's value for each ``externalId`` from the latest export containing that card."""
    return card_exports.groupBy("externalId").agg(
        max_by(column_name, "snapshot_date").alias(column_name)
    )


def card_totals(changes: DataFrame) -> DataFrame:
    """Aggregate row count, declines, cleared amount and last event time per card. Supports batch and streaming."""
    sign = change_sign()
    event_time = col("transaction_time")
    return (
        changes.where(col(CARD_ID_COLUMN).isNotNull())
        .groupBy(CARD_ID_COLUMN)
        .agg(
            F.sum(sign).alias("messages"),
            F.sum(when(in_state(DECLINED), sign).otherwise(0)).alias("declines"),
            total(when(in_state(CLEARED), sign * home_amount_cents())).alias(
                "cleared_amount"
            ),
            max_change_by([event_time], event_time.alias("last_time")).alias("last"),
        )
        .select("*", "last.*")
        .drop("last")
    )


def windowed_attempts(
    refined: DataFrame, *kept: str, length: str = "10 minutes", step: str = "5 minutes"
) -> DataFrame:
    """Return one row per payment attempt and sliding window containing it, passing through the ``kept`` columns."""
    attempts = refined.where(in_state(AUTHORIZED, DECLINED))
    return attempts.dropna(
        subset=[CARD_ID_COLUMN, "transaction_id", "transaction_time"]
    ).select(
        CARD_ID_COLUMN,
        window("transaction_time", length, step)["start"].alias("window_start"),
        "transaction_id",
        in_state(DECLINED).alias("declined"),
        *kept,
    )


def high_velocity_windows(
    attempts: DataFrame, at_least: int = VELOCITY_ALERT_THRESHOLD
) -> DataFrame:
    """Return the card windows with ``at_least`` or more attempts. Expects one row per card, window and payment."""
    return (
        attempts.groupBy(CARD_ID_COLUMN, "window_start")
        .agg(count("*").alias("attempts"), count_if("declined").alias("declines"))
        .where(col("attempts") >= at_least)
    )


def daily_limits(card_exports: DataFrame) -> DataFrame:
    """Return the ``daily_limit`` of each card that has one in its latest export."""
    return (
        _latest_export_value(card_exports, "dailyLimit")
        .dropna()
        .toDF(CARD_ID_COLUMN, "daily_limit")
    )


def limit_crossings(events: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the first authorization per card and UTC day at which cumulative spend exceeds the daily limit."""
    event_time = col("transaction_time")
    card_day_key = [CARD_ID_COLUMN, "alert_date"]
    authorizations = events.where(in_state(AUTHORIZED) & event_time.isNotNull()).select(
        CARD_ID_COLUMN,
        utc_date(event_time).alias("alert_date"),
        event_time,
        *REFINED_KEY,
        "transaction_homeAmount",
    )
    running_totals = with_running_aggregates(
        salted_join(
            authorizations, limits, [CARD_ID_COLUMN], "inner", spread_by=REFINED_KEY
        ),
        Sequencing(
            card_day_key,
            [event_time, *REFINED_KEY],
            time_bucket_index(event_time, MINUTE),
        ),
        spent=RunningAggregate(F.sum, home_amount_cents()),
    )
    return (
        running_totals.where(col("spent") > col("daily_limit"))
        .groupBy(*card_day_key, "daily_limit")
        .agg(
            F.min(event_time).alias("crossed_at"),
            min_by("spent", struct(event_time, *REFINED_KEY))
            .cast(MONEY_TYPE)
            .alias("spent"),
        )
    )


def totals_by_card_status(refined: DataFrame, card_exports: DataFrame) -> DataFrame:
    """Aggregate authorized events and amounts by client and card status, using the latest export as of the event date.

    Events are pre-aggregated per card and export, so high-volume cards don't skew the join.
    """
    # Safe to collect: there is at most one value per calendar day.
    export_dates = [
        day for (day,) in card_exports.select("snapshot_date").distinct().collect()
    ]
    eligible_dates = F.filter(
        lit(export_dates).cast("array<date>"),
        lambda day: day <= col("transaction_date"),
    )
    join_keys = ["snapshot_date", "externalId"]
    card_spend = (
        deduplicate_payment_events(
            refined,
            TENANT_COLUMN,
            CARD_ID_COLUMN,
            "transaction_date",
            "transaction_homeAmount",
        )
        .where(in_state(AUTHORIZED))
        .withColumns(
            {
                "snapshot_date": array_max(eligible_dates),
                "externalId": col(CARD_ID_COLUMN),
            }
        )
        .groupBy(TENANT_COLUMN, *join_keys)
        .agg(count("*").alias("events"), total(home_amount_cents()).alias("amount"))
    )
    card_statuses = card_exports.select(
        *join_keys, "status", lit(True).alias("listed")
    ).distinct()
    return (
        card_spend.join(card_statuses, join_keys, "left")
        .groupBy(
            TENANT_COLUMN,
            col("listed").isNotNull().alias("registered"),
            col("status").alias("card_status"),
        )
        .agg(F.sum("events").alias("events"), total("amount").alias("amount"))
    )


def replacement_chains(card_exports: DataFrame) -> DataFrame:
    """Return each card's original card, its depth in the replacement chain and the number of cards sharing that original.

    All three are null for a card whose chain leads to a cycle.
    """
    lineage = find_roots(
        _latest_export_value(card_exports, "replacesId").toDF("node", "parent")
    )
    family_sizes = lineage.groupBy("root").agg(count("*").alias("family_size"))
    lineage_with_sizes = salted_join(
        lineage, family_sizes, ["root"], "left", spread_by=["node"]
    )
    return lineage_with_sizes.toDF(
        "externalId", "original_id", "generation", "family_size"
    )
