"""Payment-level marts: current state, lifecycle, approval rates and clearing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    trunc,
    unix_date,
    unix_micros,
    when,
)

from millrace.functions.money import total
from millrace.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    time_bucket_index,
)
from millrace.operators.changes import RETRACTED, change_sign, max_change_by
from millrace.operators.events import (
    home_amount_cents,
    in_state,
    deduplicate_payment_events,
)
from millrace.operators.joins import salted_join
from millrace.schemas import (
    AUTHORIZED,
    CLEARED,
    DECLINED,
    REFINED_KEY,
    REFUNDED,
    REVERSED,
    TENANT_COLUMN,
)

PAYMENT_KEY = (TENANT_COLUMN, "transaction_id")
CLEARING_WINDOW_SECONDS = 72 * HOUR

# In order of precedence: a payment's outcome is the first of these states found among its events.
_OUTCOMES = (REFUNDED, REVERSED, CLEARED, AUTHORIZED, DECLINED)


def get_current_payments(changes: DataFrame) -> DataFrame:
    """Return each payment's row count, first event time and latest row by event time (batch or streaming)."""
    event_time = col("transaction_time")
    output_columns = (
        *REFINED_KEY,
        "transaction_eventId",
        "transaction_state",
        event_time,
        "transaction_homeAmount",
    )
    return (
        changes.where(col("transaction_id").isNotNull())
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.sum(change_sign()).alias("events"),
            max_change_by(
                [-unix_micros(event_time)], event_time.alias("first_time")
            ).alias("first"),
            max_change_by(
                [event_time, "_kafka_offset", "_kafka_partition"], *output_columns
            ).alias("newest"),
        )
        .select(*PAYMENT_KEY, "events", "first", "first.first_time", "newest.*")
        .withColumn(RETRACTED, col(RETRACTED) | col("first")[RETRACTED])
        .drop("first")
    )


def build_payment_lifecycles(refined: DataFrame) -> DataFrame:
    """Return each payment's authorization and clearing times, amounts by state, and outcome."""
    event_time = col("transaction_time")
    authorized_at, cleared_at = (
        F.min(when(in_state(state), event_time)) for state in (AUTHORIZED, CLEARED)
    )
    amounts = [
        total(when(in_state(state), home_amount_cents())).alias(
            f"{state.lower()}_amount"
        )
        for state in (AUTHORIZED, CLEARED, REFUNDED)
    ]
    reached_states = [when(bool_or(in_state(state)), state) for state in _OUTCOMES]
    return (
        deduplicate_payment_events(
            refined, *PAYMENT_KEY, event_time, "transaction_homeAmount"
        )
        .where(col("transaction_id").isNotNull())
        .groupBy(*PAYMENT_KEY)
        .agg(
            authorized_at.alias("authorized_at"),
            cleared_at.alias("cleared_at"),
            seconds_between(authorized_at, cleared_at).alias("seconds_to_clear"),
            *amounts,
            coalesce(*reached_states, lit("UNKNOWN")).alias("outcome"),
        )
    )


def compute_approval_rates(refined: DataFrame) -> DataFrame:
    """Compute weekly approval rates per client and payment method, with the previous week's rate."""
    method = col("paymentSource_paymentMethod").alias("method")
    week = trunc("transaction_date", "week").alias("week_start")
    previous_week = (
        Window.partitionBy(TENANT_COLUMN, "method")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        deduplicate_payment_events(refined, TENANT_COLUMN, method, week)
        .where(in_state(AUTHORIZED, DECLINED) & col("week_start").isNotNull())
        .groupBy(TENANT_COLUMN, "method", "week_start")
        .agg(
            count("*").alias("attempts"),
            count_if(in_state(AUTHORIZED)).alias("approved"),
        )
        .withColumn("approval_rate", col("approved") / col("attempts"))
        .withColumn("previous_rate", F.max("approval_rate").over(previous_week))
    )


def join_authorizations_to_clearings(
    events: DataFrame, within_seconds: int = CLEARING_WINDOW_SECONDS
) -> DataFrame:
    """Left join each authorization to its payment's clearings up to ``within_seconds`` later.

    The join key includes a time bucket of that width, so an authorization is compared only with
    the clearings in its own bucket and the next.
    """

    def select_join_side(state: str, prefix: str) -> DataFrame:
        return events.where(in_state(state)).select(
            *PAYMENT_KEY,
            time_bucket_index("transaction_time", within_seconds).alias("slot"),
            col("_kafka_partition").alias(f"{prefix}_partition"),
            col("_kafka_offset").alias(f"{prefix}_offset"),
            col("transaction_time").alias(f"{prefix}_time"),
            col("transaction_homeAmount").alias(f"{prefix}_amount"),
        )

    joined = salted_join(
        select_join_side(AUTHORIZED, "auth"),
        select_join_side(CLEARED, "clear").withColumn(
            "slot", explode(array("slot", col("slot") - 1))
        ),
        on=[*PAYMENT_KEY, "slot"],
        how="left",
        spread_by=["auth_partition", "auth_offset"],
        condition=micros_between("auth_time", "clear_time").between(
            0, within_seconds * MICROS_PER_SECOND
        ),
    )
    return joined.select(
        "auth_partition",
        "auth_offset",
        "clear_partition",
        "clear_offset",
        *PAYMENT_KEY,
        "auth_time",
        "clear_time",
        "auth_amount",
        "clear_amount",
    )
