"""Dimension tables for merchants, stores and clients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by, struct, zeroifnull

from millrace.functions.times import MINUTE, time_bucket_index
from millrace.operators.changes import RETRACTED, max_change_by
from millrace.operators.documents import (
    ID,
    get_current_documents,
    compute_document_states,
    build_document_history,
)
from millrace.operators.graphs import find_roots
from millrace.operators.ordered import (
    RunningAggregate,
    Sequencing,
    build_validity_periods,
    with_running_aggregates,
)
from millrace.schemas import CLIENTS, MERCHANT_ID_COLUMN, REFINED_KEY, TENANT_COLUMN
from millrace.session import materialize

_MERCHANT_FIELDS = (
    "name",
    "status",
    "website",
    "address_city",
    "address_countryCode",
    "lastModifiedDate",
)
_STORE_FIELDS = ("name", "status", "address_address1", "address_city")


def _embedded_struct(entity: str, fields: tuple[str, ...]) -> Column:
    return struct(
        *(col(f"paymentStore_{entity}_{name}").alias(name) for name in fields)
    )


def current_merchants(changes: DataFrame) -> DataFrame:
    """Return each merchant's most recently modified non-retracted record in payment events. Supports batch and streaming.

    ``first_seen`` ignores retractions, so it may come from a row that has since been deleted.
    """
    order_columns = [
        "paymentStore_Merchant_lastModifiedDate",
        "_kafka_offset",
        "_kafka_partition",
    ]
    return (
        changes.where(col(MERCHANT_ID_COLUMN).isNotNull())
        .groupBy(col(MERCHANT_ID_COLUMN).alias("merchant_id"))
        .agg(
            max_change_by(
                order_columns,
                _embedded_struct("Merchant", _MERCHANT_FIELDS).alias("copy"),
            ).alias("newest"),
            F.min("_kafka_timestamp").alias("first_seen"),
        )
        .select("merchant_id", "newest.copy.*", "first_seen", f"newest.{RETRACTED}")
    )


def store_versions(refined: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each store from the snapshots embedded in payment events."""
    snapshots = materialize(
        refined.select(
            col("paymentStore_Store_id").alias("store_id"),
            col("paymentStore_Store_lastModifiedDate").alias("modified"),
            _embedded_struct("Store", _STORE_FIELDS).alias("store"),
            struct("_kafka_offset", "_kafka_partition").alias("arrival"),
        )
        .dropna(subset=["store_id", "modified"])
        .groupBy("store_id", "modified")
        .agg(max_by("store", "arrival").alias("after"))
    )
    sequencing = Sequencing(
        ["store_id"], ["modified"], time_bucket_index("modified", MINUTE)
    )
    previous_snapshot = RunningAggregate(
        F.max, struct("modified", "after"), with_this_row=False
    )
    store_changes = (
        with_running_aggregates(snapshots, sequencing, before=previous_snapshot)
        .withColumn("before", col("before.after"))
        .where(~col("before").eqNullSafe(col("after")))
    )
    return build_validity_periods(
        materialize(store_changes), sequencing, "modified"
    ).drop("ended_by_delete")


def build_client_history(client_events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each client's name, tier, status and city."""
    versions = build_document_history(
        client_events, CLIENTS.only("name", "tier", "status", "city")
    )
    return versions.withColumnRenamed(ID, CLIENTS.id_column)


def join_payments_to_client_as_of(
    refined: DataFrame, client_events: DataFrame
) -> DataFrame:
    """Join each distinct payment row to its client's tier and status as of the event time.

    Client states and payments are unioned into one timeline per client, and the latest state is
    forward-filled onto each payment. A payment therefore never matches more than one state.
    """
    event_time = col("transaction_time")
    payment = col("payment")
    client_state = col("state.after")
    states = materialize(
        compute_document_states(client_events, CLIENTS.only("tier", "status")).select(
            col(ID).alias(TENANT_COLUMN),
            col("timestamp").alias("transaction_time"),
            struct("timestamp", "offset", "partition", "after").alias("state"),
        )
    )
    payments = refined.select(*REFINED_KEY, TENANT_COLUMN, event_time).distinct()
    payments = payments.select(
        TENANT_COLUMN, event_time, struct(*REFINED_KEY).alias("payment")
    )
    timeline = with_running_aggregates(
        payments.where(event_time.isNotNull()).unionByName(
            states, allowMissingColumns=True
        ),
        Sequencing(
            [TENANT_COLUMN],
            [event_time, payment.isNotNull()],
            time_bucket_index(event_time, MINUTE),
        ),
        state=RunningAggregate(F.max, col("state")),
    )
    return (
        timeline.where(payment.isNotNull())
        .unionByName(payments.where(event_time.isNull()), allowMissingColumns=True)
        .select(
            "payment.*",
            TENANT_COLUMN,
            event_time,
            client_state.isNotNull().alias("client_known"),
            client_state["tier"].alias("client_tier"),
            client_state["status"].alias("client_status"),
        )
    )


def build_client_hierarchy(client_events: DataFrame, refined: DataFrame) -> DataFrame:
    """Return each current client's root and depth, with client and payment counts rolled up over its subtree.

    Only ``own_payments`` is populated for a client whose parent chain leads to a cycle.
    """
    documents = get_current_documents(client_events, CLIENTS.only("parent_id"))
    payment_counts = refined.groupBy(col(TENANT_COLUMN).alias("node")).agg(
        count_distinct("transaction_id").alias("payments")
    )
    clients = (
        documents.select(col(ID).alias("node"), col("parent_id").alias("parent"))
        .join(payment_counts, "node", "left")
        .withColumns(
            {"payments": zeroifnull("payments"), "clients": lit(1).cast("bigint")}
        )
    )
    rolled_up = find_roots(clients, summed=["clients", "payments"]).drop("own_clients")
    return rolled_up.withColumnsRenamed({"node": "client_id", "root": "root_id"})
