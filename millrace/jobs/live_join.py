"""A mart of payments joined to their clients, updated incrementally as either side changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.documents import (
    EXISTS,
    ID,
    extract_document_writes,
    get_latest_writes,
    build_documents_from_writes,
)
from millrace.operators.joins import anti_join, salted_join
from millrace.schemas import CLIENTS, REFINED_KEY, TENANT_COLUMN
from millrace.streaming.incremental import FactStream
from millrace.streaming.ledgers import live_row_facts
from millrace.streaming.sinks import (
    DEFAULT_TRIGGER,
    UPDATE,
    cached,
    start_foreach_batch,
)
from millrace.streaming.state import batch_cache_scope, replacing
from millrace.tables.keyed import KeyedTable
from millrace.tables.lake import Lake

_PAYMENT_COLUMNS = (
    TENANT_COLUMN,
    "transaction_id",
    "transaction_state",
    "transaction_homeAmount",
)
_CLIENT_PROJECTION = CLIENTS.only("name", "tier")


def _get_existing_clients(client_writes: DataFrame) -> DataFrame:
    documents = build_documents_from_writes(client_writes, _CLIENT_PROJECTION).where(
        EXISTS
    )
    return documents.select(
        col(ID).alias(TENANT_COLUMN), struct("name", "tier").alias("client")
    )


def _join_payments_to_clients(
    payments: DataFrame, client_writes: DataFrame
) -> DataFrame:
    client = col("client")
    return salted_join(
        payments,
        _get_existing_clients(client_writes),
        [TENANT_COLUMN],
        "left",
        REFINED_KEY,
    ).select(
        *REFINED_KEY,
        *_PAYMENT_COLUMNS,
        client.isNotNull().alias("client_known"),
        client["name"].alias("client_name"),
        client["tier"].alias("client_tier"),
    )


def _extract_join_side(batch: DataFrame, name: str) -> DataFrame:
    return batch.where(col(name).isNotNull()).select(f"{name}.*")


@dataclass(frozen=True)
class _JoinState:
    """The state for both sides of the join, and the output mart."""

    payments: FactStream
    clients: KeyedTable
    mart: KeyedTable

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch), batch_cache_scope() as cache:
            added, retracted = self.payments.admit(
                _extract_join_side(batch, "payment"), batch_id, cache
            )
            client_writes = _extract_join_side(batch, "client")
            stored_writes = self.clients.look_up(client_writes, [ID], before=batch_id)
            self.clients.upsert(
                get_latest_writes(client_writes.unionByName(stored_writes)), batch_id
            )
            if self.mart.is_new(batch_id):
                self.mart.upsert(
                    _join_payments_to_clients(added, self.clients.read()), batch_id
                )
                return
            changed_clients = cache(self._changed_clients(batch_id))
            stale_payments = self.payments.ledger.table.look_up(
                changed_clients, [TENANT_COLUMN]
            )
            payments_to_join = added.unionByName(
                anti_join(stale_payments, added, REFINED_KEY)
            )
            clients_to_join = self.clients.look_up(
                added.select(TENANT_COLUMN).union(changed_clients).toDF(ID), [ID]
            )
            self.mart.upsert(
                replacing(
                    retracted,
                    _join_payments_to_clients(payments_to_join, clients_to_join),
                    REFINED_KEY,
                ),
                batch_id,
            )

    def _changed_clients(self, batch_id: int) -> DataFrame:
        """Return the ids of clients that the batch created or deleted, or whose name or tier it changed."""
        new = self.clients.written_by(batch_id)
        old = self.clients.look_up(new, [ID], before=batch_id)
        state_counts = (
            _get_existing_clients(new)
            .union(_get_existing_clients(old))
            .groupBy(TENANT_COLUMN, "client")
            .count()
        )
        return state_counts.where(col("count") == 1).select(TENANT_COLUMN)


def maintain_payments_with_clients(
    lake: Lake,
    refined_changes: DataFrame,
    client_events: DataFrame,
    name: str = "curated.payment_client",
    trigger: str = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain a join of every live payment row to its client's current name and tier.

    One query reads both streams, so they share a checkpoint and can interleave in any order. Each
    micro-batch joins the changed payments and rejoins the stored payments of changed clients.
    """
    payments = FactStream(
        lake,
        name,
        refined_changes,
        live_row_facts(*_PAYMENT_COLUMNS, sorted_by=TENANT_COLUMN),
    )
    client_writes = extract_document_writes(client_events, _CLIENT_PROJECTION)
    clients = lake.keyed(f"{name}_clients", client_writes.schema, [ID], sorted_by=ID)
    mart_schema = _join_payments_to_clients(
        payments.ledger.table.empty(), clients.empty()
    ).schema
    join_state = _JoinState(
        payments, clients, lake.keyed(name, mart_schema, REFINED_KEY)
    )
    combined_stream = payments.leaders.select(struct("*").alias("payment")).unionByName(
        client_writes.select(struct("*").alias("client")), allowMissingColumns=True
    )
    return start_foreach_batch(
        combined_stream, join_state.apply, lake.checkpoint(name), trigger, UPDATE
    )
