"""Incremental maintenance of results that streaming aggregations can't express, such as sessions and pairs.

Spark's state store selects the current row for each key; see ``state``. Those rows are also written
to a narrow state table (``ledger``) sorted by its lookup column, and each batch updates only the
results it affects. A batch reads both tables as they were before it ran, so replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.operators.changes import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    RETRACTED,
    as_changes,
)
from millrace.operators.ranking import get_max_rows
from millrace.streaming.sinks import UPDATE, start_foreach_batch
from millrace.streaming.state import (
    KNOWN,
    NEWS,
    CacheFn,
    strip_sort_order,
    batch_cache_scope,
    leaders,
    recompute_retracted_keys,
    replacing,
)
from millrace.tables.keyed import DELETED, KeyedTable
from millrace.tables.lake import Lake


class StateDelta(NamedTuple):
    """The rows a batch added to a state table, and the rows it replaced or deleted."""

    entered: DataFrame
    displaced: DataFrame


class StateTable:
    """A table with one row of state per key, stored alongside a result table."""

    def __init__(
        self,
        lake: Lake,
        result_name: str,
        schema: StructType,
        key: Sequence[str],
        sorted_by: str,
    ):
        self.key = key
        # Including the sort column in the table key lets lookups on it skip pages in newer batches too.
        table_key = [*dict.fromkeys([sorted_by, *key])]
        self.table = lake.keyed(
            f"{result_name}_ledger", schema, table_key, sorted_by=sorted_by
        )

    def exchange(
        self, stale_keys: DataFrame, updates: DataFrame, batch_id: int, cache: CacheFn
    ) -> StateDelta:
        """Delete the rows for ``stale_keys`` and upsert ``updates``.

        Existing rows are read only if there are keys to delete.
        """
        table, removed = self.table, self.table.empty()
        if (
            not table.is_new(batch_id)
            and not (stale_keys := cache(stale_keys.select(*self.key))).isEmpty()
        ):
            removed = cache(table.look_up(stale_keys, self.key, before=batch_id))
            updates = replacing(
                removed, updates.select(*table.spec.schema.names), table.spec.key
            )
        table.upsert(updates, batch_id)
        return StateDelta(
            table.written_by(batch_id).where(~col(DELETED)).drop(DELETED), removed
        )


@dataclass(frozen=True)
class FactSpec:
    """Defines which non-deleted rows of a source table contribute to a result.

    Attributes:
        candidates: Selects the rows and columns the result needs, plus any extra columns passed to it.
        key: Deduplication key. The candidate ranked highest by ``order`` is kept for each key.
        order: Ranking expressions. Empty if the key is already unique in the source.
        sorted_by: Lookup column of the state table.
        source: Table to search for a replacement when a row is deleted.
    """

    candidates: Callable[..., DataFrame]
    key: Sequence[str]
    order: Sequence[Column]
    sorted_by: str
    source: str


class FactStream:
    """The top row per key (``leaders``) of a change or append-only stream, and the state table it feeds."""

    def __init__(self, lake: Lake, result_name: str, stream: DataFrame, spec: FactSpec):
        changes = spec.candidates(as_changes(stream), CHANGE_TYPE, COMMIT_VERSION)
        self.leaders = leaders(changes, spec.key, spec.order)
        self.ledger = StateTable(
            lake, result_name, spec.candidates(stream).schema, spec.key, spec.sorted_by
        )
        self._lake, self._facts = lake, spec
        self._needs_successors = bool(spec.order) and CHANGE_TYPE in stream.columns

    def admit(self, batch_df: DataFrame, batch_id: int, cache: CacheFn) -> StateDelta:
        """Apply a micro-batch of ``leaders`` to the state table."""
        if self._needs_successors or not self.ledger.table.is_new(batch_id):
            batch_df = cache(strip_sort_order(batch_df))
        stale_keys = batch_df.where(col(NEWS) & col(KNOWN))
        updates = batch_df.where(col(NEWS) & ~col(RETRACTED))
        if self._needs_successors:
            replacements = recompute_retracted_keys(
                batch_df, self._facts.key, self._of_source, cache
            ).where(~col(DELETED))
            stale_keys = stale_keys.union(batch_df.where(RETRACTED))
            updates = updates.unionByName(replacements, allowMissingColumns=True)
        return self.ledger.exchange(stale_keys, updates, batch_id, cache)

    def _of_source(self) -> DataFrame:
        spec = self._facts
        return get_max_rows(
            spec.candidates(self._lake.read_latest(spec.source)), spec.key, spec.order
        )


@dataclass(frozen=True)
class BatchUpdate:
    """A batch's changes to the state table, with helpers for updating the result table."""

    batch_id: int
    ledger: StateTable
    result: KeyedTable
    compute: Callable[[DataFrame], DataFrame]
    entered: DataFrame
    displaced: DataFrame
    hold: CacheFn

    @property
    def touched(self) -> DataFrame:
        return self.entered.unionByName(self.displaced)

    def facts(self, lookup_keys: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the state table rows matching ``lookup_keys`` after this batch is applied."""
        return self.hold(self.ledger.table.look_up(lookup_keys, on))

    def stored(
        self, lookup_keys: DataFrame, on: Sequence[str], where: Column | None = None
    ) -> DataFrame:
        """Return the result rows matching ``lookup_keys`` as they were before this batch."""
        return self.result.look_up(lookup_keys, on, self.batch_id, where)

    def replacing(self, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Return the upserts and deletes that replace ``old_rows`` with ``new_rows`` in the result."""
        return replacing(old_rows, new_rows, self.result.spec.key)


UpdateStrategy = Callable[[BatchUpdate], DataFrame]


def adjust_totals(revision: BatchUpdate) -> DataFrame:
    """Update counts and sums incrementally by adding new rows and subtracting removed rows."""
    key = revision.result.spec.key
    measures = [name for name in revision.result.spec.schema.names if name not in key]
    retracted = revision.compute(revision.displaced).withColumns(
        {m: -col(m) for m in measures}
    )
    deltas = revision.hold(revision.compute(revision.entered).unionByName(retracted))
    return (
        deltas.unionByName(revision.stored(deltas, key))
        .groupBy(*key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn(DELETED, reduce(and_, (col(name) == 0 for name in measures)))
    )


def recompute_groups(*group_columns: str) -> UpdateStrategy:
    """Return an update strategy that recomputes every group with an added or removed row."""

    def recompute(revision: BatchUpdate) -> DataFrame:
        new_rows = revision.compute(revision.facts(revision.touched, group_columns))
        return revision.replacing(
            revision.stored(revision.touched, group_columns), new_rows
        )

    return recompute


def maintain_materialized_view(
    lake: Lake,
    name: str,
    key: Sequence[str],
    stream: DataFrame,
    fact_spec: FactSpec,
    compute: Callable[[DataFrame], DataFrame],
    update_strategy: UpdateStrategy,
    sorted_by: str,
    trigger: str,
) -> StreamingQuery:
    """Incrementally maintain the named table as ``compute`` over the facts of a change or append-only stream.

    ``update_strategy`` returns the upserts and deletes for each batch, and ``sorted_by`` is the
    column it uses to look up result rows.
    """
    fact_stream = FactStream(lake, name, stream, fact_spec)
    result = lake.keyed(
        name, compute(fact_stream.ledger.table.empty()).schema, key, sorted_by=sorted_by
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batch_cache_scope() as cache:
            added, removed = fact_stream.admit(batch_df, batch_id, cache)
            revision = BatchUpdate(
                batch_id, fact_stream.ledger, result, compute, added, removed, cache
            )
            result.upsert(
                (
                    compute(added)
                    if result.is_new(batch_id)
                    else update_strategy(revision)
                ),
                batch_id,
            )

    return start_foreach_batch(
        fact_stream.leaders, process_batch, lake.checkpoint(name), trigger, UPDATE
    )
