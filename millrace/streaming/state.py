"""Stateful streaming aggregates that stay correct when source rows are updated or deleted.

Sums handle a retraction by subtraction. A maximum can't be retracted that way, but the state can detect
that its row was retracted; see ``max_change_by``. Only those keys are recomputed from the source table,
so a batch without retractions reads no stored rows, regardless of how much history there is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.changes import (
    CHANGE_COLUMNS,
    CHANGE_TYPE,
    RETRACTED,
    as_changes,
    change_order,
    max_change_by,
)
from millrace.operators.joins import semi_join, anti_join
from millrace.operators.ranking import get_max_wide_rows, get_min_rows
from millrace.sources.literals import create_empty_df
from millrace.streaming.sinks import UPDATE, cached, start_foreach_batch
from millrace.tables.keyed import DELETED
from millrace.tables.lake import Lake

# Per-key flags: whether the top change arrived in this batch, and whether the key was seen in an earlier batch.
NEWS, KNOWN = "_news", "_known"
_INCOMING_COLUMN = "_arrived"

CacheFn = Callable[[DataFrame], DataFrame]


@contextmanager
def batch_cache_scope() -> Iterator[CacheFn]:
    """Yield a function that eagerly caches a DataFrame for the rest of a batch, so the planner knows its size.

    The planner can then broadcast it when joining a large table, or skip that table's scan if it is empty.
    """
    with ExitStack() as stack:

        def cache_fn(df: DataFrame) -> DataFrame:
            return (
                df
                if stack.enter_context(cached(df)).count()
                else create_empty_df(df.sparkSession, df.schema)
            )

        yield cache_fn


def strip_sort_order(batch_df: DataFrame) -> DataFrame:
    """Remove the sort order declared by a batch's aggregate, which Spark 4.1 fails to propagate to a cache."""
    return batch_df.select(inline(array(struct("*"))))


def replacing(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the upserts and deletes that replace the old rows with the new ones."""
    deletes_df = old_df.select(*key, lit(True).alias(DELETED))
    combined_df = new_df.withColumn(DELETED, lit(False)).unionByName(
        deletes_df, allowMissingColumns=True
    )
    return get_min_rows(combined_df, key, [DELETED])


def leaders(
    changes_df: DataFrame, key: Sequence[str], order: Sequence[Column] = ()
) -> DataFrame:
    """Return the top change for each key in a batch, with the ``_withdrawn``, ``_news`` and ``_known`` flags.

    Ties go to the earliest arrival, so a duplicate is not flagged as new.
    """
    # In a streaming query this is the batch timestamp, which stays the same when the batch is replayed.
    batch_time = unix_micros(current_timestamp())
    value_columns = [
        name for name in changes_df.columns if name not in (*key, *CHANGE_COLUMNS)
    ]
    top_change = max_change_by(
        order, *value_columns, _INCOMING_COLUMN, ties=[-col(_INCOMING_COLUMN)]
    )
    return (
        as_changes(changes_df)
        .withColumn(_INCOMING_COLUMN, batch_time)
        .groupBy(*key)
        .agg(
            top_change.alias("top"),
            F.min(_INCOMING_COLUMN).alias("first"),
            F.max(_INCOMING_COLUMN).alias("last"),
        )
        .select(*key, "top.*", (col("first") != col("last")).alias(KNOWN))
        .withColumn(NEWS, col(_INCOMING_COLUMN) == batch_time)
        .drop(_INCOMING_COLUMN)
    )


def union_with_top_per_key(
    changes_df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Union wide changes with their :func:`leaders`. Only the key and ``order_by`` columns are kept in state."""
    changes_df = as_changes(changes_df)
    narrow_df = changes_df.select(
        *key,
        *order_by,
        *(name for name in CHANGE_COLUMNS if name in changes_df.columns),
    )
    return changes_df.unionByName(
        leaders(narrow_df, key, order), allowMissingColumns=True
    )


def get_top_changes(
    batch_df: DataFrame, key: Sequence[str], order: Sequence[Column], cache_fn: CacheFn
) -> DataFrame:
    """Return the new top changes, with all columns, from a cached batch of :func:`union_with_top_per_key`."""
    changes_df = batch_df.where(isnull(NEWS)).drop(NEWS, KNOWN, RETRACTED)
    unchanged_keys_df = cache_fn(batch_df.where(~col(NEWS)).select(*key))
    return anti_join(
        get_max_wide_rows(changes_df, key, [*order, *change_order()], cache_fn),
        unchanged_keys_df,
        key,
    )


def recompute_retracted_keys(
    batch_df: DataFrame,
    key: Sequence[str],
    recompute_all: Callable[[], DataFrame],
    cache_fn: CacheFn,
) -> DataFrame:
    """Return upserts and deletes for a cached batch's retracted keys, recomputed from the full source.

    The source may be ahead of the stream. This is safe because the changes not yet consumed will
    update these keys again.
    """
    retracted_keys_df = cache_fn(batch_df.where(RETRACTED).select(*key))
    if retracted_keys_df.isEmpty():
        return retracted_keys_df.withColumn(DELETED, lit(True))
    return replacing(
        retracted_keys_df, semi_join(recompute_all(), retracted_keys_df, key), key
    )


def maintain_aggregate(
    lake: Lake,
    name: str,
    key: Sequence[str],
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    source: str,
    trigger: str,
    change_feed: bool = False,
) -> StreamingQuery:
    """Maintain an aggregate table over the live rows of ``source``, from a stream of its changes or plain rows.

    ``aggregate`` takes changes and sets ``_withdrawn`` on results that depend on a retracted row.
    """
    aggregated_df = aggregate(as_changes(stream_df))
    table = lake.keyed(name, aggregated_df.drop(RETRACTED).schema, key, change_feed)

    def recompute_and_upsert(batch_df: DataFrame, batch_id: int) -> None:
        with batch_cache_scope() as cache_fn:
            batch_df = cache_fn(strip_sort_order(batch_df))
            recomputed_df = recompute_retracted_keys(
                batch_df,
                key,
                lambda: aggregate(as_changes(lake.read_latest(source))),
                cache_fn,
            )
            table.upsert(
                batch_df.where(~col(RETRACTED)).unionByName(
                    recomputed_df, allowMissingColumns=True
                ),
                batch_id,
            )

    write_batch = (
        recompute_and_upsert if CHANGE_TYPE in stream_df.columns else table.upsert
    )
    return start_foreach_batch(
        aggregated_df, write_batch, lake.checkpoint(name), trigger, UPDATE
    )
