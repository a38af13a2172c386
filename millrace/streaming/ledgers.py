"""Fact specs used by most payment streams: deduplicated events and non-deleted table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright

from millrace.operators.events import EVENT_KEY, select_event_columns, dedup_order
from millrace.schemas import REFINED_KEY, REFINED_TRANSACTION
from millrace.streaming.incremental import FactSpec

# A batch spans only a few blocks of about a million offsets, so lookups by block skip most of a state table.
OFFSET_BLOCK = "_offset_block"
_OFFSET_BLOCK_BITS = 20


def offset_block(offset_column: str = "_kafka_offset") -> Column:
    return shiftright(offset_column, _OFFSET_BLOCK_BITS).alias(OFFSET_BLOCK)


def live_row_facts(
    *columns: Column | str, sorted_by: str, where: Column | None = None
) -> FactSpec:
    """Build a spec for non-deleted refined rows matching ``where``, with partition, offset and ``columns``.

    Deletes are retained in state so that an older, late-arriving change can't undo them.
    """

    def select_candidates(refined: DataFrame, *extra_columns: str) -> DataFrame:
        return (refined if where is None else refined.where(where)).select(
            *REFINED_KEY, *columns, *extra_columns
        )

    return FactSpec(
        select_candidates, REFINED_KEY, (), sorted_by, REFINED_TRANSACTION.name
    )


def event_facts(*columns: Column | str, sorted_by: str = EVENT_KEY) -> FactSpec:
    """Build a spec for the first non-deleted row per event, with partition, offset, state and ``columns``."""

    def select_candidates(refined: DataFrame, *extra_columns: str) -> DataFrame:
        return select_event_columns(refined, *columns, *extra_columns)

    return FactSpec(
        select_candidates,
        [EVENT_KEY],
        dedup_order(),
        sorted_by,
        REFINED_TRANSACTION.name,
    )
