"""Detect late-arriving rows using an event-time high watermark per Kafka partition.

A row's high watermark is the maximum event time at any lower offset in its partition. Event times
later than their own Kafka timestamp indicate clock skew and do not advance the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampType

from millrace.functions.times import MICROS_PER_SECOND, micros_between
from millrace.operators.joins import salted_join
from millrace.operators.ordered import (
    RunningAggregate,
    Sequencing,
    number_block,
    with_running_aggregates,
)
from millrace.schemas import REFINED_KEY, TENANT_COLUMN

PARTITION, OFFSET = REFINED_KEY
COLUMNS = (*REFINED_KEY, TENANT_COLUMN, "transaction_time", "_kafka_timestamp")
PROGRESS_SCHEMA = (
    StructType()
    .add(PARTITION, IntegerType())
    .add("last_offset", LongType())
    .add("high_water", TimestampType())
)


def _valid_event_time() -> Column:
    event_time = col("transaction_time")
    return when(event_time <= col("_kafka_timestamp"), event_time)


def with_progress(df: DataFrame, progress: DataFrame) -> DataFrame:
    """Join each row to its partition's ``last_offset`` and ``high_water``, null if not yet recorded."""
    return salted_join(
        df.select(*COLUMNS), progress, [PARTITION], "left", spread_by=[OFFSET]
    )


def filter_late_rows(
    unprocessed_df: DataFrame, allowed_lateness_seconds: int
) -> DataFrame:
    """Return rows that lag the high watermark by more than the allowed lateness.

    Expects distinct rows from :func:`with_progress` with offsets past their partition's ``last_offset``.
    """
    lateness_micros = micros_between("transaction_time", "high_water")
    sequencing = Sequencing([PARTITION], [OFFSET], number_block(OFFSET))
    return (
        with_running_aggregates(
            unprocessed_df,
            sequencing,
            earlier=RunningAggregate(F.max, _valid_event_time(), with_this_row=False),
        )
        .withColumn("high_water", greatest("high_water", "earlier"))
        .where(lateness_micros > allowed_lateness_seconds * MICROS_PER_SECOND)
        .select(
            *REFINED_KEY,
            TENANT_COLUMN,
            "transaction_time",
            "high_water",
            (lateness_micros / MICROS_PER_SECOND).alias("seconds_behind"),
        )
    )


def compute_partition_progress(unprocessed_df: DataFrame) -> DataFrame:
    """Compute the last offset and high watermark for each partition with unprocessed rows."""
    return unprocessed_df.groupBy(PARTITION).agg(
        F.max(OFFSET).alias("last_offset"),
        F.max(greatest("high_water", _valid_event_time())).alias("high_water"),
    )
