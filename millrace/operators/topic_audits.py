"""Kafka topic audits: throughput, offset gaps and the latest message per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    length,
    max_by,
    min_by,
    struct,
    zeroifnull,
)

from millrace.functions.times import HOUR, time_bucket_start
from millrace.operators.ordered import (
    RunningAggregate,
    Sequencing,
    number_block,
    with_running_aggregates,
)


def summarize_offsets(messages: DataFrame) -> DataFrame:
    """Return the ``messages`` count, ``first_offset`` and ``next_offset`` for each topic partition."""
    return messages.groupBy("topic", "partition").agg(
        count("*").alias("messages"),
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("next_offset"),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages, with the timestamps before and after each gap."""
    with_previous_df = with_running_aggregates(
        messages.select("topic", "partition", "offset", "timestamp"),
        Sequencing(["topic", "partition"], ["offset"], number_block("offset")),
        previous=RunningAggregate(
            F.max, struct("offset", "timestamp"), with_this_row=False
        ),
    )
    gap_start = col("previous.offset") + 1
    gap_end = col("offset") - 1
    return with_previous_df.where(gap_start <= gap_end).select(
        "topic",
        "partition",
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing"),
        col("previous.timestamp").alias("time_before"),
        col("timestamp").alias("time_after"),
    )


def compute_hourly_throughput(messages: DataFrame) -> DataFrame:
    """Compute message, tombstone and byte counts and the busiest partition's share per topic and UTC hour."""
    message_size = zeroifnull(length("key")).cast("bigint") + zeroifnull(
        length("value")
    )
    hour = time_bucket_start("timestamp", HOUR).alias("hour_start")
    partition_stats = messages.groupBy("topic", hour, "partition").agg(
        count("*").alias("count"),
        count_if(col("value").isNull()).alias("tombstones"),
        F.sum(message_size).alias("bytes"),
    )
    return partition_stats.groupBy("topic", "hour_start").agg(
        F.sum("count").alias("messages"),
        F.sum("tombstones").alias("tombstones"),
        F.sum("bytes").alias("total_bytes"),
        count("*").alias("active_partitions"),
        min_by("partition", struct(-col("count"), "partition")).alias(
            "busiest_partition"
        ),
        (F.max("count") / F.sum("count")).alias("busiest_share"),
    )


def get_latest_per_key(messages: DataFrame) -> DataFrame:
    """Return the latest ``offset`` and ``value`` for each key, matching Kafka log compaction.

    Keys whose latest message is a tombstone are dropped. ``superseded`` counts a key's earlier messages.
    """
    return (
        messages.where(col("key").isNotNull())
        .groupBy("topic", "partition", "key")
        .agg(
            F.max("offset").alias("offset"),
            max_by("value", "offset").alias("value"),
            (count("*") - 1).alias("superseded"),
        )
        .where(col("value").isNotNull())
    )
