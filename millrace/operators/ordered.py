"""Skew-resistant running aggregates over the ordered rows of each key.

A window partitioned only by key would send an entire Kafka partition, or the largest client, to one
task. Instead, each key's ordered rows are split into blocks. Each block is aggregated to one row,
those rows are accumulated per key, and each block is then processed independently, seeded with the
aggregate of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    desc,
    exists,
    explode,
    expr,
    lead,
    lit,
    shiftright,
    struct,
    when,
)

# Each block spans 65,536 consecutive integers.
BLOCK_BITS = 16


def number_block(column: Column | str) -> Column:
    """Return the block ID for a leading integer sort column, such as an offset or a version."""
    return shiftright(column, BLOCK_BITS)


@dataclass(frozen=True)
class Sequencing:
    """Row ordering within each key. ``block`` must be non-decreasing when sorted by ``order``."""

    key: Sequence[str]
    order: Sequence[Column | str]
    block: Column


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate ``fold`` (sum, min or max) of ``value`` over preceding rows and, optionally, the current row."""

    fold: Callable[[str], Column]
    value: Column
    with_this_row: bool = True


def with_running_aggregates(
    df: DataFrame, sequencing: Sequencing, **aggregates: RunningAggregate
) -> DataFrame:
    """Add one column per running aggregate. The input is evaluated twice, so it should be cheap to recompute."""
    key = sequencing.key
    values_df = df.withColumns(
        {
            "_block": sequencing.block,
            **{name: agg.value for name, agg in aggregates.items()},
        }
    )
    key_window = Window.partitionBy(*key).orderBy("_block")
    cumulative_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    block_seeds = (
        values_df.groupBy(*key, "_block")
        .agg(*(agg.fold(name).alias(name) for name, agg in aggregates.items()))
        .select(
            *key,
            lead("_block").over(key_window).alias("_block"),
            lit(True).alias("_carried"),
            *(
                agg.fold(name).over(cumulative_window).alias(name)
                for name, agg in aggregates.items()
            ),
        )
        .where(col("_block").isNotNull())
    )
    block_window = Window.partitionBy(*key, "_block").orderBy(
        desc("_carried"), *sequencing.order
    )
    running_cols = {
        name: agg.fold(name).over(
            block_window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.with_this_row else -1
            )
        )
        for name, agg in aggregates.items()
    }
    return (
        values_df.unionByName(block_seeds, allowMissingColumns=True)
        .withColumns(running_cols)
        .where(col("_carried").isNull())
        .drop("_block", "_carried")
    )


def build_validity_periods(
    changes: DataFrame, sequencing: Sequencing, time: str
) -> DataFrame:
    """Build SCD Type 2 validity periods from state changes, with one row per version of each key.

    Each change has differing ``before`` and ``after`` structs; null means that the key is absent.
    The result contains the key, a one-based ``version_no``, the state's fields, ``valid_from``,
    ``valid_to`` (null for the current version) and ``ended_by_delete``.
    """
    opens_version = col("after").isNotNull()
    closes_version = col("before").isNotNull()
    numbered_changes = with_running_aggregates(
        changes, sequencing, opened=RunningAggregate(F.sum, opens_version.cast("int"))
    )
    is_opening = col("is_opening")
    boundaries = numbered_changes.withColumn(
        "is_opening",
        explode(
            array_compact(array(when(opens_version, True), when(closes_version, False)))
        ),
    )
    version = col("opened") - (~is_opening & opens_version).cast("int")
    return (
        boundaries.groupBy(*sequencing.key, version.cast("int").alias("version_no"))
        .agg(
            F.max(when(is_opening, col("after"))).alias("state"),
            F.max(when(is_opening, col(time))).alias("valid_from"),
            F.max(when(~is_opening, col(time))).alias("valid_to"),
            bool_or(~opens_version).alias("ended_by_delete"),
        )
        .select(
            *sequencing.key,
            "version_no",
            "state.*",
            "valid_from",
            "valid_to",
            "ended_by_delete",
        )
    )


def compute_exact_percentiles(
    df: DataFrame, key: Sequence[str], value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute the row count ``n`` and exact percentiles ``p<p>`` of an integer column for each key.

    Uses the nearest-rank method: percentile p is the value at ascending rank ceil(p * n / 100).
    Per-block counts identify the blocks containing those ranks, and only those blocks are sorted.
    """
    counts = df.groupBy(*key, value).count().withColumn("_block", number_block(value))
    key_window = Window.partitionBy(*key)
    preceding_window = key_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = {
        percentile: expr(f"({percentile} * n + 99) div 100")
        for percentile in percentiles
    }
    target_blocks = (
        counts.groupBy(*key, "_block")
        .agg(F.sum("count").alias("inside"))
        .withColumn("n", F.sum("inside").over(key_window))
        .withColumn("below", coalesce(F.sum("inside").over(preceding_window), lit(0)))
        .where(
            exists(
                array(*ranks.values()),
                lambda rank: (rank - col("below")).between(1, col("inside")),
            )
        )
        .select(struct(*key, "_block").alias("_wanted"), "n", "below")
    )
    cumulative_count = col("below") + F.sum("count").over(
        Window.partitionBy("_wanted").orderBy(value)
    )
    return (
        counts.join(target_blocks, struct(*key, "_block") == col("_wanted"))
        .withColumn("reached", cumulative_count)
        .groupBy(*key, "n")
        .agg(
            *(
                F.min(when(col("reached") >= rank, col(value))).alias(f"p{percentile}")
                for percentile, rank in ranks.items()
            )
        )
    )
