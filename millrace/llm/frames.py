"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from millrace.session import materialize

# Keeps the broadcast hash table under about 32 MB, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 300_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is small enough.

    Broadcasting avoids shuffling the corpus texts in a join. Larger DataFrames get no hint.
    """
    df = materialize(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_rank(df: DataFrame, *sort_cols: Column) -> DataFrame:
    """Add a zero-based global ``rank`` without moving all rows into a single partition.

    Range partitions are sorted in parallel, and only their row counts and first ids are collected to the driver.
    """
    partitioned = materialize(
        materialize(df)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = {
        row[0]: row[1:]
        for row in partitioned.groupBy("_range")
        .agg(count("*"), F.min("_serial"))
        .collect()
    }
    offsets, preceding_rows = [], 0
    for partition_id in range(max(partition_stats, default=0) + 1):
        row_count, first_row_id = partition_stats.get(partition_id, (0, 0))
        offsets.append(preceding_rows - first_row_id)
        preceding_rows += row_count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return partitioned.withColumn("rank", col("_serial") + offset).drop(
        "_range", "_serial"
    )
