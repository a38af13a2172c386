"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 100_000
# Maximum number of hot keys to salt, which bounds the broadcast list (16 bytes per key). Any
# other key is joined unsalted and accounts for less than 1 / BUSIEST_KEYS of the rows.
BUSIEST_KEYS = 10_000


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for the DataFrame is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimated_bytes)) <= threshold


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
    condition: Column | None = None,
) -> DataFrame:
    right_aliases = {name: f"_other_{name}" for name in on}
    key_conditions = [
        col(name).eqNullSafe(col(alias)) if null_safe else col(name) == col(alias)
        for name, alias in right_aliases.items()
    ]
    conditions = key_conditions if condition is None else [*key_conditions, condition]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def semi_join(df: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``wanted``, using null-safe equality. Intended for keys that identify a row."""
    return _join(df, wanted.select(*key), key, "left_semi", null_safe=True)


def anti_join(df: DataFrame, excluded_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``excluded_df``; the complement of :func:`semi_join`."""
    return _join(df, excluded_df.select(*key), key, "left_anti", null_safe=True)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    condition: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension table of any size.

    If the dimension is within the session's broadcast threshold, broadcasting is left to Spark.
    Otherwise each hot key gets a number of salts proportional to its fact row count, and only
    the dimension rows for those keys are replicated.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: Fact columns that vary within a join key, such as a row ID. The salt is derived
            from their hash, so partitioning is deterministic across task retries.
        condition: An additional join condition on non-key columns.
        null_safe: Whether null keys match each other.
    """
    if is_broadcastable(dimension):
        return _join(facts, dimension, on, how, null_safe, condition)

    key_hash = xxhash64(*(col(name).cast("string") for name in on))
    hot_keys = (
        facts.groupBy(key_hash.alias("_hot"))
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .where(col("_salts") > 1)
        .orderBy(desc("_salts"), "_hot")
        .limit(BUSIEST_KEYS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys), key_hash == col("_hot"), "left")
        return joined_df.withColumn("_salt", salt).drop("_hot", "_salts")

    num_salts = coalesce("_salts", lit(1))
    facts = add_salt(facts, pmod(xxhash64(*spread_by), num_salts))
    dimension = add_salt(dimension, explode(sequence(lit(0), num_salts - 1)))
    return _join(facts, dimension, [*on, "_salt"], how, null_safe, condition).drop(
        "_salt"
    )
