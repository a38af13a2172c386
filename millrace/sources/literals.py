"""Small DataFrames built from literals in the query plan, so they need no Python worker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as job results, and a DDL schema string."""
    structs = [struct(*map(lit, row)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(array(*structs).cast(f"array<struct<{schema_ddl}>>"))
    )
