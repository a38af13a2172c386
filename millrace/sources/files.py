"""Batch and streaming readers for Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.tables.locations import Location

# By default Spark ignores files a week older than the newest one, which can skip restored or moved files.
_UNLIMITED_FILE_AGE = "100000000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an exported table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table as a streaming DataFrame."""
    return stream_files(
        spark, table_path(data_dir, name), read_table(spark, data_dir, name).schema
    )


def stream_files(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new files in a directory.

    Options such as ``maxBytesPerTrigger`` are passed to Spark's file source.
    """
    location = Location(spark, path)
    if location.is_file():
        # The file source only accepts directories and globs, so turn the file name into a glob.
        parent_dir, _, file_name = str(location).rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", _UNLIMITED_FILE_AGE)
        .options(**options)
        .parquet(path)
    )
