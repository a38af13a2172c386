"""Streaming reader for catalog tables whose storage format has a native change feed.

The format's connector must be installed. For tables managed by this library, use
:class:`millrace.tables.feed.ChangeFeed`, which has the same starting options and output columns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.times import to_utc_datetime

LATEST = "latest"
STARTING_VERSION = "startingVersion"
STARTING_TIMESTAMP = "startingTimestamp"


def starting_options(
    version: int | str | None, timestamp: str | datetime | None
) -> dict[str, str]:
    """Validate a starting position and return it as reader options.

    Accepts a version (zero-based integer, numeric string or ``latest``), a timestamp, or neither.
    """
    if version is not None and timestamp is not None:
        raise ValueError("give a starting version or a starting timestamp, not both")
    if version is not None:
        return {STARTING_VERSION: LATEST if version == LATEST else str(int(version))}
    if timestamp is not None:
        return {STARTING_TIMESTAMP: str(to_utc_datetime(timestamp))}
    return {}


def stream_table_changes(
    spark: SparkSession,
    table_name: str,
    starting_version: int | str | None = None,
    starting_timestamp: str | datetime | None = None,
) -> DataFrame:
    """Stream a table's change feed using its storage format's connector."""
    options = starting_options(starting_version, starting_timestamp)
    return spark.readStream.options(readChangeFeed=True, **options).table(table_name)
