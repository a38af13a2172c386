"""Event message wire format: a zero magic byte, a four-byte big-endian schema id, then the payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, length, lit, substr, substring, when

HEADER_BYTES = 5
OK = "ok"


def frame_status(value: Column) -> Column:
    """Return ``ok`` for a valid header, otherwise ``tombstone``, ``short`` or ``bad_magic``."""
    return (
        when(value.isNull(), "tombstone")
        .when(length(value) < HEADER_BYTES, "short")
        .when(substring(value, 1, 1) != lit(b"\x00"), "bad_magic")
        .otherwise(OK)
    )


def schema_id(value: Column) -> Column:
    """Return the unsigned schema id from the header, or null if the header is invalid."""
    parsed_id = conv(F.hex(substring(value, 2, HEADER_BYTES - 1)), 16, 10).cast(
        "bigint"
    )
    return when(frame_status(value) == OK, parsed_id)


def strip_header(value: Column) -> Column:
    """Return the payload bytes without validating the header."""
    return substr(value, lit(HEADER_BYTES + 1))
