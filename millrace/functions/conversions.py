"""Strict casts from strings to typed values. Invalid input becomes null.

Spark's built-in casts are too lenient for producer data: they parse ``2024`` as a timestamp, ``1d``
as a number and ``y`` as true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8, regexp_replace, when
from pyspark.sql.types import BooleanType, DataType, FractionalType, TimestampType

_NUMBER_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
_TIMEZONE_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIMESTAMP_PATTERN = (
    rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_TIMEZONE_PATTERN})\z"
)
# A calendar date, with or without separators, plus an optional time (any precision) and UTC offset.
_ISO_8601_PATTERN = rf"\A(\d{{4}})(-?)(\d\d)\2(\d\d)(?:T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?({_TIMEZONE_PATTERN})?)?\z"


def to_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, assuming UTC if it has no offset."""
    reformatted = regexp_replace(text, _ISO_8601_PATTERN, r"$1-$3-$4T$5:$6:$7.$8\0$9")
    zero_filled = regexp_replace(reformatted, "(?<=[T:])(?=[:.])", "00")
    normalized = regexp_replace(zero_filled, r"\.\d+\z", "$0Z")
    return (
        when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_ISO_8601_PATTERN), normalized)
        .try_cast(TimestampType())
    )


def cast_text(text: Column, target_type: DataType) -> Column:
    """Cast a string to the target type, returning null if it is invalid."""
    if isinstance(target_type, TimestampType):
        return to_timestamp(text)
    if isinstance(target_type, BooleanType):
        return when(text.isin("true", "false"), text == "true")
    if isinstance(target_type, FractionalType):
        return when(text.rlike(_NUMBER_PATTERN), text).try_cast(target_type)
    return text.try_cast(target_type)


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(raw.cast("string"))


def is_non_empty(text: Column) -> Column:
    """Return whether a string is neither null nor empty."""
    return text.isNotNull() & (text != "")
