"""Text and array column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    concat,
    decode,
    encode,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from millrace.functions.jsons import eval_once


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing nulls with an empty string."""
    return make_valid_utf8(coalesce("text", lit("")))


def row_key() -> Column:
    """Build a key that identifies a document even if its ID is null or not unique. Duplicate rows share a key."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regex, scanning left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using ``combine``.

    The stride doubles at each step (Hillis-Steele). Appending one result at a time would copy the
    array for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return eval_once(
        values,
        lambda array: aggregate(
            index_range(ceil(log2(size(array) + 1))), array, scan_step
        ),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return regex matches as structs of ``start``, ``end`` (exclusive) and ``value``, with offsets in code points."""

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value)),
            lambda a, b: a + b,
        )
        return zip_with(
            matches,
            ends,
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    empty_spans = F.array().cast("array<struct<start: int, end: int, value: string>>")
    return eval_once(
        find_matches(text, pattern),
        lambda matches: when(size(matches) > 0, to_spans(matches)).otherwise(
            empty_spans
        ),
    )


def encode_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 for :func:`slice_fixed_width`.

    Calling ``substring`` on the original string would rescan it for every slice.
    """
    return encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Extract the code points in ``[start, end)`` from text encoded by :func:`encode_fixed_width`."""
    byte_order_mark = lit(b"\x00\x00\xfe\xff")
    return decode(
        concat(byte_order_mark, substring(encoded, 4 * start + 1, 4 * (end - start))),
        "UTF-32",
    )
