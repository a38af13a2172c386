"""Helpers for parsing JSON that may be truncated, mistyped or inconsistent with its declared schema."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    sha2,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

_CHECKSUM_FIELD = "_seal"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MAX_BRACKETS = 100
# A Unicode noncharacter, reserved for internal use by applications.
_DECIMAL_MARKER = "\ufdd0"
_DECIMAL_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?"
_BEFORE_DECIMAL_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+'


def eval_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once. Spark would re-evaluate it in each conditional branch."""
    return transform(array(expr), lambda value: func(value))[0]


def eval_pair_once(
    left: Column, right: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Like :func:`eval_once`, but for two expressions."""
    return zip_with(array(left), array(right), func)[0]


def _wrap_with_checksum(text: Column) -> Column:
    """Wrap the text and its checksum in a JSON array.

    Spark's parsers stop after the first value and would accept trailing garbage. The checksum is
    parsed as the second element only if the text is exactly one JSON value.
    """
    return concat(
        lit("["),
        text,
        lit(f',{{"{_CHECKSUM_FIELD}":'),
        xxhash64(text).cast("string"),
        lit("}]"),
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct, returning null if the text is malformed.

    A field with a mismatched type becomes null without affecting the others, and duplicate keys keep
    the last value. The struct has an extra checksum field, so select fields by name.
    """
    wrapped_schema = ArrayType(
        StructType([*schema.fields, StructField(_CHECKSUM_FIELD, LongType())])
    )
    parsed = from_json(_wrap_with_checksum(text), wrapped_schema, _STRICT_JSON_OPTIONS)
    return eval_pair_once(
        parsed,
        xxhash64(text),
        lambda pair, checksum: when(get(pair, 1)[_CHECKSUM_FIELD] == checksum, pair[0]),
    )


def quote_decimals(text: Column) -> Column:
    """Rewrite JSON decimals as marked strings so that :func:`parse_object` cannot round them to doubles."""
    quoted = regexp_replace(
        text,
        rf"\G({_BEFORE_DECIMAL_PATTERN})({_DECIMAL_PATTERN})(?=\s*[,\]}}])",
        f'$1"{_DECIMAL_MARKER}$2{_DECIMAL_MARKER}"',
    )
    return when(text.rlike(r"[:,\[]\s*-?\d++[.eE]"), quoted).otherwise(text)


def unquote_decimals(text: Column) -> Column:
    """Undo :func:`quote_decimals` in a field's text, restoring the original decimal literals."""
    restored = regexp_replace(
        text, f'"?{_DECIMAL_MARKER}({_DECIMAL_PATTERN}){_DECIMAL_MARKER}"?', "$1"
    )
    return when(text.contains(_DECIMAL_MARKER), restored).otherwise(text)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value. Spark only offers this as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_value(text: Column) -> Column:
    """Parse any JSON value into a variant, preserving field types. Return null if it is malformed."""
    allow_duplicate_keys(SparkSession.active())

    def unwrap_if_valid(pair: Column, checksum: Column) -> Column:
        checksum_matches = (
            try_variant_get(pair, f"$[1].{_CHECKSUM_FIELD}", "bigint") == checksum
        )
        return when(checksum_matches, try_variant_get(pair, "$[0]", "variant"))

    return eval_pair_once(
        try_parse_json(_wrap_with_checksum(text)), xxhash64(text), unwrap_if_valid
    )


def parse_document(text: Column) -> Column:
    """Parse a JSON object into a variant, returning null for malformed text and non-object values."""
    return parse_value(when(ltrim(text, lit(" \t\r\n")).startswith("{"), text))


def get_field(document: Column, *path: str) -> Column:
    """Return the variant at a path of case-sensitive field names, or null if it is missing."""
    json_path = "".join(f'["{name}"]' for name in path)
    return try_variant_get(document, f"${json_path}", "variant")


def elements(value: Column) -> Column:
    """Return a variant's elements, or null if it is not an array."""
    return value.try_cast("array<variant>")


def as_text(value: Column) -> Column:
    """Return a string variant's content, or the JSON text of any other non-null variant."""
    return value.try_cast("string")


def as_leaf_text(value: Column) -> Column:
    """Like :func:`as_text`, but return null for an object."""
    return when(~schema_of_variant(value).startswith("OBJECT"), as_text(value))


def as_scalar_text(value: Column) -> Column:
    """Like :func:`as_text`, but return null for an object or an array."""
    return when(~schema_of_variant(value).rlike("^(OBJECT|ARRAY)"), as_text(value))


def infer_json_schema(text: Column) -> Column:
    """Infer a JSON object's schema string, returning null for anything else.

    Spark cannot infer very deeply nested schemas, so text with too many brackets returns its hash instead.
    """
    bracket_count = regexp_count(text, lit(r"[{\[]"))
    return when(bracket_count > _MAX_BRACKETS, sha2(text, 256)).otherwise(
        schema_of_variant(parse_document(text))
    )


def has_only_schema_fields(text: Column, schema: StructType) -> Column:
    """Conservatively check that a JSON object has only the schema's fields, with scalars in non-struct fields."""

    def build_pattern(struct_type: StructType) -> str:
        nested_types = {
            field.name: field.dataType
            for field in struct_type
            if isinstance(field.dataType, StructType)
        }
        scalar_names = "|".join(
            re.escape(name) for name in struct_type.names if name not in nested_types
        )
        field_patterns = [rf"(?:{scalar_names}): [A-Z]++(?:\(\d+,\d+\))?"]
        field_patterns += [
            f"{re.escape(name)}: {build_pattern(nested_type)}"
            for name, nested_type in nested_types.items()
        ]
        return f"OBJECT<(?:(?:{'|'.join(field_patterns)})(?:, )?)*+>"

    return infer_json_schema(text).rlike(f"^{build_pattern(schema)}$")


def as_string(value: Column) -> Column:
    """Return a variant's content, or null if it is not a string."""
    return when(schema_of_variant(value) == "STRING", as_text(value))


def as_integer(value: Column, target: str = "bigint") -> Column:
    """Cast an integer variant to the target type, returning null for other types or on overflow."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast(target))


def as_number(value: Column, target: str = "double") -> Column:
    """Cast a numeric variant to the target type, returning null for other types or on overflow."""
    is_numeric = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_numeric, value.try_cast(target))


def to_lossless_json(value: Column) -> Column:
    """Serialize a struct to JSON losslessly, keeping microsecond precision in timestamps."""
    return to_json(
        value, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    )
