"""Flatten nested JSON into typed columns. None of these transformations require a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, posexplode_outer
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.conversions import cast_text
from millrace.functions.jsons import elements, parse_object
from millrace.functions.quoting import quoted_col, quote_identifier


def iter_leaf_paths(schema: StructType) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and data type of every non-struct field, in schema order."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                ((field.name, *path), data_type)
                for path, data_type in iter_leaf_paths(field.dataType)
            )
        else:
            yield (field.name,), field.dataType


def validate_unique_column_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` on duplicate column names, compared case-insensitively as in Spark."""
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"more than one column would be named {', '.join(duplicates)}")


def flatten_schema(schema: StructType, separator: str = "_") -> StructType:
    """Return a flat schema with one field per leaf, named by its path."""
    flat_schema = StructType(
        [
            StructField(separator.join(path), data_type)
            for path, data_type in iter_leaf_paths(schema)
        ]
    )
    validate_unique_column_names(flat_schema.names)
    return flat_schema


def prune_schema(
    schema: StructType, flat_names: Collection[str], prefix: str = ""
) -> StructType:
    """Prune a nested schema to the leaves in ``flat_names`` so that a parser can skip the other fields."""
    fields = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            child_schema = prune_schema(
                field.dataType, flat_names, f"{prefix}{field.name}_"
            )
            fields += (
                [StructField(field.name, child_schema)] if child_schema.fields else []
            )
        elif prefix + field.name in flat_names:
            fields.append(field)
    return StructType(fields)


def flatten_records(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Recursively flatten structs into ``parent_child`` columns and explode arrays. Maps are unchanged.

    Each array adds a zero-based position column, such as ``line_no`` for ``lines``; these column
    names are also returned. Rows with null or empty arrays are kept, with nulls. Sibling arrays
    produce a Cartesian product.
    """
    position_cols = []
    while True:
        leaves = zip(
            iter_leaf_paths(df.schema), flatten_schema(df.schema).names, strict=True
        )
        df = df.selectExpr(
            *(
                f"{'.'.join(map(quote_identifier, path))} AS {quote_identifier(name)}"
                for (path, _), name in leaves
            )
        )
        array_col = next(
            (
                field.name
                for field in df.schema
                if isinstance(field.dataType, ArrayType)
            ),
            None,
        )
        if array_col is None:
            return df, position_cols
        position_cols.append(f"{array_col.removesuffix('s')}_no")
        exploded = posexplode_outer(quoted_col(array_col)).alias(
            position_cols[-1], array_col
        )
        df = df.select(
            *(
                exploded if name == array_col else quoted_col(name)
                for name in df.columns
            )
        )


def _with_string_leaves(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return StringType()
    return StructType(
        [
            StructField(field.name, _with_string_leaves(field.dataType))
            for field in data_type
        ]
    )


def flatten_json(
    df: DataFrame, json_col: str, schema: StructType, separator: str = "_"
) -> DataFrame:
    """Replace a JSON column with one string column per schema leaf. Field names are case-sensitive.

    Leaves are parsed as strings so that one invalid value cannot null out the rest of the row; cast
    them with :func:`conform_to_schema`. Malformed JSON yields null for every leaf.
    """
    passthrough_cols = [name for name in df.columns if name != json_col]
    validate_unique_column_names(
        [*passthrough_cols, *flatten_schema(schema, separator).names]
    )
    leaf_exprs = [
        f"{'.'.join(map(quote_identifier, (json_col, *path)))} AS {quote_identifier(separator.join(path))}"
        for path, _ in iter_leaf_paths(schema)
    ]
    parsed_df = df.withColumn(
        json_col, parse_object(quoted_col(json_col), _with_string_leaves(schema))
    )
    return parsed_df.selectExpr(*map(quote_identifier, passthrough_cols), *leaf_exprs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the target schema.

    Missing columns, missing nested fields and values that fail to cast become null.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    casts, has_nested_mismatch = {}, False
    for field in schema:
        source_field = source_fields.get(field.name.lower())
        if source_field is None:
            casts[field.name] = lit(None).cast(field.dataType)
        elif source_field.dataType.simpleString() == field.dataType.simpleString():
            continue
        elif source_field.dataType == StringType():
            casts[field.name] = cast_text(quoted_col(source_field.name), field.dataType)
        elif isinstance(source_field.dataType, AtomicType):
            casts[field.name] = quoted_col(source_field.name).try_cast(field.dataType)
        else:
            has_nested_mismatch = True
    projected_df = df.withColumns(casts).selectExpr(
        *map(quote_identifier, schema.names)
    )
    return projected_df.to(schema.toNullable()) if has_nested_mismatch else projected_df


def explode_elements(
    df: DataFrame, array: Column, position_col: str, element_col: str
) -> DataFrame:
    """Explode a variant JSON array into one row per element, with its zero-based position.

    Rows with no elements are kept, with a null position and element.
    """
    return df.select(
        "*", posexplode_outer(elements(array)).alias(position_col, element_col)
    )
