"""Select one row per key according to a sort order.

These functions use aggregations rather than windows. Partial aggregation keeps one row per key in
each task before the shuffle, so hot keys do not cause skew. They also work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, max_by, min_by, struct

from millrace.functions.quoting import quote_identifier
from millrace.operators.joins import is_broadcastable, semi_join, anti_join
from millrace.session import materialize

Order = Sequence[Column | str]


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Order,
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_cols = ", ".join(
        quote_identifier(name) for name in df.columns if name not in key
    )
    selected_row = agg_fn(expr(f"struct({non_key_cols})"), struct(*order)).alias(
        "_chosen"
    )
    output_exprs = [
        quote_identifier(name) if name in key else f"_chosen.{quote_identifier(name)}"
        for name in df.columns
    ]
    return df.groupBy(*key).agg(selected_row).selectExpr(*output_exprs)


def get_max_rows(df: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Return the row with the maximum ``order`` values for each key. Nulls sort lowest."""
    return _select_row_per_key(df, key, order, max_by)


def get_min_rows(df: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Return the row with the minimum ``order`` values for each key. Nulls sort lowest."""
    return _select_row_per_key(df, key, order, min_by)


def get_max_wide_rows(
    df: DataFrame,
    key: Sequence[str],
    order: Order,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Like :func:`get_max_rows`, but optimized for stored or cached data with wide rows and mostly unique keys.

    Rows are counted per key first; if few keys have duplicates, only their rows are shuffled.
    ``materialize_fn`` materializes the duplicate keys so that their size is known.
    """
    duplicate_keys = materialize_fn(
        df.groupBy(*key).agg(count("*").alias("_rows")).where("_rows > 1").select(*key)
    )
    if not is_broadcastable(duplicate_keys):
        return get_max_rows(df, key, order)
    return anti_join(df, duplicate_keys, key).union(
        get_max_rows(semi_join(df, duplicate_keys, key), key, order)
    )
