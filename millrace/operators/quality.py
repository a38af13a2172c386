"""Data quality checks, profiling and freshness metrics for the data lake zones."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    first,
    inline,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    transform,
    translate,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.functions.conversions import cast_text
from millrace.functions.jsons import infer_json_schema
from millrace.functions.leaves import json_leaves
from millrace.functions.money import is_finite
from millrace.functions.quoting import quoted_col
from millrace.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    utc_date,
)
from millrace.operators.changes import COMMIT_TIME, COMMIT_VERSION, is_insert
from millrace.operators.events import in_state
from millrace.operators.flatten import flatten_schema, flatten_json, prune_schema
from millrace.operators.ordered import compute_exact_percentiles
from millrace.schemas import REFINED_KEY, TRANSACTION_STATES
from millrace.session import materialize
from millrace.sources.literals import create_literal_df

MAX_EVENT_AGE_DAYS = 365


def payment_rules() -> dict[str, Column]:
    """Return the conditions a valid refined payment row must satisfy, keyed by violation name."""
    transaction_client_id = col("transaction_clientId")
    amount = col("transaction_homeAmount")
    age_micros = micros_between("transaction_time", "_kafka_timestamp")
    return {
        "no_id": col("transaction_id").isNotNull()
        & col("transaction_eventId").isNotNull(),
        "client_mismatch": transaction_client_id.isNull()
        | (transaction_client_id == col("clientId")),
        "bad_time": age_micros.between(0, MAX_EVENT_AGE_DAYS * DAY * MICROS_PER_SECOND),
        "bad_amount": is_finite(amount) & (amount >= 0),
        "bad_state": in_state(*TRANSACTION_STATES),
    }


def failed_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the rules that evaluate to false or null for a row."""
    return concat_ws(
        ",", *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )


def _comparable_text(field: StructField) -> Column:
    """Cast a column to canonical strings that are equal if and only if the original values are equal."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        value = when(value == 0, 0.0).otherwise(value)
    return value.cast("string")


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute null and exact distinct counts per column, plus empty count and maximum length for strings.

    A single scan unpivots the table into (column, value) pairs, which are partially aggregated
    before the shuffle. This avoids work that is quadratic in the number of columns.
    """
    value = col("value")
    cells = array(*map(_comparable_text, rows.schema))
    column_metadata = [
        (i, f.name, f.dataType == StringType()) for i, f in enumerate(rows.schema)
    ]
    columns_df = create_literal_df(
        rows.sparkSession,
        column_metadata,
        "index int, column_name string, is_text boolean",
    )
    stats_df = (
        rows.select(posexplode(cells).alias("index", "value"))
        .groupBy("index", "value")
        .count()
        .groupBy("index")
        .agg(
            F.sum(when(value.isNull(), col("count"))).alias("nulls"),
            count(value).alias("values"),
            F.sum(when(value == "", col("count"))).alias("empties"),
            F.max(length(value)).alias("longest"),
        )
    )
    return columns_df.join(stats_df, "index", "left").select(
        "column_name",
        (col("index") + 1).alias("ordinal"),
        zeroifnull("nulls").alias("null_count"),
        zeroifnull("values").alias("distinct_count"),
        when(col("is_text"), zeroifnull("empties")).alias("empty_count"),
        when(col("is_text"), col("longest")).alias("max_length"),
    )


def profile_json_paths(
    rows: DataFrame, json_col: str, time_col: str, mapped_cols: Collection[str]
) -> DataFrame:
    """Report the leaf paths and types observed in a JSON column, and whether each maps to a column.

    Documents are first grouped by inferred schema, so only one document per schema is traversed.
    """
    schemas_df = (
        rows.groupBy(infer_json_schema(quoted_col(json_col)).alias("shape"))
        .agg(
            count("*").alias("rows"),
            F.min(time_col).alias("seen"),
            first(quoted_col(json_col)).alias("example"),
        )
        .select("rows", "seen", json_leaves(col("example")).alias("leaves"))
    )
    typed_paths = transform(
        "leaves",
        lambda leaf: struct(
            array_join(leaf["path"], ".").alias("path"),
            leaf["json_type"].alias("json_type"),
        ),
    )
    return (
        schemas_df.select("rows", "seen", inline(array_distinct(typed_paths)))
        .groupBy("path", "json_type")
        .agg(F.sum("rows").alias("row_count"), F.min("seen").alias("first_seen"))
        .withColumn("mapped", translate("path", ".", "_").isin(*mapped_cols))
    )


def count_conversion_outcomes(
    rows: DataFrame, json_col: str, schema: StructType, group_col: str
) -> DataFrame:
    """Count missing values, successful casts and failed casts per group and non-string leaf of a JSON column."""
    typed_fields = [
        field for field in flatten_schema(schema) if field.dataType != StringType()
    ]

    def count_outcomes(field: StructField) -> Column:
        non_null_count = count(quoted_col(field.name))
        converted_count = count(cast_text(quoted_col(field.name), field.dataType))
        return struct(
            lit(field.name).alias("column_name"),
            (count("*") - non_null_count).alias("missing"),
            converted_count.alias("converted"),
            (non_null_count - converted_count).alias("failed"),
        )

    flattened_df = flatten_json(
        rows.select(group_col, json_col),
        json_col,
        prune_schema(schema, [field.name for field in typed_fields]),
    )
    counts = flattened_df.groupBy(group_col).agg(
        array(*map(count_outcomes, typed_fields)).alias("outcomes")
    )
    return counts.select(group_col, inline("outcomes"))


def compute_ingestion_latency(refined_changes: DataFrame) -> DataFrame:
    """Compute exact daily latency percentiles, in seconds, from Kafka to the raw and refined tables."""
    sent_at = col("_kafka_timestamp")
    latency_cols = {
        "message_date": utc_date(sent_at),
        "raw": micros_between(sent_at, "_raw_commit_timestamp"),
        "total": micros_between(sent_at, COMMIT_TIME),
    }
    first_inserts = materialize(
        refined_changes.where(is_insert())
        .groupBy(*REFINED_KEY)
        .agg(
            *(
                min_by(value, COMMIT_VERSION).alias(name)
                for name, value in latency_cols.items()
            )
        )
    )
    latencies = first_inserts.unpivot("message_date", ["raw", "total"], "stage", "lag")
    percentiles = (
        compute_exact_percentiles(latencies, ["message_date", "stage"], "lag", [50, 99])
        .groupBy("message_date")
        .pivot("stage", ["raw", "total"])
        .agg(
            *(
                F.max(col(name) / MICROS_PER_SECOND).alias(name)
                for name in ("p50", "p99")
            )
        )
    )
    totals = first_inserts.groupBy("message_date").agg(
        count("*").alias("messages"),
        (F.max("total") / MICROS_PER_SECOND).alias("total_max"),
        count_if(col("total") > MINUTE * MICROS_PER_SECOND).alias("over_minute"),
    )
    return totals.join(percentiles, "message_date").select(
        "message_date", "messages", *percentiles.columns[1:], "total_max", "over_minute"
    )
