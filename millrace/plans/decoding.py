"""Plans that decode the Avro topics."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    count_if,
    lit,
    map_keys,
    try_element_at,
    when,
)

from millrace.functions.money import MONEY_TYPE
from millrace.operators.decode import (
    MODES,
    RECORD,
    decode_events,
    is_corrupt,
    is_decoding_failure,
    with_record,
    with_writer_record,
)
from millrace.plans.topics import topic_log, topic_schemas
from millrace.schemas import RAW_KEY
from millrace.sources.literals import create_literal_df


def _add_line_amount(so_far: Column, line: Column) -> Column:
    return (so_far + line["quantity"] * line["unitPrice"]).cast(MONEY_TYPE)


def avro_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode receipts with the latest schema and sum their line items. Corrupt messages decode to nulls."""
    schema = topic_schemas(spark, data_dir).latest("Receipt").schema
    return decode_events(topic_log(spark, data_dir).read("Receipt"), schema).select(
        *RAW_KEY,
        "clientId",
        "receiptLinkingKey",
        "issuedAt",
        "channel",
        "total",
        "taxRate",
        "paperless",
        array_size("lines").alias("line_count"),
        aggregate("lines", lit(0).cast(MONEY_TYPE), _add_line_amount).alias(
            "lines_total"
        ),
        try_element_at("attributes", lit("till")).alias("till"),
    )


def avro_decode_writer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each receipt with its writer schema and align it to the latest schema version."""
    versions = topic_schemas(spark, data_dir).versions("Receipt")
    record = col(RECORD)
    output_fields = (
        "clientId",
        "receiptLinkingKey",
        "issuedAt",
        "total",
        "taxRate",
        "paperless",
    )
    return with_writer_record(
        topic_log(spark, data_dir).read("Receipt"), versions
    ).select(
        *RAW_KEY,
        when(record.isNotNull(), col("writer_version")).alias("writer_version"),
        *(record[name].alias(name) for name in output_fields),
        array_size(record["lines"]).alias("line_count"),
        array_size(map_keys(record["attributes"])).alias("attribute_count"),
    )


def _get_decoding_outcome(messages: DataFrame, schema: str, mode: str) -> tuple:
    """Return whether decoding failed and, if it succeeded, the total and all-null row counts."""
    decoded = with_record(messages, schema, mode).select(f"{RECORD}.*")
    is_all_null = reduce(and_, (col(name).isNull() for name in decoded.columns))
    try:
        return False, *decoded.agg(count("*"), count_if(is_all_null)).first()
    except Exception as error:
        if not is_decoding_failure(error):
            raise
        return True, None, None


def decode_error_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the decoding modes on the payment topic, with and without its corrupt messages."""
    schema = topic_schemas(spark, data_dir).latest("Transaction").schema
    messages = topic_log(spark, data_dir).read("Transaction")
    inputs = {"all": messages, "clean": messages.where(~is_corrupt(schema))}
    outcomes = [
        (name, mode, *_get_decoding_outcome(df, schema, mode))
        for name, df in inputs.items()
        for mode in MODES
    ]
    output_schema = "input_name string, mode string, failed boolean, row_count bigint, null_rows bigint"
    return create_literal_df(spark, outcomes, output_schema)
