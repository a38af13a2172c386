"""Deserialize Kafka messages into columns: framed Avro events and JSON CDC envelopes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, try_element_at
from pyspark.sql.avro.functions import from_avro
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from millrace.functions import wire
from millrace.functions.avro import avro_record
from millrace.functions.conversions import decode_utf8
from millrace.functions.jsons import (
    as_integer,
    parse_object,
    quote_decimals,
    unquote_decimals,
)
from millrace.operators.flatten import validate_unique_column_names
from millrace.schemas import CDC_PAYLOAD_SCHEMA, KAFKA_METADATA_SCHEMA
from millrace.sources.registry import TopicSchema

PERMISSIVE = "PERMISSIVE"
FAILFAST = "FAILFAST"
MODES = (PERMISSIVE, FAILFAST)

RECORD = "record"

# Read ts_ms as a variant so that a non-numeric value doesn't affect parsing of the other fields.
_ENVELOPE_PAYLOAD = StructType(
    [
        StructField(field.name, VariantType()) if field.name == "ts_ms" else field
        for field in CDC_PAYLOAD_SCHEMA
    ]
)
_ENVELOPE = StructType(
    [StructField("schema", StringType()), StructField("payload", _ENVELOPE_PAYLOAD)]
)


def _has_avro_module(spark: SparkSession) -> bool:
    jvm_utils = spark.sparkContext._jvm.org.apache.spark.util.Utils
    return jvm_utils.classIsLoadable("org.apache.spark.sql.avro.AvroDataToCatalyst")


def _decode_record(schema: str, fail_fast: bool = False) -> Column:
    return avro_record(
        wire.strip_header(col("value")), lit(0), {0: schema}, schema, fail_fast
    )


def with_record(messages: DataFrame, schema: str, mode: str = PERMISSIVE) -> DataFrame:
    """Add a ``record`` struct by decoding every message value with the given schema.

    The header is stripped without validation. Tombstones produce null fields. Corrupt values
    produce null fields in ``PERMISSIVE`` mode and fail the query in ``FAILFAST`` mode. Uses Spark's
    Avro module if it is installed.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {', '.join(MODES)}, not {mode!r}")
    if _has_avro_module(messages.sparkSession):
        record = from_avro(wire.strip_header(col("value")), schema, {"mode": mode})
    else:
        record = _decode_record(schema, fail_fast=mode == FAILFAST)
    return messages.withColumn(RECORD, record)


def is_decoding_failure(error: Exception) -> bool:
    """Return whether the error was caused by a corrupt message in ``FAILFAST`` mode."""
    return any(
        marker in str(error)
        for marker in ("Malformed Avro message", "MALFORMED_AVRO_MESSAGE")
    )


def is_corrupt(schema: str) -> Column:
    """Return whether a message has a non-null value that can't be decoded with the schema."""
    return col("value").isNotNull() & _decode_record(schema).isNull()


def with_writer_record(
    messages: DataFrame, topic_schemas: Sequence[TopicSchema], use_defaults: bool = True
) -> DataFrame:
    """Decode each message with the writer schema its header identifies, aligned to the last schema given.

    Adds the ``record`` struct, which is null if decoding fails, and ``writer_version``, which is
    null if the header is invalid or its schema ID isn't in ``topic_schemas``.
    """
    value = col("value")
    schemas_by_id = {
        topic_schema.schema_id: topic_schema.schema for topic_schema in topic_schemas
    }
    record = avro_record(
        wire.strip_header(value),
        wire.schema_id(value),
        schemas_by_id,
        target=topic_schemas[-1].schema,
        use_defaults=use_defaults,
    )
    versions_by_id = map_from_arrays(
        lit(list(schemas_by_id)).cast("array<bigint>"),
        lit([topic_schema.version for topic_schema in topic_schemas]),
    )
    writer_version = try_element_at(versions_by_id, wire.schema_id(value))
    return messages.withColumns({RECORD: record, "writer_version": writer_version})


def select_record_columns(decoded: DataFrame) -> DataFrame:
    """Select the Kafka metadata and record fields, dropping the raw message key and value."""
    validate_unique_column_names(
        [*KAFKA_METADATA_SCHEMA.names, *decoded.schema[RECORD].dataType.names]
    )
    return decoded.select(*KAFKA_METADATA_SCHEMA.names, f"{RECORD}.*")


def decode_events(
    messages: DataFrame, schema: str, mode: str = PERMISSIVE
) -> DataFrame:
    """Return one row per message with its Kafka metadata and decoded fields."""
    return select_record_columns(with_record(messages, schema, mode))


def decode_messages_as_text(messages: DataFrame) -> DataFrame:
    """Decode message keys and values as UTF-8 strings."""
    return messages.withColumns(
        {name: decode_utf8(col(name)) for name in ("key", "value")}
    )


def parse_cdc_envelopes(messages: DataFrame) -> DataFrame:
    """Decode CDC messages as text and extract the envelope's ``schema`` and payload fields into columns.

    Documents remain JSON strings. Tombstones and malformed messages are kept, with null fields.
    """
    string_columns = [
        name for name in ("schema", *CDC_PAYLOAD_SCHEMA.names) if name != "ts_ms"
    ]
    return (
        decode_messages_as_text(messages)
        .withColumn("envelope", quote_decimals(col("value")))
        .withColumn("envelope", parse_object(col("envelope"), _ENVELOPE))
        .select(
            "key",
            "value",
            *KAFKA_METADATA_SCHEMA.names,
            "envelope.schema",
            "envelope.payload.*",
        )
        .withColumns({name: unquote_decimals(col(name)) for name in string_columns})
        .withColumn("ts_ms", as_integer(col("ts_ms")))
    )
