"""Queries that read and audit the topic log."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, md5, when

from millrace.functions import wire
from millrace.operators import topic_audits
from millrace.operators.decode import decode_messages_as_text, parse_cdc_envelopes
from millrace.plans.fragments import cdc_envelopes_sql
from millrace.schemas import CDC_PAYLOAD_SCHEMA, KAFKA_METADATA_SCHEMA
from millrace.sources.files import read_table, table_path
from millrace.sources.registry import SchemaRegistry
from millrace.sources.topics import EARLIEST_OFFSET, LATEST_OFFSET, ParquetTopicSource
from millrace.streaming.sinks import AVAILABLE_NOW, write_stream
from millrace.tables.lake import Lake

_MESSAGE_ID_COLUMNS = ("topic", "partition", "offset")


def topic_log(spark: SparkSession, data_dir: str) -> ParquetTopicSource:
    return ParquetTopicSource(spark, table_path(data_dir, "topic_log"))


def topic_schemas(spark: SparkSession, data_dir: str) -> SchemaRegistry:
    return SchemaRegistry(read_table(spark, data_dir, "topic_schemas"))


def _read_topics(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return topic_log(spark, data_dir).read(None).where(col("topic").isin(*topics))


def _fingerprint_messages(messages: DataFrame) -> DataFrame:
    return messages.select(
        *KAFKA_METADATA_SCHEMA.names,
        F.hex("key").alias("key_hex"),
        length("value").alias("value_bytes"),
        md5("value").alias("value_md5"),
    )


def topic_batch_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read the payment topic, returning each message's metadata, hex key, value size and MD5."""
    return _fingerprint_messages(topic_log(spark, data_dir).read("Transaction"))


def topic_stream_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment topic from the earliest offsets. The result matches :func:`topic_batch_read`."""
    lake = Lake.scratch(spark)
    table_name = "raw.fingerprint"
    messages = topic_log(spark, data_dir).follow(
        "Transaction", lake.checkpoint(table_name)
    )
    write_stream(
        _fingerprint_messages(messages), lake, table_name, trigger=AVAILABLE_NOW
    ).awaitTermination()
    return lake.read(table_name)


MESSAGE_FINGERPRINTS_SQL = """
SELECT topic, partition, "offset", timestamp, timestampType, hex(key) AS key_hex,
    octet_length(value)::INT AS value_bytes, md5(value) AS value_md5
FROM topic_log WHERE topic = 'Transaction'
"""


def topic_offset_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the payment topic with a different offset range for each partition.

    Even partitions skip the first quarter of their offsets, and partitions not divisible by three
    skip the last quarter.
    """
    source = topic_log(spark, data_dir)
    topic = "Transaction"
    start_offsets, end_offsets = {}, {}
    for summary in topic_audits.summarize_offsets(source.read(topic)).collect():
        first = summary.first_offset
        last = summary.next_offset - 1
        quarter = (last - first) // 4
        start_offsets[summary.partition] = (
            EARLIEST_OFFSET if summary.partition % 2 else first + quarter
        )
        end_offsets[summary.partition] = (
            last - quarter if summary.partition % 3 else LATEST_OFFSET
        )
    replayed = source.read(
        topic, json.dumps({topic: start_offsets}), json.dumps({topic: end_offsets})
    )
    return replayed.select(
        "partition", "offset", "timestamp", length("value").alias("value_bytes")
    )


OFFSET_RANGE_SQL = """
SELECT partition, "offset", timestamp, octet_length(value)::INT AS value_bytes
FROM (
    SELECT *, min("offset") OVER whole AS lo, max("offset") OVER whole AS hi
    FROM topic_log WHERE topic = 'Transaction' WINDOW whole AS (PARTITION BY partition))
WHERE (partition % 2 <> 0 OR "offset" >= lo + (hi - lo) // 4)
    AND (partition % 3 = 0 OR "offset" < hi - (hi - lo) // 4)
"""


def schema_resolve_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each message with the latest value schema registered for its topic, if any."""
    messages = topic_log(spark, data_dir).read(None).select(*_MESSAGE_ID_COLUMNS)
    return topic_schemas(spark, data_dir).tag_latest(messages)


LATEST_SCHEMAS_SQL = """
SELECT topic, partition, "offset", topic || '-value' AS subject, version, schema_id
FROM topic_log LEFT JOIN (
    SELECT subject AS registered, max(version) AS version, arg_max(schema_id, version) AS schema_id
    FROM topic_schemas GROUP BY subject) ON registered = topic || '-value'
"""


def wire_unframe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event message's header status and, if valid, its schema id, body size and body MD5."""
    value = col("value")
    body = when(wire.frame_status(value) == wire.OK, wire.strip_header(value))
    return _read_topics(spark, data_dir, "Transaction", "Receipt").select(
        *_MESSAGE_ID_COLUMNS,
        wire.frame_status(value).alias("status"),
        wire.schema_id(value).alias("schema_id"),
        length(body).alias("body_bytes"),
        md5(body).alias("body_md5"),
    )


FRAMES_SQL = """
SELECT topic, partition, "offset",
    CASE WHEN value IS NULL THEN 'tombstone' WHEN octet_length(value) < 5 THEN 'short'
        WHEN hex(value)[:2] <> '00' THEN 'bad_magic' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN ('0x' || hex(value)[3:10])::BIGINT END AS schema_id,
    CASE WHEN status = 'ok' THEN (octet_length(value) - 5)::INT END AS body_bytes,
    CASE WHEN status = 'ok' THEN md5(unhex(hex(value)[11:])) END AS body_md5
FROM topic_log WHERE topic IN ('Transaction', 'Receipt')
"""


def message_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CDC topics and decode message keys and values as text."""
    return decode_messages_as_text(
        _read_topics(spark, data_dir, "Client", "PaymentSource")
    )


MESSAGE_TEXTS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, * EXCLUDE (key, value)
FROM topic_log WHERE topic IN ('Client', 'PaymentSource')
"""


def cdc_envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the envelope of each CDC message. Fields are null for tombstones and truncated JSON."""
    changes = parse_cdc_envelopes(
        _read_topics(spark, data_dir, "Client", "PaymentSource")
    )
    return changes.select(*_MESSAGE_ID_COLUMNS, "schema", *CDC_PAYLOAD_SCHEMA.names)


ENVELOPES_SQL = f"""
SELECT * EXCLUDE (key, value, timestamp, timestampType)
FROM {cdc_envelopes_sql("topic IN ('Client', 'PaymentSource')")}
"""


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition, which indicate lost or compacted messages."""
    return topic_audits.find_offset_gaps(topic_log(spark, data_dir).read(None))


OFFSET_GAPS_SQL = """
SELECT topic, partition, lag("offset") OVER log + 1 AS gap_start, "offset" - 1 AS gap_end,
    gap_end - gap_start + 1 AS missing, lag(timestamp) OVER log AS time_before,
    timestamp AS time_after
FROM topic_log WINDOW log AS (PARTITION BY topic, partition ORDER BY "offset") QUALIFY missing > 0
"""


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume and partition skew per topic, for stream sizing and monitoring."""
    return topic_audits.compute_hourly_throughput(topic_log(spark, data_dir).read(None))


THROUGHPUT_SQL = """
SELECT topic, hour_start, sum(n)::BIGINT AS messages, sum(dead)::BIGINT AS tombstones,
    sum(size)::BIGINT AS total_bytes, count(*) AS active_partitions,
    first(partition ORDER BY n DESC, partition) AS busiest_partition,
    max(n) / sum(n) AS busiest_share
FROM (
    SELECT topic, to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour_start, partition,
        count(*) AS n, count(*) - count(value) AS dead,
        sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS size
    FROM topic_log GROUP BY ALL)
GROUP BY topic, hour_start
"""


def topic_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message per key, excluding tombstoned keys, for bootstrapping a table."""
    hashed_messages = (
        topic_log(spark, data_dir).read(None).withColumn("value", md5("value"))
    )
    return topic_audits.get_latest_per_key(hashed_messages).select(
        "topic",
        "partition",
        F.hex("key").alias("key_hex"),
        "offset",
        col("value").alias("value_md5"),
        "superseded",
    )


LATEST_PER_KEY_SQL = """
SELECT topic, partition, hex(key) AS key_hex, "offset", md5(value) AS value_md5,
    count(*) OVER same_key - 1 AS superseded
FROM topic_log WHERE key IS NOT NULL WINDOW same_key AS (PARTITION BY topic, partition, key)
QUALIFY "offset" = max("offset") OVER same_key AND value IS NOT NULL
"""
