"""Topic sources backed by a Kafka broker or by a message log stored as Parquet.

Both sources return the same seven columns and accept the same offset bounds: ``earliest``, ``latest``,
or JSON offsets by topic and partition such as ``{"Transaction": {"0": 123, "1": -2}}``, where -2 means
earliest and -1 means latest. Starting offsets are inclusive and ending offsets are exclusive.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_element_at, when

from millrace.schemas import KAFKA_MESSAGE_SCHEMA
from millrace.sources.files import stream_files
from millrace.tables.locations import Location

EARLIEST = "earliest"
LATEST = "latest"
EARLIEST_OFFSET = -2
LATEST_OFFSET = -1

_MAX_OFFSET = 2**63 - 1


class TopicSource(Protocol):
    """Interface for reading topics. Pass ``None`` as the topic to read all topics."""

    def read(
        self,
        topic: str | None,
        starting_offsets: str = EARLIEST,
        ending_offsets: str = LATEST,
    ) -> DataFrame:
        """Read the messages in an offset range as a batch DataFrame."""

    def follow(
        self, topic: str | None, checkpoint: str, starting_offsets: str = EARLIEST
    ) -> DataFrame:
        """Stream messages from the given starting offsets.

        ``starting_offsets`` applies only to a new ``checkpoint``; restarts resume from the checkpoint.
        """


@dataclass(frozen=True)
class KafkaTopicSource:
    """A topic source that uses Spark's Kafka connector, which must be on the classpath.

    ``options`` are passed through to the connector; see :func:`sasl_plain_options` for credentials.
    Unless overridden, the consumer group prefix is derived from the topic name.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def connector_options(
        self, topic: str | None, starting_offsets: str
    ) -> dict[str, str]:
        subscription = (
            {"subscribePattern": "[^_].*"} if topic is None else {"subscribe": topic}
        )
        return {
            "groupIdPrefix": f"millrace-{topic or 'all'}",
            **self.options,
            **subscription,
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "startingOffsets": starting_offsets,
        }

    def read(
        self,
        topic: str | None,
        starting_offsets: str = EARLIEST,
        ending_offsets: str = LATEST,
    ) -> DataFrame:
        options = self.connector_options(topic, starting_offsets)
        return self.spark.read.load(
            format="kafka", endingOffsets=ending_offsets, **options
        )

    def follow(
        self, topic: str | None, checkpoint: str, starting_offsets: str = EARLIEST
    ) -> DataFrame:
        options = self.connector_options(topic, starting_offsets)
        return self.spark.readStream.load(format="kafka", **options)


def sasl_plain_options(username: str, password: str) -> dict[str, str]:
    """Return Kafka connector options for SASL/PLAIN authentication over TLS."""
    username, password = (
        json.dumps(credential, ensure_ascii=False)
        for credential in (username, password)
    )
    login_module = "org.apache.kafka.common.security.plain.PlainLoginModule"
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": f"{login_module} required username={username} password={password};",
    }


@dataclass(frozen=True)
class ParquetTopicSource:
    """A topic source backed by a single Parquet file or a directory that may receive new files.

    Partitions omitted from the JSON offsets are read in full. ``options`` are passed to Spark's
    file source; use ``maxBytesPerTrigger`` to limit the micro-batch size.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self,
        topic: str | None,
        starting_offsets: str = EARLIEST,
        ending_offsets: str = LATEST,
    ) -> DataFrame:
        messages = self.spark.read.schema(KAFKA_MESSAGE_SCHEMA).parquet(self.path)
        in_range = _is_within_bounds(
            starting_offsets, is_start=True
        ) & _is_within_bounds(ending_offsets, is_start=False)
        return _filter_by_topic(messages, topic).where(in_range)

    def follow(
        self, topic: str | None, checkpoint: str, starting_offsets: str = EARLIEST
    ) -> DataFrame:
        def resolve_offsets() -> str:
            if starting_offsets not in (EARLIEST, LATEST):
                return json.dumps(_parse_offset_bounds(starting_offsets))
            return (
                self.next_offsets(topic)
                if starting_offsets == LATEST
                else starting_offsets
            )

        initial_offsets = (
            Location(self.spark, checkpoint) / "start" / "offsets.json"
        ).remember(resolve_offsets)
        messages = stream_files(
            self.spark, self.path, KAFKA_MESSAGE_SCHEMA, **self.options
        )
        return _filter_by_topic(messages, topic).where(
            _is_within_bounds(initial_offsets, is_start=True)
        )

    def next_offsets(self, topic: str | None) -> str:
        """Return each partition's log end offset (last offset + 1) as JSON."""
        end_offsets = (
            self.read(topic).groupBy("topic", "partition").agg(F.max("offset") + 1)
        )
        offsets: dict[str, dict[int, int]] = {}
        for topic_name, partition, offset in end_offsets.collect():
            offsets.setdefault(topic_name, {})[partition] = offset
        return json.dumps(offsets)


def _filter_by_topic(messages: DataFrame, topic: str | None) -> DataFrame:
    messages = messages.select(*KAFKA_MESSAGE_SCHEMA.names)
    return messages if topic is None else messages.where(col("topic") == topic)


def _parse_offset_bounds(bounds: str) -> dict[str, dict[int, int]]:
    sentinels = {EARLIEST_OFFSET: -_MAX_OFFSET, LATEST_OFFSET: _MAX_OFFSET}
    try:
        return {
            topic: {
                int(partition): sentinels.get(int(offset), int(offset))
                for partition, offset in offsets.items()
            }
            for topic, offsets in json.loads(bounds).items()
            if offsets
        }
    except (ValueError, TypeError, AttributeError) as error:
        expected = f"{EARLIEST}, {LATEST} or JSON of offsets by topic and partition"
        raise ValueError(f"expected {expected}, got {bounds!r}") from error


def _is_within_bounds(bounds: str, is_start: bool) -> Column:
    """Build a predicate that checks each offset against its partition's inclusive start or exclusive end."""
    if bounds in (EARLIEST, LATEST):
        return lit(bounds == (EARLIEST if is_start else LATEST))
    compare, get_loosest_bound = (operator.ge, min) if is_start else (operator.lt, max)
    predicate = lit(True)
    for topic, offsets in _parse_offset_bounds(bounds).items():
        is_unbounded = (col("topic") != topic) | ~col("partition").isin(*offsets)
        entries = ", ".join(
            f"{partition}, {offset}L" for partition, offset in offsets.items()
        )
        partition_bound = when(
            col("topic") == topic, try_element_at(expr(f"map({entries})"), "partition")
        )
        predicate &= coalesce(compare(col("offset"), partition_bound), lit(True))
        # Redundant with the per-partition bound, but only a constant can be pushed down to the scan.
        predicate &= is_unbounded | compare(
            col("offset"), get_loosest_bound(offsets.values())
        )
    return predicate
