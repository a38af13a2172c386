"""Lookup of the Avro schemas registered for each topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from millrace.operators.joins import salted_join
from millrace.operators.ranking import get_max_rows

_VALUE_SUBJECT_SUFFIX = "-value"


@dataclass(frozen=True)
class TopicSchema:
    """One registered version of a topic's value schema; ``schema`` is Avro JSON."""

    schema_id: int
    version: int
    schema: str


@dataclass(frozen=True)
class SchemaRegistry:
    """A schema registry export with ``schema_id``, ``subject``, ``version`` and ``schema`` columns.

    A topic's value schemas are registered under the subject ``<topic>-value``.
    """

    schemas: DataFrame

    def versions(self, topic: str) -> list[TopicSchema]:
        """Return all versions of a topic's value schema, oldest first."""
        subject = topic + _VALUE_SUBJECT_SUFFIX
        rows = self.schemas.where(col("subject") == subject).collect()
        if not rows:
            raise LookupError(f"no schema is registered under the subject {subject}")
        versions = (TopicSchema(row.schema_id, row.version, row.schema) for row in rows)
        return sorted(versions, key=lambda schema: (schema.version, schema.schema_id))

    def latest(self, topic: str) -> TopicSchema:
        return self.versions(topic)[-1]

    def tag_latest(self, messages: DataFrame) -> DataFrame:
        """Add each message's ``subject`` and its latest ``version`` and ``schema_id`` (null if unregistered)."""
        versions = self.schemas.select("subject", "version", "schema_id")
        latest_versions = get_max_rows(versions, ["subject"], ["version", "schema_id"])
        with_subject = messages.withColumn(
            "subject", concat("topic", lit(_VALUE_SUBJECT_SUFFIX))
        )
        return salted_join(
            with_subject,
            latest_versions,
            ["subject"],
            "left",
            spread_by=["partition", "offset"],
        )
