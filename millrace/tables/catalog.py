"""DDL for registering a table's directories as an external table.

Partitions are named by their Hive-style path, such as ``clientId=a/transaction_date=2024-04-01``.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from millrace.functions.quoting import quote_literal, quote_identifier
from millrace.tables.locations import Location
from millrace.tables.spec import SchemaMismatchError, TableSpec

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 1000
_PARALLEL_STATEMENTS = 8


def parse_partition_values(partition: str) -> tuple[str | None, ...]:
    """Parse a partition name into its string values, with None for the Hive default partition."""
    encoded_values = (segment.partition("=")[2] for segment in partition.split("/"))
    return tuple(
        None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for value in encoded_values
    )


def describe(spark: SparkSession, name: str) -> dict:
    """Return the catalog metadata for a table or view."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


def _chunk_clauses(clauses: list[str]) -> Iterator[list[str]]:
    for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
        yield clauses[start : start + _PARTITIONS_PER_STATEMENT]


class CatalogEntry:
    """An external table in the catalog. All operations are metadata-only."""

    def __init__(self, spark: SparkSession, name: str, partition_by: tuple[str, ...]):
        self._spark = spark
        self.name = name
        self._partition_by = partition_by

    def root(self) -> str | None:
        """Return the table's location, or None if the table is not registered."""
        if not self._spark.catalog.tableExists(self.name):
            return None
        return describe(self._spark, self.name).get("location", "")

    def declare(
        self,
        spec: TableSpec,
        root: Location,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create the table if it doesn't exist; otherwise add any missing columns and nested fields."""
        substitution_enabled = (
            self._spark.conf.get("spark.sql.variable.substitute") == "true"
        )
        if substitution_enabled and any("${" in name for name in spec.schema.names):
            raise SchemaMismatchError(
                "a column with ${ in its name needs spark.sql.variable.substitute off"
            )
        fields = [
            StructField(field.name, field.dataType, field.name not in spec.required)
            for field in spec.schema.toNullable()
        ]
        if self._spark.catalog.tableExists(self.name):
            existing_types = dict(self._spark.table(self.name).dtypes)
            changed_fields = [
                field
                for field in fields
                if existing_types.get(field.name) != field.dataType.simpleString()
            ]
            if not any(field.name in existing_types for field in changed_fields):
                if changed_fields:
                    self._alter(f"ADD COLUMNS ({StructType(changed_fields).toDDL()})")
                return
            # DDL can't widen a nested type, so recreate the table. It is external, so its files are kept.
            self._spark.sql(f"DROP TABLE {self.name}")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quote_identifier, spec.partition_by))})"
            if spec.partition_by
            else ""
        )
        properties_sql = ", ".join(
            f"{quote_literal(name)} = {quote_literal(value)}"
            for name, value in (properties or {}).items()
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({StructType(fields).toDDL()}) "
            f"USING {spec.storage_format} {partition_clause} LOCATION {quote_literal(str(root))}"
            + (properties_sql and f" TBLPROPERTIES ({properties_sql})")
        )

    def partitions(self) -> list[str]:
        return [
            row.partition
            for row in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def add_partitions(self, locations: Mapping[str, Location]) -> None:
        """Register partitions, skipping those already in the catalog."""
        clauses = [
            f"{self._clause(name)} LOCATION {quote_literal(str(path))}"
            for name, path in locations.items()
        ]
        for chunk in _chunk_clauses(clauses):
            self._alter(f"ADD IF NOT EXISTS {' '.join(chunk)}")

    def repoint_partitions(self, locations: Mapping[str, Location]) -> None:
        """Update partition locations, atomically per partition."""
        clauses = [
            f"{self._clause(name)} SET LOCATION {quote_literal(str(path))}"
            for name, path in locations.items()
        ]
        with ThreadPoolExecutor(_PARALLEL_STATEMENTS) as pool:
            list(pool.map(self._alter, clauses))

    def drop_partitions(self, names: Iterable[str]) -> None:
        for chunk in _chunk_clauses([self._clause(name) for name in names]):
            self._alter(f"DROP IF EXISTS {', '.join(chunk)}")

    def repoint(self, root: Location) -> None:
        self._alter(f"SET LOCATION {quote_literal(str(root))}")

    def refresh(self) -> None:
        self._spark.catalog.refreshTable(self.name)

    def _clause(self, partition: str) -> str:
        pairs = zip(self._partition_by, parse_partition_values(partition), strict=True)
        return f"PARTITION ({', '.join(f'{quote_identifier(c)} = {quote_literal(v)}' for c, v in pairs)})"

    def _alter(self, clause: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.name} {clause}")
