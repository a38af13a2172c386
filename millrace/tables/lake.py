"""The data lake's three zones, each backed by a storage directory and a catalog database."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.quoting import quote_literal, quote_identifier
from millrace.session import new_scratch_dir, apply_table_tuning
from millrace.sources.table_changes import stream_table_changes
from millrace.tables.catalog import describe
from millrace.tables.feed import ChangeFeed
from millrace.tables.keyed import KeyedTable
from millrace.tables.locations import Location
from millrace.tables.spark_table import SparkTable
from millrace.tables.spec import FILE_FORMATS, TableSpec
from millrace.tables.table import Table

ZONES = ("raw", "refined", "curated")


def _split(name: str) -> tuple[str, str]:
    zone, _, table = name.lower().partition(".")
    if zone not in ZONES or not re.fullmatch(r"[a-z0-9]\w*", table, re.ASCII):
        raise ValueError(
            f"{name!r} is not zone.table with a zone out of {', '.join(ZONES)}"
        )
    return zone, table


class Lake:
    """A data lake whose tables are addressed as ``zone.table``.

    Args:
        spark: The Spark session.
        root: The parent directory of the zones, or a path template containing ``{zone}``, such as
            ``gs://example-{zone}``, to give each zone its own bucket.
        prefix: Prefix for the zones' database names, so that several lakes can share a catalog.
        table_format: The format for new non-upsert tables that would otherwise be Parquet.
            A format installed on the cluster, such as ``delta``, is managed by its connector.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        table_format: str = "parquet",
    ):
        apply_table_tuning(spark)
        self.spark = spark
        self.prefix = prefix
        self.table_format = table_format
        path_template = root if "{zone}" in root else f"{root.rstrip('/')}/{{zone}}"
        self._zones = {
            zone: Location(spark, path_template.replace("{zone}", zone))
            for zone in ZONES
        }

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared directory, with unique database names."""
        return cls(
            spark, new_scratch_dir(spark, "lake"), f"scratch_{uuid.uuid4().hex[:12]}_"
        )

    def catalog_name(self, name: str) -> str:
        zone, table = _split(name)
        return f"{self.prefix}{zone}.{quote_identifier(table)}"

    def folder(self, name: str) -> Location:
        zone, table = _split(name)
        return self._zones[zone] / table

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a table's streaming writer, colocated so the two stay in sync."""
        return str(self.folder(name) / "checkpoint")

    def create_zone(self, zone: str) -> None:
        location = quote_literal(str(self._zones[zone]))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{zone} LOCATION {location}"
        )

    def create(self, specs: Sequence[TableSpec]) -> list[Table]:
        """Create the zones and then the given tables, skipping any that already exist."""
        for zone in ZONES:
            self.create_zone(zone)
        return [self.table(spec) for spec in specs]

    def describe(self, name: str) -> tuple[StructType, list[str]]:
        """Return a table's schema and partition column names from the catalog."""
        catalog_name = self.catalog_name(name)
        partition_columns = describe(self.spark, catalog_name).get(
            "partition_columns", []
        )
        return self.spark.table(catalog_name).schema, partition_columns

    def table(self, spec: TableSpec) -> Table | SparkTable:
        """Open a table for writing, creating it if needed. An existing table keeps its stored spec."""
        if spec.upserted:
            raise ValueError(f"{spec.name} is written by its own stream alone")
        storage_format = (
            self.table_format
            if spec.storage_format == "parquet"
            else spec.storage_format
        )
        is_connector_managed = spec.left_to_spark or storage_format not in FILE_FORMATS
        spec = replace(
            spec, storage_format=storage_format, left_to_spark=is_connector_managed
        )
        table = self._attached(self._declared(spec))
        if isinstance(table, Table):
            table.finish_pending()
        return table

    def save(self, name: str, df: DataFrame) -> Table:
        """Overwrite a table with the given rows, creating it if needed."""
        table = self.table(TableSpec(name, df.schema))
        table.restate(df)
        return table

    def keyed(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str],
        change_feed: bool = False,
        sorted_by: str | None = None,
        retracted_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Open a table for streaming upserts, creating it if needed and adding any missing columns."""
        spec = TableSpec(
            name,
            schema.toNullable(),
            tuple(key),
            change_feed=change_feed,
            upserted=True,
            sorted_by=sorted_by,
            retracted_by=tuple(retracted_by),
        )
        stored_spec = self._declared(spec)
        if (evolved_spec := stored_spec.accepting(schema)) != stored_spec:
            evolved_spec.store(self.folder(name))
        return self._attached(evolved_spec)

    def open(self, name: str) -> Table | KeyedTable | SparkTable:
        """Open an existing table of any type for writing."""
        spec = self.spec(name)
        return self._attached(spec) if spec.upserted else self.table(spec)

    def spec(self, name: str) -> TableSpec:
        spec = TableSpec.stored(self.folder(name))
        if spec is None:
            raise LookupError(f"there is no table {name}")
        return spec

    def names(self) -> list[str]:
        """List the names of all stored tables, grouped by zone."""
        return [
            f"{zone}.{path.partition('/')[0]}"
            for zone in ZONES
            for path in self._zones[zone].find("*/definitions")
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table's current rows."""
        spec = self.spec(name)
        catalog_name = self.catalog_name(name)
        if spec.upserted or not self.spark.catalog.tableExists(catalog_name):
            return self._attached(spec).read()
        self.spark.catalog.refreshTable(catalog_name)
        return self.spark.table(catalog_name).selectExpr(
            *map(quote_identifier, spec.schema.names)
        )

    def read_latest(self, name: str) -> DataFrame:
        """Like :meth:`read`, but first sync any commits from a writer that uses a different catalog."""
        self._attached(self.spec(name))
        return self.read(name)

    def feed(self, name: str) -> ChangeFeed:
        """Return a table's change feed, which can be consumed while the table's writer is running."""
        return ChangeFeed.of_table(self.spark, self.spec(name), self.folder(name))

    def follow(self, source: str, target: str) -> DataFrame:
        """Stream all changes to ``source``, from its first version, for the query that writes ``target``."""
        if self.spec(source).left_to_spark:
            return stream_table_changes(
                self.spark, self.catalog_name(source), starting_version=0
            )
        return self.feed(source).follow(self.checkpoint(target), starting_version=0)

    def unused_folders(self, name: str) -> list[str]:
        """List a table's unreferenced directories, for storage cleanup to remove.

        An in-flight query or a lagging change feed consumer may still be reading them.
        """
        spec = self.spec(name)
        table_dir = self.folder(name)
        if spec.left_to_spark:
            return []
        unused_dirs = (
            KeyedTable.unused_folders(table_dir)
            if spec.upserted
            else Table.unused_folders(spec, table_dir)
        )
        if spec.change_feed:
            unused_dirs += self.feed(name).unused_folders()
        return [str(location) for location in unused_dirs]

    def sql(
        self, statement: str, parquet_paths: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Run SQL against the stored tables and any Parquet paths, which are exposed as ``zone.name`` views.

        The views exist only while the statement is analyzed, and no data is copied.
        """
        for name in self.names():
            if self.spark.catalog.tableExists(self.catalog_name(name)):
                self.spark.catalog.refreshTable(self.catalog_name(name))
            elif isinstance(table := self._attached(self.spec(name)), KeyedTable):
                table.register()
        created_views = []
        try:
            for name, path in (parquet_paths or {}).items():
                self.create_zone(_split(name)[0])
                view = self.catalog_name(name)
                self.spark.sql(
                    f"CREATE VIEW {view} AS SELECT * FROM parquet.{quote_identifier(path)}"
                )
                created_views.append(view)
            return self.spark.sql(statement)
        finally:
            for view in created_views:
                self.spark.sql(f"DROP VIEW {view}")

    def _declared(self, spec: TableSpec) -> TableSpec:
        stored_spec = TableSpec.stored(self.folder(spec.name))
        if stored_spec is None:
            spec.store(self.folder(spec.name))
        elif stored_spec.upserted != spec.upserted or (
            spec.upserted and stored_spec.key != spec.key
        ):
            raise ValueError(
                f"{spec.name} already exists as another kind of table or with another key"
            )
        return stored_spec or spec

    def _attached(self, spec: TableSpec) -> Table | KeyedTable | SparkTable:
        self.create_zone(_split(spec.name)[0])
        table_cls = (
            KeyedTable if spec.upserted else SparkTable if spec.left_to_spark else Table
        )
        return table_cls(
            self.spark, spec, self.catalog_name(spec.name), self.folder(spec.name)
        )
