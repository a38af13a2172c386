"""A table written by Spark's native writers, or by its format's connector if it has one."""

from __future__ import annotations

from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.quoting import quote_identifier
from millrace.operators.flatten import conform_to_schema
from millrace.tables.catalog import CatalogEntry
from millrace.tables.locations import Location
from millrace.tables.spec import TableSpec


def format_properties(spec: TableSpec) -> dict[str, str]:
    """Return the Delta Lake table properties for a spec's change feed and compaction settings."""
    properties = {
        "delta.enableChangeDataFeed": spec.change_feed,
        "delta.autoOptimize.optimizeWrite": spec.compact_at,
        "delta.autoOptimize.autoCompact": spec.compact_at,
    }
    return {
        name: "true"
        for name, value in properties.items()
        if value and spec.storage_format == "delta"
    }


class SparkTable:
    """An external table that bypasses this library's commit protocol; get one from ``Lake.table``.

    Transactional guarantees depend on the storage format. Streams write through Spark's table
    sink, and downstream consumers read the format's native change feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        catalog_name: str,
        table_dir: Location,
    ):
        self.spark = spark
        self.spec = spec
        self.folder = table_dir
        self._entry = CatalogEntry(spark, catalog_name, spec.partition_by)
        self._entry.declare(spec, table_dir / "rows", format_properties(spec))

    def read(self) -> DataFrame:
        """Read all rows, with the columns in their declared order."""
        self._entry.refresh()
        return self.spark.table(self._entry.name).selectExpr(
            *map(quote_identifier, self.spec.schema.names)
        )

    def read_evenly(self) -> DataFrame:
        """Read all rows. The storage format decides how files are distributed across tasks."""
        return self.read()

    def fit(self, df: DataFrame, merge_schema: bool = True) -> DataFrame:
        """Add any new columns to the table, then conform a batch or streaming DataFrame to the catalog schema."""
        spec = self.spec.accepting(df.schema, merge_schema)
        if spec != self.spec:
            self._entry.declare(spec, self.folder / "rows", format_properties(spec))
            spec.store(self.folder)
            self.spec = spec
        return conform_to_schema(df, self.spark.table(self._entry.name).schema)

    def append(
        self, df: DataFrame, write_id: str | None = None, merge_schema: bool = True
    ) -> None:
        """Append rows. A streaming write id is passed as transaction options so the format can skip replays."""
        writer_id, _, batch_id = (write_id or "").rpartition("-")
        txn_options = (
            {"txnAppId": writer_id, "txnVersion": batch_id} if writer_id else {}
        )
        self.fit(df, merge_schema).write.options(**txn_options).insertInto(
            self._entry.name
        )

    def restate(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self.fit(df).write.insertInto(self._entry.name, overwrite=True)

    def partitions_of(self, df: DataFrame) -> NoReturn:
        """Always raise. Merges, purges and repairs call this first and only support library-managed tables."""
        raise ValueError(
            f"{self.spec.name} is left to Spark; change its rows with its format's MERGE or DELETE"
        )
