"""Builders for small test inputs. All clients, cards and payments are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.changes import CHANGE_FIELDS
from millrace.schemas import RAW_TRANSACTION, REFINED_TRANSACTION
from millrace.sources.files import stream_files

NOON = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
REFINED_SCHEMA = REFINED_TRANSACTION.schema
REFINED_FEED_SCHEMA = StructType([*REFINED_SCHEMA.fields, *CHANGE_FIELDS])
RAW_FEED_SCHEMA = StructType([*RAW_TRANSACTION.schema.fields, *CHANGE_FIELDS])


def timestamp_at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def make_message(
    offset: int, value: bytes | None, topic: str = "Transaction", **others: object
) -> dict:
    metadata = {
        "topic": topic,
        "partition": 0,
        "offset": offset,
        "timestamp": timestamp_at(offset),
        "timestampType": 0,
    }
    return metadata | {"value": value} | others


def make_payment(offset: int, seconds: float | None = 0, **others: object) -> dict:
    """Build a refined transaction ``seconds`` after noon; by default, an authorization of 10 for a fixed customer."""
    event_time = None if seconds is None else timestamp_at(seconds)
    return {
        "_kafka_partition": 0,
        "_kafka_offset": offset,
        "_kafka_timestamp": timestamp_at(1_000_000),
        "clientId": "acme",
        "clientCustomerId": "ann",
        "paymentSource_externalId": "card",
        "paymentStore_storeId": "store",
        "paymentStore_Merchant_id": "merchant",
        "transaction_id": f"payment{offset}",
        "transaction_eventId": f"event{offset}",
        "transaction_time": event_time,
        "transaction_date": event_time and event_time.date(),
        "transaction_state": "AUTHORIZED",
        "transaction_homeAmount": 10.0,
    } | others


def make_change(row: dict, change_type: str, version: int) -> dict:
    return row | {
        "_change_type": change_type,
        "_commit_version": version,
        "_commit_timestamp": timestamp_at(version),
    }


class StreamInputDir:
    """An input directory that feeds test rows to a streaming file source."""

    def __init__(self, spark: SparkSession, directory: Path, schema: StructType | str):
        self.spark = spark
        self.folder = directory
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        directory.mkdir()

    def deliver(self, rows: Iterable[dict | tuple]) -> None:
        staging_path = self.folder / "_arriving"
        pq.write_table(_to_arrow_table(self.schema, rows), staging_path)
        staging_path.rename(
            self.folder / f"{len(list(self.folder.iterdir())):03}.parquet"
        )

    def stream(self) -> DataFrame:
        return stream_files(self.spark, str(self.folder), self.schema)


def drop_last_checkpoint_commit(checkpoint: str) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    commits_dir = Path(urlparse(checkpoint).path) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def sum_subtree(node: JavaObject) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_subtree(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
