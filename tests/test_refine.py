import json
from dataclasses import replace

import pytest
from millrace.operators.quality import profile_json_paths
from millrace.schemas import REFINED_TRANSACTION
from millrace.streaming.sinks import AVAILABLE_NOW
from millrace.tables.table import Table
from tests.builders import (
    RAW_FEED_SCHEMA,
    REFINED_SCHEMA,
    StreamInputDir,
    timestamp_at,
    make_df,
)
from tests.compare import assert_rows_equal

TABLE_NAME = REFINED_TRANSACTION.name


def make_raw_row(offset, client="acme", day=4, **fields):
    data = {"transaction": {"time": f"2024-03-{day:02}T23:30:00-01:00"}} | fields
    return {
        "partition": 0,
        "offset": offset,
        "clientId": client,
        "data": json.dumps(data),
    }


@pytest.fixture
def run(spark, lake, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "inbox", RAW_FEED_SCHEMA)

    def run_batch(job, *changes):
        input_dir.deliver(changes)
        job(lake, input_dir.stream(), trigger=AVAILABLE_NOW).awaitTermination()
        return lake.read(TABLE_NAME)

    return run_batch


def test_refined_schema_matches_export(spark, small_data_dir):
    exported_df = spark.read.parquet(f"{small_data_dir}/refined_transaction.parquet")
    assert exported_df.schema.simpleString() == REFINED_SCHEMA.simpleString()


def test_drift_report_classifies_double_overflow_as_number(spark):
    df = make_df(
        spark,
        "data string, time timestamp",
        [(f'{{"a":{n}}}', timestamp_at(0)) for n in ("1e400", "1e2", "1e3")],
    )
    assert_rows_equal(
        profile_json_paths(df.coalesce(1), "data", "time", ["a"]),
        [("a", "number", 3, timestamp_at(0), True)],
    )
