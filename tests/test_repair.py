"""Test how repairs distribute work across tasks. All test data is synthetic."""

from pyspark.sql.functions import spark_partition_id

from millrace.jobs import repair
from millrace.schemas import RAW_TRANSACTION, REFINED_TRANSACTION
from millrace.tables.spec import TableSpec
from tests.builders import make_df, make_message
from tests.conftest import open_lake


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def test_repair_distributes_single_client_across_tasks(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    raw_table, refined_table = open_lake(session, tmp_path).create(
        [RAW_TRANSACTION, REFINED_TRANSACTION]
    )
    events = [
        make_message(offset, None) | {"clientId": "acme", "data": "{}"}
        for offset in range(100)
    ]
    raw_table.append(make_df(session, RAW_TRANSACTION.schema, events))
    monkeypatch.setattr(repair, "mend", lambda table, scope, expected_df: expected_df)
    counts = count_rows_per_partition(repair.repair_refined(raw_table, refined_table))
    assert sum(counts) == 100 and max(counts) < 70


def test_read_evenly_balances_skewed_file_sizes_across_tasks(spark, lake):
    client_expr = "if(id < 60000, id % 4, id) AS client"
    df = spark.range(60_020).selectExpr(
        "id", client_expr, "sha2(string(id), 256) AS data"
    )
    table = lake.table(TableSpec("raw.sale", df.schema, partition_by=("client",)))
    table.append(df)
    counts = count_rows_per_partition(table.read_evenly())
    assert (sum(counts), max(counts)) == (60_020, 15_000)
    assert table.read_evenly({("1",), ("60001",)}).count() == 15_001
