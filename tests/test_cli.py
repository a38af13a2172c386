import shutil
import uuid

import pytest

from millrace.cli import main
from tests.compare import assert_rows_equal, read_table_rows
from tests.conftest import open_lake


@pytest.fixture
def run(spark, tmp_path, small_data_dir):
    """Return a CLI runner that starts each command with an empty catalog, as a new process would."""

    def run_command(command):
        prefix = f"test_{uuid.uuid4().hex[:8]}_"
        placeholders = {
            "log": f"--log={small_data_dir}/topic_log.parquet",
            "schemas": f"--schemas={small_data_dir}/topic_schemas.parquet",
            "cards": f"{small_data_dir}/payment_source_snapshots.parquet",
            "once": "--trigger=available-now",
            "prefix": prefix,
        }
        args = command.split() if isinstance(command, str) else command
        main(
            [
                f"--lake={tmp_path}/lake",
                f"--prefix={prefix}",
                *(arg.format(**placeholders) for arg in args),
            ],
            spark,
        )
        return open_lake(spark, tmp_path)

    return run_command


def test_lake_lifecycle_end_to_end(run, small_data_dir, tmp_path, capsys):
    run("create-tables")
    run("ingest --data_type event --topic_name Transaction {log} {schemas} {once}")
    run("ingest --data_type cdc --topic_name Client {log} {once}")
    run("replay-rejects --topic_name Transaction {schemas}")
    run("backfill --data_type cdc --topic_name Client {log}")
    run("refine --table_name transaction {once}")
    run("replicate client {once}")
    run("capture raw.card --key externalId --exports {cards}")
    run("rebuild curated.register_check curated.arrival_lag --card_exports {cards}")
    lake = run(
        "maintain curated.daily_total curated.payment_client curated.limit_alert --card_exports {cards} {once}"
    )

    topics = [
        message["topic"] for message in read_table_rows(small_data_dir, "topic_log")
    ]
    payment_count = lake.read("raw.transaction").count()
    assert payment_count + lake.read("raw.transaction_rejects").count() == topics.count(
        "Transaction"
    )
    assert lake.read("raw.cdc_client").count() == topics.count("Client")
    assert lake.read("curated.payment_client").count() == payment_count > 0

    run("repair --topic_name Transaction {log} {schemas}")
    assert (
        run("reconcile --topic_name Transaction {log} {schemas}")
        .read("curated.reconciliation")
        .isEmpty()
    )

    run("purge curated.daily_total raw.transaction refined.transaction")
    run("compact")
    capsys.readouterr()
    run("vacuum --retention_hours 0")
    unused_paths = capsys.readouterr().out.splitlines()
    assert unused_paths and all(
        path.startswith(f"file:{tmp_path}/lake/") for path in unused_paths
    )
    for path in unused_paths:
        shutil.rmtree(path.removeprefix("file:"))

    # After deleting the unused directories, existing streams resume and a new stream still reads every live row.
    run("refine --table_name transaction {once}")
    lake = run("maintain curated.daily_total curated.merchant_extreme {once}")
    live_row_count = lake.read("raw.transaction").count()
    assert_rows_equal(
        lake.read("curated.merchant_extreme").groupBy().sum("events"),
        [(live_row_count,)],
    )
    lake = run(
        [
            "sql",
            "SELECT sum(events) AS n FROM {prefix}curated.daily_total",
            "--save_as",
            "curated.answer",
        ]
    )
    assert_rows_equal(lake.read("curated.answer"), [(live_row_count,)])


def test_refine_command_supports_receipts(run):
    run("ingest --data_type event --topic_name Receipt {log} {schemas} {once}")
    lake = run("refine --table_name receipt {once}")
    expected = [
        (receipt.offset, receipt.total, receipt.attributes, line_no, line and line.sku)
        for receipt in lake.read("raw.receipt").collect()
        for line_no, line in [*enumerate(receipt.lines)] or [(None, None)]
    ]
    refined_df = (
        lake.feed("refined.receipt")
        .read()
        .select("_kafka_offset", "total", "attributes", "line_no", "lines_sku")
    )
    assert sorted(map(repr, map(tuple, refined_df.collect()))) == sorted(
        map(repr, expected)
    )


def test_rejects_unknown_data_type(run):
    with pytest.raises(SystemExit):
        run("ingest --data_type log --topic_name Client {log}")
