from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from millrace.streaming.sinks import AVAILABLE_NOW, COMPLETE, UPDATE, write_stream
from millrace.tables.spark_table import format_properties
from millrace.tables.spec import SchemaMismatchError, TableSpec
from tests.builders import StreamInputDir, timestamp_at, drop_last_checkpoint_commit
from tests.compare import assert_rows_equal

TABLE_NAME = "raw.result"


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "inbox", "word string, time timestamp")


def run_to_completion(stream, lake, **options):
    write_stream(
        stream, lake, TABLE_NAME, trigger=AVAILABLE_NOW, **options
    ).awaitTermination()


@pytest.mark.parametrize("compact_at", [50, 0])
@pytest.mark.parametrize("storage_format", ["parquet", "orc"])
def test_append_preserves_duplicates_and_batch_replay_is_idempotent(
    lake, inbox, tmp_path, storage_format, compact_at
):
    rows = [
        ("é 商", timestamp_at(0.000001)),
        ("é 商", timestamp_at(0.000001)),
        ("", None),
        (None, None),
    ]
    inbox.deliver(rows)
    run_to_completion(
        inbox.stream(), lake, storage_format=storage_format, compact_at=compact_at
    )
    drop_last_checkpoint_commit(lake.checkpoint(TABLE_NAME))
    inbox.deliver(rows)
    for _ in range(2):
        run_to_completion(
            inbox.stream(), lake, storage_format=storage_format, compact_at=compact_at
        )
    assert_rows_equal(lake.read(TABLE_NAME), rows * 2)
    assert {path.suffix for path in tmp_path.glob("lake/**/part-*")} == {
        f".{storage_format}"
    }
    assert (tmp_path / "lake/raw/result/rows/_spark_metadata").exists() == (
        compact_at == 0
    )


def test_cluster_table_format_uses_partitioning_location_and_native_change_feed(
    lake, inbox, tmp_path
):
    lake.table_format = "json"
    spec = TableSpec(
        TABLE_NAME, inbox.schema, ("word",), partition_by=("word",), change_feed=True
    )
    table = lake.table(spec)
    inbox.deliver([("a", timestamp_at(0))])
    run_to_completion(inbox.stream(), lake)
    assert_rows_equal(table.read(), [("a", timestamp_at(0))])
    assert [
        path.suffix for path in tmp_path.glob("lake/raw/result/rows/word=a/part-*")
    ] == [".json"]
    with patch("millrace.tables.lake.stream_table_changes") as mock_connector:
        assert lake.follow(TABLE_NAME, "refined.copy") is mock_connector.return_value
    assert (
        format_properties(replace(spec, storage_format="delta"))[
            "delta.enableChangeDataFeed"
        ]
        == "true"
    )

    loaded_table = lake.table(replace(spec, name="raw.loaded"))
    loaded_table.append(table.read().selectExpr("*", "1 AS gained"), "writer-0")
    assert_rows_equal(lake.read("raw.loaded"), [("a", timestamp_at(0), 1)])


def test_stream_compacts_small_files_without_duplicating_change_feed_rows(lake, inbox):
    for word in "ab":
        inbox.deliver([(word, None)])
        run_to_completion(
            inbox.stream(), lake, key=["word"], change_feed=True, compact_at=2
        )
    assert lake.open(TABLE_NAME).files().count() == 1
    assert_rows_equal(lake.read(TABLE_NAME), [("a", None), ("b", None)])
    assert lake.feed(TABLE_NAME).read().count() == 2


def test_new_stream_columns_require_schema_evolution(lake, inbox, tmp_path):
    inbox.deliver([("a", timestamp_at(0))])
    run_to_completion(inbox.stream().select("word"), lake)
    with pytest.raises(SchemaMismatchError, match="time"):
        run_to_completion(
            inbox.stream(),
            lake,
            checkpoint=str(tmp_path / "second"),
            merge_schema=False,
        )
    assert_rows_equal(lake.read(TABLE_NAME), [("a",)])
    run_to_completion(inbox.stream(), lake, checkpoint=str(tmp_path / "second"))
    assert_rows_equal(lake.read(TABLE_NAME), [("a", None), ("a", timestamp_at(0))])


def test_complete_mode_overwrites_table_and_preserves_state_on_replay(lake, inbox):
    for words in ("ab", "ac"):
        inbox.deliver([(word, None) for word in words])
        run_to_completion(
            inbox.stream().groupBy("word").count().where("count = 1"),
            lake,
            output_mode=COMPLETE,
        )
        drop_last_checkpoint_commit(lake.checkpoint(TABLE_NAME))
    assert_rows_equal(lake.read(TABLE_NAME), [("b", 1), ("c", 1)])


def test_upsert_rejects_stream_with_different_checkpoint(lake, inbox, tmp_path):
    inbox.deliver([("a", None)])
    counts_df = inbox.stream().groupBy("word").count()
    run_to_completion(counts_df, lake, output_mode=UPDATE, key=["word"])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_to_completion(
            counts_df,
            lake,
            output_mode=UPDATE,
            key=["word"],
            checkpoint=str(tmp_path / "second"),
        )


def test_running_stream_processes_new_input_and_can_be_stopped(lake, inbox):
    inbox.deliver([("a", None)])
    query = write_stream(inbox.stream(), lake, TABLE_NAME, trigger="50 milliseconds")
    try:
        query.processAllAvailable()
        inbox.deliver([("b", None)])
        # Wait twice: the first call can return based on a listing started before the new file was written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(lake.read(TABLE_NAME), [("a", None), ("b", None)])


@pytest.mark.parametrize("output_mode", [UPDATE, "upsert"])
def test_rejects_update_without_key_and_unknown_output_modes(lake, inbox, output_mode):
    with pytest.raises(ValueError, match="output mode"):
        run_to_completion(inbox.stream(), lake, output_mode=output_mode)
