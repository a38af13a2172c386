from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, when

from millrace.jobs.upkeep import purge
from millrace.tables.locations import Location
from millrace.tables.spec import TableSpec
from tests.builders import make_df
from tests.compare import assert_rows_equal


@pytest.fixture
def sales(spark):
    """Return a skewed, 12-partition DataFrame where one client has nearly all rows and another has just one."""
    client_col = (
        when(col("id") == 0, "single")
        .when(col("id") % 100 == 0, "small")
        .otherwise("large")
    )
    return spark.range(0, 12_000, 1, 12).select(
        "id", client_col.alias("client"), sha1(F.hex("id")).alias("noise")
    )


def create_populated_table(lake, df, partition_by):
    table = lake.table(
        TableSpec("raw.sale", df.schema, ("id",), partition_by, change_feed=True)
    )
    table.restate(df, rebalance=False)
    return table


def test_compaction_splits_large_partition_by_size_and_preserves_rows(lake, sales):
    table = create_populated_table(lake, sales, ("client",))
    large_partition_bytes = (
        table.files().where("client = 'large'").agg(F.sum("_bytes")).first()[0]
    )
    untouched_files = table.files().where("client = 'single'").collect()

    assert table.compact(target_bytes=large_partition_bytes // 3 + 1) == 2
    assert table.compact(target_bytes=large_partition_bytes // 3 + 1) == 0
    assert_rows_equal(table.file_counts(), [("large", 3), ("small", 1), ("single", 1)])
    assert_rows_equal(table.files().where("client = 'single'"), untouched_files)
    assert_rows_equal(table.read(), sales.collect())
    assert table.feed.latest_version() == -1


def test_compacts_unpartitioned_table(lake, sales):
    table = create_populated_table(lake, sales, ())
    table.compact()
    assert table.files().count() == 1
    assert table.read().count() == 12_000


@pytest.mark.parametrize("layout", [("client",), ()])
def test_purge_is_idempotent_and_publishes_deletes_to_change_feed(
    spark, lake, sales, layout
):
    table = create_populated_table(lake, sales, layout)
    for _ in range(2):
        purge(table, make_df(spark, "client string", [("small",), ("unknown",)]))
    assert_rows_equal(table.read(), sales.where("client != 'small'").collect())
    deletes_df = table.feed.read().select("id", "_change_type", "_commit_version")
    assert_rows_equal(
        deletes_df, [(row_id, "delete", 0) for row_id in range(100, 12_000, 100)]
    )
    assert table.feed.read().where("noise IS NOT NULL").isEmpty()


@pytest.mark.parametrize("failing_move", [None, 2, 3, 5])
def test_compaction_skips_full_size_files_and_loses_no_data_when_interrupted(
    lake, sales, monkeypatch, failing_move
):
    large_client_df = sales.where("client = 'large'")
    table = create_populated_table(
        lake, large_client_df.where("id % 1000 > 1").coalesce(1), ("client",)
    )
    (full_size_file,) = table.files().collect()
    for remainder in range(3):
        table.append(large_client_df.where(f"id % 1000 = 1 AND id % 3 = {remainder}"))
    move_counter = iter(range(1, 100))
    original_move_to = Location.move_to

    def move_or_fail(source, target):
        if next(move_counter) == failing_move:
            raise InterruptedError
        original_move_to(source, target)

    with monkeypatch.context() as patch, (
        pytest.raises(InterruptedError) if failing_move else nullcontext()
    ):
        patch.setattr(Location, "move_to", move_or_fail)
        table.compact(target_bytes=full_size_file["_bytes"])
    table = lake.open("raw.sale")
    table.compact(target_bytes=full_size_file["_bytes"])
    files = table.files().collect()
    assert len(files) == 2 and full_size_file in files
    assert_rows_equal(table.read(), large_client_df.collect())
    assert (
        sum(folder.endswith("/replaced") for folder in lake.unused_folders("raw.sale"))
        == 1
    )
