from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.types import StructType

from millrace.tables.catalog import CatalogEntry
from millrace.tables.lake import Lake
from millrace.tables.locations import Location
from millrace.tables.spec import (
    ConstraintViolationError,
    SchemaMismatchError,
    TableSpec,
)
from tests.builders import make_df, get_physical_plan
from tests.compare import assert_rows_equal
from tests.conftest import open_lake

TABLE_SCHEMA = "id int, client string, day date"
MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)


@pytest.fixture
def spec(spark):
    return TableSpec(
        "raw.sale",
        StructType.fromDDL(TABLE_SCHEMA),
        ("id",),
        ("client", "day"),
        ("client",),
        True,
    )


@pytest.fixture
def sales(spark):
    return lambda *rows: make_df(spark, TABLE_SCHEMA, rows)


def list_client_files(table, client):
    return {
        row["_file"] for row in table.files().where(f"client = '{client}'").collect()
    }


def test_appends_accumulate_and_are_idempotent_per_write_id(lake, spec, sales):
    table = lake.table(spec)
    assert_rows_equal(table.read(), [])
    for _ in range(2):
        table.append(sales((1, "a", MONDAY)), "first")
        table.append(sales((2, "a", MONDAY), (3, "b", None)), "second")
        table.append(sales())
    assert_rows_equal(
        lake.read("raw.sale"), [(1, "a", MONDAY), (2, "a", MONDAY), (3, "b", None)]
    )
    changes_df = table.feed.read().select("id", "_change_type", "_commit_version")
    assert_rows_equal(
        changes_df, [(1, "insert", 0), (2, "insert", 1), (3, "insert", 1)]
    )


def test_new_catalog_reflects_rows_definition_and_partition_drops(
    spark, tmp_path, lake, spec, sales
):
    table = lake.table(spec)
    table.append(sales((1, "a", MONDAY), (2, "b", MONDAY), (3, "c", None)))
    table.restate(sales((4, "a", MONDAY)), {("a", "2024-04-01"), ("b", "2024-04-01")})
    table.append(
        make_df(spark, TABLE_SCHEMA + ", note string", [(5, "c", None, "new")])
    )
    reopened_lake = open_lake(spark, tmp_path)
    expected = [(4, "a", MONDAY, None), (3, "c", None, None), (5, "c", None, "new")]
    assert_rows_equal(reopened_lake.read("raw.sale"), expected)
    assert_rows_equal(reopened_lake.table(spec).read(), expected)
    expected_schema = StructType.fromDDL(
        "id int, note string, client string not null, day date"
    )
    assert reopened_lake.describe("raw.sale") == (expected_schema, ["client", "day"])
    assert reopened_lake.names() == ["raw.sale"]


@pytest.mark.parametrize("client", [None, ""])
@pytest.mark.parametrize("change_feed", [False, True])
def test_not_null_violation_rejects_entire_write(
    lake, spec, sales, client, change_feed
):
    table = lake.table(replace(spec, change_feed=change_feed))
    with pytest.raises(ConstraintViolationError, match="client"):
        table.append(sales((1, "a", MONDAY), (2, client, MONDAY)))
    assert table.folder.find("*/*") == [
        "definitions/0",
        "rows/0",
    ] and not table.folder.find("rows/0/*")
    table.append(sales((3, " ", MONDAY)))
    assert_rows_equal(table.read(), [(3, " ", MONDAY)])


def test_new_columns_require_schema_evolution_and_type_changes_are_rejected(
    spark, lake, spec
):
    table = lake.table(spec)
    with pytest.raises(SchemaMismatchError, match="note"):
        table.append(
            make_df(spark, "client string, note string", [("a", "x")]),
            merge_schema=False,
        )
    with pytest.raises(SchemaMismatchError, match="id is stored as int"):
        table.append(make_df(spark, "client string, id string", [("a", "x")]))
    table.append(make_df(spark, "CLIENT string", [("a",)]), merge_schema=False)
    assert_rows_equal(lake.read("raw.sale"), [(None, "a", None)])


def test_partition_values_and_column_names_support_special_characters(
    spark, lake, spec, sales
):
    clients = [
        "a/b=c",
        "it's 100%2F",
        "${spark.app.name}",
        "{x,y}*[z]",
        "Ünï 商",
        "007",
        "back\\slash\n",
        "a:b+c",
    ]
    table = lake.table(spec)
    for row_id in range(2):
        table.append(sales(*((row_id, client, None) for client in clients)))
    assert table.read(table.partitions_of(table.read())).count() == 2 * len(clients)
    special_column_df = make_df(
        spark,
        TABLE_SCHEMA + ", `a.b c``${x}` string",
        [(9, client, None, "x") for client in clients[::2]],
    )
    table.restate(special_column_df, {(client, None) for client in clients})
    assert_rows_equal(
        lake.read("raw.sale"), [(9, client, None, "x") for client in clients[::2]]
    )


def test_partition_overwrite_preserves_files_in_other_partitions(
    spark, lake, spec, sales
):
    table = lake.table(spec)
    table.append(
        sales(
            (1, "kept", MONDAY),
            (2, "changed", MONDAY),
            (3, "emptied", None),
            (4, "grown", MONDAY),
        )
    )
    files_before = {
        client: list_client_files(table, client)
        for client in ("kept", "changed", "grown")
    }
    table.restate(
        sales((5, "changed", MONDAY), (6, "grown", MONDAY)),
        {("changed", "2024-04-01"), ("emptied", None)},
    )
    assert_rows_equal(table.read().select("id"), [(1,), (4,), (5,), (6,)])
    assert list_client_files(table, "kept") == files_before["kept"]
    assert list_client_files(table, "grown") > files_before["grown"]
    assert list_client_files(table, "changed").isdisjoint(files_before["changed"])
    assert spark.sql(f"SHOW PARTITIONS {lake.catalog_name('raw.sale')}").count() == 3
    unused_folders = lake.unused_folders("raw.sale")
    assert [folder.split("/")[-2] for folder in unused_folders] == [
        "client=changed",
        "client=emptied",
    ]

    table.append(sales((7, "emptied", None)))
    assert_rows_equal(table.read({("emptied", None)}), [(7, "emptied", None)])


def test_read_prunes_partitions(lake, spec, sales, tmp_path):
    table = lake.table(spec)
    table.append(sales((1, "a", MONDAY), (2, "a", TUESDAY)))
    for path in tmp_path.glob("**/day=2024-04-02/part-*"):
        path.write_text("made unreadable for the test")
    filtered_df = lake.read("raw.sale").where(
        "client = 'a' AND day = DATE '2024-04-01'"
    )
    assert "PartitionFilters" in get_physical_plan(filtered_df)
    assert_rows_equal(filtered_df, [(1, "a", MONDAY)])
    assert_rows_equal(table.read({("a", "2024-04-01")}), [(1, "a", MONDAY)])


@pytest.mark.parametrize("failing_step", range(1, 11))
def test_interrupted_write_leaves_table_readable_and_retry_commits_once(
    lake, spec, sales, monkeypatch, failing_step
):
    table = lake.table(spec)
    table.append(sales((1, "changed", None), (2, "emptied", None), (3, "grown", None)))
    step_counter = iter(range(1, 100))

    def inject_failure(func):
        def wrapper(*args):
            if next(step_counter) == failing_step:
                raise InterruptedError
            return func(*args)

        return wrapper

    def write(target):
        df = sales((4, "changed", None), (5, "grown", None), (6, "new", None))
        target.restate(
            df,
            {("changed", None), ("emptied", None)},
            df.selectExpr("*", "'insert' _change_type"),
            "w",
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", inject_failure(Location.move_to))
        patch.setattr(CatalogEntry, "_alter", inject_failure(CatalogEntry._alter))
        write(table)
    assert lake.read("raw.sale").where("client = 'changed'").count() == 1

    write(lake.table(spec))
    assert_rows_equal(lake.read("raw.sale").select("id"), [(3,), (4,), (5,), (6,)])
    assert_rows_equal(
        table.feed.read().select("id"), [(row_id,) for row_id in range(1, 7)]
    )


def test_save_overwrites_unpartitioned_table(lake, sales):
    lake.save("curated.latest", sales((1, "a", MONDAY)))
    table = lake.save("curated.latest", sales((2, "b", MONDAY)))
    table.append(sales((3, "c", MONDAY)))
    assert_rows_equal(
        lake.sql(f"SELECT id FROM {lake.prefix}curated.latest"), [(2,), (3,)]
    )


def test_lake_supports_separate_bucket_per_zone(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/bucket-{{zone}}")
    assert str(lake.folder("refined.sale")) == f"file:{tmp_path}/bucket-refined/sale"


@pytest.mark.parametrize(
    "name", ["sale", "gold.sale", "raw.../sale", "raw.a; DROP TABLE b"]
)
def test_rejects_invalid_table_names(lake, name):
    with pytest.raises(ValueError, match="zone.table"):
        lake.folder(name)


def test_attached_paths_leave_no_catalog_entries(spark, lake, sales, tmp_path):
    sales((1, "a", MONDAY)).write.parquet(str(tmp_path / "export"))
    result_df = lake.sql(
        f"SELECT id FROM {lake.prefix}raw.export",
        {"raw.export": str(tmp_path / "export")},
    )
    assert not spark.catalog.tableExists(lake.catalog_name("raw.export"))
    assert_rows_equal(result_df, [(1,)])


def test_schema_evolution_applies_to_nested_fields(spark, lake):
    old_schema, new_schema = (
        f"client string, lines array<struct<{fields}>>"
        for fields in ("sku string", "tax int, sku string")
    )
    table = lake.table(
        TableSpec(
            "raw.receipt",
            StructType.fromDDL(old_schema),
            ("client",),
            ("client",),
            change_feed=True,
        )
    )
    table.append(make_df(spark, old_schema, [("a", [("first",)])]))
    with pytest.raises(SchemaMismatchError, match="lines"):
        table.append(
            make_df(spark, new_schema, [("b", [(7, "refused")])]), merge_schema=False
        )
    table.append(make_df(spark, new_schema, [("b", [(7, "second")])]))
    table.append(make_df(spark, old_schema, [("a", [("third",)])]), merge_schema=False)
    for df in (lake.read("raw.receipt"), lake.feed("raw.receipt").read()):
        assert_rows_equal(
            df.selectExpr("inline(lines)"),
            [("first", None), ("second", 7), ("third", None)],
        )


def test_opening_table_syncs_stale_catalog_after_overwrite(
    spark, tmp_path, lake, spec, sales
):
    lake.table(spec).append(sales((1, "a", MONDAY), (2, "b", MONDAY)))
    open_lake(spark, tmp_path).table(spec).restate(
        sales((3, "a", MONDAY), (4, "c", None))
    )
    assert_rows_equal(lake.table(spec).read(), [(3, "a", MONDAY), (4, "c", None)])


def test_rejects_table_name_registered_at_different_location(
    spark, tmp_path, lake, spec
):
    lake.table(spec)
    with pytest.raises(ValueError, match="is not the table in"):
        Lake(spark, str(tmp_path / "another lake"), lake.prefix).table(spec)


def test_lake_path_supports_spaces_and_special_characters(spark, tmp_path, spec, sales):
    lake = open_lake(spark, tmp_path / "odd 100% é")
    for row_id in range(2):
        lake.table(spec).append(sales((row_id, "a", MONDAY)))
    assert lake.read("raw.sale").count() == lake.feed("raw.sale").read().count() == 2


def test_partition_discovery_limits_task_count(spark, tmp_path, spec):
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", "32")
    table = open_lake(session, tmp_path).table(spec)
    table.restate(
        make_df(
            session,
            TABLE_SCHEMA,
            [(row_id, f"client{row_id}", MONDAY) for row_id in range(50)],
        )
    )
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert len(table.read().inputFiles()) == 50
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    assert [
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    ] == [32]


def test_lake_preserves_explicit_session_config(spark, tmp_path):
    session = spark.newSession()
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session.conf.set(conf_key, "10000")
    open_lake(session, tmp_path)
    assert session.conf.get(conf_key) == "10000"


def test_partitions_with_same_concatenated_values_do_not_collide(spark, lake):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", None),
        (None, "abc"),
        ("a1:", "b"),
        ("a", "1:b"),
        ("😀", "é"),
    ]
    df = make_df(
        spark,
        "id int, one string, other string",
        [(row_id, *pair) for row_id, pair in enumerate(pairs)],
    )
    table = lake.table(TableSpec("raw.pair", df.schema, partition_by=("one", "other")))
    table.append(df)
    assert_rows_equal(table.read(set(pairs[::2])).drop("id"), pairs[::2])
