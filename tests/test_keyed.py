import random

import pytest
from pyspark.sql.types import StructType

from millrace.operators.changes import get_live_rows
from millrace.tables import keyed
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.conftest import open_lake


def open_table(lake, **options):
    return lake.keyed(
        "curated.balance",
        StructType.fromDDL("card string, amount int"),
        ["card"],
        **options,
    )


def upsert(table, batch_id, amounts):
    """Upsert amounts keyed by card; an amount of None deletes the card's row."""
    rows = [(card, amount, amount is None) for card, amount in amounts.items()]
    table.upsert(
        make_df(table.spark, "card string, amount int, _deleted boolean", rows),
        batch_id,
    )


def test_upserts_deletes_replays_and_compaction_match_reference_dict(
    spark, tmp_path, lake, monkeypatch
):
    monkeypatch.setattr(keyed, "FOLD_CHECK_BATCHES", 2)
    table, expected, rng = open_table(lake, change_feed=True), {}, random.Random(1)
    for batch_id in range(6):
        amounts = {
            card: rng.choice([None, 1, 2])
            for card in rng.sample(["a", "b", "c", "", None], 3)
        }
        upsert(table, batch_id, amounts)
        assert_rows_equal(table.read(before=batch_id), expected.items())
        upsert(open_table(lake), batch_id, amounts)
        expected = {
            card: amount
            for card, amount in (expected | amounts).items()
            if amount is not None
        }
        assert_rows_equal(lake.read("curated.balance"), expected.items())
        assert_rows_equal(
            lake.sql(f"SELECT * FROM {lake.prefix}curated.balance"), expected.items()
        )
    assert_rows_equal(
        open_lake(spark, tmp_path).read("curated.balance"), expected.items()
    )
    assert_rows_equal(
        get_live_rows(table.feed.read(), ["card"]).select("card", "amount"),
        expected.items(),
    )
    assert [
        folder.rpartition("/")[2] for folder in lake.unused_folders("curated.balance")
    ] == ["0"]


def test_change_feed_omits_no_op_changes(lake):
    table = open_table(lake, change_feed=True)
    upsert(table, 0, {"same": 1, "changed": 1, "deleted": 1})
    upsert(
        table,
        1,
        {"same": 1, "changed": 2, "deleted": None, "new": 3, "never there": None},
    )
    assert_rows_equal(
        table.feed.read()
        .where("_commit_version = 1")
        .select("card", "amount", "_change_type"),
        [
            ("changed", 1, "update_preimage"),
            ("changed", 2, "update_postimage"),
            ("deleted", 1, "delete"),
            ("new", 3, "insert"),
        ],
    )


def test_small_batches_do_not_rewrite_a_large_table(lake, monkeypatch):
    monkeypatch.setattr(keyed, "FOLD_CHECK_BATCHES", 1)
    table = open_table(lake)
    upsert(table, 0, {f"card {i}": i for i in range(20_000)})
    upsert(table, 1, {"card 1": -1})
    assert (table.folder / "rows").numbers() == [0]
    assert_rows_equal(table.read().where("amount < 0"), [("card 1", -1)])


def test_upsert_rejects_stale_batch_id_after_checkpoint_reset(lake):
    table = open_table(lake)
    upsert(table, 0, {"a": 1})
    upsert(table, 1, {"a": 2})
    with pytest.raises(ValueError, match="checkpoint"):
        upsert(table, 0, {"a": 3})


def test_lookup_by_sort_column_pushes_down_filter_and_matches_nulls(spark, lake):
    table = open_table(lake, sorted_by="card")
    upsert(table, 0, {"a": 1, "b": 2, None: 3})
    result_df = table.look_up(
        make_df(spark, "card string", [("a",), (None,)]), ["card"]
    )
    assert_rows_equal(result_df, [("a", 1), (None, 3)])
    assert (
        "EqualTo(card,a)" in result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_lookup_by_non_key_column_excludes_superseded_and_deleted_rows(spark, lake):
    table = open_table(lake)
    upsert(table, 0, {"a": 1, "b": 1, "c": 2, "d": 1})
    upsert(table, 1, {"a": 2, "c": 1, "e": 1})
    upsert(table, 2, {"e": 2, "d": None})
    assert_rows_equal(
        table.look_up(make_df(spark, "amount int", [(1,)]), ["amount"]),
        [("b", 1), ("c", 1)],
    )


def test_upsert_supports_adding_a_column(spark, lake):
    upsert(open_table(lake), 0, {"a": 1})
    evolved_df = make_df(
        spark, "card string, amount int, note string", [("b", 2, "new")]
    )
    lake.keyed("curated.balance", evolved_df.schema, ["card"]).upsert(evolved_df, 1)
    assert_rows_equal(
        lake.sql(f"SELECT * FROM {lake.prefix}curated.balance"),
        [("a", 1, None), ("b", 2, "new")],
    )
