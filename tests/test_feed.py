import os
from datetime import date
from unittest.mock import MagicMock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millrace.functions.times import timestamp_literal
from millrace.jobs.capture import capture_snapshots
from millrace.jobs.upkeep import vacuum
from millrace.operators.changes import (
    derive_changes_from_snapshots,
    get_live_rows,
    compute_net_changes,
    apply_retention,
)
from millrace.session import materialize
from millrace.sources.table_changes import stream_table_changes
from millrace.streaming.sinks import AVAILABLE_NOW, start_foreach_batch, write_stream
from millrace.tables.feed import ChangeFeed, is_schema_change_error
from millrace.tables.locations import Location
from millrace.tables.spec import TableSpec
from tests.builders import timestamp_at, make_df, count_shuffled_rows
from tests.compare import assert_rows_equal, collect_rows

SELECTED_COLUMNS = ("id", "amount", "_change_type", "_commit_version")
SECONDS_PER_HOUR = 3600
EARLY_CHANGES = [
    (1, 1.0, "insert", 0),
    (2, 2.0, "insert", 0),
    (3, 3.0, "insert", 0),
    (1, 1.0, "update_preimage", 2),
    (1, 1.5, "update_postimage", 2),
    (2, 2.0, "delete", 2),
    (3, 3.0, "delete", 5),
    (3, 3.5, "insert", 5),
]
LATER_CHANGES = [(2, 2.5, "insert", 9), (1, 1.5, "delete", 9)]
AMOUNTS_BY_ID = st.dictionaries(
    st.integers(0, 5), st.sampled_from([None, 1.0, 2.0]), min_size=1
)


def make_changes_df(spark, rows):
    """Build a change feed DataFrame in which version N is committed N hours after noon."""
    schema = "id int, amount double, _change_type string, _commit_version bigint, _commit_timestamp timestamp"
    return make_df(
        spark,
        schema,
        [(*row, timestamp_at(row[-1] * SECONDS_PER_HOUR)) for row in rows],
    )


@pytest.fixture
def feed(spark, tmp_path):
    return ChangeFeed(
        spark,
        str(tmp_path / "feed"),
        StructType.fromDDL("id int, amount double"),
        ["id"],
    )


@pytest.fixture
def receive(feed, tmp_path):
    def consume_feed(**start_options):
        received = []
        checkpoint = str(tmp_path / "checkpoint")
        stream = feed.follow(checkpoint, **start_options).select(*SELECTED_COLUMNS)
        query = start_foreach_batch(
            stream,
            lambda batch_df, _: received.extend(collect_rows(batch_df)),
            checkpoint,
            AVAILABLE_NOW,
        )
        query.awaitTermination()
        return received

    return consume_feed


@pytest.mark.parametrize(
    ("start", "backlog"),
    [
        ({}, [(1, 1.5, "insert", 5), (3, 3.5, "insert", 5)]),
        ({"starting_version": 0}, EARLY_CHANGES),
        ({"starting_version": "2"}, EARLY_CHANGES[3:]),
        ({"starting_version": "latest"}, []),
        ({"starting_timestamp": "2024-03-04 17:00:00"}, EARLY_CHANGES[6:]),
    ],
)
def test_start_position_is_resolved_once_and_restart_reads_new_commits(
    spark, feed, receive, start, backlog
):
    feed.publish(make_changes_df(spark, EARLY_CHANGES))
    assert_rows_equal(receive(**start), backlog)
    feed.publish(make_changes_df(spark, EARLY_CHANGES + LATER_CHANGES))
    assert_rows_equal(receive(**start), LATER_CHANGES)


def test_consumer_can_start_before_first_commit(spark, feed, receive):
    assert receive() == []
    feed.publish(make_changes_df(spark, EARLY_CHANGES))
    assert_rows_equal(receive(), EARLY_CHANGES)


def test_rejects_conflicting_or_invalid_start_options(feed, tmp_path):
    with pytest.raises(ValueError, match="not both"):
        feed.follow(str(tmp_path / "checkpoint"), 0, "2024-01-01")
    for start_options in (
        {"starting_version": "newest"},
        {"starting_timestamp": "yesterday"},
    ):
        with pytest.raises(ValueError):
            feed.follow(str(tmp_path / "checkpoint"), **start_options)
    assert not (tmp_path / "checkpoint").exists()


def test_stream_table_changes_passes_starting_version_zero_to_connector():
    session = MagicMock()
    stream_table_changes(session, "raw.sale", starting_version=0)
    session.readStream.options.assert_called_once_with(
        readChangeFeed=True, startingVersion="0"
    )
    session.readStream.options().table.assert_called_once_with("raw.sale")


def test_vacuum_retains_live_rows_and_recent_changes_without_affecting_consumers(
    spark, feed, receive
):
    feed.publish(make_changes_df(spark, EARLY_CHANGES))
    feed.publish(make_changes_df(spark, LATER_CHANGES))
    receive(starting_version=0)
    for _ in range(2):
        assert vacuum(feed, retention_hours=4) == timestamp_at(5 * SECONDS_PER_HOUR)
        assert_rows_equal(
            feed.read().select(*SELECTED_COLUMNS),
            [EARLY_CHANGES[2], EARLY_CHANGES[4], *EARLY_CHANGES[6:], *LATER_CHANGES],
        )
    assert receive() == []
    assert [str(folder).split("/feed/")[1] for folder in feed.unused_folders()] == [
        "commits/5",
        "kept/1",
    ]


def test_apply_retention_shuffles_only_updated_or_deleted_rows(spark):
    initial_inserts = [(i, 1.0, "insert", 0) for i in range(500)]
    later_changes = [
        (0, 1.0, "delete", 1),
        (1, 1.0, "update_preimage", 1),
        (1, 2.0, "update_postimage", 1),
    ]
    retained_df = apply_retention(
        materialize(make_changes_df(spark, initial_inserts + later_changes)),
        ["id"],
        timestamp_literal(timestamp_at(2 * SECONDS_PER_HOUR)),
    )
    assert 0 < count_shuffled_rows(retained_df) <= 5
    assert_rows_equal(
        retained_df.select(*SELECTED_COLUMNS), [*initial_inserts[2:], later_changes[-1]]
    )


def test_consumer_started_after_vacuum_receives_retained_changes(spark, feed, receive):
    feed.publish(make_changes_df(spark, EARLY_CHANGES))
    feed.vacuum(timestamp_at(6 * SECONDS_PER_HOUR))
    feed.publish(make_changes_df(spark, LATER_CHANGES))
    assert_rows_equal(
        receive(starting_version=0),
        [EARLY_CHANGES[4], EARLY_CHANGES[7], *LATER_CHANGES],
    )


def test_interrupted_vacuum_leaves_history_unchanged(spark, feed, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    feed.publish(make_changes_df(spark, EARLY_CHANGES))
    monkeypatch.setattr(Location, "move_to", raise_interrupted)
    with pytest.raises(InterruptedError):
        vacuum(feed, retention_hours=0)
    assert_rows_equal(feed.read().select(*SELECTED_COLUMNS), EARLY_CHANGES)


def exports(spark, snapshots):
    rows = [
        (date(2024, month, 1), *row)
        for month, snapshot in enumerate(snapshots, start=1)
        for row in snapshot.items()
    ]
    return make_df(spark, "day date, id int, amount double", rows + rows[:2])


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(AMOUNTS_BY_ID, min_size=3, max_size=3))
def test_replaying_captured_changes_reconstructs_each_snapshot(spark, snapshots):
    changes_df = derive_changes_from_snapshots(exports(spark, snapshots), ["id"], "day")
    for version, snapshot in enumerate(snapshots):
        rebuilt_df = get_live_rows(
            changes_df.where(col("_commit_version") <= version), ["id"]
        )
        assert_rows_equal(rebuilt_df.select("id", "amount"), snapshot.items())


def test_capture_rerun_processes_only_new_snapshots(spark, lake):
    snapshots = [{1: 1.0, 2: None}, {1: 1.0, 2: 2.0}, {1: 1.0, 2: 2.0}, {2: 2.0}]
    for snapshot_count in (1, 3, 3, 4, 4):
        table = capture_snapshots(
            lake, "raw.card", exports(spark, snapshots[:snapshot_count]), ["id"], "day"
        )
    assert_rows_equal(table.read(), [(2, 2.0)])
    assert_rows_equal(
        table.feed.read().select(*SELECTED_COLUMNS),
        [
            (1, 1.0, "insert", 0),
            (2, None, "insert", 0),
            (2, None, "update_preimage", 1),
            (2, 2.0, "update_postimage", 1),
            (1, 1.0, "delete", 3),
        ],
    )


def test_net_changes_exclude_changes_that_cancel_out(spark):
    nan = float("nan")
    history = [
        *[(1, nan, "insert", 0), (1, nan, "delete", 5), (1, nan, "insert", 6)],
        *[(2, 1.0, "insert", 5), (2, 1.0, "delete", 6)],
        *[
            (3, None, "insert", 0),
            (3, None, "update_preimage", 5),
            (3, 1.0, "update_postimage", 5),
        ],
        *[(4, 1.0, "insert", 0), (4, 1.0, "update_preimage", 5)],
        (5, None, "insert", 5),
    ]
    net_changes_df = compute_net_changes(
        make_changes_df(spark, history), ["id"], col("_commit_version") < 5
    )
    assert_rows_equal(
        net_changes_df.select("id", "net_change"),
        [(3, "update"), (4, "delete"), (5, "insert")],
    )


def test_capture_over_sliding_snapshot_window_publishes_every_change(spark, lake):
    snapshots_df = exports(spark, [{1: 1.0}, {1: 2.0}, {1: 3.0}, {1: 4.0}])
    for months in ((1, 2), (2, 3), (4,), (1,)):
        table = capture_snapshots(
            lake,
            "raw.card",
            snapshots_df.where(F.month("day").isin(*months)),
            ["id"],
            "day",
        )
    assert_rows_equal(table.read(), [(1, 4.0)])
    new_values_df = (
        table.feed.read()
        .where("_change_type != 'update_preimage'")
        .select("amount", "_commit_version")
    )
    assert_rows_equal(new_values_df, [(1.0, 0), (2.0, 1), (3.0, 2), (4.0, 3)])


@pytest.mark.parametrize("start", ["latest", 99])
def test_consumer_does_not_read_commits_before_starting_version(
    spark, feed, receive, tmp_path, start
):
    for version in (5, 89, 98):
        feed.publish(make_changes_df(spark, [(version, 1.0, "insert", version)]))
    for part_file in tmp_path.glob("feed/commits/*/part-*"):
        part_file.write_text("made unreadable for the test")
    assert receive(starting_version=start) == []
    later_changes = [(version, 1.0, "insert", version) for version in (99, 100, 1001)]
    for row in later_changes:
        feed.publish(make_changes_df(spark, [row]))
    assert_rows_equal(receive(starting_version=start), later_changes)


def test_commit_with_old_file_modification_times_is_delivered(
    spark, feed, receive, tmp_path
):
    feed.publish(make_changes_df(spark, EARLY_CHANGES))
    receive(starting_version=0)
    feed.publish(make_changes_df(spark, LATER_CHANGES))
    for part_file in tmp_path.glob("feed/commits/9/part-*"):
        os.utime(part_file, (SECONDS_PER_HOUR, SECONDS_PER_HOUR))
    assert_rows_equal(receive(starting_version=0), LATER_CHANGES)


def test_consumer_fails_on_schema_change_and_reads_new_column_after_restart(
    spark, lake
):
    def write_copy(stream):
        write_stream(
            stream, lake, "refined.copy", trigger=AVAILABLE_NOW
        ).awaitTermination()

    source = lake.table(
        TableSpec("raw.sale", StructType.fromDDL("id int"), ("id",), change_feed=True)
    )
    source.append(make_df(spark, "id int", [(1,)]))
    old_schema_stream = lake.follow("raw.sale", "refined.copy")
    source.append(make_df(spark, "id int, extra string", [(2, "new")]))
    with pytest.raises(StreamingQueryException, check=is_schema_change_error):
        write_copy(old_schema_stream)
    write_copy(lake.follow("raw.sale", "refined.copy"))
    assert_rows_equal(
        lake.read("refined.copy").select("id", "extra"), [(1, None), (2, "new")]
    )
