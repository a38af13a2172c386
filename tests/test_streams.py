"""Test the streaming jobs across micro-batches, restarts and a crash."""

import random
from decimal import Decimal
from functools import partial
from unittest.mock import patch

import pytest

from millrace.jobs import live_join, live_marts, monitors
from millrace.schemas import RAW_CDC_SCHEMA
from millrace.session import ROCKSDB_STATE_STORE_CONF
from millrace.sources.files import read_table
from millrace.streaming.sinks import AVAILABLE_NOW
from millrace.tables.keyed import KeyedTable
from tests.builders import (
    REFINED_SCHEMA,
    REFINED_FEED_SCHEMA,
    StreamInputDir,
    timestamp_at,
    make_change,
    make_df,
    make_payment,
)
from tests.compare import assert_rows_equal, connect_duckdb

TABLE_NAME = "curated.result"
ROWS = "refined_transaction"
FEED = "refined_transaction_feed"


@pytest.fixture
def runner(spark, lake, tmp_path):
    """Return a factory for job runners, each of which writes input rows, runs the job and returns its output."""

    def make_runner(job, *schemas):
        input_dirs = [
            StreamInputDir(spark, tmp_path / str(i), schema)
            for i, schema in enumerate(schemas)
        ]

        def run(*batches):
            for input_dir, rows in zip(input_dirs, batches, strict=True):
                input_dir.deliver(rows)
            job(
                lake,
                *(input_dir.stream() for input_dir in input_dirs),
                name=TABLE_NAME,
                trigger=AVAILABLE_NOW,
            ).awaitTermination()
            return lake.read(TABLE_NAME)

        return run

    return make_runner


def test_daily_totals_removes_empty_groups(runner):
    run = runner(live_marts.maintain_daily_totals, REFINED_FEED_SCHEMA)
    row = make_payment(1)
    run([make_change(row, "insert", 0)])
    result_df = run(
        [
            make_change(row, "update_preimage", 1),
            make_change(row | {"clientId": "other"}, "update_postimage", 1),
        ]
    )
    assert_rows_equal(
        result_df.select("clientId", "events", "amount"), [("other", 1, Decimal(10))]
    )


def test_merchant_extremes_exclude_deleted_row_after_insert_replay(runner):
    run = runner(live_marts.maintain_merchant_extremes, REFINED_FEED_SCHEMA)
    large_payment = make_payment(2, transaction_homeAmount=99.0, clientCustomerId="bob")
    other_client_payment = make_payment(3, clientId="other")
    run(
        [
            make_change(row, "insert", 0)
            for row in (
                make_payment(1),
                large_payment,
                other_client_payment,
                make_payment(4, transaction_homeAmount=float("inf")),
            )
        ]
    )
    run(
        [
            make_change(large_payment, "delete", 1),
            make_change(other_client_payment, "delete", 1),
        ]
    )
    assert_rows_equal(
        run([make_change(large_payment, "insert", 0)]),
        [("acme", "merchant", 2, 10.0, 10.0, 1, timestamp_at(0))],
    )


def test_client_changes_rewrite_payments_only_when_joined_columns_change(lake, runner):
    run = runner(
        live_join.maintain_payments_with_clients, REFINED_FEED_SCHEMA, RAW_CDC_SCHEMA
    )

    def apply_client_change(offset, op, payments=(), **payload):
        event = {
            "partition": 0,
            "offset": offset,
            "op": op,
            "filter": '{"_id":"acme"}',
        } | payload
        return run(payments, [event]).select("client_known", "client_name")

    inserts = [make_change(make_payment(1), "insert", 0)]
    assert_rows_equal(
        apply_client_change(1, "c", inserts, after='{"_id":"acme","name":"A"}'),
        [(True, "A")],
    )
    assert_rows_equal(
        apply_client_change(2, "u", patch='{"$set":{"status":"x"}}'), [(True, "A")]
    )
    assert lake.open(TABLE_NAME).written_by(1).isEmpty()
    assert_rows_equal(apply_client_change(3, "d"), [(False, None)])


@pytest.fixture
def state_on_disk(spark):
    for name, value in ROCKSDB_STATE_STORE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in ROCKSDB_STATE_STORE_CONF:
        spark.conf.unset(name)


def test_late_duplicate_with_lower_offset_replaces_stored_event(runner, state_on_disk):
    run = runner(monitors.maintain_hourly_volume, REFINED_SCHEMA)
    run([make_payment(9, 0, transaction_eventId="same")])
    result_df = run(
        [
            make_payment(
                1, 3600, transaction_eventId="same", transaction_state="DECLINED"
            )
        ]
    )
    assert_rows_equal(result_df, [("acme", timestamp_at(3600), 0, 1, Decimal(0))])


def test_late_row_merges_two_sessions_without_rewriting_others(lake, runner):
    run = runner(monitors.maintain_sessions, REFINED_SCHEMA)
    event_times = (-1700, 0, 3600, 5400.000001, 90_000)
    assert (
        run(
            [
                make_payment(offset, seconds)
                for offset, seconds in enumerate(event_times)
            ]
        ).count()
        == 4
    )
    sessions_df = run([make_payment(6, 1800)]).select(
        "session_start", "session_end", "payments"
    )
    unchanged_sessions = [
        (timestamp_at(seconds), timestamp_at(seconds), 1)
        for seconds in (5400.000001, 90_000)
    ]
    assert_rows_equal(
        sessions_df, [(timestamp_at(-1700), timestamp_at(3600), 4), *unchanged_sessions]
    )
    assert lake.open(TABLE_NAME).written_by(1).count() == 2


def test_clearings_match_within_72_hours_regardless_of_arrival_order(runner):
    run = runner(monitors.maintain_clearings, REFINED_SCHEMA)
    window_seconds = 72 * 3600

    def make_clearing(offset, seconds):
        return make_payment(
            offset, seconds, transaction_id="payment1", transaction_state="CLEARED"
        )

    unmatchable_rows = [
        make_clearing(12, None),
        make_payment(2, None),
        make_payment(3, transaction_id=None),
    ]
    run([make_clearing(10, 0), make_clearing(11, -0.000001), *unmatchable_rows])
    result_df = run(
        [
            make_payment(1),
            make_clearing(13, window_seconds),
            make_clearing(14, window_seconds + 0.000001),
        ]
    )
    assert_rows_equal(
        result_df.select("auth_offset", "clear_offset"),
        [(1, 10), (1, 13), (2, None), (3, None)],
    )


def test_late_negative_amount_retracts_limit_alert(spark, runner):
    exports_df = make_df(
        spark,
        "externalId string, snapshot_date date, dailyLimit bigint",
        [("card", timestamp_at(0).date(), 15)],
    )
    run = runner(
        partial(monitors.maintain_limit_alerts, card_exports=lambda: exports_df),
        REFINED_SCHEMA,
    )
    assert_rows_equal(
        run([make_payment(1, 0), make_payment(2, 600)]),
        [("card", timestamp_at(0).date(), 15, timestamp_at(600), Decimal(20))],
    )
    assert_rows_equal(run([make_payment(3, 300, transaction_homeAmount=-5.0)]), [])


def test_late_event_detection_ignores_future_timestamps_and_duplicates(runner):
    run = runner(monitors.route_late_events, REFINED_SCHEMA)
    run([make_payment(1, 7200), make_payment(2, 9_000_000), make_payment(3, 0)])
    result_df = run(
        [
            make_payment(3, 0),
            make_payment(4, 3600),
            make_payment(5, 3599),
            make_payment(1, 0, _kafka_partition=1),
        ]
    )
    assert_rows_equal(
        result_df.select("_kafka_offset", "seconds_behind"), [(3, 7200.0), (5, 3601.0)]
    )


def test_update_mode_writes_only_changed_cards(lake, runner):
    run = runner(monitors.maintain_card_totals, REFINED_SCHEMA)
    run([make_payment(1), make_payment(2, paymentSource_externalId="idle")])
    assert_rows_equal(
        run([make_payment(3)]).select("paymentSource_externalId", "messages"),
        [("card", 2), ("idle", 1)],
    )
    assert lake.open(TABLE_NAME).written_by(1).count() == 1


def test_backfill_evaluates_lateness_of_backfilled_and_subsequent_offsets(runner):
    run = runner(monitors.route_late_events, REFINED_SCHEMA)
    assert_rows_equal(run([make_payment(1, 7200), make_payment(5, 7200)]), [])
    result_df = run([make_payment(3, 0), make_payment(4, 14_400)])
    assert_rows_equal(
        result_df.select("_kafka_offset", "seconds_behind"), [(3, 7200.0), (5, 7200.0)]
    )


@pytest.mark.parametrize(
    ("job", "history"),
    [
        (live_marts.maintain_daily_events, "result_ledger"),
        (monitors.route_late_events, "result_ledger"),
    ],
)
def test_new_and_redelivered_events_do_not_scan_history(
    lake, runner, tmp_path, job, history
):
    run = runner(job, REFINED_SCHEMA)
    run([make_payment(offset, 7200) for offset in range(50)])
    history_files = [*tmp_path.glob(f"lake/curated/{history}/rows/**/part-*")]
    for path in history_files:
        path.write_text("made unreadable for the test")
    # Skip view registration, the only step that reads a file footer (to get the column names).
    with patch.object(KeyedTable, "register"):
        run(
            [
                make_payment(50),
                make_payment(51, 7200, transaction_eventId="event1"),
                make_payment(2, 7200),
            ]
        )
    assert history_files and lake.open(TABLE_NAME).written_by(1).count() == 1
