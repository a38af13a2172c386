"""Test propagation of corrections, deletes and purges to live tables, and zone reconciliation and repair."""

import json
import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest

from millrace.jobs import repair
from millrace.jobs.downstream import Inputs, start_live_table
from millrace.jobs.ingest import EventIngestor
from millrace.jobs.upkeep import merge_rows, purge
from millrace.operators.decode import decode_events
from millrace.plans import corrections, streams
from millrace.plans.topics import topic_schemas
from millrace.schemas import REFINED_KEY, REFINED_TRANSACTION
from millrace.sources.files import read_table, table_path
from millrace.streaming.sinks import AVAILABLE_NOW, await_all
from tests.builders import REFINED_SCHEMA, drop_last_checkpoint_commit, make_df
from tests.compare import assert_rows_equal, connect_duckdb, read_table_rows
from tests.conftest import open_lake
from tests.text_events import encode_event, schema

REFERENCE_SQL = {
    "refined.event": streams.DEDUPLICATED_EVENTS_SQL,
    "refined.late_event": streams.LATE_EVENTS_SQL,
    "curated.payment": streams.CURRENT_PAYMENTS_SQL,
    "curated.merchant": f"SELECT * EXCLUDE (first_seen) FROM ({streams.CURRENT_MERCHANTS_SQL})",
    "curated.card_total": streams.CARD_TOTALS_SQL,
    "curated.scoreboard": f"SELECT * EXCLUDE (last_seen) FROM ({streams.TRAFFIC_RANKING_SQL})",
    "curated.hourly_volume": streams.HOURLY_VOLUME_SQL,
    "curated.velocity_alert": streams.VELOCITY_ALERTS_SQL,
    "curated.limit_alert": streams.LIMIT_ALERTS_SQL,
    "curated.clearing": streams.CLEARING_PAIRS_SQL,
    "curated.session": streams.SESSIONS_SQL,
    "curated.active_customer": """
        SELECT DISTINCT clientId, date_trunc('month', transaction_date)::DATE AS month_start
        FROM refined_transaction""",
    "curated.heavy_store": """
        SELECT paymentStore_storeId AS store_id, count(*) AS messages FROM refined_transaction
        WHERE store_id IS NOT NULL GROUP BY store_id QUALIFY messages >= 0.009 * sum(messages) OVER ()""",
}


@pytest.fixture(scope="module")
def corrected(spark, tmp_path_factory, data_dir):
    """Run a load, corrections and a purge through the live tables; return the lake and a directory of its final rows."""
    base_dir = tmp_path_factory.mktemp("corrected")
    rng = random.Random(4)
    lake = open_lake(spark, base_dir)
    cards_table = "payment_source_snapshots"
    inputs = Inputs(lake, card_exports=table_path(data_dir, cards_table))
    rows = [
        *{
            tuple(map(row.get, REFINED_KEY)): row
            for row in read_table_rows(data_dir, "refined_transaction")
        }.values()
    ]
    rows = [row for row in rows if row["clientId"]]
    table = lake.table(replace(REFINED_TRANSACTION, partition_by=()))
    table.append(make_df(spark, REFINED_SCHEMA, rows))
    await_all(start_live_table(inputs, name, AVAILABLE_NOW) for name in REFERENCE_SQL)

    def make_correction(row):
        source_row = rng.choice(rows)
        column = rng.choice(
            [
                "clientId",
                "transaction_state",
                "transaction_eventId",
                "transaction_homeAmount",
            ]
        )
        event_time = row["transaction_time"] and row["transaction_time"] + timedelta(
            hours=rng.choice([0, -1, 80])
        )
        return row | {column: source_row[column], "transaction_time": event_time}

    affected_rows = rng.sample(rows, len(rows) // 4)
    merge_rows(
        table,
        make_df(spark, REFINED_SCHEMA, affected_rows),
        make_df(spark, REFINED_SCHEMA, map(make_correction, affected_rows[::2])),
    )
    ((top_client_id, _),) = Counter(row["clientId"] for row in rows).most_common(1)
    purge(table, make_df(spark, "clientId string", [(top_client_id,)]))
    for name in REFERENCE_SQL:
        drop_last_checkpoint_commit(lake.checkpoint(name))
    await_all(start_live_table(inputs, name, AVAILABLE_NOW) for name in REFERENCE_SQL)

    table.read().write.parquet(table_path(str(base_dir), "refined_transaction"))
    read_table(spark, data_dir, cards_table).write.parquet(
        table_path(str(base_dir), cards_table)
    )
    return lake, str(base_dir)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_corrections_and_deletes_propagate_to_live_table(corrected, name):
    lake, export_dir = corrected
    with connect_duckdb(export_dir) as connection:
        expected = connection.sql(REFERENCE_SQL[name])
        assert_rows_equal(
            lake.read(name).select(*expected.columns), expected.fetchall()
        )


def test_purge_omits_payload_from_change_feeds(corrected):
    lake, _ = corrected
    for feed in map(lake.feed, ("refined.transaction", "refined.event")):
        deletes_df = feed.read().where(
            f"_change_type = 'delete' AND _commit_version = {feed.latest_version()}"
        )
        counts_df = deletes_df.selectExpr(
            "count(clientId) > 0", "count(paymentSource_last4Digits)"
        )
        assert_rows_equal(counts_df, [(True, 0)])


def test_reconciliation_matches_reference_counts(spark, data_dir):
    latest_schema = topic_schemas(spark, data_dir).latest("Transaction").schema
    decoded_rows = decode_events(
        read_table(spark, data_dir, "audit_topic_log"), latest_schema
    ).collect()
    topic_statuses = {
        (row.partition, row.offset): "accepted" if row.clientId else "rejected"
        for row in decoded_rows
    }

    def count_net_rows(feed_name, column_prefix):
        counts = Counter()
        for row in read_table_rows(data_dir, feed_name):
            is_addition = row["_change_type"] in ("insert", "update_postimage")
            counts[row[f"{column_prefix}partition"], row[f"{column_prefix}offset"]] += (
                1 if is_addition else -1
            )
        return counts

    raw_counts = count_net_rows("audit_raw_feed", "")
    refined_counts = count_net_rows("audit_refined_feed", "_kafka_")
    expected = []
    for key in {*topic_statuses, *raw_counts, *refined_counts}:
        topic_status = topic_statuses.get(key, "absent")
        raw_count = max(raw_counts[key], 0)
        refined_count = max(refined_counts[key], 0)
        never_ingested = topic_status == "accepted" and key not in raw_counts
        raw_checks = {
            "doubled": raw_count > 1,
            "lost": never_ingested,
            "stray": topic_status == "absent" and raw_count,
        }
        refined_checks = {
            "stray": refined_count and not raw_count,
            "lost": raw_count and not refined_count,
            "doubled": refined_count > 1,
        }
        findings = [
            next((name for name, applies in checks.items() if applies), "ok")
            for checks in (raw_checks, refined_checks)
        ]
        expected += [(*key, topic_status, raw_count, refined_count, *findings)] * (
            findings != ["ok", "ok"]
        )
    assert_rows_equal(corrections.zone_reconciliation(spark, data_dir), expected)
