"""Tests for Kafka topic ingestion. All messages, including the corrupt ones, are synthetic."""

from dataclasses import replace

import pytest

from millrace.jobs.ingest import IngestSettings, create_ingestor, create_ingestors
from millrace.operators.decode import FAILFAST, is_decoding_failure
from millrace.schemas import KAFKA_MESSAGE_SCHEMA
from millrace.sources.registry import SchemaRegistry
from millrace.sources.topics import ParquetTopicSource
from millrace.streaming.sinks import AVAILABLE_NOW
from millrace.tables.spec import SchemaMismatchError
from tests.builders import (
    StreamInputDir,
    drop_last_checkpoint_commit,
    make_df,
    make_message,
)
from tests.compare import assert_rows_equal
from tests.text_events import encode_event, schema

SETTINGS = IngestSettings(trigger=AVAILABLE_NOW)
OLD, NEW = 11, 12


def make_registry(spark, version_count=2):
    value_schemas = [
        (OLD, "Transaction-value", 1, schema("clientId")),
        (NEW, "Transaction-value", 3, schema("clientId", "data")),
    ]
    rows = [(1, "Transaction-key", 9, '"string"'), *value_schemas[:version_count]]
    return SchemaRegistry(
        make_df(
            spark, "schema_id bigint, subject string, version int, schema string", rows
        )
    )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "log", KAFKA_MESSAGE_SCHEMA)


@pytest.fixture
def ingest(spark, lake, inbox):
    def run_ingestion(version_count=2, **overrides):
        ingestor = create_ingestor(
            lake,
            "event",
            "Transaction",
            make_registry(spark, version_count),
            replace(SETTINGS, **overrides),
        )
        ingestor.follow(ParquetTopicSource(spark, str(inbox.folder))).awaitTermination()
        return ingestor

    return run_ingestion


def test_messages_are_stored_or_quarantined_exactly_once_after_crash(
    lake, inbox, ingest
):
    inbox.deliver(
        [
            make_message(0, encode_event(NEW, "a", "x")),
            make_message(1, b"junk", key=b"k"),
            make_message(2, encode_event(NEW, "", "x")),
        ]
    )
    ingest()
    drop_last_checkpoint_commit(lake.checkpoint("raw.transaction"))
    inbox.deliver(
        [
            make_message(3, encode_event(NEW, "a", "x")),
            make_message(4, None),
            make_message(0, None, topic="Other"),
        ]
    )
    ingestor = ingest()
    assert_rows_equal(
        lake.read("raw.transaction").select("offset", "clientId", "data"),
        [(0, "a", "x"), (3, "a", "x")],
    )
    assert_rows_equal(
        ingestor.table.feed.read().select("offset", "_commit_version"), [(0, 0), (3, 1)]
    )
    rejects_df = lake.read("raw.transaction_rejects").select("offset", "key", "value")
    assert_rows_equal(
        rejects_df,
        [(1, b"k", b"junk"), (2, None, encode_event(NEW, "", "x")), (4, None, None)],
    )


def test_restart_with_newer_schema_adds_columns_unless_merge_schema_is_disabled(
    lake, inbox, ingest
):
    inbox.deliver([make_message(0, encode_event(OLD, "a"))])
    ingest(version_count=1)
    inbox.deliver([make_message(1, encode_event(NEW, "a", "x"))])
    with pytest.raises(SchemaMismatchError, match="data"):
        ingest(merge_schema=False)
    ingest()
    assert_rows_equal(
        lake.read("raw.transaction").select("offset", "data"), [(0, None), (1, "x")]
    )
    assert_rows_equal(
        lake.feed("raw.transaction").read().select("offset", "data"),
        [(0, None), (1, "x")],
    )


def test_failfast_stops_the_stream_and_stores_nothing(lake, inbox, ingest):
    inbox.deliver(
        [make_message(0, encode_event(NEW, "a", "x")), make_message(1, b"junk")]
    )
    with pytest.raises(Exception, check=is_decoding_failure):
        ingest(mode=FAILFAST)
    assert_rows_equal(lake.read("raw.transaction"), [])


def test_replay_rejects_reports_outcomes_and_is_idempotent(inbox, ingest):
    outcomes = {
        None: "tombstone",
        b"\0\0": "short",
        b"\1" + encode_event(OLD, "a")[1:]: "bad_magic",
        encode_event(1, "a"): "unknown_schema",
        encode_event(NEW, "a"): "corrupt",
        encode_event(OLD, ""): "no_client",
        encode_event(OLD, "a"): "recovered",
    }
    inbox.deliver(
        [make_message(offset, value) for offset, value in enumerate(outcomes)]
    )
    ingestor = ingest()
    assert_rows_equal(
        ingestor.replay_rejects().select("value", "outcome"), outcomes.items()
    )
    ingestor.replay_rejects()
    assert_rows_equal(
        ingestor.table.read().select("offset", "clientId", "data"), [(6, "a", None)]
    )
    assert_rows_equal(
        ingestor.quarantine.read().select("value", "outcome"),
        list(outcomes.items())[:-1],
    )


@pytest.mark.parametrize(
    ("data_type", "stored"), [("event", [0, 1, 2]), ("cdc", [0, 1, 2, 3, 4])]
)
def test_backfill_inserts_only_missing_messages(spark, lake, data_type, stored):
    values = [encode_event(NEW, "a", "x")] * 3 + [b"junk", None]
    messages_df = make_df(
        spark,
        KAFKA_MESSAGE_SCHEMA,
        [make_message(offset, value) for offset, value in enumerate(values)],
    )
    ingestor = create_ingestor(lake, data_type, "Transaction", make_registry(spark))
    ingestor.land(messages_df.where("offset IN (0, 2, 4)"))
    for backfill_df in (messages_df, messages_df, messages_df.limit(0)):
        ingestor.backfill(backfill_df)
    assert_rows_equal(
        ingestor.table.read().select("offset"), [(offset,) for offset in stored]
    )
    assert sum(lake.read(name).count() for name in lake.names()) == len(values)
    assert ingestor.table.feed.latest_version() == 1


def test_rejects_invalid_configurations(spark, lake):
    with pytest.raises(ValueError, match="data type"):
        create_ingestor(lake, "log", "Transaction")
    with pytest.raises(LookupError, match="Receipt-value"):
        create_ingestor(lake, "event", "Receipt", make_registry(spark))
    with pytest.raises(ValueError, match="same table"):
        create_ingestors(lake, {"CardEvents": "cdc", "card-events": "cdc"})
