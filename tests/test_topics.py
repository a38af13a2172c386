import json

import pytest

from millrace.jobs.archive import ARCHIVE_TABLE, archive_messages, get_archive_progress
from millrace.schemas import KAFKA_MESSAGE_SCHEMA
from millrace.sources.topics import (
    KafkaTopicSource,
    ParquetTopicSource,
    sasl_plain_options,
)
from millrace.streaming.sinks import AVAILABLE_NOW
from tests.builders import StreamInputDir, make_message, get_physical_plan
from tests.compare import assert_rows_equal

LARGE_OFFSET = 2**33


def make_offset_bounds(*offsets):
    return json.dumps({"Transaction": dict(enumerate(offsets))})


@pytest.fixture
def inbox(spark, tmp_path):
    inbox = StreamInputDir(spark, tmp_path / "log", KAFKA_MESSAGE_SCHEMA)
    messages = [
        make_message(offset, None, partition=partition)
        for partition in (0, 1)
        for offset in (1, 4, LARGE_OFFSET)
    ]
    inbox.deliver([*messages, make_message(2, b"", topic="transaction")])
    return inbox


@pytest.fixture
def log(spark, inbox):
    return ParquetTopicSource(spark, str(inbox.folder))


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (
            "earliest",
            "latest",
            [
                (partition, offset)
                for partition in (0, 1)
                for offset in (1, 4, LARGE_OFFSET)
            ],
        ),
        (
            make_offset_bounds(4, -2),
            make_offset_bounds(-1, 4),
            [(0, 4), (0, LARGE_OFFSET), (1, 1)],
        ),
        (make_offset_bounds(2, -1), make_offset_bounds(LARGE_OFFSET, -1), [(0, 4)]),
        (
            make_offset_bounds(4),
            make_offset_bounds(4),
            [(1, 1), (1, 4), (1, LARGE_OFFSET)],
        ),
        ("latest", "latest", []),
    ],
)
def test_start_offset_is_inclusive_and_end_offset_is_exclusive(
    log, start, end, expected
):
    assert_rows_equal(
        log.read("Transaction", start, end).select("partition", "offset"), expected
    )


def test_topic_and_offset_filters_are_pushed_down(log):
    plan = get_physical_plan(
        log.read("Transaction", make_offset_bounds(4, 7), make_offset_bounds(8, 9))
    )
    pushed_filters = next(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert all(
        predicate in pushed_filters
        for predicate in ("(topic,Transaction)", "(offset,4)", "(offset,9)")
    )


@pytest.mark.parametrize("start", ["newest", "[1]", '{"Transaction": {"x": 1}}'])
def test_rejects_malformed_offset_bounds(log, start):
    with pytest.raises(ValueError, match="JSON of offsets"):
        log.read("Transaction", start)


def test_latest_resolves_on_first_run_and_restart_resumes_from_checkpoint(
    lake, inbox, log
):
    def run(starting_offsets):
        archive_messages(
            lake,
            log,
            "Transaction",
            starting_offsets=starting_offsets,
            trigger=AVAILABLE_NOW,
        ).awaitTermination()

    run("latest")
    inbox.deliver(
        [make_message(LARGE_OFFSET + 5, b"x"), make_message(0, None, partition=2)]
    )
    run("earliest")
    assert_rows_equal(
        lake.read(ARCHIVE_TABLE).select("partition", "offset"),
        [(0, LARGE_OFFSET + 5), (2, 0)],
    )


def test_archive_recovers_from_failure_after_write(lake, inbox, log):
    def fail(batch_id):
        raise RuntimeError("failure made up for the test")

    with pytest.raises(Exception, match="made up"):
        archive_messages(
            lake, log, trigger=AVAILABLE_NOW, after_batch=fail
        ).awaitTermination()
    inbox.deliver([make_message(LARGE_OFFSET + 1, b"x")])
    archive_messages(lake, log, trigger=AVAILABLE_NOW).awaitTermination()
    assert lake.read(ARCHIVE_TABLE).count() == 8
    assert_rows_equal(
        get_archive_progress(lake),
        [
            ("Transaction", 0, 4, 1, LARGE_OFFSET + 2, 2),
            ("Transaction", 1, 3, 1, LARGE_OFFSET + 1, 1),
            ("transaction", 0, 1, 2, 3, 1),
        ],
    )


def test_kafka_source_sets_subscription_and_sasl_options_and_omits_password_from_repr(
    spark,
):
    # The broker address and credentials are dummy values.
    source = KafkaTopicSource(
        spark, "broker.example:9092", sasl_plain_options("reader", 'pass"word')
    )
    options = source.connector_options("Transaction", "latest")
    assert (options["subscribe"], options["startingOffsets"]) == (
        "Transaction",
        "latest",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="reader" password="pass\"word";'
    )
    assert "Transaction" in options["groupIdPrefix"]
    assert "word" not in repr(source)
