"""Test the Avro decoding plans against Apache Avro's Java decoder and plain Python references."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from millrace.plans import decoding, ingestion
from millrace.schemas import KAFKA_METADATA_SCHEMA
from tests.compare import assert_rows_equal, read_table_rows
from tests.java_avro import JavaAvro


@pytest.fixture(scope="module")
def log(spark, data_dir):
    """Return messages by topic, with Avro values decoded by the latest schema (``latest``) and writer schema (``own``)."""
    messages_by_topic = defaultdict(list)
    for message in read_table_rows(data_dir, "topic_log"):
        messages_by_topic[message["topic"]].append(message)
    registered_schemas = sorted(
        read_table_rows(data_dir, "topic_schemas"), key=lambda row: row["version"]
    )
    for topic in ("Transaction", "Receipt"):
        versions_by_header = {
            b"\0"
            + row["schema_id"].to_bytes(4, "big"): (
                row["version"],
                JavaAvro(spark, row["schema"]),
            )
            for row in registered_schemas
            if row["subject"] == f"{topic}-value"
        }
        _, latest_decoder = list(versions_by_header.values())[-1]
        for message in messages_by_topic[topic]:
            value = message["value"] or b""
            message["version"], writer_decoder = versions_by_header.get(
                value[:5], (None, None)
            )
            message["latest"], message["own"] = latest_decoder.decode(
                value[5:]
            ), writer_decoder and writer_decoder.decode(value[5:])
    return messages_by_topic


def where(message):
    return message["partition"], message["offset"]


def decode_amount(latin1_text):
    return (
        Decimal(int.from_bytes(latin1_text.encode("latin-1"), "big", signed=True)) / 100
    )


def get_receipt_header(receipt):
    issued_at = datetime.fromtimestamp(receipt["issuedAt"] / 1000, timezone.utc)
    return receipt["clientId"], receipt["receiptLinkingKey"], issued_at


def is_accepted(message):
    return bool(message["latest"] and message["latest"]["clientId"])


def test_decodes_receipts_with_latest_schema(spark, data_dir, log):
    def extract_fields(receipt):
        lines_total = sum(
            line["quantity"] * decode_amount(line["unitPrice"])
            for line in receipt["lines"]
        )
        sale_fields = (
            receipt["channel"],
            decode_amount(receipt["total"]),
            receipt["taxRate"],
            receipt["paperless"],
        )
        return (
            *get_receipt_header(receipt),
            *sale_fields,
            len(receipt["lines"]),
            lines_total,
            receipt["attributes"].get("till"),
        )

    expected = [
        (*where(m), *(extract_fields(m["latest"]) if m["latest"] else [None] * 10))
        for m in log["Receipt"]
    ]
    assert_rows_equal(decoding.avro_decode(spark, data_dir), expected)


def test_decodes_receipts_with_writer_schema(spark, data_dir, log):
    def extract_fields(version, receipt):
        added_fields = receipt.get("taxRate"), receipt.get("paperless", False)
        return (
            version,
            *get_receipt_header(receipt),
            decode_amount(receipt["total"]),
            *added_fields,
            len(receipt["lines"]),
            len(receipt.get("attributes", {})),
        )

    expected = [
        (
            *where(m),
            *(extract_fields(m["version"], m["own"]) if m["own"] else [None] * 9),
        )
        for m in log["Receipt"]
    ]
    assert_rows_equal(decoding.avro_decode_writer_schema(spark, data_dir), expected)


def test_schema_evolution(spark, data_dir, log):
    expected = [
        (
            merge_schema,
            *where(m),
            receipt["receiptLinkingKey"],
            decode_amount(receipt["total"]),
            receipt.get("taxRate"),
            receipt.get("paperless"),
        )
        for m in log["Receipt"]
        for merge_schema in (True, False)
        if (receipt := m["own"]) and (merge_schema or m["version"] == 1)
    ]
    assert_rows_equal(ingestion.schema_evolution(spark, data_dir), expected)


def test_error_modes(spark, data_dir, log):
    def count_total_and_null_rows(messages):
        return len(messages), sum(
            all(v is None for v in (m["latest"] or {}).values()) for m in messages
        )

    clean_counts = count_total_and_null_rows(
        [m for m in log["Transaction"] if m["latest"] or m["value"] is None]
    )
    expected = [
        ("all", "PERMISSIVE", False, *count_total_and_null_rows(log["Transaction"])),
        ("all", "FAILFAST", True, None, None),
    ]
    expected += [
        ("clean", mode, False, *clean_counts) for mode in ("PERMISSIVE", "FAILFAST")
    ]
    assert_rows_equal(decoding.decode_error_modes(spark, data_dir), expected)


def test_ingests_accepted_payments_into_raw_table(spark, data_dir, log):
    accepted = filter(is_accepted, log["Transaction"])
    expected = [
        (*map(m.get, KAFKA_METADATA_SCHEMA.names), *m["latest"].values())
        for m in accepted
    ]
    assert_rows_equal(ingestion.ingest_events(spark, data_dir), expected)


def test_ingests_all_configured_topics(spark, data_dir, log):
    def make_expected_row(topic, data_type, table):
        written_count = (
            len(log[topic]) if data_type == "cdc" else sum(map(is_accepted, log[topic]))
        )
        return topic, data_type, table, written_count, len(log[topic]) - written_count

    expected = [
        make_expected_row("Transaction", "event", "raw.transaction"),
        make_expected_row("Receipt", "event", "raw.receipt"),
        make_expected_row("Client", "cdc", "raw.cdc_client"),
        make_expected_row("PaymentSource", "cdc", "raw.cdc_payment_source"),
    ]
    assert_rows_equal(ingestion.ingest_configured_topics(spark, data_dir), expected)


def test_replay_recovers_or_classifies_rejects(spark, data_dir, log):
    def get_expected_outcome(message):
        value = message["value"]
        writer_record = message["own"]
        reject_checks = {
            "tombstone": lambda: value is None,
            "short": lambda: len(value) < 5,
            "bad_magic": lambda: value[0] != 0,
            "unknown_schema": lambda: message["version"] is None,
            "corrupt": lambda: writer_record is None,
            "no_client": lambda: not writer_record["clientId"],
        }
        if reject_reason := next(
            (reason for reason, check in reject_checks.items() if check()), None
        ):
            return reject_reason, None, None, None, None
        return "recovered", *map(
            writer_record.get,
            ("clientId", "clientTransactionId", "clientPaymentSourceId", "data"),
        )

    expected = [
        (*where(m), *get_expected_outcome(m))
        for m in log["Transaction"]
        if not is_accepted(m)
    ]
    assert_rows_equal(ingestion.replay_rejects(spark, data_dir), expected)


def test_missing_client_id_rejects_entire_write(spark, data_dir, log):
    input_counts = Counter(m["timestamp"].date() for m in log["Transaction"])
    invalid_counts = Counter(
        m["timestamp"].date() for m in log["Transaction"] if not is_accepted(m)
    )
    expected = [
        (
            day,
            row_count,
            invalid_counts[day],
            not invalid_counts[day],
            0 if invalid_counts[day] else row_count,
        )
        for day, row_count in input_counts.items()
    ]
    assert_rows_equal(ingestion.not_null_constraint(spark, data_dir), expected)


def try_convert(convert, value):
    try:
        return convert(value)
    except (TypeError, ValueError, ArithmeticError):
        return None


def test_topic_to_mart_end_to_end(spark, data_dir, log):
    deduplicated_events = {}
    for message in sorted(filter(is_accepted, log["Transaction"]), key=where):
        event = (try_convert(json.loads, message["latest"]["data"]) or {}).get(
            "transaction"
        ) or {}
        deduplicated_events.setdefault(
            event.get("eventId") or where(message),
            (message["latest"]["clientId"], event),
        )
    amounts_by_group = defaultdict(list)
    for client_id, event in deduplicated_events.values():
        event_time = try_convert(datetime.fromisoformat, event.get("time"))
        event_date = (
            event_time
            and (
                event_time.astimezone(timezone.utc) if event_time.tzinfo else event_time
            ).date()
        )
        amount = try_convert(Decimal, str(event.get("homeAmount"))) or Decimal(0)
        amounts_by_group[client_id, event_date, event.get("state")].append(
            amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
    expected = [
        (*group_key, len(amounts), sum(amounts))
        for group_key, amounts in amounts_by_group.items()
    ]
    assert_rows_equal(ingestion.topic_to_mart(spark, data_dir), expected)
