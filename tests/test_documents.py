"""Test document CDC processing against a sequential event replay in plain Python."""

import copy
import json
import random

import pytest

from millrace.jobs.replicate import replicate
from millrace.operators.changes import get_live_rows
from millrace.operators.document_audits import (
    compute_field_changes,
    find_sequence_anomalies,
)
from millrace.operators.documents import get_current_documents, build_document_history
from millrace.plans.documents import cdc_field_changes
from millrace.schemas import CLIENTS, RAW_CDC_SCHEMA
from millrace.streaming.sinks import AVAILABLE_NOW
from tests.builders import (
    StreamInputDir,
    timestamp_at,
    drop_last_checkpoint_commit,
    make_df,
)
from tests.compare import assert_rows_equal, read_table_rows


def parse_json_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def reference_apply_patch(document, patch):
    if not any(key.startswith("$") for key in patch):
        return patch
    document = copy.deepcopy(document)
    for operator in ("$set", "$unset"):
        for path, value in (
            patch[operator].items() if isinstance(patch.get(operator), dict) else ()
        ):
            *parents, leaf = path.split(".")
            node = document
            for parent in parents:
                if operator == "$set" and not isinstance(node.get(parent), dict):
                    node[parent] = {}
                node = node[parent] if isinstance(node.get(parent), dict) else {}
            if operator == "$set":
                node[leaf] = value
            else:
                node.pop(leaf, None)
    return document


def replay_events(events):
    """Yield ``(event, doc_id, before, after)`` for each parseable, deduplicated event in offset order."""
    documents = {}
    for _, event in sorted(
        {(event["offset"], event["partition"]): event for event in events}.items()
    ):
        op = event["op"]
        payload = (
            parse_json_object(event["after" if op in ("c", "r") else "filter"]) or {}
        )
        if op not in ("c", "r", "u", "d") or not isinstance(payload.get("_id"), str):
            continue
        before = after = documents.get(payload["_id"])
        if op != "u":
            after = None if op == "d" else payload
        elif before is not None and parse_json_object(event["patch"]) is not None:
            after = reference_apply_patch(before, parse_json_object(event["patch"]))
        documents[payload["_id"]] = after
        yield event, payload["_id"], before, after


def flatten_document(document, prefix=""):
    flattened = {}
    for key, value in (document or {}).items():
        if isinstance(value, dict):
            flattened |= flatten_document(value, f"{prefix}{key}.")
        elif value is not None and prefix + key != "_id":
            compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
            flattened[prefix + key] = value if isinstance(value, str) else compact_json
    return flattened


def get_tracked_values(document):
    return (
        None
        if document is None
        else tuple(
            flatten_document(document).get(field.path) for field in CLIENTS.fields
        )
    )


def expected_documents(events):
    latest_by_id = {
        doc_id: (after, event["offset"])
        for event, doc_id, _, after in replay_events(events)
    }
    return [
        (doc_id, *get_tracked_values(after), offset)
        for doc_id, (after, offset) in latest_by_id.items()
        if after is not None
    ]


def expected_field_changes(events):
    return [
        (
            event["partition"],
            event["offset"],
            field,
            doc_id,
            event["op"],
            old.get(field),
            new.get(field),
        )
        for event, doc_id, before, after in replay_events(events)
        for old, new in [(flatten_document(before), flatten_document(after))]
        for field in old | new
        if old.get(field) != new.get(field)
    ]


@pytest.fixture(scope="module")
def events():
    """Generate synthetic CDC events of every shape, some deliberately malformed; about half share one hot key."""
    rng = random.Random(5)

    def generate_scalar():
        return rng.choice(["x", "y", "", "é\t", None, 7, True])

    def generate_address():
        return rng.choice(
            [
                {"city": generate_scalar(), "geo": {"lat": generate_scalar()}},
                {},
                None,
                '{"city":"text"}',
                [generate_scalar()],
            ]
        )

    def generate_document(doc_id):
        fields = {
            "name": generate_scalar(),
            "tier": generate_scalar(),
            "parentId": generate_scalar(),
            "address": generate_address(),
            "tags": [{"b": 1, "a": 2}],
        }
        return {"_id": doc_id} | dict(rng.sample(sorted(fields.items()), 4))

    def generate_patch(doc_id):
        values = {
            "tier": generate_scalar(),
            "address": generate_address(),
            "address.city": generate_scalar(),
            "address.geo.lat": generate_scalar(),
        }
        set_fields = dict(rng.sample(sorted(values.items()), rng.randint(1, 3)))
        unset_fields = dict.fromkeys(rng.sample(sorted(values), 1), True)
        combined_patch = {"$unset": unset_fields, "$v": 1, "$set": set_fields}
        edge_cases = [
            {"$inc": {"tier": 1}},
            {"$set": 5},
            {"$v": 1, "tier": "x"},
            {},
            [1],
            generate_document(doc_id),
        ]
        return rng.choice(
            [
                {"$set": set_fields},
                {"$set": set_fields},
                {"$unset": unset_fields},
                combined_patch,
                rng.choice(edge_cases),
            ]
        )

    def serialize_or_corrupt(value):
        return rng.choice([json.dumps(value)] * 20 + [json.dumps(value)[:-1], None])

    rows = []
    for i in range(600):
        doc_id = rng.choice(["hot"] * 5 + ["a", "b", "", 5, None])
        rows.append(
            {
                "partition": i % 2,
                "offset": i // 2,
                "timestamp": timestamp_at(rng.randrange(1000)),
                "op": rng.choice([*"ccruuuuuuuuuudn", None]),
                "after": serialize_or_corrupt(generate_document(doc_id)),
                "patch": serialize_or_corrupt(generate_patch(doc_id)),
                "filter": serialize_or_corrupt({"_id": doc_id}),
            }
        )
    return rng.sample(rows + rows[::9], len(rows + rows[::9]))


def test_current_documents(spark, events):
    assert_rows_equal(
        get_current_documents(make_df(spark, RAW_CDC_SCHEMA, events), CLIENTS.fields),
        expected_documents(events),
    )


def test_document_history(spark, as_if_large, events):
    versions_by_id = {}
    for event, doc_id, before, after in replay_events(events):
        if get_tracked_values(before) != get_tracked_values(after):
            history = versions_by_id.setdefault(doc_id, [])
            if before is not None:
                history[-1][-2:] = event["timestamp"], after is None
            if after is not None:
                history.append(
                    [
                        doc_id,
                        len(history) + 1,
                        *get_tracked_values(after),
                        event["timestamp"],
                        None,
                        False,
                    ]
                )
    expected = [
        tuple(version) for history in versions_by_id.values() for version in history
    ]
    assert_rows_equal(
        build_document_history(make_df(spark, RAW_CDC_SCHEMA, events), CLIENTS.fields),
        expected,
    )


def test_field_changes(spark, as_if_large, events):
    assert_rows_equal(
        compute_field_changes(make_df(spark, RAW_CDC_SCHEMA, events)),
        expected_field_changes(events),
    )


def test_client_cdc_field_changes(spark, data_dir):
    assert_rows_equal(
        cdc_field_changes(spark, data_dir),
        expected_field_changes(read_table_rows(data_dir, "raw_cdc_client")),
    )


def test_replication_handles_out_of_order_batches_and_crash_recovery(
    spark, lake, tmp_path, events
):
    input_dir = StreamInputDir(spark, tmp_path / "inbox", RAW_CDC_SCHEMA)
    for start, end in [(0, 30), (30, 60), (0, len(events))]:
        input_dir.deliver(events[start:end])
        replicate(lake, input_dir.stream(), CLIENTS, AVAILABLE_NOW).awaitTermination()
        assert_rows_equal(
            lake.read(CLIENTS.table_name), expected_documents(events[:end])
        )
        drop_last_checkpoint_commit(lake.checkpoint(CLIENTS.table_name))
    published_df = get_live_rows(lake.feed(CLIENTS.table_name).read(), ["client_id"])
    assert_rows_equal(
        published_df.select(*lake.read(CLIENTS.table_name).columns),
        expected_documents(events),
    )


def test_documents_and_audits_handle_edge_case_patches_consistently(spark):
    # The malformed patches are synthetic test data.
    patches = [
        '{"$set":"junk","$unset":{"tier":true}}',
        '{"$set":{"tier":"x"},"$unset":1}',
        '{"$set":{"tier":"Z"}}}',
    ]
    payloads = [
        {"op": "c", "after": '{"_id":"a","name":"A","tier":"gold","x":1,"x":2}'}
    ]
    payloads += [
        {"op": "u", "filter": '{"_id":"a"}', "patch": patch}
        for patch in (*patches, '{"$set":{"name.first":"Q"}}')
    ]
    events_df = make_df(
        spark,
        RAW_CDC_SCHEMA,
        [
            {"partition": 0, "offset": offset} | payload
            for offset, payload in enumerate(payloads)
        ],
    )
    assert_rows_equal(
        get_current_documents(events_df, CLIENTS.only("name", "tier")),
        [("a", None, "gold", 4)],
    )
    changes_df = (
        compute_field_changes(events_df)
        .where("offset > 0")
        .select("offset", "field", "old_value", "new_value")
    )
    assert_rows_equal(
        changes_df, [(4, "name", "A", None), (4, "name.first", None, "Q")]
    )
    assert_rows_equal(find_sequence_anomalies(events_df), [(0, 3, "a", "bad_patch")])
