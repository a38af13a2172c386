"""Test message decoding. All messages, including the corrupt ones, are synthetic."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import PythonException
from millrace.operators.decode import (
    FAILFAST,
    decode_events,
    is_corrupt,
    is_decoding_failure,
    parse_cdc_envelopes,
    with_writer_record,
)
from millrace.schemas import KAFKA_METADATA_SCHEMA, KAFKA_MESSAGE_SCHEMA, RAW_CDC_SCHEMA
from millrace.sources.registry import TopicSchema
from tests.builders import make_df, make_message, get_physical_plan
from tests.compare import collect_rows
from tests.java_avro import JavaAvro, to_wire_format


def make_record_schema(record_name="Row", /, **fields):
    avro_fields = [
        (
            {"name": name, "type": spec[0], "default": spec[1]}
            if isinstance(spec, tuple)
            else {"name": name, "type": spec}
        )
        for name, spec in fields.items()
    ]
    return {
        "type": "record",
        "name": record_name,
        "namespace": "test",
        "fields": avro_fields,
    }


ID_NAME_SCHEMA = json.dumps(make_record_schema(id="long", name=["null", "string"]))
DECIMAL_TYPE = {"type": "bytes", "logicalType": "decimal", "precision": 4, "scale": 2}
TIMESTAMP_MILLIS_TYPE = {"type": "long", "logicalType": "timestamp-millis"}


def make_messages_df(spark, *values):
    return make_df(
        spark,
        KAFKA_MESSAGE_SCHEMA,
        [make_message(offset, value) for offset, value in enumerate(values)],
    )


def decode_and_collect(spark, schema, *values, **options):
    return collect_rows(
        decode_events(make_messages_df(spark, *values), schema, **options).drop(
            *KAFKA_METADATA_SCHEMA.names
        )
    )


def test_decodes_known_byte_sequences(spark):
    cases = {
        "00 00000007 02 02 04 6162": (1, "ab"),
        "00 00000007 01 00": (-1, None),
        "00 00000007 8001 02 00": (64, ""),
        "00 00000007 ffffffffffffffffff01 00": (-(2**63), None),
        "ff ffffffff 02 02 02 ff 0000": (1, "�"),
        "00 00000007 02 02 04 61": (None, None),
        "00 00000007 02 02 01": (None, None),
        "00 00000007 02 04": (None, None),
        "00 00000007 02 01": (None, None),
        "00 00000007 ffffffffffffffffffff01 00": (None, None),
        "00 00": (None, None),
    }
    assert decode_and_collect(
        spark, ID_NAME_SCHEMA, *map(bytes.fromhex, cases), None
    ) == [*cases.values(), (None, None)]


def test_decodes_all_types_encoded_by_java_avro(spark):
    point_schema = make_record_schema("Point", x="int")
    field_cases = {
        "flag": ("boolean", True, True),
        "single": ("float", 0.5, 0.5),
        "double": ("double", -1e300, -1e300),
        "raw": ("bytes", "\x00\xff", b"\x00\xff"),
        "four": ({"type": "fixed", "name": "Four", "size": 4}, "abcd", b"abcd"),
        "suit": ({"type": "enum", "name": "Suit", "symbols": ["A", "B"]}, "B", "B"),
        "price": (DECIMAL_TYPE, "\xff\x6a", Decimal("-1.50")),
        "day": ({"type": "int", "logicalType": "date"}, -1, date(1969, 12, 31)),
        "moment": (
            TIMESTAMP_MILLIS_TYPE,
            1500,
            datetime(1970, 1, 1, 0, 0, 1, 500000, timezone.utc),
        ),
        "first": (point_schema, {"x": -(2**31)}, {"x": -(2**31)}),
        "others": (
            {"type": "array", "items": "test.Point"},
            [{"x": 1}, {"x": 2}],
            [{"x": 1}, {"x": 2}],
        ),
        "tags": (
            {"type": "map", "values": ["string", "null"]},
            {"k": {"string": "é"}},
            [("k", "é")],
        ),
        "count": (["int", "long"], {"int": 3}, 3),
        "either": (
            ["null", "int", "string"],
            {"string": "s"},
            {"member0": None, "member1": "s"},
        ),
    }
    schema = json.dumps(
        make_record_schema(
            **{name: avro_type for name, (avro_type, _, _) in field_cases.items()}
        )
    )
    payload = JavaAvro(spark, schema).encode(
        {name: value for name, (_, value, _) in field_cases.items()}
    )
    complete_row, *truncated_rows = decode_and_collect(
        spark,
        schema,
        *(to_wire_format(1, payload[:size]) for size in range(len(payload), -1, -1)),
    )
    assert complete_row == tuple(expected for _, _, expected in field_cases.values())
    assert set(truncated_rows) == {(None,) * len(field_cases)}


def test_handles_size_prefixed_array_blocks_and_decimal_overflow(spark):
    array_schema = json.dumps(
        make_record_schema(numbers={"type": "array", "items": "int"})
    )
    assert decode_and_collect(
        spark, array_schema, to_wire_format(1, bytes.fromhex("03 04 02 04 02 06 00"))
    ) == [([1, 2, 3],)]
    assert decode_and_collect(
        spark,
        json.dumps(make_record_schema(price=DECIMAL_TYPE)),
        to_wire_format(1, b"\x04\x27\x10"),
    ) == [(None,)]


def test_failfast_raises_on_corrupt_message_but_not_tombstone(spark):
    assert decode_and_collect(
        spark, ID_NAME_SCHEMA, None, to_wire_format(7, b"\x02\x00"), mode=FAILFAST
    ) == [(None, None), (1, None)]
    with pytest.raises(PythonException) as exc_info:
        decode_and_collect(
            spark, ID_NAME_SCHEMA, to_wire_format(7, b"\x02"), mode=FAILFAST
        )
    assert is_decoding_failure(exc_info.value)
    with pytest.raises(ValueError, match="DROP"):
        decode_and_collect(spark, ID_NAME_SCHEMA, mode="DROP")


def test_all_null_record_is_not_corrupt(spark):
    schema = json.dumps(make_record_schema(name=["null", "string"]))
    flags_df = make_messages_df(
        spark, to_wire_format(1, b"\x00"), to_wire_format(1, b""), None
    ).select(is_corrupt(schema))
    assert collect_rows(flags_df) == [(False,), (True,), (False,)]


def test_allows_key_and_value_fields_but_rejects_kafka_metadata_names(spark):
    assert decode_and_collect(
        spark,
        json.dumps(make_record_schema(key="int", value="int")),
        to_wire_format(1, b"\x02\x04"),
    ) == [(1, 2)]
    with pytest.raises(ValueError, match="offset"):
        decode_and_collect(spark, json.dumps(make_record_schema(Offset="int")))


def test_older_schema_versions_are_aligned_by_name_with_defaults(spark):
    old_schema = make_record_schema(
        dropped="int", id="int", inner=make_record_schema("Inner", a="int")
    )
    new_schema = make_record_schema(
        inner=make_record_schema("Inner", a="int", b=("string", "blank")),
        id="long",
        price=(DECIMAL_TYPE, "\x64"),
        since=(TIMESTAMP_MILLIS_TYPE, 1000),
        tags=({"type": "map", "values": "string"}, {}),
    )
    versions = [
        TopicSchema(2**32 - 1, 1, json.dumps(old_schema)),
        TopicSchema(9, 4, json.dumps(new_schema)),
    ]
    messages_df = make_messages_df(
        spark,
        to_wire_format(2**32 - 1, b"\x02\x04\x06"),
        to_wire_format(9, b"\x02"),
        to_wire_format(8, b"\x02\x04\x06"),
    )
    default_timestamp = datetime(1970, 1, 1, 0, 0, 1, tzinfo=timezone.utc)
    expected_record = {
        "inner": {"a": 3, "b": "blank"},
        "id": 2,
        "price": Decimal(1),
        "since": default_timestamp,
        "tags": [],
    }
    aligned_df = with_writer_record(messages_df, versions).select(
        "writer_version", "record"
    )
    assert collect_rows(aligned_df) == [(1, expected_record), (4, None), (None, None)]
    no_defaults_df = with_writer_record(
        messages_df, versions, use_defaults=False
    ).select("record.price", "record.inner.b")
    assert collect_rows(no_defaults_df)[0] == (None, None)


def test_filter_on_decoded_field_does_not_decode_twice(spark):
    plan = get_physical_plan(
        decode_events(make_messages_df(spark, None), ID_NAME_SCHEMA).where("id > 0")
    )
    assert plan.count(") ArrowEvalPython") == 1


def test_parses_cdc_envelopes(spark):
    cases = {
        b'{"schema":{"b": 1, "a": 2},"payload":{"source":{"ord": 2},"op":"c","ts_ms":5}}': (
            '{"b":1,"a":2}',
            '{"ord":2}',
            "c",
            5,
            None,
        ),
        b'{"payload":{"op":"u","ts_ms":"5","transaction":"t"}}': (
            None,
            None,
            "u",
            None,
            "t",
        ),
        b'{"payload":{"op":"\xff","ts_ms":5.0}}': (None, None, "�", None, None),
        b'{"schema":"s","payload":7}': ("s", None, None, None, None),
        b'{"schema":"s","payload":{"op":"c"': (None,) * 5,
        b'{"op":"c"}': (None,) * 5,
        None: (None,) * 5,
    }
    parsed_df = parse_cdc_envelopes(make_messages_df(spark, *cases))
    assert parsed_df.schema.simpleString() == RAW_CDC_SCHEMA.simpleString()
    assert collect_rows(
        parsed_df.select("schema", "source", "op", "ts_ms", "transaction")
    ) == list(cases.values())


def test_cdc_envelope_parsing_preserves_numeric_precision(spark):
    value = rb'{"payload": {"after": {"a": 12345678901234567890.12, "b": "x\": 1.0,", "c": [1e400, -7]}, "op": 1.50}}'
    parsed_df = parse_cdc_envelopes(
        make_df(
            spark,
            KAFKA_MESSAGE_SCHEMA,
            [make_message(0, value), make_message(1, value.replace(b"1.50", b"01.5"))],
        )
    )
    expected_after = r'{"a":12345678901234567890.12,"b":"x\": 1.0,","c":[1e400,-7]}'
    assert collect_rows(parsed_df.select("after", "op")) == [
        (expected_after, "1.50"),
        (None, None),
    ]
