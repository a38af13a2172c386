from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string
from pyspark.sql.types import BooleanType, DoubleType, StructType, TimestampType

from millrace.functions import jsons, wire
from millrace.functions.conversions import cast_text, decode_utf8
from millrace.functions.money import round_to_cents, is_finite
from millrace.functions.naming import camel_to_snake, snake_to_camel, table_name_for
from millrace.functions.quoting import quote_literal
from millrace.functions.times import HOUR, to_epoch_micros, time_bucket_start, utc_date
from tests.builders import make_df
from tests.compare import collect_rows


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def check(spark):
    def assert_cases(column_fn, cases, input_type="string"):
        input_df = make_df(spark, f"x {input_type}", [(value,) for value in cases])
        results = [
            result for (result,) in collect_rows(input_df.select(column_fn(col("x"))))
        ]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_camel_to_snake(check):
    cases = {
        "PaymentSource": "payment_source",
        "HTTPServer": "h_t_t_p_server",
        "_kafka_timestampType": "kafka_timestamp_type",
        "paymentStore_Store_id": "payment_store__store_id",
        "ЖуÖl 商店\nX": "жу_öl 商店\n_x",
        "ΟΣ": "ο_σ",
        "ǅa": "ǅa",
        "___": "",
        "": "",
        None: None,
    }
    check(camel_to_snake, cases)
    check(camel_to_snake, {result: result for result in cases.values()})


def test_snake_to_camel(check):
    cases = {
        "payment_source": "PaymentSource",
        "last4digits": "Last4Digits",
        "clientId": "Clientid",
        "it's__a b\tc_": "It'SA B\tC",
        "éa商店x": "ÉA商店X",
        "ǆa_ßa": "ǅaSsa",
        "": "",
        None: None,
    }
    check(snake_to_camel, cases)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("aBßÉéЖжǅ商_ 4'́😀", max_size=12), min_size=20, max_size=40))
def test_snake_to_camel_matches_unicode_title_case(check, names):
    check(snake_to_camel, {name: name.title().replace("_", "") for name in names})


def test_table_name_is_derived_from_topic():
    topics = ("Transaction", "PaymentSource", "core.card-events")
    assert [table_name_for(topic) for topic in topics] == [
        "transaction",
        "payment_source",
        "core_card_events",
    ]


def test_cast_text_accepts_only_iso_8601_timestamps(check):
    cases = {
        "2024-04-30T10:00:00.123456Z": utc_datetime(2024, 4, 30, 10, 0, 0, 123456),
        "2024-04-30T10:00:00": utc_datetime(2024, 4, 30, 10),
        "2024-04-30T10:00:00+05:30": utc_datetime(2024, 4, 30, 4, 30),
        "2024-04-30T10:00-0100": utc_datetime(2024, 4, 30, 11),
        "2024-04-30": utc_datetime(2024, 4, 30),
        "20240422T100000Z": utc_datetime(2024, 4, 22, 10),
        "2024-04-22T10Z": utc_datetime(2024, 4, 22, 10),
        "2024-04-22T10:00:00,5Z": utc_datetime(2024, 4, 22, 10, 0, 0, 500000),
    }
    invalid_inputs = (
        "2024-04-31T10:00:00Z",
        "2024-04-30T25:00:00Z",
        "2024",
        "10:00:00",
        "31/04/24 10h00",
        "now",
        "",
        None,
    )
    check(
        lambda text: cast_text(text, TimestampType()),
        cases | dict.fromkeys(invalid_inputs),
    )


def test_cast_text_parses_numbers_and_booleans_strictly(check):
    invalid_cases = dict.fromkeys(
        ("12,50", "n/a", "1d", "NaN", "Infinity", " 1", "", None)
    )
    check(
        lambda text: cast_text(text, DoubleType()),
        {"12.5": 12.5, "-3": -3.0, "1.0E3": 1000.0} | invalid_cases,
    )
    check(
        lambda text: cast_text(text, BooleanType()),
        {"true": True, "false": False, "y": None, "1": None},
    )


def test_invalid_utf8_decodes_to_replacement_character(check):
    check(decode_utf8, {b"a\xffb": "a�b", "é".encode(): "é", None: None}, "binary")


def test_round_to_cents_and_is_finite(check):
    invalid_cases = dict.fromkeys(
        (None, float("nan"), float("inf"), 1e15, -1e15), Decimal(0)
    )
    check(
        round_to_cents,
        {0.125: Decimal("0.13"), -0.125: Decimal("-0.13"), 19.99: Decimal("19.99")}
        | invalid_cases,
        "double",
    )
    check(
        is_finite,
        {1e300: True, None: False, float("nan"): False, float("-inf"): False},
        "double",
    )


def test_time_functions_use_utc_and_handle_pre_epoch_timestamps(check):
    post_epoch = utc_datetime(2024, 1, 1, 0, 10)
    pre_epoch = utc_datetime(1969, 12, 31, 23, 59, 59, 500000)
    check(
        utc_date,
        {post_epoch: date(2024, 1, 1), pre_epoch: date(1969, 12, 31), None: None},
        "timestamp",
    )
    check(
        lambda ts: time_bucket_start(ts, HOUR),
        {
            post_epoch: utc_datetime(2024, 1, 1),
            pre_epoch: utc_datetime(1969, 12, 31, 23),
        },
        "timestamp",
    )
    assert (
        to_epoch_micros("1970-01-01 00:00:01")
        == to_epoch_micros("1970-01-01T01:00:01+01:00")
        == 1_000_000
    )


def test_wire_format_parsing(check):
    statuses = {
        None: "tombstone",
        b"": "short",
        b"\0\0\0\0": "short",
        b"\1\0\0\0\7x": "bad_magic",
        b"\0\0\0\0\7": "ok",
    }
    check(wire.frame_status, statuses, "binary")
    check(
        wire.schema_id,
        {b"\0\xff\xff\xff\xffx": 2**32 - 1, b"\1\0\0\0\7": None, b"\0": None},
        "binary",
    )
    check(
        wire.strip_header, {b"\1\0\0\0\7xy": b"xy", b"\0\0": b"", None: None}, "binary"
    )


def test_parse_object_tolerates_field_type_mismatch_but_rejects_malformed_json(check):
    schema = StructType.fromDDL("inner struct<leaf: string>, other string")
    # The malformed inputs are synthetic test data.
    malformed = (
        '{"other":"x","inner":{"leaf":tru}}',
        '{"other":"x"} junk',
        '{"other":"x"',
        "{'other':'x'}",
        "",
        None,
    )
    cases = {
        '{"inner":"text","other":"x"}': "x",
        ' {\n "other": 7\n}\n': "7",
        '{"Other":"x"}': None,
    }
    check(
        lambda text: jsons.parse_object(text, schema)["other"],
        cases | dict.fromkeys(malformed),
    )


def test_json_parsing_rejects_trailing_content_and_keeps_last_duplicate_key(check):
    # The malformed inputs are synthetic test data.
    malformed = (
        '{"a":"x"}}',
        '{"a":"x"}{"a":"y"}',
        '{"a":"x"},{"a":"y"}',
        '{"a":"x"}]',
        '{"a":"x"},{"_seal":0}]',
    )
    cases = {'{"a":"x","b":1,"b":2}': "x", '{"a":"x","a":"y"}': "y"} | dict.fromkeys(
        malformed
    )
    check(
        lambda text: jsons.parse_object(text, StructType.fromDDL("a string"))["a"],
        cases,
    )
    check(
        lambda text: jsons.as_text(jsons.get_field(jsons.parse_document(text), "a")),
        cases,
    )


def test_json_accessors_return_null_on_type_mismatch(check):
    def make_field_reader(convert):
        return lambda text: convert(
            jsons.get_field(jsons.parse_document(format_string('{"a":%s}', text)), "a")
        )

    check(
        make_field_reader(jsons.as_integer),
        {"3": 3, "3.5": None, '"3"': None, "true": None, str(2**63): None},
    )
    check(
        make_field_reader(jsons.as_number),
        {"3": 3.0, "3.5": 3.5, "1e2": 100.0, '"3"': None, "null": None},
    )
    check(
        make_field_reader(jsons.as_string),
        {'"3"': "3", "3": None, "null": None, "{}": None},
    )


def test_has_only_schema_fields_detects_unexpected_fields(check):
    schema = StructType.fromDDL("id string, card struct<bin: string, limit: double>")
    conforming = ('{"id":1.5,"card":{"limit":null,"bin":"x"}}', '{"card":{}}', "{}")
    nonconforming = (
        '{"bin":"x"}',
        '{"card":{"id":1}}',
        '{"id":{"id":1}}',
        '{"ID":1}',
        '{"id: STRING, id":1}',
    )
    cases = dict.fromkeys(conforming, True) | dict.fromkeys(nonconforming, False)
    check(lambda text: jsons.has_only_schema_fields(text, schema), cases)


def test_quote_literal_round_trips_with_variable_substitution_enabled(spark):
    text = "it's \\n ${spark.app.name} \\u0041"
    session = spark.newSession()
    session.conf.set("spark.sql.variable.substitute", "true")
    assert session.sql(
        f"SELECT {quote_literal(text)}, {quote_literal(None)}"
    ).first() == (text, None)
