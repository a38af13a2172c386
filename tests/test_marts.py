"""Test the batch marts on small inputs, with hand-computed results for ties, boundaries and nulls."""

import json
from datetime import date
from decimal import Decimal

import pytest

from millrace.marts import cards, customers, dimensions, payments, receipts, spending
from millrace.schemas import RAW_CDC_SCHEMA
from tests.builders import REFINED_SCHEMA, timestamp_at, make_df, make_payment
from tests.compare import assert_rows_equal

SECONDS_PER_DAY = 86_400
MONDAY, MARCH = date(2024, 3, 4), date(2024, 3, 1)
EXPORTS_SCHEMA = (
    "externalId string, snapshot_date date, status string, replacesId string"
)
RECEIPTS_SCHEMA = "partition int, offset bigint, clientId string, receiptLinkingKey string, data string"
COLUMN_ALIASES = {
    "amount": "transaction_homeAmount",
    "card": "paymentSource_externalId",
    "category": "paymentStore_mcgCode",
    "currency": "transaction_homeCurrency",
    "customer": "clientCustomerId",
    "event": "transaction_eventId",
    "id": "transaction_id",
    "latitude": "paymentStore_Store_location_latitude",
    "link": "transaction_receiptLinkingKey",
    "longitude": "paymentStore_Store_location_longitude",
    "merchant": "paymentStore_Merchant_id",
    "modified": "paymentStore_Store_lastModifiedDate",
    "paid": "transaction_merchantAmount",
    "paid_in": "transaction_merchantCurrency",
    "state": "transaction_state",
    "store": "paymentStore_Store_id",
    "store_name": "paymentStore_Store_name",
}


@pytest.fixture
def refined(spark):
    """Return a factory that builds a refined DataFrame with sequential offsets.

    Each row is a dict keyed by ``COLUMN_ALIASES``, plus an optional ``day`` offset from ``MONDAY``.
    Keyword arguments set defaults for every row.
    """

    def make_refined_df(*rows, **defaults):
        records = []
        for offset, row in enumerate(defaults | row for row in rows):
            day = row.pop("day", 0)
            records.append(
                make_payment(
                    offset,
                    day and day * SECONDS_PER_DAY,
                    **{COLUMN_ALIASES[alias]: row[alias] for alias in row},
                )
            )
        return make_df(spark, REFINED_SCHEMA, records)

    return make_refined_df


def test_category_rollup_separates_null_category_from_subtotal_and_deduplicates_events(
    refined,
):
    df = refined(
        {"category": "food", "event": "e"},
        {"event": "e"},
        {},
        state="CLEARED",
        currency="EUR",
    )
    assert_rows_equal(
        spending.build_category_rollup(df).select(
            "depth", "month_start", "category", "events", "cards"
        ),
        [(1, None, None, 2, 1), (2, None, None, 2, 1), (3, MARCH, None, 2, 1)]
        + [(4, MARCH, None, 1, 1), (4, MARCH, "food", 1, 1)],
    )


def test_top_merchants_breaks_ties_by_id_and_computes_share_before_limit(refined):
    amounts = {"b": 30.0, "a": 30.0, "c": 30.0, "d": 10.0, None: 99.0}
    df = refined(
        *({"merchant": name, "amount": amount} for name, amount in amounts.items()),
        state="CLEARED",
    )
    assert_rows_equal(
        spending.rank_top_merchants(df, 2).select("place", "merchant_id", "share"),
        [(1, "a", 0.3), (2, "b", 0.3)],
    )


def test_rolling_spend_uses_seven_calendar_days_and_resets_month_to_date(refined):
    df = refined(*({"day": day} for day in (-4, 2, 3, None)), state="CLEARED")
    expected = [
        (date(2024, 2, 29), 10, 10, 10),
        (date(2024, 3, 6), 10, 20, 10),
        (date(2024, 3, 7), 10, 20, 20),
    ]
    assert_rows_equal(spending.compute_rolling_spend(df).drop("clientId"), expected)


def test_exchange_rates_require_finite_positive_amounts_and_distinct_currencies(
    refined,
):
    excluded_rows = [
        {"paid": 0.0},
        {"paid": float("inf")},
        {"paid_in": "EUR"},
        {"paid_in": None},
    ]
    df = refined(
        {},
        {"paid": 20.0},
        *excluded_rows,
        state="CLEARED",
        currency="EUR",
        paid_in="USD",
        paid=5.0,
    )
    assert_rows_equal(
        spending.aggregate_currency_pairs(df),
        [(MONDAY, "EUR", "USD", 2, 20.0, 25.0, 0.8, 0.5, 2.0)],
    )


def test_store_grid_floors_coordinates_and_groups_invalid_ones_in_null_cell(refined):
    coordinates = [
        ("0.25", "-0.01"),
        ("90", "180"),
        ("90.1", "1"),
        ("0", "0.0"),
        ("1e1", "1"),
        (None, "1"),
    ]
    df = refined(
        *(
            {"latitude": latitude, "longitude": longitude}
            for latitude, longitude in coordinates
        )
    )
    assert_rows_equal(
        spending.aggregate_store_grid(df).drop("stores", "cards"),
        [(1, -1, 1), (360, 720, 1), (None, None, 4)],
    )


def test_payment_lifecycle_uses_earliest_timestamps_summed_amounts_and_most_advanced_state(
    refined,
):
    later_events = [
        {"state": "CLEARED", "day": 2},
        {"state": "CLEARED", "day": 1},
        {"state": "REFUNDED", "amount": None},
    ]
    df = refined(
        {}, *later_events, {"id": "odd", "state": "cleared"}, {"id": None}, id="p"
    )
    expected = [
        (
            "p",
            timestamp_at(0),
            timestamp_at(SECONDS_PER_DAY),
            float(SECONDS_PER_DAY),
            10,
            20,
            0,
            "REFUNDED",
        ),
        ("odd", None, None, None, 0, 0, 0, "UNKNOWN"),
    ]
    assert_rows_equal(payments.build_payment_lifecycles(df).drop("clientId"), expected)


def test_previous_approval_rate_uses_only_the_immediately_preceding_week(refined):
    df = refined(
        {},
        {"day": 6, "state": "DECLINED"},
        {"day": 7},
        {"day": 21},
        {"day": 14, "state": "CLEARED"},
    )
    rates_df = payments.compute_approval_rates(df).selectExpr(
        "day(week_start)", "approval_rate", "previous_rate"
    )
    assert_rows_equal(rates_df, [(4, 0.5, None), (11, 1.0, 0.5), (25, 1.0, None)])


def test_customer_summaries_break_merchant_ties_by_id_and_exclude_refund_only_customers(
    refined,
):
    refunds = [
        {"state": "REFUNDED", "merchant": "0", "day": 9},
        {"state": "REFUNDED", "customer": "bob"},
    ]
    df = refined(
        *({"merchant": name} for name in ("b", "a", None, None)),
        *refunds,
        state="CLEARED",
    )
    assert_rows_equal(
        customers.customer_summaries(df),
        [("acme", "ann", 4, 30, MONDAY, MONDAY, 2, "a")],
    )


def test_cohort_retention_counts_distinct_customers_per_week(refined):
    df = refined(
        {},
        {"day": 6},
        {"day": 14},
        {"customer": "bob"},
        {"customer": None},
        {"day": None},
    )
    expected = [("acme", MONDAY, 0, 2, 2, 1.0), ("acme", MONDAY, 2, 1, 2, 0.5)]
    assert_rows_equal(customers.cohort_retention(df), expected)


def test_recurring_payments_require_three_distinct_dates_and_use_lower_median_interval(
    refined,
):
    days_by_amount = {
        1.0: (0, 8, 17),
        2.0: (0, 9, 18),
        3.0: (0, 7, 7),
        4.0: (0, 31, 99),
    }
    df = refined(
        *(
            {"paid": amount, "day": day}
            for amount, days in days_by_amount.items()
            for day in days
        )
    )
    result_df = customers.recurring_payments(df).selectExpr(
        "amount", "cadence", "datediff(next_date, last_date)"
    )
    assert_rows_equal(result_df, [(1.0, "weekly", 8), (4.0, "monthly", 31)])


def test_card_status_is_effective_from_snapshot_date(spark, refined):
    snapshots_df = make_df(
        spark,
        EXPORTS_SCHEMA,
        [("card", MONDAY, "FROZEN", None)] * 2
        + [("other", date(2024, 3, 6), None, None)],
    )
    df = refined(*({"day": day} for day in (-1, 0, 1, 2)), {"card": "other", "day": 2})
    result_df = cards.totals_by_card_status(df, snapshots_df).select(
        "registered", "card_status", "events"
    )
    assert_rows_equal(
        result_df, [(False, None, 2), (True, "FROZEN", 2), (True, None, 1)]
    )


def test_replacement_chains_use_latest_snapshot_stop_at_unknown_cards_and_are_null_for_cycles(
    spark,
):
    predecessors = {"a": "gone", "b": "a", "c": "b", "x": "y", "y": "x"}
    snapshot_rows = [
        (card, MONDAY, None, predecessor) for card, predecessor in predecessors.items()
    ] + [("c", MARCH, None, "x")]
    expected = [
        ("a", "a", 0, 3),
        ("b", "a", 1, 3),
        ("c", "a", 2, 3),
        ("x", None, None, None),
        ("y", None, None, None),
    ]
    assert_rows_equal(
        cards.replacement_chains(make_df(spark, EXPORTS_SCHEMA, snapshot_rows)),
        expected,
    )


def test_receipt_matching_uses_latest_receipt_per_key_with_half_cent_tolerance(
    spark, refined
):
    totals = [
        ("near", 1),
        ("near", 5.004),
        ("off", 5.006),
        ("text", "5"),
        ("stray", 5),
        (None, 5),
    ]
    receipts_df = make_df(
        spark,
        RECEIPTS_SCHEMA,
        [
            (0, offset, "acme", key, json.dumps({"total": total}))
            for offset, (key, total) in enumerate(totals)
        ],
    )
    df = refined(
        *({"link": key} for key in ("near", "off", "text", "bare", None)), paid=5.0
    )
    outcomes = {
        "near": "matched",
        "off": "differs",
        "text": "unknown",
        "stray": "no_payment",
        "bare": "no_receipt",
    }
    assert_rows_equal(
        receipts.match_receipts_to_payments(df, receipts_df).select(
            "link_key", "outcome"
        ),
        outcomes.items(),
    )


def test_product_sales_count_distinct_receipts_and_skip_incomplete_line_items(
    spark, refined
):
    line_item = {"sku": "s", "quantity": 3, "unitPrice": 0.1}
    data = json.dumps(
        {
            "currency": "EUR",
            "lines": [line_item, line_item, None, line_item | {"quantity": None}],
        }
    )
    receipts_df = make_df(
        spark,
        RECEIPTS_SCHEMA,
        [(0, 0, "acme", "paid", data), (0, 1, "acme", "stray", data)],
    )
    expected = [
        (merchant, "EUR", "s", 1, 6, Decimal("0.6")) for merchant in ("merchant", None)
    ]
    assert_rows_equal(
        receipts.aggregate_product_sales(
            receipts_df, refined({"link": "paid"}, {"link": "paid", "merchant": "x"})
        ),
        expected,
    )


def test_store_versions_close_on_attribute_change_and_break_ties_by_latest_record(
    refined,
):
    updates = [
        (0, "old"),
        (1, "old"),
        (2, "lost"),
        (2, None),
        (3, "old"),
        (None, "undated"),
    ]
    df = refined(
        *(
            {
                "modified": None if seconds is None else timestamp_at(seconds),
                "store_name": name,
            }
            for seconds, name in updates
        ),
        store="s",
    )
    result_df = dimensions.store_versions(df).select("name", "valid_from", "valid_to")
    assert_rows_equal(
        result_df,
        [
            ("old", timestamp_at(0), timestamp_at(2)),
            (None, timestamp_at(2), timestamp_at(3)),
            ("old", timestamp_at(3), None),
        ],
    )


def test_as_of_join_uses_client_version_valid_at_payment_time(spark, refined):
    payloads = [
        {
            "timestamp": timestamp_at(0),
            "op": "c",
            "after": '{"_id":"acme","tier":"free"}',
        },
        {"timestamp": timestamp_at(0), "op": "u", "patch": '{"$set":{"tier":"gold"}}'},
        {"timestamp": timestamp_at(2 * SECONDS_PER_DAY), "op": "d"},
    ]
    cdc_events = [
        {"partition": 0, "offset": offset, "filter": '{"_id":"acme"}'} | payload
        for offset, payload in enumerate(payloads)
    ]
    df = refined(*({"day": day} for day in (-1, 0, 1, 2, None)))
    result_df = dimensions.join_payments_to_client_as_of(
        df, make_df(spark, RAW_CDC_SCHEMA, cdc_events)
    )
    assert_rows_equal(
        result_df.select("_kafka_offset", "client_tier"),
        enumerate([None, "gold", "gold", None, None]),
    )
