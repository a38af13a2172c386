"""Marts that join receipts to their payments.

Both sides are first deduplicated by client and linking key, so the joins are one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from millrace.functions.jsons import (
    as_integer,
    as_number,
    as_text,
    get_field,
    eval_once,
    parse_document,
)
from millrace.functions.money import is_finite, total
from millrace.operators.events import in_state
from millrace.operators.ranking import get_max_rows, get_min_rows
from millrace.operators.refine import receipt_lines
from millrace.schemas import AUTHORIZED, RAW_KEY, REFINED_KEY, TENANT_COLUMN

_RECEIPT_JOIN_KEY = [TENANT_COLUMN, "link_key"]
_AMOUNT_TOLERANCE = 0.005


def _get_latest_receipts(raw_receipts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest receipt per linking key, since a correction supersedes earlier receipts."""
    receipts = raw_receipts.select(
        TENANT_COLUMN, col("receiptLinkingKey").alias("link_key"), *RAW_KEY, *columns
    )
    return get_max_rows(
        receipts.where(col("link_key").isNotNull()),
        _RECEIPT_JOIN_KEY,
        ["offset", "partition"],
    )


def _get_first_payments(refined: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the first refined row per linking key."""
    link_key = col("transaction_receiptLinkingKey").alias("link_key")
    payments = refined.select(TENANT_COLUMN, link_key, *REFINED_KEY, *columns)
    return get_min_rows(
        payments.where(col("link_key").isNotNull()), _RECEIPT_JOIN_KEY, REFINED_KEY
    )


def match_receipts_to_payments(
    refined: DataFrame, raw_receipts: DataFrame
) -> DataFrame:
    """Reconcile the amount paid with the receipt total for each linking key."""
    paid_amount = col("paid")
    receipt_amount = col("receipt_total")
    authorized = refined.where(in_state(AUTHORIZED))
    payments = _get_first_payments(
        authorized, "transaction_id", col("transaction_merchantAmount").alias("paid")
    )
    parsed_total = eval_once(get_field(parse_document(col("data")), "total"), as_number)
    receipts = _get_latest_receipts(raw_receipts, parsed_total.alias("receipt_total"))
    outcome = (
        when(col("offset").isNull(), "no_receipt")
        .when(col("_kafka_offset").isNull(), "no_payment")
        .when(~is_finite(paid_amount) | ~is_finite(receipt_amount), "unknown")
        .when(F.abs(paid_amount - receipt_amount) < _AMOUNT_TOLERANCE, "matched")
        .otherwise("differs")
    )
    joined = payments.join(receipts, _RECEIPT_JOIN_KEY, "full")
    return joined.select(
        *_RECEIPT_JOIN_KEY,
        "transaction_id",
        paid_amount,
        receipt_amount,
        outcome.alias("outcome"),
    )


def aggregate_product_sales(raw_receipts: DataFrame, refined: DataFrame) -> DataFrame:
    """Aggregate receipt count, units and gross revenue (before discounts) per merchant, currency and SKU."""
    line = col("line")
    product_key = ["merchant_id", "currency", "sku"]
    merchants = _get_first_payments(
        refined, col("paymentStore_Merchant_id").alias("merchant_id")
    )
    lines = receipt_lines(
        _get_latest_receipts(raw_receipts, "data").join(
            merchants, _RECEIPT_JOIN_KEY, "left"
        )
    )
    return (
        lines.withColumns(
            {
                "sku": as_text(get_field(line, "sku")),
                "quantity": as_integer(get_field(line, "quantity")),
                "price": as_number(get_field(line, "unitPrice"), "decimal(28,2)"),
            }
        )
        .dropna(subset=["sku", "quantity", "price"])
        .groupBy(*_RECEIPT_JOIN_KEY, *product_key)
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(col("quantity") * col("price")).alias("gross"),
        )
        .groupBy(*product_key)
        .agg(
            count("*").alias("receipts"),
            F.sum("units").alias("units"),
            total("gross").alias("gross"),
        )
    )
