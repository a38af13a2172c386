"""Approximate aggregates based on mergeable, fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    substr,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.functions.money import is_finite
from millrace.marts.spending import month_start
from millrace.operators.changes import as_changes, change_sign, is_upsert
from millrace.operators.events import in_state
from millrace.schemas import (
    AUTHORIZED,
    CARD_ID_COLUMN,
    MERCHANT_ID_COLUMN,
    TENANT_COLUMN,
)

# 2**13 registers give a standard error of about 1.1% and use at most 8 KB.
_HLL_LG_CONFIG_K = 13
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000
# A store's count error is at most about 3.5 times the row count divided by this value.
_MAX_TRACKED_STORES = 10_000


def _build_hll_sketch(value: Column) -> Column:
    # Hash the value first, because the sketch ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_LG_CONFIG_K)


def estimate_monthly_actives(refined: DataFrame) -> DataFrame:
    """Estimate distinct customers and cards per client and month.

    Accepts table rows or a change feed, batch or streaming. HLL sketches don't support deletes, so
    use the exact ``live_rows`` count to detect when a whole group has been deleted.
    """
    customers, cards = (
        _build_hll_sketch(when(is_upsert(), col(name)))
        for name in ("clientCustomerId", CARD_ID_COLUMN)
    )
    return (
        as_changes(refined)
        .groupBy(TENANT_COLUMN, month_start())
        .agg(
            hll_sketch_estimate(customers).alias("customers"),
            hll_sketch_estimate(cards).alias("cards"),
            F.sum(change_sign()).alias("live_rows"),
        )
    )


def build_daily_card_sketches(refined: DataFrame) -> DataFrame:
    """Build an HLL sketch of card IDs per merchant and day."""
    return (
        refined.dropna(subset=[MERCHANT_ID_COLUMN, CARD_ID_COLUMN, "transaction_date"])
        .groupBy(col(MERCHANT_ID_COLUMN).alias("merchant_id"), "transaction_date")
        .agg(_build_hll_sketch(col(CARD_ID_COLUMN)).alias("cards"))
    )


def estimate_rolling_distinct_cards(
    daily_sketches: DataFrame, days: int = 28
) -> DataFrame:
    """Return each merchant's active days and estimated distinct cards over a rolling window of calendar days."""
    merchant_window = Window.partitionBy("merchant_id").orderBy(
        unix_date("transaction_date")
    )
    rolling_window = merchant_window.rangeBetween(1 - days, 0)
    return daily_sketches.select(
        "merchant_id",
        "transaction_date",
        count("*").over(rolling_window).alias("active_days"),
        hll_sketch_estimate(hll_union_agg("cards").over(rolling_window)).alias(
            f"cards_{days}d"
        ),
    )


def estimate_amount_quantiles(refined: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of authorized amounts per currency and category."""
    amount = col("transaction_homeAmount")
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        amount, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        refined.where(in_state(AUTHORIZED) & is_finite(amount))
        .groupBy(
            col("transaction_homeCurrency").alias("currency"),
            col("paymentStore_mcgCode").alias("category"),
        )
        .agg(
            count("*").alias("row_count"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_stores(refined: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return stores with at least ``min_share`` of the live rows, with estimated counts (batch or streaming).

    The threshold is 10% below ``min_share``. This margin exceeds the sketch's error, so there are
    no false negatives. Retractions are counted in the same sketch and subtracted, so the error
    scales with additions and retractions combined.
    """
    threshold, sign = 0.9 * min_share, change_sign()
    signed_store = concat(when(sign > 0, "+").otherwise("-"), "paymentStore_storeId")
    top_k = call_function(
        "approx_top_k",
        signed_store,
        lit(_MAX_TRACKED_STORES // 4),
        lit(_MAX_TRACKED_STORES),
    )
    retracted_count = map_from_entries("busiest")[concat(lit("-"), "store_id")]
    is_heavy_hitter = col("messages") >= greatest(
        threshold * col("total_messages"), lit(1)
    )
    return (
        as_changes(refined)
        .where(col("paymentStore_storeId").isNotNull())
        .agg(top_k.alias("busiest"), F.sum(sign).alias("total_messages"))
        .select("*", inline("busiest").alias("signed", "messages"))
        .where(col("signed").startswith("+") & is_heavy_hitter)
        .withColumn("store_id", substr("signed", lit(2)))
        .select(
            "store_id",
            (col("messages") - zeroifnull(retracted_count)).alias("messages"),
            "total_messages",
        )
        .where(is_heavy_hitter)
    )
