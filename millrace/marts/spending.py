"""Payment volumes and amounts by client, time, category, merchant and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    grouping_id,
    pmod,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
)

from millrace.functions.money import MONEY_TYPE, is_finite, total
from millrace.functions.times import HOUR, time_bucket_start
from millrace.operators.events import (
    home_amount_cents,
    in_state,
    deduplicate_payment_events,
)
from millrace.schemas import (
    AUTHORIZED,
    CARD_ID_COLUMN,
    CLEARED,
    DECLINED,
    MERCHANT_ID_COLUMN,
    TENANT_COLUMN,
)

DAILY_STATE_KEY = (TENANT_COLUMN, "transaction_date", "transaction_state")
CLIENT_MERCHANT_KEY = (TENANT_COLUMN, MERCHANT_ID_COLUMN)

# Number of hash buckets per client and month in the first stage of the merchant ranking.
_NUM_RANKING_BUCKETS = 256


def month_start() -> Column:
    return trunc("transaction_date", "month").alias("month_start")


def aggregate_daily_state_totals(events: DataFrame) -> DataFrame:
    """Aggregate event count and total amount per client, day and state."""
    return events.groupBy(*DAILY_STATE_KEY).agg(
        count("*").alias("events"), total(home_amount_cents()).alias("amount")
    )


def hourly_volume(events: DataFrame) -> DataFrame:
    """Aggregate authorizations, declines and authorized amount per client and UTC hour of event time."""
    return (
        events.where(
            in_state(AUTHORIZED, DECLINED) & col("transaction_time").isNotNull()
        )
        .groupBy(
            TENANT_COLUMN,
            time_bucket_start("transaction_time", HOUR).alias("window_start"),
        )
        .agg(
            count_if(in_state(AUTHORIZED)).alias("authorized"),
            count_if(in_state(DECLINED)).alias("declined"),
            total(when(in_state(AUTHORIZED), home_amount_cents())).alias(
                "authorized_amount"
            ),
        )
    )


def aggregate_merchant_stats(refined: DataFrame) -> DataFrame:
    """Aggregate row count, min/max finite amount, distinct customers and latest time per client and merchant."""
    amount = when(is_finite("transaction_homeAmount"), col("transaction_homeAmount"))
    return refined.groupBy(*CLIENT_MERCHANT_KEY).agg(
        count("*").alias("events"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        count_distinct("clientCustomerId").alias("customers"),
        F.max("transaction_time").alias("last_time"),
    )


def build_category_rollup(refined: DataFrame) -> DataFrame:
    """Roll up cleared spending by currency, client, month and category group, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by, which distinguishes a subtotal from a
    null dimension value. There is no grand total, since amounts can't be summed across currencies.
    """
    dimensions = ["currency", TENANT_COLUMN, "month_start", "category"]
    events = deduplicate_payment_events(
        refined,
        col("transaction_homeCurrency").alias("currency"),
        TENANT_COLUMN,
        month_start(),
        col("paymentStore_mcgCode").alias("category"),
        CARD_ID_COLUMN,
        "transaction_homeAmount",
    )
    grouping_sets = [dimensions[:depth] for depth in range(1, len(dimensions) + 1)]
    return (
        events.where(in_state(CLEARED))
        .withColumn("cents", home_amount_cents())
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("events"),
            total("cents").alias("amount"),
            count_distinct(CARD_ID_COLUMN).alias("cards"),
        )
        .select("depth", *dimensions, "events", "amount", "cards")
    )


def rank_top_merchants(refined: DataFrame, places: int = 5) -> DataFrame:
    """Return the top ``places`` merchants by cleared amount per client and month, with their share of the total.

    Merchants are first ranked and summed within hash buckets, so no single task processes all of a
    client's merchants.
    """
    month_key = [TENANT_COLUMN, "month_start"]
    merchant_id = col(MERCHANT_ID_COLUMN).alias("merchant_id")
    merchant_totals = (
        deduplicate_payment_events(
            refined, TENANT_COLUMN, month_start(), merchant_id, "transaction_homeAmount"
        )
        .where(in_state(CLEARED))
        .dropna(subset=["month_start", "merchant_id"])
        .groupBy(*month_key, "merchant_id")
        .agg(count("*").alias("events"), total(home_amount_cents()).alias("amount"))
        .withColumn("heat", pmod(F.hash("merchant_id"), _NUM_RANKING_BUCKETS))
    )

    def get_top_n(
        df: DataFrame, partition_by: list[str], sum_column: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by)
        rank = row_number().over(window.orderBy(desc("amount"), "merchant_id"))
        ranked = df.withColumns(
            {"place": rank, "whole": F.sum(sum_column).over(window)}
        )
        return ranked.where(col("place") <= places)

    top_per_bucket = get_top_n(merchant_totals, [*month_key, "heat"], col("amount"))
    top_merchants = get_top_n(
        top_per_bucket, month_key, when(col("place") == 1, col("whole"))
    )
    share = try_divide(col("amount").cast("double"), col("whole").cast("double"))
    return top_merchants.select(
        *month_key, "place", "merchant_id", "events", "amount", share.alias("share")
    )


def compute_rolling_spend(refined: DataFrame) -> DataFrame:
    """Compute each client's daily cleared amount with rolling seven-day and month-to-date totals."""
    day = col("transaction_date")
    daily_totals = (
        deduplicate_payment_events(
            refined, TENANT_COLUMN, day, "transaction_homeAmount"
        )
        .where(in_state(CLEARED) & day.isNotNull())
        .groupBy(TENANT_COLUMN, day)
        .agg(total(home_amount_cents()).alias("amount"))
    )
    window_7d = (
        Window.partitionBy(TENANT_COLUMN).orderBy(unix_date(day)).rangeBetween(-6, 0)
    )
    window_mtd = Window.partitionBy(TENANT_COLUMN, trunc(day, "month")).orderBy(day)
    return daily_totals.withColumns(
        {
            "amount_7d": F.sum("amount").over(window_7d).cast(MONEY_TYPE),
            "amount_mtd": F.sum("amount").over(window_mtd).cast(MONEY_TYPE),
        }
    )


def aggregate_currency_pairs(refined: DataFrame) -> DataFrame:
    """Aggregate daily cleared cross-currency volume and effective exchange rates per currency pair."""
    home_amount = col("transaction_homeAmount")
    merchant_amount = col("transaction_merchantAmount")
    events = deduplicate_payment_events(
        refined,
        "transaction_date",
        col("transaction_homeCurrency").alias("home_currency"),
        col("transaction_merchantCurrency").alias("merchant_currency"),
        home_amount,
        merchant_amount,
    )
    return (
        events.where(
            in_state(CLEARED) & (col("home_currency") != col("merchant_currency"))
        )
        .where(
            is_finite(home_amount)
            & (home_amount > 0)
            & is_finite(merchant_amount)
            & (merchant_amount > 0)
        )
        .groupBy("transaction_date", "home_currency", "merchant_currency")
        .agg(
            count("*").alias("events"),
            F.sum(home_amount).alias("home_amount"),
            F.sum(merchant_amount).alias("merchant_amount"),
            (F.sum(home_amount) / F.sum(merchant_amount)).alias("effective_rate"),
            F.min(home_amount / merchant_amount).alias("min_rate"),
            F.max(home_amount / merchant_amount).alias("max_rate"),
        )
    )


def _parse_coordinate(axis: str, max_degrees: int) -> Column:
    """Parse a store coordinate as a decimal, or null if it is out of range or not in plain decimal notation."""
    text = col(f"paymentStore_Store_location_{axis}")
    degrees = when(text.rlike(r"\A-?\d+(\.\d+)?\z"), text).try_cast("decimal(33,30)")
    return when(F.abs(degrees) <= max_degrees, degrees)


def aggregate_store_grid(refined: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Count distinct payments, stores and cards per latitude/longitude grid cell.

    Rows with invalid coordinates or the (0, 0) missing-value placeholder are grouped into a null cell.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    has_location = F.abs(latitude) + F.abs(longitude) > 0
    return (
        refined.withColumns(
            {
                "latitude": _parse_coordinate("latitude", 90),
                "longitude": _parse_coordinate("longitude", 180),
            }
        )
        .groupBy(
            when(has_location, floor(latitude * cells_per_degree))
            .cast("int")
            .alias("cell_lat"),
            when(has_location, floor(longitude * cells_per_degree))
            .cast("int")
            .alias("cell_lon"),
        )
        .agg(
            count_distinct("transaction_id").alias("payments"),
            count_distinct("paymentStore_storeId").alias("stores"),
            count_distinct(CARD_ID_COLUMN).alias("cards"),
        )
    )
