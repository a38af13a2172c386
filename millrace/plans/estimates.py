"""Plans that run sketch-based approximations and models on the refined payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs import monitors
from millrace.marts import models, sketches
from millrace.plans.reports import read_refined_payments
from millrace.plans.streams import run_job_to_completion
from millrace.tables.lake import Lake


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and cards per client and month with a streaming job."""
    job = monitors.maintain_active_customers
    return run_job_to_completion(
        job, "curated.active_customer", spark, data_dir, "refined_transaction"
    )


def approx_heavy_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter stores (at least 1% of the event stream) without keeping a count for every store."""
    job = monitors.maintain_heavy_hitter_stores
    return run_job_to_completion(
        job, "curated.heavy_store", spark, data_dir, "refined_transaction"
    )


def approx_rolling_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per merchant over a trailing 28-day window, using only stored daily sketches."""
    daily_sketches = sketches.build_daily_card_sketches(
        read_refined_payments(spark, data_dir)
    )
    return sketches.estimate_rolling_distinct_cards(
        Lake.scratch(spark).save("curated.daily_card_sketch", daily_sketches).read()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of payment amounts per currency and merchant category group."""
    return sketches.estimate_amount_quantiles(read_refined_payments(spark, data_dir))


def decline_score(
    spark: SparkSession, data_dir: str, training_cutoff: str = "2024-03-01"
) -> DataFrame:
    """Train a model on payment attempts before the cutoff and predict the decline probability of later ones."""
    return models.predict_decline_probability(
        read_refined_payments(spark, data_dir), training_cutoff
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by payment frequency, amount, and online and cross-border activity."""
    return models.segment_customers(read_refined_payments(spark, data_dir))


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Forecast each client's daily payment attempts for the two weeks after the training period."""
    return models.forecast_volumes(
        read_refined_payments(spark, data_dir), start_date, end_date
    )
