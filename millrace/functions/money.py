"""Monetary amounts as exact decimals, so that sums are independent of row order and retractions cancel out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

MONEY_TYPE = "decimal(38,2)"

# Doubles this large lack cent precision, so treat them as bad data rather than payments.
_AMOUNT_LIMIT = 1e15


def is_finite(amount: Column | str) -> Column:
    """Return whether a double is not null, NaN or infinite."""
    # Spark orders NaN above infinity.
    return coalesce(F.abs(amount) < float("inf"), lit(False))


def round_to_cents(amount: Column) -> Column:
    """Round a double to cents, half away from zero. Return 0 if it is null, NaN or out of range."""
    return (
        when(F.abs(amount) < _AMOUNT_LIMIT, amount).otherwise(0.0).cast("decimal(18,2)")
    )


def total(amount: Column | str) -> Column:
    """Return the exact sum of decimal amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)
