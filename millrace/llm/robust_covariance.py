"""Minimum covariance determinant (MCD) estimation in SQL expressions, for any number of cohorts of any size.

A concentration step (Rousseeuw and Van Driessen, 1999) refits each cohort on the points nearest to
its current fit. Here each step is an aggregation: points are aggregated into narrow distance bands,
and bands are selected in ascending order until they contain the required number of points. A cohort's
points are never sorted or collected, and no estimate passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cache
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    ln,
    log1p,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from millrace.operators.joins import salted_join
from millrace.session import materialize

# Squared distances within a band differ by less than 1%. The band at the support boundary gets partial weight.
_BANDS_PER_NAT = 128
_CONVERGENCE_TOLERANCE = 0.01
_REWEIGHTING_QUANTILE = 0.975


def fit_robust(
    points: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float,
    max_iterations: int = 30,
) -> DataFrame:
    """Compute a robust ``fit`` per ``cohort`` of materialized points ``x``, for :func:`squared_mahalanobis`.

    Concentration steps run from two initial estimates, the mean and the median (Olive, 2004), until no
    determinant changes by more than 1%. The fit with the lower determinant is selected and then
    re-estimated on all of its inliers.

    Args:
        std_floors: The minimum standard deviation of each dimension. Their squares are added to the
            diagonal, which keeps the covariance non-singular when most points share a value.
        support_fraction: The fraction of each cohort used for the estimate; the rest may be arbitrary outliers.
    """
    aggregator = _FitAggregator(std_floors)
    fits = materialize(aggregator.starts(points))
    for _ in range(max_iterations):
        fits = materialize(
            aggregator.concentrate(
                _with_distance(points, fits, aggregator.distance), support_fraction
            )
        )
        if fits.where(
            F.abs(col("fit.log_determinant") - col("earlier")) > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    best_fits = materialize(fits.groupBy("cohort").agg(F.min("fit").alias("fit")))
    return materialize(
        aggregator.reweight(_with_distance(points, best_fits, aggregator.distance))
    )


def squared_mahalanobis(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of the point ``x`` from the ``fit``."""
    deviations = [f"(x[{i}] - fit.center[{i}])" for i in range(n_dims)]
    terms = (
        f"{1 if i == j else 2} * fit.precision[{i * n_dims + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_square_cdf(x: float, degrees: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_x = degrees / 2, x / 2
    return sum(
        math.exp((shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1))
        for k in range(400)
    )


@cache
def chi_square_quantile(share: float, degrees: int) -> float:
    """Invert :func:`chi_square_cdf` at probability ``share`` by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_cdf(mid, degrees) < share else (low, mid)
    return high


def _with_distance(points: DataFrame, fits: DataFrame, distance: Column) -> DataFrame:
    return salted_join(points, fits, ["cohort"], "inner", spread_by=["x"]).withColumn(
        "distance", distance
    )


class _FitAggregator:
    """Aggregations for the MCD initialisation, concentration and reweighting steps."""

    def __init__(self, std_floors: Sequence[float]) -> None:
        self.floors = std_floors
        self.size = len(std_floors)
        self.distance = squared_mahalanobis(self.size)
        first_moments = {f"m{i}": f"x[{i}]" for i in range(self.size)}
        second_moments = {
            f"m{i}_{j}": f"x[{i}] * x[{j}]"
            for i, j in combinations_with_replacement(range(self.size), 2)
        }
        self.moments = first_moments | second_moments
        self.means = [
            expr(f"avg({moment}) AS {name}") for name, moment in self.moments.items()
        ]

    def starts(self, points: DataFrame) -> DataFrame:
        medians = array(
            *(percentile_approx(col("x")[i], 0.5, 1000) for i in range(self.size))
        )
        classical_fit = self._fit(1.0)
        diagonal_precision = [
            1 / self.floors[i] ** 2 if i == j else 0.0
            for i, j in product(range(self.size), repeat=2)
        ]
        median_fit = classical_fit.withField("center", col("medians")).withField(
            "precision", lit(diagonal_precision)
        )
        cohort_stats = points.groupBy("cohort").agg(
            medians.alias("medians"), *self.means
        )
        return cohort_stats.select(
            "cohort", posexplode(array(classical_fit, median_fit)).alias("start", "fit")
        )

    def concentrate(
        self, scored_points: DataFrame, support_fraction: float
    ) -> DataFrame:
        band = floor(_BANDS_PER_NAT * log1p("distance")).alias("band")
        prev_log_det = col("fit.log_determinant").alias("earlier")
        bands = scored_points.groupBy("cohort", "start", prev_log_det, band).agg(
            count("*").alias("points"), *self.means
        )
        fit_window = Window.partitionBy("cohort", "start")
        support_size = ceil(support_fraction * F.sum("points").over(fit_window))
        preceding_count = F.sum("points").over(fit_window.orderBy("band")) - col(
            "points"
        )
        return (
            bands.withColumn("taken", least("points", support_size - preceding_count))
            .where("taken > 0")
            .groupBy("cohort", "start", "earlier")
            .agg(
                *(
                    expr(f"sum(taken * {name}) / sum(taken) AS {name}")
                    for name in self.moments
                )
            )
            .select(
                "cohort", "start", "earlier", self._fit(support_fraction).alias("fit")
            )
        )

    def reweight(self, scored_points: DataFrame) -> DataFrame:
        inliers = scored_points.where(
            col("distance") <= chi_square_quantile(_REWEIGHTING_QUANTILE, self.size)
        )
        cohort_stats = inliers.groupBy("cohort").agg(*self.means)
        return cohort_stats.select(
            "cohort", self._fit(_REWEIGHTING_QUANTILE).alias("fit")
        )

    def _fit(self, share: float) -> Column:
        """Build a fit from the moments of a cohort's central ``share``, with a consistency correction for normal data."""
        consistency_factor = share / chi_square_cdf(
            chi_square_quantile(share, self.size), self.size + 2
        )
        covariance_exprs = (
            f"{consistency_factor}D * (m{min(i, j)}_{max(i, j)} - m{i} * m{j}) + {self.floors[i] ** 2 if i == j else 0}D"
            for i, j in product(range(self.size), repeat=2)
        )
        center = array(*(f"m{i}" for i in range(self.size)))
        return _invert_covariance(
            expr(f"array({', '.join(covariance_exprs)})"), self.size, center
        )


def _invert_covariance(covariance: Column, n_dims: int, center: Column) -> Column:
    """Invert the covariance and return a fit struct. Sweeping on every pivot yields the negated inverse."""

    def sweep(state: Column, k: Column) -> Column:
        matrix = state["matrix"]
        pivot = matrix[k * n_dims + k]

        def sweep_element(value: Column, flat_index: Column) -> Column:
            i = (flat_index / n_dims).cast("int")
            j = flat_index % n_dims
            off_pivot_value = (
                value - matrix[i * n_dims + k] * matrix[k * n_dims + j] / pivot
            )
            return (
                when((i != k) & (j != k), off_pivot_value)
                .when(i == j, -1 / pivot)
                .otherwise(value / pivot)
            )

        log_determinant = state["log_determinant"] + ln(pivot)
        return struct(
            log_determinant.alias("log_determinant"),
            transform(matrix, sweep_element).alias("matrix"),
        )

    def build_fit(state: Column) -> Column:
        precision = transform(state["matrix"], lambda value: -value)
        return (
            state.dropFields("matrix")
            .withField("center", center)
            .withField("precision", precision)
        )

    initial_state = struct(
        lit(0.0).alias("log_determinant"), covariance.alias("matrix")
    )
    return aggregate(sequence(lit(0), lit(n_dims - 1)), initial_state, sweep, build_fit)
