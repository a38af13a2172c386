"""Payment models: decline risk, customer segmentation and volume forecasting."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from millrace.functions.money import is_finite
from millrace.functions.times import timestamp_literal
from millrace.operators.events import in_state, deduplicate_payment_events
from millrace.schemas import (
    AUTHORIZED,
    CUSTOMER_KEY,
    DECLINED,
    REFINED_KEY,
    TENANT_COLUMN,
)
from millrace.session import materialize

# The decline model encodes log(amount) as a piecewise linear spline with one knot per unit to capture
# nonlinear risk. It is binned in steps of 0.25 so that identical attempts collapse into weighted rows.
_AMOUNT_KNOTS = range(-1, 9)
_AMOUNT_BINS_PER_UNIT = 4
_NUM_HASH_FEATURES = 4096
# Ridge penalty per coefficient. It matters for a few hundred attempts and has less effect as the training set grows.
_PRIOR_STRENGTH = 2.0

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_CLUSTERING_SEEDS = (1, 2, 3, 4)
# A standard deviation this small relative to the mean is floating-point error from summing a constant feature.
_MIN_STDDEV = 1e-12

_MIN_FORECAST = 1e-6


def _is_foreign_payment() -> Column:
    currencies_differ = col("transaction_homeCurrency") != col(
        "transaction_merchantCurrency"
    )
    return coalesce(currencies_differ, lit(False))


def predict_decline_probability(
    refined: DataFrame, train_cutoff: str | datetime
) -> DataFrame:
    """Predict the decline probability of each attempt at or after ``train_cutoff``, training on earlier attempts.

    The model is a logistic regression on amount, currencies, payment method, funding source and
    category group. It is fitted on one row per feature combination and label, weighted by count.
    """
    amount = col("transaction_homeAmount")
    log_amount_bin = F.round(
        log(when(is_finite(amount), amount)) * _AMOUNT_BINS_PER_UNIT
    )
    categorical_columns = [
        "transaction_homeCurrency",
        "paymentSource_paymentMethod",
        "paymentSource_paymentFundingSource",
        "paymentStore_mcgCode",
    ]
    events = deduplicate_payment_events(
        refined,
        *categorical_columns,
        _is_foreign_payment().alias("abroad"),
        (log_amount_bin / _AMOUNT_BINS_PER_UNIT).alias("size"),
        (col("_kafka_timestamp") < timestamp_literal(train_cutoff)).alias("is_past"),
    )
    attempts = materialize(
        events.where(in_state(AUTHORIZED, DECLINED)).withColumn(
            "declined", in_state(DECLINED)
        )
    )
    training_data = materialize(
        attempts.where("is_past")
        .groupBy(
            *categorical_columns,
            "abroad",
            "size",
            col("declined").cast("double").alias("label"),
        )
        .count()
    )
    unscored = attempts.where(~col("is_past"))
    n_train = training_data.agg(F.sum("count")).first()[0]
    if not n_train:
        return unscored.select(*REFINED_KEY, "declined", lit(0.5).alias("score"))

    spline_features = {
        f"ramp_{index}": least(greatest(col("size") - knot, lit(0.0)), lit(1.0))
        for index, knot in enumerate(_AMOUNT_KNOTS)
    }
    amount_features = {**spline_features, "no_size": col("size").isNull()}
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES,
        inputCols=[*categorical_columns, "abroad", *amount_features],
        outputCol="features",
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=_PRIOR_STRENGTH / n_train,
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(hasher.transform(training_data.withColumns(amount_features)))
    scored = model.transform(hasher.transform(unscored.withColumns(amount_features)))
    return scored.select(
        *REFINED_KEY, "declined", vector_to_array("probability")[1].alias("score")
    )


def _build_customer_features(refined: DataFrame) -> DataFrame:
    amount = col("transaction_homeAmount")
    is_online = col("paymentSource_paymentMethod").eqNullSafe("ONLINE").alias("online")
    return (
        deduplicate_payment_events(
            refined,
            *CUSTOMER_KEY,
            amount,
            is_online,
            _is_foreign_payment().alias("abroad"),
        )
        .where(in_state(AUTHORIZED) & col("clientCustomerId").isNotNull())
        .where(is_finite(amount) & (amount > 0))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            count("*").alias("payments"),
            avg(amount).alias("mean_amount"),
            avg(col("online").cast("int")).alias("online_share"),
            avg(col("abroad").cast("int")).alias("abroad_share"),
        )
    )


def segment_customers(refined: DataFrame, segments: int = 4) -> DataFrame:
    """Cluster customers by payment count, mean amount, online share and foreign-currency share.

    The first two features are log-transformed, and all four are standardized before running k-means.
    """
    customer_features = materialize(_build_customer_features(refined))
    feature_columns = [
        log("payments"),
        log("mean_amount"),
        col("online_share"),
        col("abroad_share"),
    ]
    moments = customer_features.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in feature_columns)
    ).first()
    standardized = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(feature_columns, moments, strict=True)
        if stddev and stddev > _MIN_STDDEV * abs(mean)
    ]
    if not standardized:
        return customer_features.withColumn("segment", lit(0))
    feature_vectors = customer_features.withColumn(
        "features", array_to_vector(array(*standardized))
    )

    @inheritable_thread_target(refined.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, maxIter=50, tol=1e-2, predictionCol="segment"
        ).fit(feature_vectors)

    with ThreadPoolExecutor(len(_CLUSTERING_SEEDS)) as pool:
        best_model = min(
            pool.map(fit_kmeans, _CLUSTERING_SEEDS),
            key=lambda model: model.summary.trainingCost,
        )
    return best_model.transform(feature_vectors).drop("features")


def forecast_volumes(
    refined: DataFrame, first_day: date, last_day: date, horizon_days: int = 14
) -> DataFrame:
    """Forecast each client's daily payment attempts after ``last_day`` with a linear trend and day-of-week seasonality.

    Days without attempts count as zero. All clients share the same date range, so least squares
    reduces to eight weighted sums per client: the slope and the seven day-of-week means.
    """
    n_days = (last_day - first_day).days + 1
    if n_days <= 7:
        raise ValueError(
            "a trend beside seven weekday levels needs more than seven days"
        )
    days_by_weekday = [range(start, n_days, 7) for start in range(7)]
    weekday_midpoints = [fmean(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - weekday_midpoints[day % 7]) ** 2 for day in range(n_days)
    )

    day, volume = col("day"), col("volume")
    centered_day = day - get(lit(weekday_midpoints), day % 7)
    is_training_attempt = in_state(AUTHORIZED, DECLINED) & col(
        "transaction_date"
    ).between(first_day, last_day)
    weekday_means = [
        F.sum(when(day % 7 == days.start, volume)) / len(days)
        for days in days_by_weekday
    ]
    coefficients = (
        refined.groupBy(
            TENANT_COLUMN,
            when(
                is_training_attempt, datediff("transaction_date", lit(first_day))
            ).alias("day"),
        )
        .agg(
            count_distinct(when(is_training_attempt, col("transaction_id"))).alias(
                "volume"
            )
        )
        .groupBy(TENANT_COLUMN)
        .agg(
            (F.sum(centered_day * volume) / sum_of_squares).alias("slope"),
            array(*weekday_means).alias("levels"),
        )
    )
    forecast = zeroifnull(get("levels", day % 7)) + zeroifnull("slope") * centered_day
    forecast_days = explode(sequence(lit(n_days), lit(n_days + horizon_days - 1)))
    return coefficients.withColumn("day", forecast_days).select(
        TENANT_COLUMN,
        date_add(lit(first_day), day).alias("forecast_date"),
        when(forecast >= _MIN_FORECAST, forecast).otherwise(0.0).alias("forecast"),
    )
