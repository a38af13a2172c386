"""Validate sketches against exact counts, and models against held-out data or NumPy references."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from millrace.jobs import monitors
from millrace.marts import models, sketches
from millrace.plans import estimates, reports
from millrace.plans.fragments import DEDUPLICATED_EVENTS
from millrace.streaming.sinks import AVAILABLE_NOW
from tests.builders import REFINED_SCHEMA, StreamInputDir, make_df, make_payment
from tests.compare import assert_rows_equal, connect_duckdb, collect_rows
from tests.test_operators import reference_component_ids


@pytest.fixture(scope="module")
def exact(large_data_dir):
    with connect_duckdb(large_data_dir) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def assert_counts_close(estimated, expected):
    assert estimated.keys() == expected.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in expected.items()]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert np.mean([error <= max(0.05 * count, 2) for error, count in errors]) >= 0.95


def test_approx_active_customers_is_close_to_exact_counts(spark, large_data_dir, exact):
    expected = exact(
        """SELECT clientId, date_trunc('month', transaction_date)::DATE, count(DISTINCT clientCustomerId),
        count(DISTINCT paymentSource_externalId) FROM refined_transaction GROUP BY ALL"""
    )
    estimated = collect_rows(estimates.approx_active_customers(spark, large_data_dir))
    for column in (2, 3):
        assert_counts_close(
            *({row[:2]: row[column] for row in rows} for rows in (estimated, expected))
        )


def test_sketch_is_compact_and_accurate_at_high_cardinality_and_counts_empty_strings(
    spark,
):
    df = spark.range(1_000_000).selectExpr(
        "'acme' clientId",
        "'m' paymentStore_Merchant_id",
        "DATE '2024-03-04' transaction_date",
        "if(id = 0, '', NULL) clientCustomerId",
        "string(id) paymentSource_externalId",
    )
    actives = sketches.estimate_monthly_actives(df).first()
    assert (actives.customers, actives.cards) == (1, pytest.approx(1_000_000, rel=0.05))
    assert len(sketches.build_daily_card_sketches(df).first().cards) < 10_000


def test_approx_rolling_cards_is_close_to_exact_counts(spark, large_data_dir, exact):
    expected = exact("""
        WITH seen AS (
            SELECT DISTINCT paymentStore_Merchant_id AS m, transaction_date AS d, paymentSource_externalId AS c
            FROM refined_transaction WHERE m IS NOT NULL AND d IS NOT NULL AND c IS NOT NULL)
        SELECT days.m, days.d, count(DISTINCT seen.d), count(DISTINCT c)
        FROM (SELECT DISTINCT m, d FROM seen) AS days JOIN seen ON seen.m = days.m AND days.d - seen.d BETWEEN 0 AND 27
        GROUP BY ALL""")
    estimated = collect_rows(estimates.approx_rolling_cards(spark, large_data_dir))
    assert_counts_close(
        *({row[:3]: row[3] for row in rows} for rows in (estimated, expected))
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, large_data_dir, exact
):
    expected = exact(
        """SELECT transaction_homeCurrency, paymentStore_mcgCode, list_sort(list(transaction_homeAmount))
        FROM refined_transaction WHERE transaction_state = 'AUTHORIZED' AND isfinite(transaction_homeAmount)
        GROUP BY ALL"""
    )
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(
            estimates.approx_amount_quantiles(spark, large_data_dir)
        )
    }
    assert len(estimated) == len(expected)
    for currency, category, amounts in expected:
        count, *quantiles = estimated[currency, category]
        assert count == len(amounts)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def assert_heavy_hitters(reported, exact_counts):
    row_count = sum(exact_counts.values())
    assert {
        store for store, count in exact_counts.items() if count >= 0.01 * row_count
    } <= {store for store, _, _ in reported}
    for store, estimate, total in reported:
        assert (
            total == row_count
            and exact_counts[store] >= 0.008 * row_count
            and abs(estimate - exact_counts[store]) <= 0.002 * row_count
        )


def test_approx_heavy_stores_is_close_to_exact_counts(spark, large_data_dir, exact):
    expected = exact(
        "SELECT paymentStore_storeId AS id, count(*) FROM refined_transaction WHERE id IS NOT NULL GROUP BY 1"
    )
    assert_heavy_hitters(
        collect_rows(estimates.approx_heavy_stores(spark, large_data_dir)),
        dict(expected),
    )


def test_early_heavy_hitter_is_retained_when_store_count_exceeds_capacity(
    spark, lake, tmp_path
):
    input_dir = StreamInputDir(spark, tmp_path / "inbox", "paymentStore_storeId string")
    early_counts = {"": 1000, "almost": 790}
    rare_counts = {str(i): 1 for i in range(98_210)}
    for counts in (early_counts, rare_counts):
        input_dir.deliver(
            [(store,) for store, count in counts.items() for _ in range(count)]
        )
        monitors.maintain_heavy_hitter_stores(
            lake, input_dir.stream(), trigger=AVAILABLE_NOW
        ).awaitTermination()
    assert_heavy_hitters(
        collect_rows(lake.read("curated.heavy_store")), early_counts | rare_counts
    )


def area_under_curve(scores, declined):
    ranks = pd.Series(scores).rank().to_numpy()
    positives = declined.sum()
    return (ranks[declined].sum() - positives * (positives + 1) / 2) / (
        positives * (~declined).sum()
    )


def test_decline_model_auc_beats_amount_baseline_on_held_out_data(
    spark, large_data_dir, exact
):
    held_out = exact(
        f"""SELECT _kafka_partition, _kafka_offset, transaction_state = 'DECLINED',
        coalesce(transaction_homeAmount, -1e300) FROM {DEDUPLICATED_EVENTS} WHERE transaction_state IN ('AUTHORIZED', 'DECLINED')
        AND _kafka_timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00' ORDER BY 1, 2"""
    )
    scored = sorted(collect_rows(estimates.decline_score(spark, large_data_dir)))
    assert [row[:3] for row in scored] == [row[:3] for row in held_out]
    declined = np.array([row[2] for row in held_out])
    scores = np.array([row[3] for row in scored])
    assert area_under_curve(scores, declined) > max(
        0.7, area_under_curve([row[3] for row in held_out], declined) + 0.05
    )
    assert (
        0 <= scores.min()
        and scores.max() <= 1
        and abs(scores.mean() - declined.mean()) < 0.02
    )


def test_decline_scores_have_no_label_leakage(spark, data_dir):
    refined_df = reports.read_refined_payments(spark, data_dir)
    is_held_out_decline = (
        "_kafka_timestamp >= '2024-03-01T00:00:00Z' AND transaction_state = 'DECLINED'"
    )
    relabeled_df = refined_df.withColumn(
        "transaction_state",
        expr(f"if({is_held_out_decline}, 'AUTHORIZED', transaction_state)"),
    )
    original_scores, relabeled_scores = (
        models.predict_decline_probability(df, "2024-03-01").drop("declined")
        for df in (refined_df, relabeled_df)
    )
    assert_rows_equal(original_scores, collect_rows(relabeled_scores))


def compute_inertia_and_distances(points, labels):
    """Return the within-cluster sum of squares and each point's squared distance to every centroid."""
    unique_labels, cluster_indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances[np.arange(len(points)), cluster_indices].sum(), distances


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, large_data_dir, exact):
    segmented = collect_rows(estimates.customer_segments(spark, large_data_dir))
    expected = exact(
        f"""SELECT clientId, clientCustomerId, count(*), avg(transaction_homeAmount),
        count(*) FILTER (paymentSource_paymentMethod = 'ONLINE') / count(*),
        count(*) FILTER (transaction_homeCurrency <> transaction_merchantCurrency) / count(*)
        FROM {DEDUPLICATED_EVENTS} WHERE transaction_state = 'AUTHORIZED' AND clientCustomerId IS NOT NULL
        AND isfinite(transaction_homeAmount) AND transaction_homeAmount > 0 GROUP BY ALL"""
    )
    assert_rows_equal([row[:6] for row in segmented], expected)

    points = np.array(
        [(np.log(row[2]), np.log(row[3]), *row[4:6]) for row in segmented]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[6] for row in segmented])
    inertia, distances = compute_inertia_and_distances(points, labels)
    assert (
        set(labels) == {0, 1, 2, 3}
        and (distances.argmin(axis=1) == labels).mean() >= 0.95
    )
    for seed in range(20):
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        reference_distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(40):
            reference_inertia, reference_distances = compute_inertia_and_distances(
                points, reference_distances.argmin(axis=1)
            )
        assert inertia <= 1.1 * reference_inertia


@pytest.mark.parametrize("count", [0, 3])
def test_models_handle_empty_input_and_constant_features(spark, count):
    refined_df = make_df(
        spark,
        REFINED_SCHEMA,
        [make_payment(i, clientCustomerId=str(i)) for i in range(count)],
    )
    assert_rows_equal(
        models.segment_customers(refined_df).select("segment"), [(0,)] * count
    )
    assert_rows_equal(
        models.predict_decline_probability(refined_df, "2024-03-01").select("score"),
        [(0.5,)] * count,
    )


def test_volume_forecast_matches_numpy_least_squares(spark, large_data_dir, exact):
    start_date = date(2024, 1, 1)
    volumes = {
        client: np.zeros(91)
        for (client,) in exact("SELECT DISTINCT clientId FROM refined_transaction")
    }
    for client, day, count in exact(
        """SELECT clientId, transaction_date, count(DISTINCT transaction_id)
        FROM refined_transaction WHERE transaction_state IN ('AUTHORIZED', 'DECLINED')
        AND transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31' GROUP BY ALL"""
    ):
        volumes[client][(day - start_date).days] = count
    design_matrix = np.column_stack([np.arange(105), np.eye(7)[np.arange(105) % 7]])
    expected = [
        (
            client,
            start_date + timedelta(day),
            max(
                0.0,
                float(
                    design_matrix[day] @ np.linalg.lstsq(design_matrix[:91], series)[0]
                ),
            ),
        )
        for client, series in volumes.items()
        for day in range(91, 105)
    ]
    assert_rows_equal(estimates.volume_forecast(spark, large_data_dir), expected)


def test_customer_identities_match_reference_connected_components(
    spark, large_data_dir, exact
):
    customer_pars = exact(
        """SELECT DISTINCT clientId, clientCustomerId, paymentSource_par FROM refined_transaction
        WHERE clientCustomerId IS NOT NULL"""
    )
    first_customer_by_par = {}
    edges = [
        (
            row[:2],
            first_customer_by_par.setdefault(row[2], row[:2]) if row[2] else row[:2],
        )
        for row in customer_pars
    ]
    component_ids = reference_component_ids(edges)
    component_sizes = pd.Series(list(component_ids.values())).value_counts().to_dict()
    expected = [
        (*customer, *component_id, component_sizes[component_id])
        for customer, component_id in component_ids.items()
    ]
    assert_rows_equal(reports.customer_identities(spark, large_data_dir), expected)
