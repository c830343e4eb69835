"""Evaluate each model on held-out data and check for target leakage."""

from datetime import date

import numpy as np
import pytest

from martforge.analytics.sql import CUSTOMER_REGIONS
from martforge.learning import queries
from tests.brute_force import roc_auc
from tests.support import (
    assert_matches_sql,
    to_multiset,
    money,
    order,
    product,
    read_records,
    run_sql,
    write_tables,
)

PAST_CUSTOMERS = (
    """FROM src_orders GROUP BY customer_id HAVING min(order_date) < '2024-07-01'"""
)


def test_clusters_converge_with_low_inertia(spark, medium_dir):
    result_pdf = queries.customer_clusters(spark, medium_dir).toPandas()
    features = result_pdf[["recency_days", "order_count", "lifetime_value"]].astype(
        float
    )
    points = np.log1p(features.clip(lower=0))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(result_pdf.cluster_id).mean().to_numpy()
    sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids) == 5
        and (sq_distances.argmin(axis=1) == result_pdf.cluster_id).mean() >= 0.97
    )
    assert (
        sq_distances[result_pdf.index, result_pdf.cluster_id].sum()
        <= 0.35 * (points.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("totals", [[10], [10, 10], [10, 10, 9000]])
def test_fewer_distinct_customers_than_clusters(spark, tmp_path, totals):
    data_dir = write_tables(
        tmp_path, src_orders=[order(n, n, t) for n, t in enumerate(totals)]
    )
    cluster_sizes = to_multiset(
        queries.customer_clusters(spark, data_dir), "cluster_id"
    )
    assert sorted(cluster_sizes.values()) == sorted(map(totals.count, set(totals)))


def test_repurchase_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    result_df = queries.repurchase_model(spark, medium_dir)
    expected_sql = f"""SELECT customer_id, count(*) FILTER (order_date < '2024-07-01') AS past_orders,
        bool_or(order_date BETWEEN '2024-07-01' AND '2024-09-30') AS ordered_again
        {PAST_CUSTOMERS}"""
    assert_matches_sql(result_df, medium_dir, expected_sql, unstated=["probability"])
    result_pdf = result_df.toPandas()
    assert roc_auc(result_pdf.ordered_again, result_pdf.probability) >= 0.88
    assert result_pdf.probability.mean() == pytest.approx(
        result_pdf.ordered_again.mean(), abs=0.05
    )


def test_future_value_model_beats_median_baseline(spark, medium_dir):
    result_df = queries.future_value_model(spark, medium_dir)
    expected_sql = f"""SELECT customer_id,
        coalesce(sum(order_total) FILTER (order_date < '2024-07-01'), 0) AS past_value,
        coalesce(sum(order_total) FILTER (order_date BETWEEN '2024-07-01' AND '2024-12-31'), 0)
            AS actual_value {PAST_CUSTOMERS}"""
    assert_matches_sql(
        result_df, medium_dir, expected_sql, unstated=["predicted_value"]
    )
    result_pdf = result_df.toPandas()
    actual = result_pdf.actual_value.astype(float)
    assert (result_pdf.predicted_value >= 0).all()
    abs_error = (actual - result_pdf.predicted_value).abs().sum()
    assert abs_error <= 0.75 * (actual - actual.median()).abs().sum()


def test_cancellation_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    result_df = queries.cancellation_model(spark, medium_dir)
    expected_sql = """SELECT order_id, customer_id, order_status = 'cancelled' AS was_cancelled
        FROM src_orders
        WHERE order_status IN ('delivered', 'cancelled') AND order_date >= '2024-07-01'"""
    assert_matches_sql(result_df, medium_dir, expected_sql, unstated=["probability"])
    result_pdf = result_df.toPandas()
    assert roc_auc(result_pdf.was_cancelled, result_pdf.probability) >= 0.66
    assert result_pdf.probability.mean() == pytest.approx(
        result_pdf.was_cancelled.mean(), abs=0.02
    )


@pytest.mark.parametrize(
    ("job", "key", "later_values"),
    [
        (queries.repurchase_model, "customer_id", {"customer_id": 1}),
        (
            queries.future_value_model,
            "customer_id",
            {"order_total": money(1), "customer_id": 1},
        ),
        (
            queries.cancellation_model,
            "order_id",
            {"order_status": "cancelled", "updated_at": None},
        ),
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, job, key, later_values
):
    modified_orders = [
        (
            row | later_values
            if (row["order_date"] or date.min) >= queries.CUTOFF
            and row["order_status"] == "delivered"
            else row
        )
        for row in read_records(small_dir, "src_orders")
    ]
    original_predictions, modified_predictions = (
        sorted((row[key], row[-1]) for row in job(spark, data_dir).collect())
        for data_dir in (small_dir, write_tables(tmp_path, src_orders=modified_orders))
    )
    assert original_predictions == modified_predictions


@pytest.mark.parametrize(
    "job",
    [
        queries.future_value_model,
        queries.cancellation_model,
        queries.daily_orders_forecast,
    ],
)
def test_predictions_are_finite_and_non_negative_for_edge_cases(
    spark, awkward_dir, job
):
    predictions = np.array(
        [row[-1] for row in job(spark, awkward_dir).collect()], dtype=float
    )
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def test_category_model_meets_accuracy_threshold(spark, medium_dir):
    result_pdf = queries.product_category_model(spark, medium_dir).toPandas()
    labelled_pdf = result_pdf[result_pdf.is_labelled]
    assert len(result_pdf) == len(read_records(medium_dir, "src_products"))
    assert set(result_pdf.predicted_category_id) <= set(labelled_pdf.category_id)
    assert (
        labelled_pdf.category_id == labelled_pdf.predicted_category_id
    ).mean() >= 0.78


def test_product_label_does_not_leak_into_own_prediction(spark, tmp_path):
    products = [product(1, category_id=7)] * 3 + [
        product(2, category_id=8, product_name=None)
    ]
    mapping = [{"category_id": 7}] * 2
    data_dir = write_tables(
        tmp_path, src_products=products, product_category_mapping=mapping
    )
    expected = [(1, 7, True, None)] * 3 + [(2, 8, False, 7)]
    assert to_multiset(queries.product_category_model(spark, data_dir)) == to_multiset(
        expected
    )


def test_forecast_beats_trailing_average_baseline(spark, large_dir):
    _, region_counts = run_sql(
        large_dir,
        f"""SELECT region_code, count(*) FILTER (order_date BETWEEN '2024-10-04' AND '2024-10-31'),
            count(*) FILTER (order_date BETWEEN '2024-11-01' AND '2024-11-28')
        FROM src_orders JOIN {CUSTOMER_REGIONS} USING (customer_id) GROUP BY region_code
        HAVING bool_or(order_date BETWEEN '2022-01-01' AND '2024-10-31')""",
    )
    baseline = {region: recent / 28 for region, recent, _ in region_counts}
    forecast = queries.daily_orders_forecast(spark, large_dir).collect()
    assert len(forecast) == 28 * len(region_counts)
    assert sum(row.actual_orders for row in forecast) == sum(
        actual for *_, actual in region_counts
    )
    abs_error = sum(abs(row.actual_orders - row.predicted_orders) for row in forecast)
    assert abs_error <= 0.8 * sum(
        abs(row.actual_orders - baseline[row.region_code]) for row in forecast
    )
