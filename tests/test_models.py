"""Test models that have no SQL equivalent against NumPy references and the following week's actuals."""

import numpy as np
import pytest

from bomcast.operators.features import FEATURES
from bomcast.operators.sales import KEY
from bomcast.plans import common_sql, forecast_sql, models
from tests.compare import assert_rows_equal, run_sql
from tests.tables import make_edge_case_tables, timestamp_at, make_sale


def sql_to_pandas(source, sql):
    return run_sql(source, sql).df().set_index(KEY).sort_index(kind="stable")


def spark_to_pandas(df):
    return df.toPandas().set_index(KEY).sort_index()


def query_all_points(source, table="points", key_filter="true"):
    ctes = [
        common_sql.SALES_CTES,
        common_sql.runs_cte(),
        common_sql.forecast_ctes(modeled=key_filter),
    ]
    return sql_to_pandas(source, common_sql.build_query(*ctes, f"FROM {table}"))


def reference_ridge_fit(features, labels, penalty):
    """Return ridge weights and intercept, solved by least squares with penalty rows appended."""
    n_samples, n_features = features.shape
    penalty_rows = np.sqrt(n_samples * penalty) * np.eye(n_features, n_features + 1)
    design = np.vstack([np.c_[features, np.ones(n_samples)], penalty_rows])
    *weights, intercept = np.linalg.lstsq(design, np.r_[labels, np.zeros(n_features)])[
        0
    ]
    return np.array(weights), intercept


def clipped_log1p(values):
    return np.log1p(np.maximum(values, 0))


def test_per_key_ridge_models_match_numpy_reference(spark, awkward):
    expected = []
    for key, points in query_all_points(awkward, "scaled", "result_type = 1").groupby(
        KEY
    ):
        training = points[points.point >= 0]
        latest = points[points.point < 0]
        weights, intercept = reference_ridge_fit(
            training[FEATURES].values, training.label.values, 0.1
        )
        errors = training[FEATURES].values @ weights + intercept - training.label.values
        prediction = latest[FEATURES].values[0] @ weights + intercept
        expected.append((*map(int, key), intercept, prediction, np.mean(errors**2)))
    assert_rows_equal(models.ridge_forecast(spark, awkward), expected)


def test_pooled_model_matches_numpy_reference(spark, awkward):
    points = query_all_points(awkward)
    training = points[points.point >= 0]
    latest = points[points.point < 0]
    weights, intercept = reference_ridge_fit(
        clipped_log1p(training[FEATURES].values), clipped_log1p(training.label), 0.01
    )
    expected = clipped_log1p(latest[FEATURES].values) @ weights + intercept
    pooled = spark_to_pandas(models.pooled_regression_forecast(spark, awkward))
    assert pooled.index.equals(latest.index)
    assert list(pooled.result_type) == list(latest.result_type)
    assert pooled.log_prediction.values == pytest.approx(expected, abs=1e-9)
    assert pooled.prediction.values == pytest.approx(
        np.maximum(np.expm1(expected), 0), abs=1e-8
    )


def test_nonlinear_model_beats_baseline_on_holdout_week(spark, small):
    results = spark_to_pandas(models.nonlinear_forecast(spark, small))
    baseline = (
        sql_to_pandas(small, forecast_sql.FORECAST_RESULTS)
        .prediction.groupby(KEY)
        .first()
    )
    error, baseline_error = (
        np.mean((clipped_log1p(results[name]) - clipped_log1p(results.actual)) ** 2)
        for name in ("prediction", "baseline")
    )
    assert results.baseline.values == pytest.approx(baseline.values)
    assert np.isfinite(results.prediction).all() and (results.prediction >= 0).all()
    assert error <= 0.9 * baseline_error


def test_sale_probabilities_beat_base_rate_on_holdout_week(spark, small):
    results = spark_to_pandas(models.slow_mover_sale_probability(spark, small))
    error, baseline_error = (
        np.mean((results[x] - results.sold) ** 2) for x in ("probability", "base_rate")
    )
    assert results.probability.between(0, 1).all()
    assert error <= 0.9 * baseline_error


def test_week_is_labeled_sold_if_any_sale_is_positive(spark, awkward):
    sold_expr = """EXISTS (FROM sold s WHERE s.product_id = p.product_id AND s.pt = p.pt
        AND s.day >= p.anchor AND s.day < p.anchor + 7)"""
    points = query_all_points(
        awkward, f"points p SELECT *, {sold_expr} AS sold", "result_type = 0"
    )
    results = spark_to_pandas(models.slow_mover_sale_probability(spark, awkward))
    assert results.sold.to_dict() == points[points.point < 0].sold.to_dict()
    assert results.base_rate.values == pytest.approx(
        points[points.point >= 0].sold.mean()
    )


@pytest.mark.parametrize(
    "report, column",
    [
        (models.nonlinear_forecast, "prediction"),
        (models.slow_mover_sale_probability, "probability"),
    ],
)
def test_predictions_are_independent_of_future_sales_and_row_order(
    spark, awkward, tables, report, column
):
    rows_by_table = make_edge_case_tables(seed=7)
    past_sales = [
        row for row in rows_by_table["sales_statistic"] if (row[2] or "") < "2024-07-01"
    ]
    without_future = tables(
        product=rows_by_table["product"], sales_statistic=past_sales[::-1]
    )
    assert_rows_equal(
        *(report(spark, x).select(*KEY, column) for x in (awkward, without_future))
    )


def make_weekday_sales(product, counts):
    return [
        make_sale(product, weekday - 7)
        for weekday, n in enumerate(counts)
        for _ in range(n)
    ]


def test_clusters_recover_synthetic_weekday_profiles(spark, tables):
    sales = [
        make_sale(None, -1),
        make_sale(0, -1, -1.0),
        (0, 1.0, "soon", 0, timestamp_at(0)),
    ]
    sales += make_weekday_sales(99, [99])
    for product in range(24):
        counts = [
            60 if weekday == product % 4 else 10 + product % 3 for weekday in range(7)
        ]
        sales += make_weekday_sales(product, counts)
    rows = sorted(
        models.demand_shape_clusters(spark, tables(sales_statistic=sales)).collect()
    )
    shares = np.array([row[1:8] for row in rows])
    clusters = np.array([row.cluster_id for row in rows])
    centroids = np.array(
        [shares[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert shares[0] == pytest.approx([0.5] + [1 / 12] * 6)
    assert (
        sorted(clusters[:4]) == [0, 1, 2, 3]
        and list(clusters) == list(clusters[:4]) * 6
    )
    assert [row.squared_distance for row in rows] == pytest.approx(
        ((shares - centroids) ** 2).sum(1)
    )
    assert_rows_equal(
        models.demand_shape_clusters(spark, tables(sales_statistic=sales[::-1])), rows
    )


def test_identical_profiles_share_a_cluster_with_fewer_profiles_than_clusters(
    spark, tables
):
    sales = (
        make_weekday_sales(1, [100])
        + make_weekday_sales(2, [200])
        + make_weekday_sales(3, [50, 50])
    )
    a, b, c = sorted(
        models.demand_shape_clusters(spark, tables(sales_statistic=sales)).collect()
    )
    assert a.cluster_id == b.cluster_id != c.cluster_id
    assert [row.squared_distance for row in (a, b, c)] == [0, 0, 0]


def test_clusters_explain_at_least_half_the_variance_of_realistic_profiles(
    spark, small
):
    rows = models.demand_shape_clusters(spark, small).collect()
    shares = np.array([row[1:8] for row in rows])
    assert (
        sum(row.squared_distance for row in rows)
        <= ((shares - shares.mean(0)) ** 2).sum() / 2
    )
