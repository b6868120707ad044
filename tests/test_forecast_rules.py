"""Test forecast rules on datasets small enough to verify by hand."""

import math

import pytest
from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
from bomcast.operators.features import FEATURES, scale_points
from bomcast.plans import forecast
from bomcast.settings import ForecastSettings
from tests.compare import assert_rows_equal
from tests.tables import day, timestamp_at, make_sale, make_steady_sales

ONE_PRODUCT = [(1, "A", 0)]


def test_gate_counts_positive_sales_in_last_30_days_across_all_pt(spark, tables):
    ignored = [(-31, 1.0), (0, 1.0), (-2, 0.0), (-2, -5.0), (-2, None)]
    sales = [
        *[make_sale(1, -1)] * 19,
        *[make_sale(1, offset, quantity) for offset, quantity in ignored],
        *[make_sale(2, -15, pt=9)] * 18,
        (2, 1.0, "2024-06-01 00:00:00", 0, timestamp_at(0)),
        (2, 2.5, "2024-06-17", 1, timestamp_at(0)),
    ]
    products = [(1, "A", 0), (2, "B", 0), (2, "B", 1), (2, "B", 1), (3, " ", 0)]
    source = tables(
        product=[*products, (4, "", 0), (5, None, 0)], sales_statistic=sales
    )
    assert_rows_equal(
        forecast.forecast_gate(spark, source),
        [
            (1, "A", 0, 19, 19.0, 0),
            (2, "B", 0, 20, 2.5, 1),
            (2, "B", 1, 20, 2.5, 1),
            (2, "B", 1, 20, 2.5, 1),
            (3, " ", 0, 0, 0.0, 0),
        ],
    )


def test_features_use_individual_sales_and_skip_empty_days(spark, tables):
    recent_sales = [
        make_sale(1, -1, 4.0),
        make_sale(1, -1, 6.0),
        make_sale(1, -8, None),
        make_sale(1, -30, -2.0),
    ]
    sales = [
        *recent_sales,
        make_sale(1, -66, 7.0),
        make_sale(1, -67, 99.0),
        make_sale(1, 0, 99.0),
    ]
    source = tables(
        product=ONE_PRODUCT, sales_statistic=sales + [make_sale(1, -3, pt=1)] * 20
    )
    points = {
        row.point: row[3:] for row in forecast.training_points(spark, source).collect()
    }
    assert sorted(points) == list(range(-1, 30))
    assert points[-1] == (day(0), 0, 4, 4, 6, 10, 0, 6, 10, -2, 6, 8)
    assert points[0] == (day(-7), 10, 0, 0, 0, 0, 0, 0, 0, -2, 0, -2)
    assert points[22] == (day(-29), 0, *[-2] * 10)
    assert points[29] == (day(-36), -2, 0, 0, 0, 0, 0, 0, 0, 7, 7, 7)


def test_scaling_includes_prediction_point_and_sets_constant_features_to_one(
    spark, tables
):
    sales = [make_sale(1, offset) for offset in range(-70, 0)] + [
        make_sale(1, -1, 50.0)
    ]
    audit_df = forecast.feature_audit(
        spark, tables(product=ONE_PRODUCT, sales_statistic=sales)
    )
    values = {(row.feature, row.point): row[-3:] for row in audit_df.collect()}
    assert values["max7", -1] == (1, 50, 1)
    assert values["max7", 0] == (1, 50, 0)
    assert {values["min30", point] for point in range(-1, 30)} == {(1, 1, 1)}


@pytest.mark.filterwarnings("ignore::FutureWarning")
@pytest.mark.parametrize(
    "step_size, iterations, stops_early", [(0.1, 12, False), (0.3, 500, True)]
)
def test_gradient_descent_matches_mllib(
    spark, tables, step_size, iterations, stops_early
):
    source = tables(product=ONE_PRODUCT, sales_statistic=make_steady_sales(1))
    settings = ForecastSettings(step_size, iterations)
    points_df = scale_points(forecast.training_points(spark, source)).orderBy("point")
    prediction_row, *training_rows = points_df.select("label", *FEATURES).collect()
    training_rdd = spark.sparkContext.parallelize(
        [LabeledPoint(x[0], x[1:]) for x in training_rows], 1
    )
    model = LinearRegressionWithSGD.train(
        training_rdd, iterations, step_size, intercept=True
    )

    (fit,) = forecast.regression_forecast(spark, source, settings=settings).collect()
    squared_errors = [
        (model.predict(row[1:]) - row.label) ** 2 for row in training_rows
    ]
    assert fit[2:13] == pytest.approx([*model.weights, model.intercept], rel=1e-9)
    assert fit.prediction == pytest.approx(model.predict(prediction_row[1:]), rel=1e-9)
    assert fit.mse == pytest.approx(sum(squared_errors) / 30, rel=1e-9)
    assert (fit.iterations_run < iterations) == stops_early


def test_baseline_ignores_horizon_and_repeats_for_each_pt(spark, tables):
    sales = [
        make_sale(1, -14, 3.0),
        make_sale(1, -1, 5.0, pt=1),
        make_sale(1, -15, 100.0),
    ]
    source = tables(
        product=[(1, "A", 0), (1, "A", 1), (2, "B", 0)], sales_statistic=sales
    )
    settings = ForecastSettings(avg_coefficient=0.25, predict_days=30)
    results_df = forecast.forecast_results(spark, source, settings=settings)
    assert_rows_equal(
        results_df.select("product_id", "pt", "prediction", "sales", "mse"),
        [(1, 0, 2.0, 8.0, None), (1, 1, 2.0, 8.0, None), (2, 0, 0.0, 0.0, None)],
    )


def test_duplicate_product_rows_share_one_model(spark, tables):
    single_df, duplicated_df = (
        forecast.forecast_results(
            spark, tables(product=rows, sales_statistic=make_steady_sales(1))
        )
        for rows in (ONE_PRODUCT, ONE_PRODUCT * 2)
    )
    assert_rows_equal(duplicated_df, single_df.collect() * 2, tolerance=0)


def test_forecast_handles_horizon_beyond_supported_date_range(spark, tables):
    source = tables(product=ONE_PRODUCT, sales_statistic=make_steady_sales(1))
    predictions = [
        forecast.forecast_results(
            spark, source, settings=ForecastSettings(predict_days=days)
        )
        for days in (1000, 2**31 - 1)
    ]
    assert_rows_equal(*(df.select("prediction") for df in predictions))
