"""Alternative forecasting models to compare with the published forecast."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expm1,
    expr,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    when,
)

from bomcast.functions.dates import add_days
from bomcast.functions.numbers import EPSILON, sum_or_zero
from bomcast.operators.clustering import assign_clusters
from bomcast.operators.features import PREDICTION_POINT, build_points
from bomcast.operators.forecast import forecast_series, route_daily, build_routed_series
from bomcast.operators.gate import (
    AVERAGE,
    BASELINE_DAYS,
    REGRESSION,
    filter_publishable_products,
    catalogue_keys,
    is_on_route,
)
from bomcast.operators.pooled import (
    fit_logistic,
    fit_ridge,
    log_inputs,
    log_units,
    spline_inputs,
)
from bomcast.operators.regression import pack_points, ridge_model
from bomcast.operators.sales import (
    KEY,
    aggregate_daily_sales,
    filter_valid_sales,
    sum_history,
    filter_positive_sales,
)
from bomcast.operators.shuffles import prepare_lookup_table, repartition_by_keys
from bomcast.operators.similarity import build_material_sets, find_nearest_products
from bomcast.operators.smoothing import fit_croston, fit_seasonal_smoothing
from bomcast.plans.evaluation import load_series_with_actuals
from bomcast.plans.forecast import training_points
from bomcast.plans.inputs import load_products_and_sales
from bomcast.plans.recipes import bom_explosion
from bomcast.settings import REPORT_DATE, DEFAULT_SETTINGS, ForecastSettings
from bomcast.sources.readers import load
from bomcast.sources.scratch import checkpoint

__all__ = [
    "ridge_forecast",
    "pooled_regression_forecast",
    "nonlinear_forecast",
    "slow_mover_sale_probability",
    "seasonal_smoothing_forecast",
    "intermittent_forecast",
    "demand_shape_clusters",
    "new_product_forecast",
]

SMOOTHING_DAYS = 26 * 7
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
SHAPE_CLUSTERS = 4
SHAPE_MIN_POSTINGS = 100
NEIGHBORS = 5
NEIGHBOR_SIMILARITY = Fraction(1, 2)


def ridge_forecast(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE, penalty: float = 0.1
) -> DataFrame:
    """Forecast with one ridge regression per key, which requires no step size tuning."""
    packed = pack_points(training_points(spark, source, run_date))
    fitted = packed.withColumn("model", ridge_model(penalty)).select(*KEY, "model.*")
    output_cols = ("intercept", "prediction", "mse")
    return fitted.selectExpr(
        *KEY, *[f"if(abs({x}) <= {EPSILON}, 0, {x}) AS {x}" for x in output_cols]
    )


def _materialize_series(series: DataFrame) -> DataFrame:
    """Checkpoint the series for reuse in training and scoring, then repartition by key."""
    return repartition_by_keys(checkpoint(series), *KEY)


def _build_training_examples(
    series: DataFrame, horizon: int, label: str = "sum_count"
) -> DataFrame:
    return build_points(series, horizon, label=label).filter(
        col("point") != PREDICTION_POINT
    )


def _build_prediction_points(series: DataFrame, horizon: int) -> DataFrame:
    return build_points(series, horizon, training_points=0)


def _inverse_log_units(log_prediction: Column) -> Column:
    """Invert ``log_units``, capping the input to avoid overflow."""
    return greatest(expm1(least(log_prediction, lit(709.0))), lit(0.0))


def pooled_regression_forecast(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit one log-scale linear model across all keys, so slow movers also get a model forecast."""
    horizon = DEFAULT_SETTINGS.predict_days
    series = build_routed_series(
        *load_products_and_sales(spark, source), [run_date], horizon
    )
    series = _materialize_series(
        series.select(*KEY, "run_date", "result_type", "history")
    )
    model = fit_ridge(
        _build_training_examples(series, horizon),
        log_inputs(),
        log_units("label"),
        penalty,
    )
    return (
        _build_prediction_points(series, horizon)
        .select(*KEY, "result_type", model.alias("log_prediction"))
        .withColumn("prediction", _inverse_log_units(col("log_prediction")))
    )


def nonlinear_forecast(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    penalty: float = 0.003,
) -> DataFrame:
    """Return pooled additive spline predictions with the baseline forecast and actual sales.

    Unlike a tree ensemble, the model is fitted in a single pass and uses no randomness.
    """
    horizon = settings.predict_days
    series = _materialize_series(
        load_series_with_actuals(spark, source, [run_date], horizon)
    )
    histories = series.select(*KEY, "run_date", "history")
    model = fit_ridge(
        _build_training_examples(histories, horizon),
        spline_inputs(),
        log_units("label"),
        penalty,
    )
    # Round off floating-point noise from the order in which tasks sum the normal equations.
    prediction = F.round(_inverse_log_units(model), 4).alias("prediction")
    baseline = forecast_series(series, settings).selectExpr(
        *KEY, "prediction AS baseline", "actual"
    )
    return (
        _build_prediction_points(histories, horizon)
        .select(*KEY, prediction)
        .join(baseline, KEY)
    )


def slow_mover_sale_probability(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    penalty: float = 0.001,
) -> DataFrame:
    """Return next week's sale probability and actual outcome for each key on the average route."""
    horizon = DEFAULT_SETTINGS.predict_days
    series = load_series_with_actuals(spark, source, [run_date], horizon).filter(
        is_on_route(AVERAGE)
    )
    has_sale = sum_history("positive_rows", 0, horizon) > 0
    series = _materialize_series(
        series.select(*KEY, "run_date", "history", has_sale.alias("sold"))
    )
    examples = _build_training_examples(series, horizon, label="positive_rows")
    probability, base_rate = fit_logistic(examples, col("label") > 0, penalty)
    return _build_prediction_points(series, horizon).select(
        *KEY,
        probability.alias("probability"),
        "sold",
        lit(base_rate).alias("base_rate"),
    )


def seasonal_smoothing_forecast(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    days: int = SMOOTHING_DAYS,
) -> DataFrame:
    """Forecast seven days per active key using exponential smoothing with weekly seasonality."""
    products, sales = load_products_and_sales(spark, source)
    start = add_days(run_date, -days)
    daily = aggregate_daily_sales(filter_valid_sales(sales, start, run_date)).drop(
        "min_count", "max_count"
    )
    return (
        route_daily(daily, catalogue_keys(products), [run_date])
        .filter(is_on_route(REGRESSION))
        .withColumn("fit", fit_seasonal_smoothing(start, run_date))
        .select("*", posexplode("fit.week").alias("ahead", "units"))
        .selectExpr(
            *KEY,
            "date_add(run_date, ahead) AS day",
            "fit.alpha",
            "fit.mse",
            "if(units < 1e-6, 0, units) AS prediction",
        )
    )


def intermittent_forecast(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    days: int = SMOOTHING_DAYS,
) -> DataFrame:
    """Forecast one week per slow mover by Croston's method (smoothed demand size and interval)."""
    products, sales = load_products_and_sales(spark, source)
    start = add_days(run_date, -days)
    daily = aggregate_daily_sales(filter_positive_sales(sales, start, run_date))
    daily = daily.drop("min_count", "max_count", "sum_count")
    return (
        route_daily(daily, catalogue_keys(products), [run_date])
        .filter(is_on_route(AVERAGE))
        .withColumn("smoothed", fit_croston(start))
        .selectExpr(
            *KEY,
            "size(history) AS selling_days",
            "smoothed.size AS smoothed_size",
            "smoothed.interval AS smoothed_interval",
            "coalesce(7 * smoothed.size / smoothed.interval, 0) AS prediction",
        )
    )


def demand_shape_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Group high-volume products into four clusters by their share of sales records per weekday."""
    shares = [f"count_if(weekday(day) = {weekday}) / count(*)" for weekday in range(7)]
    profiles = checkpoint(
        filter_positive_sales(load(spark, source, "sales_statistic"))
        .groupBy("product_id")
        .agg(count("*").alias("postings"), array(*map(expr, shares)).alias("profile"))
        .filter(col("postings") >= SHAPE_MIN_POSTINGS)
    )
    return assign_clusters(profiles, "profile", SHAPE_CLUSTERS).selectExpr(
        "product_id",
        *[f"profile[{index}] AS share_{name}" for index, name in enumerate(WEEKDAYS)],
        "cluster_id",
        "squared_distance",
    )


def new_product_forecast(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast products with no sales history from the five most similar established products.

    Similarity is the fraction of shared raw materials and weights the neighbors' baselines.
    """
    products, sales = load_products_and_sales(spark, source)
    material_sets, members = build_material_sets(bom_explosion(spark, source))
    recent_units = when(col("day") >= add_days(run_date, -BASELINE_DAYS), col("units"))
    baseline = (sum_or_zero(recent_units) * settings.avg_coefficient).alias("baseline")
    baselines = (
        filter_positive_sales(sales, end=run_date).groupBy("product_id").agg(baseline)
    )
    catalogue = material_sets.join(
        filter_publishable_products(products).select("product_id").distinct(),
        "product_id",
    )
    catalogue = checkpoint(catalogue.join(baselines, "product_id", "left"))
    new = catalogue.filter("baseline IS NULL")
    established = catalogue.filter("baseline IS NOT NULL")
    neighbors = find_nearest_products(
        new, established, members, NEIGHBOR_SIMILARITY, NEIGHBORS
    )
    forecasts = neighbors.groupBy("set_id").agg(
        F.max("place").alias("neighbor_count"),
        min_by("product_id", "place").alias("nearest_id"),
        expr("sum(similarity * baseline) / sum(similarity) AS prediction"),
    )
    return new.join(prepare_lookup_table(forecasts), "set_id", "left").selectExpr(
        "product_id",
        "coalesce(neighbor_count, 0) AS neighbor_count",
        "nearest_id",
        "prediction",
    )
