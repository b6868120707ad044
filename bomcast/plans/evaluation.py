"""Forecast evaluation reports: accuracy and sensitivity to hyperparameters and thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    first,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from bomcast.functions.dates import add_days, weekly_dates
from bomcast.functions.numbers import EPSILON
from bomcast.operators.features import build_points
from bomcast.operators.forecast import forecast_series, build_routed_series
from bomcast.operators.gate import (
    ACTIVITY_DAYS,
    AVERAGE,
    REGRESSION,
    filter_publishable_products,
    is_on_route,
    route_by_activity,
)
from bomcast.operators.ranking import with_running_totals
from bomcast.operators.regression import (
    fit_gradient_descent,
    compute_loss_history,
    pack_points,
)
from bomcast.operators.sales import KEY, sum_history, filter_positive_sales
from bomcast.operators.shuffles import prepare_lookup_table, repartition_by_keys
from bomcast.plans.forecast import training_points
from bomcast.plans.inputs import load_products_and_sales
from bomcast.settings import REPORT_DATE, DEFAULT_SETTINGS, ForecastSettings
from bomcast.sources.scratch import checkpoint

__all__ = [
    "forecast_backtest",
    "forecast_parameter_search",
    "gate_threshold_sweep",
    "regression_convergence",
    "route_history",
    "average_coefficient_fit",
    "forecast_intervals",
]

STEP_SIZES = (0.01, 0.1, 0.5)
ITERATION_COUNTS = (20, 60, 200)
THRESHOLDS = (0, 5, 10, 20, 40, 80)


def load_series_with_actuals(
    spark: SparkSession, source: str, run_dates: Sequence[date], horizon: int
) -> DataFrame:
    """Load routed series with ``actual``, each key's total sales over the forecast horizon."""
    products, sales = load_products_and_sales(spark, source)
    routed = build_routed_series(products, sales, run_dates, horizon, with_outcome=True)
    return routed.withColumn("actual", sum_history("sum_count", 0, horizon))


def _error_metrics() -> list[Column]:
    return [
        expr("avg(abs(prediction - actual)) AS mae"),
        expr("sqrt(avg(pow(prediction - actual, 2))) AS rmse"),
    ]


def forecast_backtest(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest eight weekly forecasts and return error metrics per run date, pt and route.

    The last run is one week after ``run_date``. ``naive_mae`` is the benchmark: the error of a
    naive forecast that repeats the previous period. All run dates share one sales table scan.
    """
    horizon = settings.predict_days
    series = load_series_with_actuals(
        spark, source, weekly_dates(run_date, -6, 1), horizon
    )
    series = series.withColumn("naive", sum_history("sum_count", -horizon, 0))
    return (
        forecast_series(series, settings)
        .groupBy("run_date", "pt", "result_type")
        .agg(
            count("*").alias("key_count"),
            F.sum("actual").alias("actual_sum"),
            F.sum("prediction").alias("prediction_sum"),
            *_error_metrics(),
            expr("avg(abs(naive - actual)) AS naive_mae"),
        )
    )


def forecast_parameter_search(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Grid search gradient descent hyperparameters per key and forecast with the best ones.

    Candidates are validated on the latest observed period. Ties are broken by smaller step size,
    then by fewer iterations.
    """
    horizon = settings.predict_days
    validation_date = add_days(run_date, -horizon)
    series = load_series_with_actuals(
        spark, source, [validation_date, run_date], horizon
    )
    latest_route = max_by("result_type", "run_date").over(Window.partitionBy(*KEY))
    regression_series = series.withColumn("result_type", latest_route).filter(
        is_on_route(REGRESSION)
    )
    points = build_points(
        regression_series.select(*KEY, "run_date", "actual", "history"), horizon
    )
    packed = checkpoint(pack_points(points))

    candidate_model = fit_gradient_descent(col("step_size"), col("iterations"))
    error = F.abs(candidate_model.prediction - col("actual"))
    best_params = (
        packed.filter(col("run_date") == validation_date)
        .withColumn("step_size", explode(lit(list(STEP_SIZES))))
        .withColumn("iterations", explode(lit(list(ITERATION_COUNTS))))
        .select(*KEY, "step_size", "iterations", error.alias("validation_error"))
        .withColumn(
            "least_error", F.min("validation_error").over(Window.partitionBy(*KEY))
        )
        .filter(col("validation_error") <= col("least_error") + EPSILON)
        .groupBy(*KEY)
        .agg(
            F.min(struct("step_size", "iterations", "validation_error")).alias("winner")
        )
    )
    best_model = fit_gradient_descent(col("winner.step_size"), col("winner.iterations"))
    current_run = packed.filter(col("run_date") == run_date).join(best_params, KEY)
    return current_run.select(
        *KEY, "winner.*", best_model.prediction.alias("prediction")
    )


def gate_threshold_sweep(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute forecast error per pt for each activity threshold, fitting each key only once."""
    series = load_series_with_actuals(spark, source, [run_date], settings.predict_days)
    packed = pack_points(
        build_points(series.drop("result_type"), settings.predict_days)
    )
    regression_prediction = fit_gradient_descent(
        settings.step_size, settings.iterations
    ).prediction
    baseline = col("sales_14d") * settings.avg_coefficient
    return (
        packed.withColumn("modeled", regression_prediction)
        .withColumn("threshold", explode(lit(list(THRESHOLDS))))
        .withColumn("result_type", route_by_activity("active_rows", "threshold"))
        .withColumn(
            "prediction", when(is_on_route(AVERAGE), baseline).otherwise(col("modeled"))
        )
        .groupBy("threshold", "pt")
        .agg(
            count("*").alias("key_count"),
            count_if(is_on_route(REGRESSION)).alias("regression_keys"),
            *_error_metrics(),
        )
    )


def regression_convergence(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate training loss across models per iteration to compare convergence by step size."""
    packed = pack_points(training_points(spark, source, run_date))
    return compute_loss_history(packed, STEP_SIZES, max(ITERATION_COUNTS))


def route_history(
    spark: SparkSession,
    source: str,
    run_date: date = add_days(REPORT_DATE, 14),
    nights: int = 167,
) -> DataFrame:
    """Return each product's contiguous date ranges per route, for nightly runs up to ``run_date``.

    This identifies products that switch routes frequently. Activity changes only when a day with
    sales enters or leaves the activity window, so only those dates are evaluated.
    """
    start_date = add_days(run_date, 1 - nights)
    end_date = run_date
    products, sales = load_products_and_sales(spark, source)
    positive_sales = filter_positive_sales(
        sales, add_days(start_date, -ACTIVITY_DAYS), end_date
    )
    sales_row_count = sales.count()
    deltas = (
        repartition_by_keys(positive_sales, "product_id", "day", held=sales_row_count)
        .groupBy("product_id", "day")
        .count()
    )
    deltas = deltas.selectExpr(
        "product_id",
        f"stack(2, day + 1, count, day + {ACTIVITY_DAYS + 1}, -count) AS (day, change)",
    )
    publishable = (
        filter_publishable_products(products)
        .select("product_id", lit(True).alias("listed"))
        .distinct()
    )
    product_window = Window.partitionBy("product_id").orderBy("first_date")
    changes = deltas.filter(col("day") <= end_date).unionByName(
        publishable, allowMissingColumns=True
    )
    transitions = (
        repartition_by_keys(
            changes, "product_id", held=2 * sales_row_count + products.count()
        )
        .groupBy("product_id", greatest("day", lit(start_date)).alias("first_date"))
        .agg(F.sum("change").alias("change"), F.max("listed").alias("listed"))
        .withColumn("listed", first("listed").over(product_window))
        .withColumn("active_rows", F.sum("change").over(product_window))
        .withColumn("result_type", route_by_activity("active_rows"))
        .withColumn("before", lag("result_type").over(product_window))
        .filter("listed AND NOT result_type <=> before")
    )
    last_date = coalesce(
        date_sub(lead("first_date").over(product_window), 1), lit(end_date)
    )
    return (
        transitions.withColumn("last_date", last_date)
        .withColumn("day_count", datediff("last_date", "first_date") + 1)
        .select("product_id", "first_date", "last_date", "result_type", "day_count")
    )


def average_coefficient_fit(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit the baseline coefficient per pt by least squares over the last eight weeks."""
    run_dates = weekly_dates(run_date, -8, -1)
    series = load_series_with_actuals(spark, source, run_dates, settings.predict_days)
    default_coefficient = f"{float(settings.avg_coefficient)}D"
    coefficient = f"coalesce(try_divide(sum(x * y), sum(x * x)), {default_coefficient})"
    default_mse = f"avg(pow(y - {default_coefficient} * x, 2))"
    # Clamp the fitted MSE to [0, default_mse] to guard against floating-point error.
    fitted_mse = (
        f"least(greatest(avg(y * y) - {coefficient} * avg(x * y), 0), {default_mse})"
    )
    return (
        series.filter(is_on_route(AVERAGE))
        .selectExpr("pt", "sales_14d AS x", "actual AS y")
        .groupBy("pt")
        .agg(
            count("*").alias("example_count"),
            expr(f"{coefficient} AS coefficient"),
            expr(f"{fitted_mse} AS fitted_mse"),
            expr(f"{default_mse} AS default_mse"),
        )
    )


def forecast_intervals(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Compute 80% prediction intervals from each route's residuals over the previous four weeks.

    Residuals are normalized by ``sqrt(1 + prediction)`` so that high- and low-volume keys can be
    pooled. The 10th and 90th percentiles are exact.
    """
    run_dates = weekly_dates(run_date, -4, 0)
    series = load_series_with_actuals(
        spark, source, run_dates, DEFAULT_SETTINGS.predict_days
    )
    required_columns = [*KEY, "run_date", "result_type", "prediction", "actual"]
    forecasts = checkpoint(
        forecast_series(series, DEFAULT_SETTINGS).select(*required_columns)
    )
    error_scale = expr("sqrt(1 + greatest(prediction, 0))")
    error_counts = (
        forecasts.filter(col("run_date") < run_date)
        .groupBy(
            "result_type", (expr("actual - prediction") / error_scale).alias("error")
        )
        .agg(count("*").alias("keys"))
    )
    ranked = with_running_totals(
        error_counts, [col("error")], ["keys"], by=["result_type"]
    )
    deciles = ranked.groupBy("result_type").agg(
        expr("min(error) FILTER (WHERE 10 * running_keys >= total_keys) AS low_error"),
        expr(
            "min(error) FILTER (WHERE 10 * running_keys >= 9 * total_keys) AS high_error"
        ),
    )

    def compute_bound(error_column: str) -> Column:
        units = col("prediction") + col(error_column) * error_scale
        return when(units < 1e-6, 0.0).otherwise(units)

    current_run = forecasts.filter(col("run_date") == run_date)
    return current_run.join(
        prepare_lookup_table(deciles), "result_type", "left"
    ).select(
        *KEY,
        "result_type",
        "prediction",
        "low_error",
        "high_error",
        compute_bound("low_error").alias("lower_bound"),
        compute_bound("high_error").alias("upper_bound"),
    )
