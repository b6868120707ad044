"""Reports on published forecasts, which are stored only as text fields keyed by SKU."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
)

from bomcast.functions.dates import add_days, parse_date_prefix
from bomcast.functions.numbers import sum_or_zero
from bomcast.operators.features import FEATURES, PREDICTION_POINT, scale_points
from bomcast.operators.gate import REGRESSION, filter_publishable_products, is_on_route
from bomcast.operators.results import parse_results
from bomcast.operators.sales import (
    KEY,
    aggregate_daily_sales,
    filter_valid_sales,
    sum_history,
)
from bomcast.operators.shuffles import prepare_lookup_table
from bomcast.plans.forecast import training_points
from bomcast.plans.inputs import load_products_and_sales
from bomcast.settings import REPORT_DATE, DEFAULT_SETTINGS, ForecastSettings
from bomcast.sources.readers import load
from bomcast.sources.scratch import checkpoint_observing

__all__ = ["stored_result_parse", "stored_model_scoring", "published_forecast_accuracy"]

_EPOCH = date(1970, 1, 1)


def stored_result_parse(spark: SparkSession, source: str) -> DataFrame:
    """Parse the parameters and model details from the text fields of each published row."""
    parsed = parse_results(load(spark, source, "shell_task_info"))
    return parsed.select(
        *["shell_task_id", "sku", "pt", "result_type"],
        *["step_size", "iterations", "predict_days", "avg_coefficient"],
        *["mse", "intercept", "weights", "sales", "complete"],
    )


def stored_model_scoring(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score each SKU's latest published model on current features, with stored and current MSE."""
    model = struct(
        "begin_date", "shell_task_id", "remark", "mse", "intercept", "weights"
    )
    latest_models = (
        parse_results(
            load(spark, source, "shell_task_info").filter(is_on_route(REGRESSION))
        )
        .filter(col("complete") & (col("predict_days") == settings.predict_days))
        .groupBy("sku", "pt")
        .agg(F.max(model).alias("model"))
        .select(
            "sku",
            "pt",
            "model.shell_task_id",
            "model.mse",
            "model.intercept",
            "model.weights",
        )
    )
    catalogue = filter_publishable_products(load(spark, source, "product")).distinct()
    models = catalogue.join(prepare_lookup_table(latest_models), ["sku", "pt"])
    terms = [f"weights[{index}] * {name}" for index, name in enumerate(FEATURES)]
    prediction = expr(" + ".join(["intercept", *terms]))
    is_prediction_point = col("point") == PREDICTION_POINT
    return (
        scale_points(training_points(spark, source, run_date, settings))
        .join(models, KEY)
        .groupBy("product_id", "sku", "pt", "shell_task_id")
        .agg(
            F.max(when(is_prediction_point, prediction)).alias("prediction"),
            F.max("mse").alias("stored_mse"),
            avg(when(~is_prediction_point, F.pow(prediction - col("label"), 2))).alias(
                "current_mse"
            ),
        )
    )


def published_forecast_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compare published forecasts with actual sales per task, route and pt.

    Results have no product id, so each is compared with the total sales of all products with the
    same SKU and pt. Results whose SKU is no longer in the catalogue are counted as unmatched.
    """
    products, sales = load_products_and_sales(spark, source)
    join_keys = ["sku", "pt", "run_date", "predict_days"]
    forecasts, date_range = checkpoint_observing(
        parse_results(load(spark, source, "shell_task_info").distinct())
        .withColumn("run_date", parse_date_prefix("begin_date"))
        .select("shell_task_id", "result_type", "result", *join_keys)
        .filter(
            "result IS NOT NULL AND predict_days IS NOT NULL AND run_date IS NOT NULL"
        ),
        start="coalesce(min(unix_date(run_date)), 0)",
        end="coalesce(max(unix_date(run_date) + predict_days), 0)",
    )
    valid_sales = filter_valid_sales(
        sales,
        add_days(_EPOCH, date_range["start"]),
        add_days(_EPOCH, date_range["end"]),
    )
    histories = (
        products.selectExpr("id AS product_id", "pt", "pro_sku AS sku")
        .distinct()
        .join(aggregate_daily_sales(valid_sales), KEY, "left")
        .groupBy("sku", "pt", "day")
        .agg(F.sum("sum_count").alias("sum_count"))
        .groupBy("sku", "pt")
        .agg(collect_list(struct("day", "sum_count")).alias("history"))
    )
    actual = sum_history("sum_count", 0, "predict_days").alias("actual")
    actuals = forecasts.select(*join_keys).distinct().join(histories, ["sku", "pt"])
    return (
        forecasts.join(actuals.select(*join_keys, actual), join_keys, "left")
        .groupBy("shell_task_id", "result_type", "pt")
        .agg(
            count("actual").alias("matched_rows"),
            count_if(isnull("actual")).alias("unmatched_rows"),
            sum_or_zero(when(isnotnull("actual"), col("result"))).alias("result_sum"),
            sum_or_zero("actual").alias("actual_sum"),
            sum_or_zero(expr("abs(result - actual)")).alias("abs_error_sum"),
        )
    )
