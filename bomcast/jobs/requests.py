"""Process all queued forecast requests with a single scan of the sales table."""

from __future__ import annotations

from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, expr, get, lit, when

from bomcast.functions.numbers import finite_or_null
from bomcast.operators.forecast import (
    pack_regression_route,
    predict,
    build_routed_series,
)
from bomcast.operators.shuffles import prepare_lookup_table, union_all
from bomcast.plans.inputs import load_products_and_sales
from bomcast.settings import DECIMAL_PATTERN, REPORT_DATE, UNSIGNED_INT_PATTERN
from bomcast.sources.readers import load
from bomcast.sources.scratch import checkpoint_observing, new_scratch_path
from bomcast.sources.tables import empty_dataframe
from bomcast.sources.writers import replace_table

HORIZONS_PER_PASS = 32

_RESPONSE_SCHEMA = (
    "request_id bigint, task_id string, product_id bigint, pt int, predict_days int, "
    "result_type int, prediction double"
)


def _parse_argument(index: int, pattern: str, data_type: str) -> Column:
    raw_value = get("args", index)
    return when(raw_value.rlike(rf"\A{pattern}\z"), raw_value.try_cast(data_type))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse request arguments into typed columns and add a rejection ``reason`` (null if valid)."""
    parsed_args = {
        "step_size": finite_or_null(_parse_argument(0, DECIMAL_PATTERN, "double")),
        "iterations": _parse_argument(1, UNSIGNED_INT_PATTERN, "int"),
        "avg_coefficient": finite_or_null(
            _parse_argument(2, DECIMAL_PATTERN, "double")
        ),
        "predict_days": _parse_argument(3, UNSIGNED_INT_PATTERN, "int"),
        "task_id": get("args", 4),
    }
    rules = {
        "missing_argument": "size(array_compact(slice(args, 1, 5))) = 5",
        "bad_step_size": "step_size > 0",
        "bad_iterations": "iterations > 0",
        "bad_coefficient": "avg_coefficient IS NOT NULL",
        "bad_days": "predict_days > 0",
    }
    reasons = [
        when(expr(f"({rule}) IS NOT TRUE"), reason) for reason, rule in rules.items()
    ]
    return requests.withColumns(parsed_args).withColumn("reason", coalesce(*reasons))


def run_requests(
    requests: DataFrame,
    products: DataFrame,
    sales: DataFrame,
    run_date: date,
    rejected_table: str,
) -> DataFrame:
    """Forecast every key for each valid request and write invalid requests to ``rejected_table``.

    Features are built once per horizon, and requests with identical arguments share models.
    """
    parsed = parse_requests(requests)
    replace_table(
        parsed.filter("reason IS NOT NULL").select(*requests.columns, "reason"),
        rejected_table,
    )
    valid, metrics = checkpoint_observing(
        parsed.filter("reason IS NULL").drop("args", "reason"),
        longest="max(predict_days)",
    )
    param_cols = ["predict_days", "step_size", "iterations", "avg_coefficient"]
    param_sets = prepare_lookup_table(valid.select(*param_cols).distinct())
    request_lookup = prepare_lookup_table(valid)
    series = build_routed_series(products, sales, [run_date], metrics["longest"] or 1)
    horizons = (
        row[0] for row in valid.select("predict_days").distinct().toLocalIterator()
    )
    results = [empty_dataframe(requests.sparkSession, _RESPONSE_SCHEMA)]
    for horizon_batch in batched(horizons, HORIZONS_PER_PASS):
        expanded = series.withColumn("predict_days", explode(lit(list(horizon_batch))))
        model_inputs = pack_regression_route(expanded, "predict_days").join(
            param_sets, "predict_days"
        )
        forecast = predict(model_inputs, *map(col, param_cols[1:])).join(
            request_lookup, param_cols
        )
        forecast = forecast.withColumn("prediction", finite_or_null(col("prediction")))
        results.append(forecast.select(*results[0].columns))
    return union_all(results)


def forecast_task_batch(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Return forecasts for the queued requests, writing rejected requests to a scratch path."""
    requests = load(spark, source, "shell_task")
    rejected_path = new_scratch_path(spark, "rejected-requests")
    return run_requests(
        requests, *load_products_and_sales(spark, source), run_date, rejected_path
    )
