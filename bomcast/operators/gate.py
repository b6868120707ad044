"""Route each product to a regression model or the average baseline by how often it sells.

Activity is aggregated per product across all pt values, so they all take the same route.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from bomcast.functions.dates import add_days
from bomcast.functions.numbers import sum_or_zero
from bomcast.operators.sales import KEY, sum_history, filter_positive_sales

# The values of ``result_type``.
AVERAGE, REGRESSION = 0, 1

# Regression requires 20 positive transactions in 30 days; the baseline uses 14 days of sales.
MIN_ACTIVE_ROWS = 20
ACTIVITY_DAYS = 30
BASELINE_DAYS = 14


def filter_publishable_products(products: DataFrame) -> DataFrame:
    """Return the product rows with a non-empty SKU, without deduplicating them."""
    return products.filter("pro_sku <> ''").selectExpr(
        "id AS product_id", "pro_sku AS sku", "pt"
    )


def catalogue_keys(products: DataFrame) -> DataFrame:
    """Return the distinct (product_id, pt) keys to forecast."""
    return filter_publishable_products(products).select(*KEY).distinct()


def route_by_activity(
    active_rows_col: str, threshold: int | str = MIN_ACTIVE_ROWS
) -> Column:
    """Derive ``result_type`` from a column that counts recent positive transactions."""
    return expr(f"if({active_rows_col} >= {threshold}, {REGRESSION}, {AVERAGE})")


def is_on_route(result_type: int) -> Column:
    """Return a predicate that matches rows with the given ``result_type``."""
    return expr(f"result_type = {result_type}")


def compute_product_activity(sales: DataFrame, run_date: date) -> DataFrame:
    """Compute ``active_rows`` and ``sales_14d`` for each product with recent sales, in one scan."""
    recent_sales = filter_positive_sales(
        sales, add_days(run_date, -ACTIVITY_DAYS), run_date
    )
    in_baseline = col("day") >= add_days(run_date, -BASELINE_DAYS)
    return recent_sales.groupBy("product_id").agg(
        count("*").alias("active_rows"),
        sum_or_zero(when(in_baseline, col("units"))).alias("sales_14d"),
    )


def route_products(df: DataFrame, sales: DataFrame, run_date: date) -> DataFrame:
    """Add activity and route columns by ``product_id``, for callers that do not need history."""
    return (
        df.join(compute_product_activity(sales, run_date), "product_id", "left")
        .fillna({"active_rows": 0, "sales_14d": 0.0})
        .withColumn("result_type", route_by_activity("active_rows"))
    )


def expand_run_dates(series: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Explode each series into one row per ``run_date``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in run_dates)
    return series.selectExpr("*", f"explode(array({date_literals})) AS run_date")


def route_series(series: DataFrame) -> DataFrame:
    """Add activity and route columns as of each row's ``run_date``, and filter to listed series.

    Unlisted series still count towards their product's activity.
    """
    product_window = Window.partitionBy("product_id", "run_date")
    active_rows = sum_history("positive_rows", -ACTIVITY_DAYS, 0).cast("long")
    activity_cols = {
        "active_rows": F.sum(active_rows).over(product_window),
        "sales_14d": F.sum(sum_history("positive_sum", -BASELINE_DAYS, 0)).over(
            product_window
        ),
    }
    listed_series = series.withColumns(activity_cols).filter("listed").drop("listed")
    return listed_series.withColumn("result_type", route_by_activity("active_rows"))
