"""Data quality checks for sales and catalogue issues that would distort the forecast."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    lead,
    lit,
    sort_array,
    translate,
    trim,
    unix_date,
)

from bomcast.functions.dates import parse_date_prefix
from bomcast.operators.gate import (
    ACTIVITY_DAYS,
    MIN_ACTIVE_ROWS,
    filter_publishable_products,
)
from bomcast.operators.sales import KEY, KEY_DAY, filter_positive_sales
from bomcast.sources.readers import load
from bomcast.sources.scratch import checkpoint_observing

__all__ = [
    "sales_source_audit",
    "product_sku_conflicts",
    "sales_gaps",
    "sales_outlier_days",
]

MIN_GAP_DAYS = 7
OUTLIER_FACTOR = 5
OUTLIER_HISTORY_DAYS = 10


def sales_source_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate, late-arriving, undated and non-positive sales rows per load date and pt."""
    sales = load(spark, source, "sales_statistic")
    record_counts = sales.groupBy(*sales.columns).agg(count("*").alias("copies"))
    conditions = {
        "null_counts": "count IS NULL",
        "zero_counts": "count = 0",
        "negative_counts": "count < 0",
        "undated_rows": "days_late IS NULL",
        "late_rows": "days_late > 0",
    }
    return (
        record_counts.withColumn("load_day", col("load_time").cast("date"))
        .withColumn("days_late", datediff("load_day", parse_date_prefix("create_date")))
        .groupBy("load_day", "pt")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(copies - 1) AS repeated_rows"),
            *[
                expr(f"sum(if({condition}, copies, 0)) AS {name}")
                for name, condition in conditions.items()
            ],
            expr("greatest(max(days_late), 0) AS max_days_late"),
        )
    )


def product_sku_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find SKUs shared by multiple products in a pt, ignoring surrounding spaces and ASCII case.

    Published results have no product id, so forecasts for these products are ambiguous.
    """
    sku_key = translate(trim("sku"), string.ascii_lowercase, string.ascii_uppercase)
    products = (
        filter_publishable_products(load(spark, source, "product"))
        .distinct()
        .withColumn("sku_key", sku_key)
    )
    group_keys = ["sku_key", "pt"]
    product_counts = products.groupBy(*group_keys).agg(
        count_distinct("product_id").alias("product_count")
    )
    sku_variants = (
        products.groupBy(*group_keys, "sku")
        .agg(F.min("product_id").alias("low"), F.max("product_id").alias("high"))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("spelling_count"),
            F.min("low").alias("min_id"),
            F.max("high").alias("max_id"),
            expr("bool_or(low <> high) AS exact_clash"),
        )
    )
    return product_counts.filter("product_count > 1").join(sku_variants, group_keys)


def _load_selling_days(spark: SparkSession, source: str) -> DataFrame:
    by_day = filter_positive_sales(load(spark, source, "sales_statistic")).groupBy(
        *KEY_DAY
    )
    daily = by_day.agg(count("*").alias("postings"), F.sum("units").alias("units"))
    return daily.withColumn("day_number", unix_date("day"))


def sales_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find suspected stock-outs: a week or more without sales in a previously active series."""
    daily, metrics = checkpoint_observing(
        _load_selling_days(spark, source), last="max(day_number)"
    )
    series_window = Window.partitionBy(*KEY).orderBy("day_number")
    trailing_window = series_window.rangeBetween(1 - ACTIVITY_DAYS, 0)
    next_sale = lead("day_number").over(series_window)
    gap_end = coalesce(next_sale - 1, lit(metrics["last"]))
    return daily.select(
        *KEY,
        date_add("day", 1).alias("gap_start"),
        date_from_unix_date(gap_end).alias("gap_end"),
        (gap_end - col("day_number")).alias("gap_days"),
        F.sum("postings").over(trailing_window).alias("rows_before"),
        F.sum("units").over(trailing_window).alias("units_before"),
        next_sale.isNull().alias("still_open"),
    ).filter(f"gap_days >= {MIN_GAP_DAYS} AND rows_before >= {MIN_ACTIVE_ROWS}")


def sales_outlier_days(spark: SparkSession, source: str) -> DataFrame:
    """Find days with sales over five times the median of the selling days in the prior 30 days.

    These outliers dominate a series' maxima and compress its other points during feature scaling.
    """
    trailing_window = (
        Window.partitionBy(*KEY).orderBy("day_number").rangeBetween(-ACTIVITY_DAYS, -1)
    )
    median = "(earlier[(size(earlier) - 1) div 2] + earlier[size(earlier) div 2]) / 2"
    return (
        _load_selling_days(spark, source)
        .withColumn("earlier", sort_array(collect_list("units").over(trailing_window)))
        .selectExpr(
            *KEY_DAY,
            "units",
            "size(earlier) AS history_days",
            f"if(size(earlier) >= {OUTLIER_HISTORY_DAYS}, {median}, NULL) AS median_units",
        )
        .filter(f"units > {OUTLIER_FACTOR} * median_units")
        .withColumn("ratio", expr("units / median_units"))
    )
