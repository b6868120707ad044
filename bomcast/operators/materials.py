"""Convert product sales and forecasts into raw material usage and demand."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from bomcast.functions.numbers import positive_or_zero, sum_or_zero
from bomcast.operators.gate import AVERAGE, REGRESSION, is_on_route
from bomcast.operators.sales import filter_positive_sales
from bomcast.operators.shuffles import (
    HOT_KEY_FRACTION,
    flag_hot_keys,
    repartition_by_keys,
    skew_aware_join,
)
from bomcast.sources.scratch import checkpoint


def aggregate_units_sold(
    sales: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Sum positive ``units`` per product and day across all pt, with string ids to match the BOM.

    Aggregating by day before any join avoids fanning out every sale of a best seller by its BOM.
    """
    postings = repartition_by_keys(
        filter_positive_sales(sales, start, end),
        "product_id",
        "day",
        held=sales.count(),
    )
    daily_sales = postings.groupBy("product_id", "day").agg(
        F.sum("units").alias("units")
    )
    return daily_sales.withColumn("product_id", col("product_id").cast("string"))


def explode_sales(
    daily_sales: DataFrame, explosion: DataFrame
) -> tuple[DataFrame, int]:
    """Join ``aggregate_units_sold`` output to the explosion; return the result and its row count."""
    return skew_aware_join(checkpoint(daily_sales), explosion, "product_id")


def aggregate_daily_usage(
    exploded_sales: DataFrame,
    row_count: int,
    spread: Sequence[str] = ("material_id", "day"),
) -> DataFrame:
    """Sum the amount ``used`` per material and day from daily sales joined to their explosion.

    Few rows in a partition share a material and day, so aggregation happens only after the shuffle.
    ``row_count`` determines the number of partitions, and ``spread`` lists the partition columns.
    """
    usage = exploded_sales.selectExpr("material_id", "day", "units * quantity AS used")
    return (
        repartition_by_keys(usage, *spread, held=row_count)
        .groupBy("material_id", "day")
        .agg(F.sum("used").alias("used"), count("*").alias("product_count"))
    )


def aggregate_usage_by_material(
    daily_sales: DataFrame, explosion: DataFrame, num_days: int
) -> tuple[DataFrame, int]:
    """Return daily usage partitioned by material, and the row count used to size the partitions.

    The sales span ``num_days`` days. Exploded sales are shuffled directly by material. Only hot keys
    (materials in too many products for one task) are pre-aggregated by day and then reshuffled.
    """
    exploded, row_count = explode_sales(
        daily_sales, flag_hot_keys(explosion, "material_id", num_days)
    )
    # Partitioning by material alone is less even, so leave headroom for one more material per task.
    padded_row_count = math.ceil(row_count * (1 + HOT_KEY_FRACTION))
    regular_usage = aggregate_daily_usage(
        exploded.filter("NOT hot"), padded_row_count, spread=["material_id"]
    )
    hot_usage = aggregate_daily_usage(exploded.filter("hot"), row_count)
    return (
        regular_usage.union(
            repartition_by_keys(hot_usage, "material_id", held=padded_row_count)
        ),
        padded_row_count,
    )


def with_stock(
    df: DataFrame, stock: DataFrame, join_key: str = "material_id"
) -> DataFrame:
    """Add the ``stock`` of each row's item. Missing, null or negative values are treated as 0."""
    stock_lookup = stock.selectExpr(f"material_id AS {join_key}", "on_hand AS stock")
    return df.join(stock_lookup, join_key, "left").withColumn(
        "stock", expr("greatest(stock, 0)")
    )


def with_lead_days(
    df: DataFrame, stock: DataFrame, join_key: str = "material_id"
) -> DataFrame:
    """Add the ``lead_days`` of each row's item. Missing, null or negative values are treated as 0."""
    lead_days_lookup = stock.selectExpr(f"material_id AS {join_key}", "lead_days")
    joined = df.join(lead_days_lookup, join_key, "left")
    return joined.withColumn("lead_days", expr("greatest(lead_days, 0L)"))


def aggregate_product_demand(forecast: DataFrame) -> DataFrame:
    """Aggregate per-key forecasts to one ``demand`` per product, with string ids to match the BOM.

    A baseline already covers all pt and is counted once. Model predictions are per pt and are summed.
    """
    regression_demand = F.sum(positive_or_zero(col("prediction")))
    demand = when(is_on_route(REGRESSION), regression_demand).otherwise(
        F.max("prediction")
    )
    products = forecast.groupBy("product_id", "result_type").agg(demand.alias("demand"))
    return products.withColumn("product_id", col("product_id").cast("string"))


def aggregate_material_demand(exploded_demand: DataFrame) -> DataFrame:
    """Sum exploded ``aggregate_product_demand`` output per material, in total and by route."""
    required_quantity = col("demand") * col("quantity")
    return exploded_demand.groupBy("material_id").agg(
        F.sum(required_quantity).alias("demand"),
        sum_or_zero(when(is_on_route(AVERAGE), required_quantity)).alias(
            "average_demand"
        ),
        sum_or_zero(when(is_on_route(REGRESSION), required_quantity)).alias(
            "regression_demand"
        ),
        count("*").alias("product_count"),
    )
