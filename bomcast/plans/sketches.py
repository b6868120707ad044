"""Approximate aggregates over all positive sales records, using fixed-size mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
)

from bomcast.functions.dates import week_start
from bomcast.operators.gate import ACTIVITY_DAYS
from bomcast.operators.sales import filter_positive_sales
from bomcast.sources.readers import load

__all__ = ["approx_active_products", "approx_demand_quantiles", "approx_heavy_products"]

# 2^14 registers give a standard error of 0.8%.
HLL_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# This many counters keep the error of a weekly count below 0.04% of the week's sales records.
TRACKED_PRODUCTS = 10_000
HEAVY_HITTER_SHARE = 0.0015


def approx_active_products(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct products sold in the 30 days before each run date.

    A null pt marks the total across all pt values. One HyperLogLog sketch is built per pt and day,
    so only the sketches are replicated across the 30 run dates.
    """
    return (
        filter_positive_sales(load(spark, source, "sales_statistic"))
        .groupBy("pt", "day")
        .agg(
            count("*").alias("postings"),
            hll_sketch_agg("product_id", HLL_BITS).alias("seen"),
        )
        .withColumn("lag", explode(sequence(lit(1), lit(ACTIVITY_DAYS))))
        .withColumn("run_date", date_add("day", "lag"))
        .groupingSets([["run_date", "pt"], ["run_date"]], "run_date", "pt")
        .agg(
            F.sum("postings").alias("active_rows"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("active_products"),
        )
    )


def approx_demand_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each product's p50, p90 and p99 sale quantity, within a rank error of 0.1%."""
    quantiles = percentile_approx("count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        load(spark, source, "sales_statistic")
        .filter("product_id IS NOT NULL AND count > 0")
        .groupBy("product_id")
        .agg(
            count("*").alias("row_count"),
            F.min("count").alias("min_count"),
            F.max("count").alias("max_count"),
            quantiles.alias("quantiles"),
        )
        .selectExpr(
            "*", "quantiles[0] AS p50", "quantiles[1] AS p90", "quantiles[2] AS p99"
        )
        .drop("quantiles")
    )


def approx_heavy_products(spark: SparkSession, source: str) -> DataFrame:
    """Find each week's heavy-hitter products by number of sales records.

    The result includes every product with at least 0.2% of the week's records and none below 0.1%.
    """
    top_k_expr = (
        f"approx_top_k(product_id, {int(2 / HEAVY_HITTER_SHARE)}, {TRACKED_PRODUCTS})"
    )
    return (
        filter_positive_sales(load(spark, source, "sales_statistic"))
        .groupBy(week_start("day").alias("week_start"))
        .agg(count("*").alias("week_rows"), expr(top_k_expr).alias("leaders"))
        .selectExpr(
            "week_start", "week_rows", "inline(leaders) AS (product_id, estimated_rows)"
        )
        .filter(col("estimated_rows") >= HEAVY_HITTER_SHARE * col("week_rows"))
        .select("week_start", "product_id", "week_rows", "estimated_rows")
    )
