"""Loaders for the input tables shared by most reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bomcast.sources.readers import load


def load_products_and_sales(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    """Load the product and sales tables used for forecasting."""
    return load(spark, source, "product"), load(spark, source, "sales_statistic")


def load_roots_and_edges(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    """Load the root products and composition edges used for BOM explosion."""
    return load(spark, source, "bom_product"), load(
        spark, source, "product_composition"
    )
