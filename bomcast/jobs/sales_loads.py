"""Raw sales ingestion: validated, partitioned loads and incremental daily rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from bomcast.functions.dates import parse_date_prefix, week_start
from bomcast.functions.numbers import set_fingerprint, sum_or_zero
from bomcast.operators.sales import (
    DAILY_SCHEMA,
    combine_statistics,
    aggregate_daily_sales,
    filter_valid_sales,
)
from bomcast.operators.shuffles import prepare_lookup_table
from bomcast.sources import files, schemas
from bomcast.sources.readers import read_validated, table_location
from bomcast.sources.scratch import new_scratch_path
from bomcast.sources.tables import RollupTable, sanitize_path_component
from bomcast.sources.writers import replace_partitions, replace_table

LOADED_SALES_SCHEMA = f"{schemas.TIMED_SALES}, day date"
QUARANTINED_SALES_SCHEMA = f"{schemas.TIMED_SALES}, status string"


def classify_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``day`` and a validation ``status`` ('ok' or the rejection reason) to each record."""
    product_pts = products.groupBy(col("id").alias("product_id")).agg(
        collect_set("pt").alias("pts")
    )
    status = (
        when(isnull("product_id"), "no_product_id")
        .when(isnull("day"), "bad_date")
        .when(isnull("pts"), "unknown_product")
        .when(~array_contains("pts", col("pt")), "unlisted_pt")
        .otherwise("ok")
    )
    joined = sales.join(prepare_lookup_table(product_pts), "product_id", "left")
    with_day = joined.withColumn("day", parse_date_prefix("create_date"))
    return with_day.withColumn("status", status).drop("pts")


def run_validated_load(
    spark: SparkSession,
    sales: str,
    products: str,
    target: str,
    label: str | None = None,
) -> None:
    """Load a batch into ``target/loaded``, partitioned by day, and ``target/quarantine``.

    The load is idempotent. A batch is identified by ``label``, which defaults to a fingerprint of
    its rows, never by its path. Each batch has its own partitions in both tables, so an interrupted
    load is safe to retry.
    """
    raw_sales = read_validated(spark, sales, schemas.TIMED_SALES)
    classified = classify_sales(
        raw_sales, read_validated(spark, products, schemas.PRODUCT)
    )
    if label is None:
        label = (
            f"rows-{raw_sales.agg(set_fingerprint(to_json(struct('*')))).first()[0]}"
        )
    batch_id = sanitize_path_component(label)
    if files.exists(spark, f"{target}/_complete/{batch_id}"):
        return
    valid_sales = (
        classified.filter("status = 'ok'").drop("status").fillna({"count": 0.0})
    )
    rebalanced = valid_sales.hint("rebalance", "day").withColumn("delivery", lit(label))
    replace_partitions(rebalanced, f"{target}/loaded", "day", "delivery")
    invalid_sales = classified.filter("status <> 'ok'").drop("day")
    replace_table(invalid_sales, f"{target}/quarantine/delivery={batch_id}")
    files.touch(spark, f"{target}/_complete/{batch_id}")


def summarize_load(spark: SparkSession, target: str) -> DataFrame:
    """Return row and unit totals by status, day and pt for both ``run_validated_load`` outputs."""
    loaded = spark.read.schema(LOADED_SALES_SCHEMA).parquet(f"{target}/loaded")
    quarantined = spark.read.schema(QUARANTINED_SALES_SCHEMA).parquet(
        f"{target}/quarantine"
    )
    return (
        loaded.selectExpr("'ok' AS status", "day", "pt", "count")
        .union(
            quarantined.select(
                "status", parse_date_prefix("create_date"), "pt", "count"
            )
        )
        .groupBy("status", "day", "pt")
        .agg(count("*").alias("row_count"), sum_or_zero("count").alias("units"))
    )


def sales_validated_load(spark: SparkSession, source: str) -> DataFrame:
    """Load sales into a scratch directory and return a summary of the output."""
    target = new_scratch_path(spark, "sales-load")
    sales, products = (
        table_location(source, name) for name in ("sales_statistic", "product")
    )
    run_validated_load(spark, sales, products, target)
    return summarize_load(spark, target)


def get_daily_sales_table(spark: SparkSession, path: str) -> RollupTable:
    """Return the rollup table of daily statistics per product and pt, partitioned by ``week``."""
    return RollupTable(
        spark, path, f"{DAILY_SCHEMA}, week date", "week", combine_statistics
    )


def merge_daily_sales(table: RollupTable, sales: DataFrame, label: str) -> None:
    """Idempotently merge a batch into the daily rollup. Late records update their day of sale."""
    daily_sales = aggregate_daily_sales(filter_valid_sales(sales))
    table.merge(daily_sales.withColumn("week", week_start("day")), label)
