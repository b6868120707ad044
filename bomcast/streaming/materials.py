"""Streaming jobs that update material stock from sales and the BOM explosion from BOM changes."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from bomcast.functions.numbers import EPSILON
from bomcast.jobs.recipe_edits import BomStore
from bomcast.operators.materials import (
    aggregate_daily_usage,
    explode_sales,
    aggregate_units_sold,
    with_stock,
)
from bomcast.operators.recipes import explode_roots
from bomcast.operators.shuffles import prepare_lookup_table
from bomcast.plans.inputs import load_roots_and_edges
from bomcast.settings import REPORT_DATE
from bomcast.sources import schemas
from bomcast.sources.ledger import AggregateLog
from bomcast.sources.readers import load
from bomcast.streaming.running import for_each_batch, replay_deliveries, replay_sales

_EDIT_DELIVERIES = 3


def usage_log(spark: SparkSession, target: str) -> AggregateLog:
    """Return the log of usage per material and day maintained by ``draw_down_stock``."""

    def sum_usage(usage: DataFrame) -> DataFrame:
        return usage.groupBy("material_id", "day").agg(F.sum("used").alias("used"))

    return AggregateLog(
        spark, f"{target}/usage", "material_id string, day date, used double", sum_usage
    )


def draw_down_stock(
    sales: DataFrame, target: str, explosion: DataFrame, counted_on: date
) -> DataStreamWriter:
    """Record the raw material usage of each sale since the stock count date, exactly once."""
    requirements = prepare_lookup_table(explosion.filter(col("quantity") > EPSILON))
    daily_log = usage_log(sales.sparkSession, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        usage = aggregate_daily_usage(
            *explode_sales(aggregate_units_sold(batch_df), requirements)
        )
        daily_log.add(usage.drop("product_count"), batch_id)

    recent_sales = sales.filter(f"create_date >= '{counted_on}'")
    return for_each_batch(
        recent_sales.select("product_id", "count", "create_date"), target, process_batch
    )


def read_depletion(spark: SparkSession, target: str, stock: DataFrame) -> DataFrame:
    """Return the opening stock, total usage and stockout date of each consumed material."""
    cumulative_usage = F.sum("used").over(
        Window.partitionBy("material_id").orderBy("day")
    )
    usage = usage_log(spark, target).read().withColumn("so_far", cumulative_usage)
    return (
        with_stock(usage, stock)
        .groupBy("material_id", col("stock").alias("opening_stock"))
        .agg(
            F.sum("used").alias("used"),
            expr("min(day) FILTER (WHERE so_far - stock > 1e-6) AS runout_day"),
        )
    )


def stream_material_depletion(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Replay the sales through ``draw_down_stock`` from the run date on; return the final state."""
    explosion = explode_roots(*load_roots_and_edges(spark, source))
    job = partial(draw_down_stock, explosion=explosion, counted_on=run_date)
    target = replay_sales(spark, source, job, run_date)
    return read_depletion(spark, target, load(spark, source, "material_stock"))


def maintain_explosion(
    changes: DataFrame, target: str, roots: DataFrame, edges: DataFrame
) -> DataStreamWriter:
    """Merge a change stream into a ``BomStore``, tolerating out-of-order and duplicate changes."""
    store = BomStore(changes.sparkSession, target)
    store.load_edges(edges)
    store.explode(roots)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge(batch_df, f"batch-{batch_id}")
        store.explode(roots)

    return for_each_batch(changes, target, process_batch)


def stream_bom_explosion(spark: SparkSession, source: str) -> DataFrame:
    """Replay the change log out of order through ``maintain_explosion``; return the explosion."""
    roots, edges = load_roots_and_edges(spark, source)
    changes = load(spark, source, "composition_change")
    bucket = pmod(xxhash64("change_id"), lit(_EDIT_DELIVERIES))
    batches = [
        changes.filter(bucket == bucket_id) for bucket_id in range(_EDIT_DELIVERIES)
    ]
    job = partial(maintain_explosion, roots=roots, edges=edges)
    explosion = BomStore(
        spark, replay_deliveries(batches, schemas.CHANGES, job)
    ).explosion()
    return explosion.toDF("product_id", "composition_id", "composition_num")
