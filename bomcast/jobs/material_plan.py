"""Compute next period's raw material demand from the sales forecast and BOM explosion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bomcast.operators.forecast import forecast_keys
from bomcast.operators.materials import (
    aggregate_material_demand,
    aggregate_product_demand,
)
from bomcast.operators.recipes import distinct_roots, explode_items, build_bom_lines
from bomcast.settings import REPORT_DATE, DEFAULT_SETTINGS, ForecastSettings
from bomcast.sources import schemas
from bomcast.sources.readers import load_validated
from bomcast.sources.scratch import checkpoint, new_scratch_path
from bomcast.sources.writers import replace_table

PLAN_SCHEMA = (
    "material_id string, demand double, average_demand double, regression_demand double, "
    "product_count bigint"
)


def run_material_plan(
    spark: SparkSession,
    source: str,
    target: str,
    settings: ForecastSettings,
    run_date: date | None = None,
) -> DataFrame:
    """Overwrite only the ``run_date`` partition of ``target/plan`` and return the new plan.

    Forecast products that are blocked or are not BOM roots are written to ``target/unplanned`` with
    a reason, because their material demand is missing from the plan.
    """
    run_date = run_date or date.today()
    products = load_validated(spark, source, "product")
    sales = load_validated(spark, source, "sales_statistic", schemas.SALES)
    roots = distinct_roots(load_validated(spark, source, "bom_product"))
    bom_lines = build_bom_lines(load_validated(spark, source, "product_composition"))

    demand = checkpoint(
        aggregate_product_demand(forecast_keys(products, sales, run_date, settings))
    )
    exploded = explode_items(demand.join(roots, "product_id"), bom_lines)
    blocked = exploded.filter("material_id IS NULL").withColumn(
        "reason", lit("blocked")
    )
    unmatched = demand.join(roots, "product_id", "left_anti").withColumn(
        "reason", lit("no_root")
    )
    unplanned = blocked.unionByName(unmatched, allowMissingColumns=True).selectExpr(
        "bigint(product_id) AS product_id", "demand", "reason"
    )
    replace_table(unplanned, f"{target}/unplanned/run_date={run_date}")
    plan_path = f"{target}/plan/run_date={run_date}"
    replace_table(
        aggregate_material_demand(exploded.filter("material_id IS NOT NULL")), plan_path
    )
    return spark.read.schema(PLAN_SCHEMA).parquet(plan_path)


def material_plan_job(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the material planning job against a scratch target and return the plan."""
    target = new_scratch_path(spark, "material-plan")
    return run_material_plan(spark, source, target, settings, run_date)
