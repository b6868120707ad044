"""Raw material reports: historical usage, forecast demand and stock coverage.

A planned product has a forecast and is a bill of materials (BOM) root that can be exploded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from bomcast.functions.dates import add_days
from bomcast.functions.numbers import EPSILON, sum_or_zero, zero_if_negligible
from bomcast.operators.features import history_start_date
from bomcast.operators.forecast import forecast_keys, forecast_series, route_daily
from bomcast.operators.levels import net_requirements
from bomcast.operators.materials import (
    aggregate_daily_usage,
    explode_sales,
    aggregate_material_demand,
    aggregate_product_demand,
    aggregate_units_sold,
    with_stock,
)
from bomcast.operators.ranking import with_running_totals
from bomcast.operators.recipe_changes import get_valid_edits
from bomcast.operators.recipe_history import build_edge_history, explode_items_as_of
from bomcast.operators.recipes import (
    compute_assembly_heights,
    distinct_roots,
    explode_items,
    merge_bom_lines,
    build_bom_lines,
)
from bomcast.operators.sales import aggregate_daily_sales
from bomcast.operators.shuffles import prepare_lookup_table
from bomcast.plans.inputs import load_products_and_sales
from bomcast.plans.recipes import RECENT_DAYS, bom_explosion
from bomcast.settings import REPORT_DATE, DEFAULT_SETTINGS, ForecastSettings
from bomcast.sources.readers import load

__all__ = [
    "material_daily_usage",
    "bom_edge_history",
    "material_usage_dated_recipes",
    "material_abc_classes",
    "material_demand_drivers",
    "material_net_requirements",
    "material_shortage_impact",
    "material_usage_forecast",
    "material_plan_variance",
]

TOP_PRODUCTS = 3
# ABC class cutoffs: exclusive upper bounds on the cumulative value % of higher-ranked materials.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95
FULL_COVERAGE_THRESHOLD = 0.999999
# Differences of large sums carry more floating-point error than individual values.
VARIANCE_TOLERANCE = 1e-6


def forecast_demand(
    spark: SparkSession, source: str, run_date: date, settings: ForecastSettings
) -> DataFrame:
    """Aggregate the forecast to one ``demand`` value per BOM root product."""
    forecast = forecast_keys(
        *load_products_and_sales(spark, source), run_date, settings
    )
    return _filter_to_roots(spark, source, aggregate_product_demand(forecast))


def _filter_to_roots(spark: SparkSession, source: str, rows: DataFrame) -> DataFrame:
    return rows.join(distinct_roots(load(spark, source, "bom_product")), "product_id")


def _explode_to_materials(
    spark: SparkSession, source: str, rows: DataFrame
) -> DataFrame:
    bom_lines = build_bom_lines(load(spark, source, "product_composition"))
    return explode_items(rows, bom_lines).filter("material_id IS NOT NULL")


def material_daily_usage(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily raw material usage from sales, using the current BOMs."""
    units_sold = aggregate_units_sold(load(spark, source, "sales_statistic"))
    return aggregate_daily_usage(
        *explode_sales(units_sold, bom_explosion(spark, source))
    )


def bom_edge_history(spark: SparkSession, source: str) -> DataFrame:
    """Return the version history (SCD Type 2) of each BOM line for point-in-time lookups."""
    edits = get_valid_edits(load(spark, source, "composition_change"))
    return build_edge_history(load(spark, source, "product_composition"), edits)


def material_usage_dated_recipes(
    spark: SparkSession,
    source: str,
    run_date: date = add_days(REPORT_DATE, 14),
    days: int = 14,
) -> DataFrame:
    """Compute recent daily raw material usage, using the BOMs as of the start of each day."""
    first_day = add_days(run_date, -days)
    last_day = add_days(run_date, -1)
    edges = load(spark, source, "product_composition")
    edits = get_valid_edits(load(spark, source, "composition_change"))
    units_sold = aggregate_units_sold(
        load(spark, source, "sales_statistic"), first_day, run_date
    )
    exploded = explode_items_as_of(
        _filter_to_roots(spark, source, units_sold), edges, edits, first_day, last_day
    )
    exploded = exploded.filter("material_id IS NOT NULL")
    usage = aggregate_daily_usage(exploded, exploded.count())
    return usage.select("day", "material_id", "used", "product_count")


def material_abc_classes(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Rank raw materials by consumption value over the last 30 days and assign ABC classes."""
    sales = load(spark, source, "sales_statistic")
    units_sold = aggregate_units_sold(sales, add_days(run_date, -RECENT_DAYS), run_date)
    units_sold = units_sold.groupBy("product_id").agg(F.sum("units").alias("units"))
    consumption_values = (
        _explode_to_materials(
            spark, source, _filter_to_roots(spark, source, units_sold)
        )
        .groupBy("material_id")
        .agg(expr("sum(units * quantity) AS used"))
        .join(load(spark, source, "material_stock"), "material_id")
        .selectExpr(
            "material_id", "floor(100 * used * unit_cost + 0.500001D) AS value_cents"
        )
        .filter("value_cents > 0")
        .selectExpr(
            "*", "1 AS materials", "cast(value_cents AS decimal(19, 0)) AS value"
        )
    )
    sort_order = [desc("value_cents"), asc("material_id")]
    preceding_value_x100 = expr("100 * (running_value - value)")
    abc_class = (
        when(preceding_value_x100 < CLASS_A_PERCENT * col("total_value"), "A")
        .when(preceding_value_x100 < CLASS_B_PERCENT * col("total_value"), "B")
        .otherwise("C")
    )
    return with_running_totals(
        consumption_values, sort_order, ["materials", "value"]
    ).select(
        "material_id",
        "value_cents",
        col("running_materials").alias("place"),
        expr("double(running_value) / double(total_value) AS cumulative_share"),
        abc_class.alias("abc_class"),
    )


def material_demand_drivers(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top three planned products per raw material, with their share of its demand."""
    contributions = (
        _explode_to_materials(
            spark, source, forecast_demand(spark, source, run_date, settings)
        )
        .selectExpr("material_id", "bigint(product_id)", "demand * quantity")
        .toDF("material_id", "product_id", "contribution")
        .filter(col("contribution") > EPSILON)
    )
    totals = contributions.groupBy("material_id").agg(
        F.sum("contribution").alias("total")
    )
    # Spark applies the rank limit before the shuffle, so widely used materials do not cause skew.
    rank_window = Window.partitionBy("material_id").orderBy(
        F.round("contribution", 6).desc(), "product_id"
    )
    return (
        contributions.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= TOP_PRODUCTS)
        .join(totals, "material_id")
        .withColumn("share", expr("contribution / total"))
        .select("material_id", "place", "product_id", "contribution", "share")
    )


def material_net_requirements(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute production and purchase requirements, net of stock at every BOM level."""
    demand = forecast_demand(spark, source, run_date, settings)
    bom_lines = merge_bom_lines(load(spark, source, "product_composition"))
    heights = prepare_lookup_table(compute_assembly_heights(bom_lines))
    requirements = net_requirements(
        demand, bom_lines, heights, load(spark, source, "material_stock")
    )
    return requirements.selectExpr(
        "node AS node_id", "own_demand", "stock", "gross", "net", "height = 0 AS is_raw"
    )


def material_shortage_impact(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each planned product's fill rate, allocating scarce materials pro rata by demand."""
    requirements = _explode_to_materials(
        spark, source, forecast_demand(spark, source, run_date, settings)
    )
    demand_with_stock = with_stock(
        aggregate_material_demand(requirements), load(spark, source, "material_stock")
    )
    shortages = demand_with_stock.filter(
        (col("demand") > EPSILON) & expr("stock < demand")
    )
    coverage_lookup = prepare_lookup_table(
        shortages.selectExpr("material_id", "stock / demand AS cover")
    )
    coverage = when(col("quantity") > EPSILON, col("cover"))
    return (
        requirements.filter(col("demand") > EPSILON)
        .join(coverage_lookup, "material_id", "left")
        .groupBy(col("product_id").cast("long").alias("product_id"), "demand")
        .agg(
            least(F.min(coverage), lit(1.0)).alias("fill_rate"),
            count_if(coverage < FULL_COVERAGE_THRESHOLD).alias("short_materials"),
        )
        .withColumn("feasible_units", expr("demand * fill_rate"))
        .select(
            "product_id", "demand", "fill_rate", "feasible_units", "short_materials"
        )
    )


def material_usage_forecast(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast each raw material from its daily usage and join its planned demand for comparison.

    This reuses the product forecast pipeline, treating each day's usage as one sales record.
    """
    exploded_bom = bom_explosion(spark, source)
    # Days before the lookback window only show that a material was used; collapse them to one date.
    cutoff_date = add_days(history_start_date(run_date, settings.predict_days), -1)
    units_sold = (
        aggregate_units_sold(load(spark, source, "sales_statistic"), end=run_date)
        .groupBy("product_id", greatest("day", lit(cutoff_date)).alias("day"))
        .agg(F.sum("units").alias("units"))
    )
    usage_records = aggregate_daily_usage(
        *explode_sales(units_sold, exploded_bom)
    ).selectExpr(
        "material_id AS product_id", "0 AS pt", "day", "round(used, 9) AS units"
    )
    routed = route_daily(aggregate_daily_sales(usage_records), None, [run_date])
    usage_forecast = forecast_series(routed, settings).selectExpr(
        "product_id AS material_id",
        "active_rows AS active_days",
        "result_type",
        "prediction",
    )
    requirements = forecast_demand(spark, source, run_date, settings).join(
        exploded_bom, "product_id"
    )
    plan_demand = aggregate_material_demand(requirements).selectExpr(
        "material_id", "demand AS plan_demand"
    )
    return usage_forecast.join(plan_demand, "material_id", "left")


def material_plan_variance(
    spark: SparkSession,
    source: str,
    run_date: date = REPORT_DATE,
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare planned and actual usage per raw material over the forecast horizon.

    The variance is decomposed into three additive effects: forecast error on planned products,
    sales of unplanned products, and BOM changes made after planning.
    """
    horizon = settings.predict_days
    end_date = add_days(run_date, settings.predict_days)
    units_sold = aggregate_units_sold(
        load(spark, source, "sales_statistic"), run_date, end_date
    )
    exploded_volumes = (
        forecast_demand(spark, source, run_date, settings)
        .unionByName(units_sold, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(F.max("demand").alias("demand"), F.sum("units").alias("units"))
        .join(bom_explosion(spark, source), "product_id")
    )
    actual_usage = material_usage_dated_recipes(spark, source, end_date, horizon)
    planned, standard_in_plan, standard, actual = (
        sum_or_zero(expr(amount_sql))
        for amount_sql in (
            "demand * quantity",
            "nvl2(demand, units, 0) * quantity",
            "units * quantity",
            "used",
        )
    )
    metrics = {
        "planned": planned,
        "actual": actual,
        "forecast_effect": standard_in_plan - planned,
        "unplanned_effect": standard - standard_in_plan,
        "recipe_effect": actual - standard,
    }
    return (
        exploded_volumes.unionByName(actual_usage, allowMissingColumns=True)
        .groupBy("material_id")
        .agg(
            *[
                zero_if_negligible(value, VARIANCE_TOLERANCE).alias(name)
                for name, value in metrics.items()
            ]
        )
    )
