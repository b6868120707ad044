"""Bill of materials (BOM) reports: structure, cost, lead time and buildable units."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    least,
    lit,
    when,
)

from bomcast.functions.dates import add_days
from bomcast.functions.numbers import EPSILON, sum_or_zero
from bomcast.operators.groups import find_connected_components
from bomcast.operators.levels import list_paths, compute_low_level_codes
from bomcast.operators.materials import with_lead_days, with_stock
from bomcast.operators.paths import Measure, fold_paths
from bomcast.operators.recipes import (
    assembly_links,
    distinct_roots,
    explode_roots,
    lines_to_steps,
    merge_bom_lines,
    build_bom_lines,
)
from bomcast.operators.sales import filter_positive_sales
from bomcast.operators.shuffles import prepare_lookup_table
from bomcast.operators.similarity import find_similar_products
from bomcast.operators.where_used import count_users
from bomcast.plans.inputs import load_roots_and_edges
from bomcast.settings import REPORT_DATE
from bomcast.sources.readers import load
from bomcast.sources.scratch import checkpoint

__all__ = [
    "bom_explosion",
    "bom_recipe_lines",
    "bom_where_used",
    "bom_low_level_codes",
    "bom_indented_listing",
    "bom_assembly_families",
    "bom_cost_rollup",
    "bom_lead_time",
    "bom_buildable_units",
    "approx_similar_products",
]

RECENT_DAYS = 30
MAX_BUILDABLE_UNITS = 10**15
SUBSTITUTE_SIMILARITY = Fraction(4, 5)

# Lead days are negated so that min selects the longest lead time and breaks ties by smallest ids.
_CRITICAL_PATH = Measure(
    "chain",
    """if(tail.chain IS NULL, NULL, struct(
        head.chain.minus_days + tail.chain.minus_days AS minus_days,
        head.chain.items || tail.chain.items AS items))""",
    "min",
)


def bom_explosion(spark: SparkSession, source: str) -> DataFrame:
    """Return the total raw material quantities per unit of each product that can be exploded."""
    return explode_roots(*load_roots_and_edges(spark, source))


def bom_recipe_lines(spark: SparkSession, source: str) -> DataFrame:
    """The single-level recipes as the explosion sees them: no self-loops, repeated lines added."""
    return merge_bom_lines(load(spark, source, "product_composition")).selectExpr(
        "parent AS product_id",
        "child AS component_id",
        "quantity",
        "child IS NOT NULL AND NOT nested AS is_raw",
    )


def bom_where_used(
    spark: SparkSession, source: str, run_date: date = REPORT_DATE
) -> DataFrame:
    """Count the products that use each component at any depth and sum their 30-day sales.

    Blocked products are included: they still depend on the component despite a fault elsewhere.
    """
    roots, edges = load_roots_and_edges(spark, source)
    sales = load(spark, source, "sales_statistic")
    recent_sales = filter_positive_sales(
        sales, add_days(run_date, -RECENT_DAYS), run_date
    )
    units_sold = recent_sales.groupBy(col("product_id").alias("id")).agg(
        F.sum("units").alias("units")
    )
    root_sales = roots.select("id").distinct().join(units_sold, "id", "left")
    lines = merge_bom_lines(edges)
    root_usage = count_users(
        root_sales.selectExpr("cast(id AS string)", "coalesce(units, 0)"), lines
    )
    direct_usage = lines.groupBy(col("child").alias("component_id")).agg(
        expr("NOT bool_or(nested) AS is_raw"), count("*").alias("direct_parents")
    )
    return direct_usage.join(
        root_usage.toDF("component_id", "root_count", "sales_30d"), "component_id"
    )


def bom_low_level_codes(spark: SparkSession, source: str) -> DataFrame:
    """Compute each item's low-level code and height, to plan parents before their components."""
    roots, edges = load_roots_and_edges(spark, source)
    codes = compute_low_level_codes(distinct_roots(roots), merge_bom_lines(edges))
    return codes.selectExpr("node AS node_id", "low_level_code", "height", "is_root")


def bom_indented_listing(spark: SparkSession, source: str) -> DataFrame:
    """List all BOM paths of each product that can be exploded, to trace its exploded quantities."""
    roots, edges = load_roots_and_edges(spark, source)
    return list_paths(distinct_roots(roots), merge_bom_lines(edges))


def bom_assembly_families(spark: SparkSession, source: str) -> DataFrame:
    """Group assemblies that share sub-assemblies into families that can be planned independently.

    A line with a null child defines no structure, so it does not make its parent an assembly.
    """
    lines = build_bom_lines(
        load(spark, source, "product_composition").dropna(subset="composition_id")
    )
    families = find_connected_components(lines.select("parent"), assembly_links(lines))
    return families.toDF("assembly_id", "family_id", "family_size")


def bom_cost_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up each product's raw material cost and identify the largest cost contributor."""
    lines = checkpoint(
        bom_explosion(spark, source)
        .join(load(spark, source, "material_stock"), "material_id", "left")
        .selectExpr("product_id", "material_id", "quantity * unit_cost AS cost")
    )
    max_costs = prepare_lookup_table(
        lines.groupBy("product_id").agg(F.max("cost").alias("top_cost"))
    )
    is_max_cost = col("cost") >= col("top_cost") - EPSILON
    return (
        lines.join(max_costs, "product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("material_count"),
            count_if(isnull("cost")).alias("unpriced_count"),
            sum_or_zero("cost").alias("material_cost"),
            F.min(when(is_max_cost, col("material_id"))).alias("top_material"),
        )
    )


def bom_lead_time(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's cumulative lead time in days and its critical path.

    An item's cumulative lead time is its own lead time plus the longest among its components.
    """
    roots, edges = load_roots_and_edges(spark, source)
    stock = load(spark, source, "material_stock")
    lines = with_lead_days(build_bom_lines(edges), stock, "child")
    path_expr = "struct(-lead_days AS minus_days, array(child) AS items) AS chain"
    critical_paths = fold_paths(
        lines_to_steps(lines, path_expr), [_CRITICAL_PATH]
    ).totals()
    return (
        with_lead_days(distinct_roots(roots), stock, "product_id")
        .join(critical_paths, expr("product_id = owner"), "left")
        .filter("blocked IS NOT TRUE")
        .selectExpr(
            "product_id",
            "lead_days - coalesce(chain.minus_days, 0) AS total_days",
            "concat_ws('>', product_id, chain.items) AS critical_path",
            "coalesce(element_at(chain.items, -1), product_id) AS critical_material",
        )
    )


def bom_buildable_units(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's buildable units from raw material stock, and its limiting material.

    Each product is evaluated independently against the full stock.
    """
    requirements = bom_explosion(spark, source).filter(col("quantity") > EPSILON)
    units = floor(least(expr("stock / quantity") + EPSILON, lit(MAX_BUILDABLE_UNITS)))
    return (
        with_stock(requirements, load(spark, source, "material_stock"))
        .withColumn("units", units)
        .groupBy("product_id")
        .agg(
            F.min("units").alias("buildable_units"),
            expr(
                "min_by(material_id, struct(units, material_id)) AS limiting_material"
            ),
            expr("count_if(units = 0) AS missing_materials"),
        )
    )


def approx_similar_products(spark: SparkSession, source: str) -> DataFrame:
    """Find potential substitutes: product pairs that share at least 80% of their raw materials.

    The search is exact, so no pair is missed.
    """
    return find_similar_products(bom_explosion(spark, source), SUBSTITUTE_SIMILARITY)
