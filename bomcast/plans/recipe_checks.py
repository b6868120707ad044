"""Data quality checks for the bill of materials (BOM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from bomcast.functions.numbers import EPSILON, set_fingerprint
from bomcast.operators.groups import (
    find_strongly_connected_components,
    label_cycle_nodes,
    assign_component_ids,
)
from bomcast.operators.reachability import nearest_marks
from bomcast.operators.recipe_changes import EDGE_KEY
from bomcast.operators.recipes import (
    IS_INVALID_LINE,
    assembly_links,
    distinct_roots,
    explode_items,
    select_root_ids,
    merge_bom_lines,
    build_bom_lines,
    strict_sum,
    get_valid_edges,
)
from bomcast.plans.inputs import load_roots_and_edges
from bomcast.sources import schemas
from bomcast.sources.readers import load

__all__ = [
    "bom_edge_audit",
    "bom_cycles",
    "bom_blocked_roots",
    "bom_duplicate_recipes",
    "bom_published_drift",
]

_CANONICAL_ID_PATTERN = r"r'\A(0|[1-9][0-9]*)\z'"

EDGE_ISSUES = {
    "null_parent": "product_id IS NULL",
    "null_child": "composition_id IS NULL",
    "null_quantity": "composition_num IS NULL",
    "zero_quantity": "composition_num = 0",
    "negative_quantity": "composition_num < 0",
    "self_loop": "product_id = composition_id",
    "odd_id": f"product_id NOT RLIKE {_CANONICAL_ID_PATTERN} OR composition_id NOT RLIKE {_CANONICAL_ID_PATTERN}",
}


def bom_edge_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count rows the explosion would skip, double-count or be blocked by, per edge and issue."""
    issue_counts = [
        expr(f"count_if({condition}) AS {issue}")
        for issue, condition in EDGE_ISSUES.items()
    ]
    return (
        load(spark, source, "product_composition")
        .groupBy(*EDGE_KEY)
        .agg(*issue_counts, expr("if(count(*) > 1, count(*), 0) AS repeated_pair"))
        .unpivot(EDGE_KEY, None, "issue", "row_count")
        .filter("row_count > 0")
    )


def bom_cycles(spark: SparkSession, source: str) -> DataFrame:
    """Return the items in BOM cycles, grouped by strongly connected component."""
    lines = merge_bom_lines(load(spark, source, "product_composition"))
    return find_strongly_connected_components(assembly_links(lines)).withColumnRenamed(
        "node", "node_id"
    )


def bom_blocked_roots(spark: SparkSession, source: str) -> DataFrame:
    """Return products that cannot be exploded, with their fault types and nearest faulty node."""
    roots, edges = load_roots_and_edges(spark, source)
    lines = merge_bom_lines(edges)
    links = assembly_links(lines)
    faults = (
        label_cycle_nodes(links)
        .selectExpr("node", "'cycle'")
        .union(lines.filter("child IS NULL").selectExpr("parent", "'null_child'"))
        .union(lines.filter("quantity IS NULL").selectExpr("parent", "'null_quantity'"))
    )
    fault_types = ("cycle", "null_child", "null_quantity")
    return (
        nearest_marks(faults, links)
        .groupBy(col("node").alias("product_id"))
        .agg(
            *[
                bool_or(col("mark") == fault_type).alias(f"has_{fault_type}")
                for fault_type in fault_types
            ],
            expr("min_by(origin, struct(distance, origin)) AS fault_node"),
            F.min("distance").alias("distance"),
        )
        .join(distinct_roots(roots), "product_id")
    )


def bom_duplicate_recipes(spark: SparkSession, source: str) -> DataFrame:
    """Find assemblies with identical single-level BOMs, comparing quantities to six decimals."""
    line_key = expr("concat(round(quantity, 6), ' ', child)")
    recipes = (
        get_valid_edges(load(spark, source, "product_composition"))
        .groupBy("parent", "child")
        .agg(strict_sum("quantity"))
        .groupBy(col("parent").alias("node"))
        .agg(
            set_fingerprint(line_key).alias("label"),
            count("*").alias("component_count"),
            expr(f"bool_or({IS_INVALID_LINE}) AS faulty"),
        )
    )
    duplicates = assign_component_ids(recipes.filter("NOT faulty")).filter(
        "group_size > 1"
    )
    return duplicates.selectExpr(
        "node AS product_id", "group_id", "group_size", "component_count"
    )


def bom_published_drift(spark: SparkSession, source: str) -> DataFrame:
    """Diff a recomputed BOM explosion against the published table without modifying it.

    A (product, material) pair is 'changed' if its row count or any published quantity differs.
    """
    roots, edges = load_roots_and_edges(spark, source)
    exploded = explode_items(select_root_ids(roots), build_bom_lines(edges))
    recomputed = exploded.filter("material_id IS NOT NULL").selectExpr(
        "*", "true AS fresh"
    )
    published = load(spark, source, "composition").filter(
        col("pt") == schemas.EXPLOSION_PT
    )
    max_diff = "greatest(published_max - new_quantity, new_quantity - published_min)"
    outcome = f"""CASE
        WHEN published_rows = 0 THEN 'added'
        WHEN new_rows = 0 THEN 'removed'
        WHEN published_rows <> new_rows OR incomplete
            OR {max_diff} > {EPSILON} * greatest(1, abs(new_quantity)) THEN 'changed' END"""
    return (
        recomputed.union(published.selectExpr(*EDGE_KEY, "composition_num", "false"))
        .groupBy("product_id", "material_id")
        .agg(
            expr("count_if(NOT fresh) AS published_rows"),
            expr("min(quantity) FILTER (WHERE NOT fresh) AS published_min"),
            expr("max(quantity) FILTER (WHERE NOT fresh) AS published_max"),
            expr("count_if(fresh) AS new_rows"),
            expr("max(quantity) FILTER (WHERE fresh) AS new_quantity"),
            expr("bool_or(quantity IS NULL) AS incomplete"),
        )
        .withColumn("outcome", expr(outcome))
        .filter("outcome IS NOT NULL")
        .drop("incomplete")
    )
