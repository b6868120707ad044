"""Top-down traversals of the bill of materials (BOM).

Only assembly-to-assembly lines take part in the iterations. Raw material lines, which make up most
of the BOM, are joined once at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit

from bomcast.operators.materials import with_stock
from bomcast.operators.paths import Measure, fold_paths
from bomcast.operators.recipes import compute_assembly_heights, with_height
from bomcast.operators.shuffles import (
    broadcast_if_small,
    prepare_lookup_table,
    row_size_sql,
    union_all,
)
from bomcast.sources.scratch import checkpoint, checkpoint_observing

_DISTANCE = Measure("distance", "head.distance + tail.distance", "max")


def compute_longest_distances(
    start_nodes: DataFrame, lines: DataFrame, heights: DataFrame
) -> DataFrame:
    """Return each start ``node`` and descendant with its maximum ``distance`` from any start node.

    Start nodes must be distinct, unblocked items with a ``node`` and an initial ``distance``.
    Each line's ``distance`` is its edge weight. ``is_start`` flags the start nodes in the result.
    """
    unblocked = heights.filter("NOT blocked").selectExpr("node AS parent")
    lines = lines.join(unblocked, "parent")
    # Fold the reversed graph. An upward path can end anywhere, but only counts at a start node.
    reversed_steps = lines.filter("nested").selectExpr(
        "child AS owner", "parent AS next", "distance"
    )
    terminal_steps = unblocked.join(start_nodes, expr("parent = node"), "left")
    steps = reversed_steps.union(
        terminal_steps.selectExpr("parent", "NULL", "distance")
    )
    totals = fold_paths(steps, [_DISTANCE]).totals()
    parent_distances = totals.filter("distance IS NOT NULL").selectExpr(
        "owner AS parent", "distance AS above"
    )
    return (
        start_nodes.selectExpr("node", "distance", "true AS is_start")
        .union(
            lines.join(parent_distances, "parent").selectExpr(
                "child", "above + distance", "false"
            )
        )
        .groupBy("node")
        .agg(F.max("distance").alias("distance"), bool_or("is_start").alias("is_start"))
    )


def compute_low_level_codes(roots: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each ``node`` at or below an unblocked root with its maximum depth from any root."""
    heights = prepare_lookup_table(compute_assembly_heights(lines))
    start_nodes = with_height(roots, heights).selectExpr(
        "product_id AS node", "0 AS distance"
    )
    codes = compute_longest_distances(
        start_nodes, lines.withColumn("distance", lit(1)), heights
    )
    return with_height(codes.toDF("node", "low_level_code", "is_root"), heights, "node")


def list_paths(roots: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per path from an unblocked root, building each level once from the last."""

    def append_level(paths: DataFrame, steps: DataFrame) -> DataFrame:
        return paths.join(steps, expr("component_id = parent")).selectExpr(
            "product_id",
            "path || '>' || child AS path",
            "child AS component_id",
            "depth + 1 AS depth",
            "quantity AS edge_quantity",
            "path_quantity * quantity AS path_quantity",
            "NOT nested AS is_raw",
        )

    unblocked_roots = with_height(roots, compute_assembly_heights(lines))
    unblocked_roots, metrics = checkpoint_observing(
        unblocked_roots, tallest="max(height)"
    )
    levels = [
        unblocked_roots.selectExpr(
            "product_id",
            "product_id AS path",
            "product_id AS component_id",
            "0 AS depth",
            "1D AS edge_quantity",
            "1D AS path_quantity",
            "height = 0 AS is_raw",
        )
    ]
    assembly_lines = prepare_lookup_table(lines.filter("nested"))
    for _ in range(1, metrics["tallest"] or 0):
        levels.append(checkpoint(append_level(levels[-1], assembly_lines)))
    assembly_paths = union_all(levels)
    return assembly_paths.unionByName(
        append_level(assembly_paths, lines.filter("NOT nested"))
    )


def net_requirements(
    demand: DataFrame, lines: DataFrame, heights: DataFrame, stock: DataFrame
) -> DataFrame:
    """Net ``demand`` per ``product_id`` against stock at every level, excluding blocked products.

    Netting is nonlinear, so it cannot use a path fold. Assemblies are processed by descending
    height, so all parent demand is known and stock is applied once to the total gross requirement.
    """

    def propagate_demand(requirements: DataFrame, steps: DataFrame) -> DataFrame:
        return requirements.join(
            steps.drop("height"), expr("node = parent")
        ).selectExpr(
            "child", "child_height", "0D", "greatest(gross - stock, 0) * quantity"
        )

    def sum_by_node(requirements: DataFrame) -> DataFrame:
        return (
            requirements.groupBy("node", "height")
            .sum("own_demand", "gross")
            .toDF(*requirements.columns)
        )

    steps = with_height(lines, heights, "child").withColumnRenamed(
        "height", "child_height"
    )
    steps = checkpoint(
        with_stock(with_height(steps, heights, "parent"), stock, "parent")
    )
    requirements = with_height(demand, heights).selectExpr(
        "product_id AS node", "height", "demand AS own_demand", "demand AS gross"
    )
    metric_exprs = {
        "tallest": "coalesce(max(height), 0)",
        "size": f"sum({row_size_sql(requirements)})",
    }
    completed_levels = []
    while True:
        requirements, metrics = checkpoint_observing(requirements, **metric_exprs)
        height = metrics["tallest"]
        completed_levels.append(requirements.filter(f"height IN (0, {height})"))
        if height <= 1:
            break
        current_level = broadcast_if_small(completed_levels[-1], metrics["size"])
        child_demand = propagate_demand(
            current_level, steps.filter(f"nested AND height = {height}")
        )
        requirements = sum_by_node(
            requirements.filter(f"height NOT IN (0, {height})").union(child_demand)
        )
    all_levels = union_all(completed_levels)
    gross = sum_by_node(
        all_levels.union(propagate_demand(all_levels, steps.filter("NOT nested")))
    )
    return with_stock(gross, stock, "node").selectExpr(
        "*", "greatest(gross - stock, 0) AS net"
    )
