"""Build the bill of materials (BOM) graph and explode it into raw materials.

An assembly is an item with BOM lines, and a raw material is one without. Ids are compared as exact
strings. An item is blocked if it reaches a cycle or a line with a null child or quantity, because
its explosion is then undefined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from bomcast.operators.paths import Measure, extend_paths, fold_paths
from bomcast.operators.shuffles import (
    broadcast_if_small,
    checkpoint_with_size,
    prepare_lookup_table,
)
from bomcast.sources.scratch import checkpoint

QUANTITY = Measure("quantity", "head.quantity * tail.quantity", "sum", empty="1D")

IS_INVALID_LINE = "(child IS NULL OR quantity IS NULL)"


def select_root_ids(roots: DataFrame) -> DataFrame:
    """Select the root ids as a string ``product_id``, keeping duplicates."""
    return roots.selectExpr("cast(id AS string) AS product_id")


def distinct_roots(roots: DataFrame) -> DataFrame:
    """Return the deduplicated root ids."""
    return select_root_ids(roots).distinct()


def get_valid_edges(edges: DataFrame) -> DataFrame:
    """Select ``parent``, ``child`` and ``quantity``, dropping self-loops and null parents."""
    return edges.filter(
        "product_id IS NOT NULL AND NOT product_id <=> composition_id"
    ).selectExpr(
        "product_id AS parent", "composition_id AS child", "composition_num AS quantity"
    )


def strict_sum(column: str) -> Column:
    """Sum ``column``, keeping its name. The result is null if any input value is null."""
    return expr(f"if(count({column}) = count(*), sum({column}), NULL) AS {column}")


def build_bom_lines(edges: DataFrame) -> DataFrame:
    """Return the valid edges, flagged ``nested`` if the child is an assembly. Duplicates are kept."""
    valid_edges = get_valid_edges(edges)
    assemblies = prepare_lookup_table(
        valid_edges.selectExpr("parent AS assembly").distinct()
    )
    joined = valid_edges.join(assemblies, expr("child = assembly"), "left")
    return joined.selectExpr(
        "parent", "child", "quantity", "assembly IS NOT NULL AS nested"
    )


def merge_bom_lines(edges: DataFrame) -> DataFrame:
    """Aggregate ``build_bom_lines`` to one row per parent and child, checkpointed for reuse."""
    grouped = build_bom_lines(edges).groupBy("parent", "child", "nested")
    return checkpoint(grouped.agg(strict_sum("quantity")))


def assembly_links(lines: DataFrame) -> DataFrame:
    """Return the ``parent`` and ``child`` of each assembly-to-assembly line."""
    return lines.filter("nested").select("parent", "child")


def lines_to_steps(lines: DataFrame, *measures: str) -> DataFrame:
    """Convert BOM lines to path fold steps, where a raw material line terminates the path."""
    next_owner = (
        f"CASE WHEN {IS_INVALID_LINE} THEN parent WHEN nested THEN child END AS next"
    )
    return lines.selectExpr("parent AS owner", next_owner, *measures)


def raw_material_steps(lines: DataFrame, *measures: str) -> DataFrame:
    """Convert raw material lines to steps that extend completed paths to their materials."""
    return lines.filter("NOT nested").selectExpr(
        "parent AS owner", "child AS next", *measures
    )


def compute_assembly_heights(lines: DataFrame) -> DataFrame:
    """Return each assembly ``node`` with its ``height`` above raw materials and a ``blocked`` flag."""
    totals = fold_paths(lines_to_steps(lines)).totals()
    return totals.withColumnRenamed("owner", "node")


def with_height(
    items: DataFrame, heights: DataFrame, join_key: str = "product_id"
) -> DataFrame:
    """Drop blocked items and add ``height``, which is 0 for raw materials."""
    joined = items.join(heights.withColumnRenamed("node", join_key), join_key, "left")
    return joined.filter("blocked IS NOT TRUE").drop("blocked").fillna({"height": 0})


def explode_items(items: DataFrame, lines: DataFrame) -> DataFrame:
    """Explode each ``product_id`` row into one row per raw ``material_id``, with its ``quantity``.

    Quantities are multiplied along each path and summed over all paths. An item without lines
    yields one unit of itself. A blocked item yields a single row with nulls.

    Only assembly-to-assembly lines are folded. Items are then expanded to their reachable
    assemblies. Raw material lines, which make up most of the BOM, are joined once at the end.
    """
    fold = fold_paths(lines_to_steps(lines, "quantity"), [QUANTITY])
    flagged_items, size = checkpoint_with_size(fold.mark_blocked(items, "product_id"))
    unblocked = flagged_items.filter("NOT blocked")
    assembly_paths = fold.paths_from(unblocked.select("product_id"))
    materials = checkpoint(
        extend_paths(assembly_paths, raw_material_steps(lines, "quantity"), [QUANTITY])
    )
    materials = materials.toDF("product_id", "material_id", "quantity")
    raw_or_blocked = flagged_items.filter("blocked IS NOT FALSE").selectExpr(
        *items.columns, "if(blocked, NULL, product_id)", "if(blocked, NULL, 1)"
    )
    exploded = broadcast_if_small(unblocked, size).join(materials, "product_id")
    return exploded.select(*items.columns, "material_id", "quantity").union(
        raw_or_blocked
    )


def explode_roots(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Explode each distinct, unblocked root into its raw materials."""
    exploded = explode_items(distinct_roots(roots), build_bom_lines(edges))
    return exploded.filter("material_id IS NOT NULL")
