"""Merge recipe edits into the BOM edges and maintain the explosion incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from bomcast.operators.reachability import nodes_reaching
from bomcast.operators.recipes import assembly_links
from bomcast.sources import schemas

EDGE_KEY = ["product_id", "composition_id"]

# Edges with their latest edit metadata. Deletes leave tombstones so older edits cannot restore them.
EDITED_EDGES_SCHEMA = (
    f"{schemas.EDGES}, change_id bigint, changed_at timestamp_ntz, deleted boolean"
)

# The explosion of all roots. A blocked root has a single row with a null material.
ROOT_EXPLOSION_SCHEMA = "product_id string, material_id string, quantity double"


def rejection_reason() -> Column:
    """Return the reason a change cannot be applied, or null if it is valid."""
    return (
        when(expr("product_id IS NULL OR composition_id IS NULL"), "missing_id")
        .when(expr("(change_type IN ('set', 'delete')) IS NOT TRUE"), "unknown_type")
        .when(
            expr("change_type = 'set' AND composition_num IS NULL"), "missing_quantity"
        )
    )


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the invalid changes unmodified, with an added ``reason`` column."""
    return changes.withColumn("reason", rejection_reason()).filter("reason IS NOT NULL")


def get_valid_edits(changes: DataFrame) -> DataFrame:
    """Return the valid changes, converted to ``EDITED_EDGES_SCHEMA``."""
    return changes.filter(rejection_reason().isNull()).selectExpr(
        *EDGE_KEY,
        "composition_num",
        "change_id",
        "changed_at",
        "change_type = 'delete' AS deleted",
    )


def with_edit_metadata(edges: DataFrame) -> DataFrame:
    """Add default edit metadata so that plain edges match ``EDITED_EDGES_SCHEMA``."""
    return edges.selectExpr(
        *EDGE_KEY,
        "composition_num",
        "cast(NULL AS bigint) AS change_id",
        "cast(NULL AS timestamp_ntz) AS changed_at",
        "false AS deleted",
    )


def get_latest_edits(edges: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the latest edit, existing or incoming, for each edge key in ``edits``.

    Both inputs have ``EDITED_EDGES_SCHEMA`` plus a ``version``. The merge is idempotent and
    independent of arrival order, and a replayed edit keeps its first version.
    """
    edit_struct = "struct(composition_num, change_id, changed_at, deleted, version)"
    latest = expr(
        f"max_by({edit_struct}, struct(changed_at, change_id, -version)) AS edit"
    )
    existing_edits = edges.filter("change_id IS NOT NULL").join(
        edits, EDGE_KEY, "left_semi"
    )
    return (
        existing_edits.unionByName(edits)
        .groupBy(*EDGE_KEY)
        .agg(latest)
        .select(*EDGE_KEY, "edit.*")
    )


def find_ancestors(edited_ids: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``product_id`` of each edited item and its ancestors in the updated lines."""
    # An edited item may have lost its last line, in which case no assembly link leads to it.
    direct_parents = lines.join(edited_ids.toDF("child"), "child", "left_semi").select(
        "parent"
    )
    return nodes_reaching(edited_ids.union(direct_parents), assembly_links(lines)).toDF(
        "product_id"
    )
