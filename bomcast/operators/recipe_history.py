"""Recipe history: versioned BOM lines (SCD Type 2) and point-in-time explosions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lead

from bomcast.operators.reachability import reachable_marks
from bomcast.operators.recipe_changes import EDGE_KEY, with_edit_metadata
from bomcast.operators.recipes import explode_items, build_bom_lines, strict_sum
from bomcast.operators.shuffles import prepare_lookup_table
from bomcast.sources.scratch import checkpoint

_MIN_HOUR_SENTINEL = -(2**62)


def build_edge_history(edges: DataFrame, edits: DataFrame) -> DataFrame:
    """Return every version of each edge, valid in [valid_from, valid_to); null means unbounded.

    If several edits to an edge share a timestamp, only the highest ``change_id`` is kept.
    """
    base_edges = (
        edges.dropna(subset=EDGE_KEY)
        .groupBy(*EDGE_KEY)
        .agg(strict_sum("composition_num"))
    )
    latest_edit = expr("max(struct(change_id, deleted, composition_num)) AS edit")
    deduped_edits = edits.groupBy(*EDGE_KEY, "changed_at").agg(latest_edit)
    events = with_edit_metadata(base_edges).unionByName(
        deduped_edits.select(*EDGE_KEY, "changed_at", "edit.*")
    )
    return (
        _with_valid_to(checkpoint(events))
        .filter("NOT deleted")
        .selectExpr(
            *EDGE_KEY,
            "changed_at AS valid_from",
            "valid_to",
            "composition_num",
            "change_id",
        )
    )


def _with_valid_to(events: DataFrame) -> DataFrame:
    """Add ``valid_to``, bucketing events by hour to avoid skew from frequently edited edges."""
    hour_expr = "24L * unix_date(date(changed_at)) + hour(changed_at)"
    events = events.selectExpr(
        "*", f"coalesce({hour_expr}, {_MIN_HOUR_SENTINEL}) AS hour"
    )
    buckets = events.groupBy(*EDGE_KEY, "hour").agg(F.min("changed_at").alias("first"))
    next_bucket_start = lead("first").over(
        Window.partitionBy(*EDGE_KEY).orderBy("hour")
    )
    next_in_bucket = lead("changed_at").over(
        Window.partitionBy(*EDGE_KEY, "hour").orderBy("changed_at")
    )
    boundaries = buckets.select(
        *EDGE_KEY, "hour", next_bucket_start.alias("later")
    ).filter("later IS NOT NULL")
    joined = events.join(boundaries, [*EDGE_KEY, "hour"], "left")
    return joined.withColumn("valid_to", coalesce(next_in_bucket, "later"))


def explode_items_as_of(
    items: DataFrame, edges: DataFrame, edits: DataFrame, start: date, end: date
) -> DataFrame:
    """Like ``explode_items``, but use the recipes in effect at the start of each row's ``day``.

    An item has an initial version on ``start`` and a new one for each day through ``end`` on which
    it or a descendant changes. A version's id is its effective date followed by the item id. All
    versions form one graph, which is exploded once, so the cost scales with the number of edits
    rather than the number of days.
    """
    history = checkpoint(
        build_edge_history(edges, edits).filter("product_id <> composition_id")
    )
    versions = prepare_lookup_table(_find_later_versions(history, edits, start, end))
    null_child_edges = edges.filter("composition_id IS NULL").select(
        *EDGE_KEY, "composition_num"
    )
    effective_edges = (
        history.unionByName(null_child_edges, allowMissingColumns=True)
        .join(versions.toDF("product_id", "days"), "product_id", "left")
        .selectExpr(
            "*",
            f"explode(array_append(coalesce(days, array()), DATE '{start}')) AS day",
        )
        .filter("(valid_from > cast(day AS timestamp_ntz)) IS NOT TRUE")
        .filter("(valid_to <= cast(day AS timestamp_ntz)) IS NOT TRUE")
        .selectExpr(
            "day || product_id AS product_id",
            "composition_id",
            "composition_num",
            "day",
        )
    )
    lines = build_bom_lines(
        checkpoint(
            _resolve_item_version(effective_edges, "composition_id", versions, start)
        )
    )
    versioned_items = _resolve_item_version(items, "product_id", versions, start)
    id_cols = ("product_id", "material_id")
    unversioned_ids = {
        name: expr(f"substr({name}, {len(str(start)) + 1})") for name in id_cols
    }
    return explode_items(versioned_items, lines).withColumns(unversioned_ids)


def _find_later_versions(
    history: DataFrame, edits: DataFrame, start: date, end: date
) -> DataFrame:
    """Per ``node``, list the ``days`` in (start, end] when edits to it or a descendant take effect."""
    effective_day = "date_add(date(changed_at - INTERVAL 1 MICROSECOND), 1)"
    edit_days = edits.selectExpr("product_id", f"{effective_day} AS day")
    edit_days = edit_days.filter((col("day") > start) & (col("day") <= end))
    assemblies = prepare_lookup_table(history.select("product_id").distinct())
    links = history.join(assemblies.toDF("composition_id"), "composition_id").select(
        *EDGE_KEY
    )
    affected_nodes = reachable_marks(edit_days.join(assemblies, "product_id"), links)
    return affected_nodes.groupBy("node").agg(collect_list("mark").alias("days"))


def _resolve_item_version(
    df: DataFrame, id_col: str, versions: DataFrame, start: date
) -> DataFrame:
    """Replace the item id in ``id_col`` with its version id as of the row's ``day``."""
    version_day = (
        f"coalesce(array_max(filter(days, start -> start <= day)), DATE '{start}')"
    )
    joined = df.join(versions.toDF(id_col, "days"), id_col, "left")
    return joined.withColumn(id_col, expr(f"{version_day} || {id_col}")).drop("days")
