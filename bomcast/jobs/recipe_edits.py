"""Incrementally apply a BOM change log to the stored edges and explosion."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, expr, isnull, lit, when

from bomcast.functions.numbers import EPSILON
from bomcast.operators.recipe_changes import (
    EDITED_EDGES_SCHEMA,
    EDGE_KEY,
    ROOT_EXPLOSION_SCHEMA,
    find_ancestors,
    get_rejected_changes,
    with_edit_metadata,
    get_valid_edits,
    get_latest_edits,
)
from bomcast.operators.recipes import (
    distinct_roots,
    explode_items,
    select_root_ids,
    build_bom_lines,
)
from bomcast.plans.inputs import load_roots_and_edges
from bomcast.sources import files
from bomcast.sources.ledger import KeyedTable
from bomcast.sources.readers import load
from bomcast.sources.scratch import checkpoint, checkpoint_observing, new_scratch_path
from bomcast.sources.tables import empty_dataframe, sanitize_path_component
from bomcast.sources.writers import replace_table


@dataclass(frozen=True)
class BomStore:
    """A directory-backed store for BOM edges, their explosion and quarantined changes.

    Each edge records the table ``version`` in which it last changed, and the explosion is tagged
    with the edge version it reflects. The explosion can therefore catch up after any interrupted
    run, and every step is idempotent. Each step writes only the edges or roots it changes.
    """

    spark: SparkSession
    folder: str

    @property
    def _edges(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/edges",
            f"{EDITED_EDGES_SCHEMA}, version int",
            EDGE_KEY,
        )

    @property
    def _explosion(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/explosion",
            ROOT_EXPLOSION_SCHEMA,
            ["product_id"],
        )

    def edges(self) -> DataFrame:
        """Return the current edges, each with its latest ``change_id`` (null if never edited)."""
        return (
            self._edges.read()
            .filter("NOT deleted")
            .drop("changed_at", "deleted", "version")
        )

    def explosion(self) -> DataFrame:
        """Return the stored explosion, excluding blocked roots."""
        return self._explosion.read().filter("material_id IS NOT NULL")

    def load_edges(self, edges: DataFrame) -> None:
        """Initialize the edge table, unless it is already initialized."""
        self._edges.start(with_edit_metadata(edges).withColumn("version", lit(0)))

    def merge(self, changes: DataFrame, label: str) -> None:
        """Upsert valid changes into the edge table and quarantine the rest, once per ``label``."""
        marker_path = f"{self.folder}/_merged/{sanitize_path_component(label)}"
        if files.exists(self.spark, marker_path):
            return
        quarantine_path = (
            f"{self.folder}/quarantine/delivery={sanitize_path_component(label)}"
        )
        replace_table(get_rejected_changes(changes), quarantine_path)
        version = self._edges.version() + 1
        edits = get_valid_edits(changes).withColumn("version", lit(version))
        self._edges.upsert(get_latest_edits(self._edges.read(), edits), edits, version)
        files.touch(self.spark, marker_path)

    def explode(self, roots: DataFrame) -> DataFrame:
        """Refresh the explosion from the current edges and roots, and return the row-level diff.

        The first call explodes all roots. Later calls process only roots that were added, removed
        or affected by an edit. Consume the result before the next call.
        """
        table = self._explosion
        version = self._edges.version()
        applied_version = table.version()
        empty = empty_dataframe(self.spark, ROOT_EXPLOSION_SCHEMA)
        if applied_version < 0:
            table.start(
                explode_items(distinct_roots(roots), build_bom_lines(self.edges())),
                version,
            )
            return _diff_explosions(empty, table.read())
        get_bom_lines = cache(lambda: checkpoint(build_bom_lines(self.edges())))
        edited_ids = (
            self._edges.read()
            .filter(f"version > {applied_version}")
            .select("product_id")
        )
        ancestors = (
            find_ancestors(edited_ids, get_bom_lines())
            if applied_version < version
            else empty
        )
        affected, metrics = checkpoint_observing(
            _find_affected_roots(select_root_ids(roots), table.read(), ancestors),
            roots="count(*)",
        )
        if metrics["roots"] and applied_version == version:
            # A change to only the roots still requires a new version.
            version += 1
            self._edges.upsert(
                *[empty_dataframe(self.spark, self._edges.schema)] * 2, version
            )
        roots_to_explode = affected.filter("listed").select("product_id")
        updates = (
            explode_items(roots_to_explode, get_bom_lines())
            if metrics["roots"]
            else empty
        )
        table.upsert(updates, affected, version)
        snapshots = table.read(before=version), table.read()
        return _diff_explosions(
            *(df.join(affected, "product_id", "left_semi") for df in snapshots)
        )


def _find_affected_roots(
    roots: DataFrame, explosion: DataFrame, ancestors: DataFrame
) -> DataFrame:
    """Return roots with stale or missing explosion rows; ``listed`` marks those in ``roots``."""
    return (
        roots.selectExpr(
            "product_id", "true AS listed", "false AS stored", "false AS edited"
        )
        .union(explosion.selectExpr("product_id", "false", "true", "false"))
        .union(ancestors.selectExpr("product_id", "false", "false", "true"))
        .groupBy("product_id")
        .agg(*[bool_or(flag).alias(flag) for flag in ("listed", "stored", "edited")])
        .filter("listed <> stored OR listed AND edited")
    )


def _diff_explosions(old: DataFrame, new: DataFrame) -> DataFrame:
    abs_diff = expr("abs(new_quantity - old_quantity)")
    magnitude = expr("greatest(1, abs(old_quantity), abs(new_quantity))")
    change_type = (
        when(isnull("old_quantity"), "added")
        .when(isnull("new_quantity"), "removed")
        .when(abs_diff > EPSILON * magnitude, "changed")
    )
    old = old.filter("material_id IS NOT NULL").withColumnRenamed(
        "quantity", "old_quantity"
    )
    new = new.filter("material_id IS NOT NULL").withColumnRenamed(
        "quantity", "new_quantity"
    )
    joined = old.join(new, ["product_id", "material_id"], "full")
    return joined.withColumn("outcome", change_type).filter("outcome IS NOT NULL")


def bom_change_merge(spark: SparkSession, source: str) -> DataFrame:
    """Apply the change log to a scratch copy of the edges, and return the merged edges.

    For each edge key, the edit with the latest effective time wins; ties go to the last entered.
    """
    store = BomStore(spark, new_scratch_path(spark, "recipes"))
    store.load_edges(load(spark, source, "product_composition"))
    store.merge(load(spark, source, "composition_change"), "log")
    return store.edges()


def bom_incremental_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Build the explosion in a scratch store, apply the change log and return the diff."""
    roots, edges = load_roots_and_edges(spark, source)
    store = BomStore(spark, new_scratch_path(spark, "recipes"))
    store.load_edges(edges)
    store.explode(roots)
    store.merge(load(spark, source, "composition_change"), "log")
    return store.explode(roots)
