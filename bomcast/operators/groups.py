"""Connected and strongly connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from bomcast.operators.paths import fold_paths
from bomcast.operators.reachability import nearest_marks
from bomcast.operators.shuffles import prepare_lookup_table, union_all
from bomcast.sources.scratch import checkpoint, checkpoint_observing

# Number of hash buckets for nodes. Each bucket supplies pivots for cycle detection.
PIVOT_CLASSES = 8


def assign_component_ids(members: DataFrame) -> DataFrame:
    """Replace ``label`` with ``group_id`` (the smallest node with the label) and ``group_size``."""
    members = checkpoint(members)
    components = members.groupBy("label").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return members.join(prepare_lookup_table(components), "label").drop("label")


def find_strongly_connected_components(links: DataFrame) -> DataFrame:
    """Find strongly connected components of two or more nodes; see ``assign_component_ids``."""
    return assign_component_ids(label_cycle_nodes(links))


def label_cycle_nodes(links: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with a representative of its strongly connected component.

    Nodes share a ``label`` if and only if they are mutually reachable. Self-loops are not allowed.

    Each iteration finds every node's pivots: its first descendant and first ancestor in a random
    order. If both are the same node, that node becomes its label. Nodes with different pivots
    cannot share a component, so the edges between them are removed and the rest is searched in a
    new order. As in quicksort, the expected iteration count is logarithmic regardless of the ids.
    """
    links, metrics = checkpoint_observing(_trim_acyclic_links(links), links="count(*)")
    label_dfs = [links.toDF("node", "label").filter("false")]
    while metrics["links"]:
        nodes = prepare_lookup_table(_with_pivots(links, salt=len(label_dfs)))
        retained_links = links.join(
            nodes.toDF("source", "label", "pivots"), "source"
        ).join(nodes.toDF("target", "target_label", "pivots"), ["target", "pivots"])
        retained_links, metrics = checkpoint_observing(
            retained_links.filter("label <=> target_label"),
            links="count(*) - count(label)",
        )
        label_dfs.append(
            retained_links.filter("label IS NOT NULL").selectExpr(
                "source AS node", "label"
            )
        )
        links = retained_links.filter("label IS NULL").select("source", "target")
    return union_all(label_dfs).distinct()


def _with_reversed_links(links: DataFrame) -> DataFrame:
    """Return each edge and its reverse as ``a`` and ``b``, so one search covers both directions."""
    stack_sql = (
        "stack(2, true, source, target, false, target, source) AS (forward, a, b)"
    )
    return links.toDF("source", "target").selectExpr(stack_sql)


def _trim_acyclic_links(links: DataFrame) -> DataFrame:
    """Keep edges that are reachable from a cycle and lead to one. A healthy catalogue has few."""
    steps = _with_reversed_links(links).selectExpr(
        "stack(2, int(forward) || a, int(forward) || b, int(forward) || b, NULL) AS (owner, next)"
    )
    path_fold = fold_paths(steps)
    edges = links.toDF("source", "target")
    edges = edges.selectExpr("*", "0 || source AS up", "1 || target AS down")
    for direction in ("up", "down"):
        edges = (
            path_fold.mark_blocked(edges, direction).filter("blocked").drop("blocked")
        )
    return edges.select("source", "target")


def _with_pivots(links: DataFrame, salt: int) -> DataFrame:
    """Return each node's ``label`` (a mutually reachable pivot) and a hash of all its ``pivots``.

    Hash collisions are harmless because they only retain extra edges.
    """
    endpoint_exprs = [
        f"struct(xxhash64({endpoint}, {salt}) AS rank, {endpoint} AS id, forward)"
        for endpoint in "ab"
    ]
    ranked_links = (
        _with_reversed_links(links).selectExpr(*endpoint_exprs).toDF("source", "target")
    )
    nodes = ranked_links.selectExpr("explode(array(source, target)) AS node")
    seed_nodes = nodes.selectExpr("node", f"pmod(node.rank, {PIVOT_CLASSES}) AS class")
    return (
        nearest_marks(seed_nodes, ranked_links, link_length=0)
        .selectExpr("node.id AS node", "origin.id AS pivot", "node.forward")
        .groupBy("node", "pivot")
        .agg(expr("bool_or(forward) AS below"), expr("bool_or(NOT forward) AS above"))
        .groupBy("node")
        .agg(
            expr("min(pivot) FILTER (WHERE below AND above) AS label"),
            expr("bit_xor(xxhash64(pivot, below, above)) AS pivots"),
        )
    )


def find_connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Find connected components, treating edges as undirected; see ``assign_component_ids``.

    Each node is contracted into its lowest-hash neighbor until no edges remain. Hashing randomizes
    the id order, so chains shrink by a constant factor instead of one node at a time. A ``member``
    row maps an original node to its current representative.
    """
    members = nodes.toDF("source").selectExpr(
        "source", "source AS target", "true AS member"
    )
    state = members.union(links.selectExpr("*", "false"))
    while True:
        state, metrics = checkpoint_observing(
            state.filter("member OR source <> target").distinct(),
            links="count(if(member, NULL, 1))",
        )
        if not metrics["links"]:
            return assign_component_ids(
                state.selectExpr("source AS node", "target AS label")
            )
        merge_targets = prepare_lookup_table(
            state.filter("NOT member")
            .selectExpr("stack(2, source, target, target, source) AS (node, neighbor)")
            .filter(
                "struct(xxhash64(neighbor), neighbor) < struct(xxhash64(node), node)"
            )
            .groupBy("node")
            .agg(
                expr("min_by(neighbor, struct(xxhash64(neighbor), neighbor)) AS lowest")
            )
        )
        state = (
            state.join(merge_targets.toDF("source", "new_source"), "source", "left")
            .join(merge_targets.toDF("target", "new_target"), "target", "left")
            .selectExpr(
                "if(member, source, coalesce(new_source, source)) AS source",
                "coalesce(new_target, target) AS target",
                "member",
            )
        )
