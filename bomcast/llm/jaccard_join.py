"""Exact Jaccard self-join of documents, using the size-aware method of Deng, Tao and Li (2018).

Identical shingle sets are deduplicated into one node. Each node's shingles are sorted by ascending
frequency, so the first shingles that two similar sets share fall within a short prefix. Candidate
pairs are found by joining on signatures derived from that prefix:

* A large set scans the posting list of each prefix shingle, which finds candidates of any size.
* A small set enumerates the two-shingle subsets of its prefix, which finds small candidates without
  scanning long posting lists.

The size boundary between small and large sets is chosen to minimize the total estimated cost.

Within a signature, every set is first compared with a single pivot. This connects most of a group
of near-duplicates in linear time. To compute connected components, the remaining pairs are only
generated for nodes that are not yet connected, in tiles of bounded size.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    struct,
)

from bomcast.llm.decisions import filter_kept_documents, materialize_lookup
from bomcast.llm.shingle_sets import (
    JaccardThreshold,
    find_candidate_sets,
    build_set_members,
)
from bomcast.operators.groups import find_connected_components
from bomcast.sources.scratch import store, store_with_metrics

# Approximate cost of shuffling and sorting one subset, relative to reading one posting list entry.
SUBSET_COST = 50
_TILE = 1024


def _build_prefixes(sets: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Build each node's ``prefix``, covering the first two shingles shared with any similar set.

    Shingles unique to the set would sort first; they are omitted and counted in ``unshared``.
    ``slack`` is the maximum number of the set's shingles that a similar set can lack.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    shingle_counts = (
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .filter("holders > 1")
    )
    return store(
        postings.join(materialize_lookup(shingle_counts), "shingle")
        .repartition("node")
        .groupBy("node", "size")
        .agg(collect_list(struct("holders", "shingle")).alias("shared"))
        .withColumn("unshared", expr("size - size(shared)"))
        .withColumn("slack", expr(f"size - {similarity.least_overlap('size')}"))
        .filter("unshared <= slack")
        .withColumn(
            "prefix", expr("slice(sort_array(shared), 1, int(slack - unshared + 2))")
        )
        .drop("shared")
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Choose the minimum size of a large set (0 or a power of two) by lowest estimated cost."""
    size_buckets = sorted(
        prefixes.groupBy(length(F.bin("size")).alias("bits"))
        .agg(
            expr(
                f"sum({SUBSET_COST}D * size(prefix) * (size(prefix) - 1) / 2) AS as_small"
            ),
            expr(
                "sum(aggregate(prefix.holders, 0D, (total, n) -> total + n)) AS as_large"
            ),
        )
        .collect()
    )
    extra_costs = accumulate(row.as_small - row.as_large for row in size_buckets)
    return min([(0.0, 0), *zip(extra_costs, (2**row.bits for row in size_buckets))])[1]


def _build_signatures(prefixes: DataFrame, boundary: int) -> DataFrame:
    """Return one row per node and signature. Small sets are in posting lists but never probe them.

    ``missed`` counts the node's shingles known to be absent from the other set, assuming this is
    their first shared signature. A set that can match on a single shared shingle is treated as
    large and has no subset signatures.
    """
    postings_expr = """transform(slice(shingles, 1, int(slack - unshared + 1)), (shingle, i) ->
        struct(shingle AS signature, unshared + i AS missed, small AS passive))"""
    subsets_expr = """flatten(transform(if(small, shingles, array()), (second, j) ->
        transform(slice(shingles, 1, j), shingle -> struct(
            xxhash64(shingle, second) AS signature, unshared + j - 1 AS missed, false AS passive
        ))))"""
    return prefixes.selectExpr(
        "*",
        "prefix.shingle AS shingles",
        f"size < {boundary} AND size - slack > 1 AS small",
    ).selectExpr("node", "size", f"inline(concat({postings_expr}, {subsets_expr}))")


def _with_pivots(signatures: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    """Attach each signature's pivot to its other entries that can still meet the threshold."""
    signatures = store(signatures)
    pivots = (
        signatures.groupBy("signature")
        .agg(
            F.min(struct("passive", "missed", "size", "node")).alias("pivot"),
            F.min("size").alias("smallest"),
            count("*").alias("entries"),
        )
        .filter("entries > 1 AND NOT pivot.passive")
    )
    return store(
        signatures.join(materialize_lookup(pivots), "signature")
        .filter("node <> pivot.node")
        .filter(similarity.reached("size - missed", "size + smallest"))
    )


def _positional_filter(similarity: JaccardThreshold, a: str, b: str) -> str:
    max_overlap = f"least({a}size - {a}missed, {b}size - {b}missed)"
    return similarity.reached(max_overlap, f"{a}size + {b}size")


def _pivot_pairs(entries: DataFrame, similarity: JaccardThreshold) -> DataFrame:
    return entries.filter(_positional_filter(similarity, "", "pivot.")).select(
        "node", "pivot.node"
    )


def _cross_component_pairs(
    entries: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Return non-pivot candidate pairs that share a signature but not a component (``part``).

    The largest component within a signature is never joined with itself.
    """
    tile_grids = (
        entries.groupBy("signature", "part")
        .agg(count("*").alias("n"))
        .groupBy("signature")
        .agg(F.max(struct("n", "part")).alias("largest"), F.sum("n").alias("n"))
        .filter("n > largest.n")
        .selectExpr(
            "signature",
            "largest.part AS largest",
            f"(n - largest.n) div {_TILE} + 1 AS tile_rows",
            f"n div {_TILE} + 1 AS tile_columns",
        )
    )
    candidates = store(
        entries.drop("pivot").join(materialize_lookup(tile_grids), "signature")
    )

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64(node), {hashed_axis}s) AS {hashed_axis}",
            f"explode(sequence(0, {replicated_axis}s - 1)) AS {replicated_axis}",
        )

    non_largest_entries = assign_tiles(
        candidates.filter("part <> largest"), "tile_row", "tile_column"
    ).alias("a")
    all_entries = assign_tiles(candidates, "tile_column", "tile_row").alias("b")
    return (
        non_largest_entries.join(all_entries, ["signature", "tile_row", "tile_column"])
        .filter(
            "(b.part = b.largest OR a.part < b.part) AND NOT (a.passive AND b.passive)"
        )
        .filter(_positional_filter(similarity, "a.", "b."))
        .select("a.node", "b.node")
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardThreshold
) -> DataFrame:
    """Verify candidate pairs by intersecting their full sets; return matches as (a, b, jaccard)."""
    sets = sets.select("node", "shingles")
    return (
        pairs.toDF("x", "y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
        .join(sets.toDF("a", "of_a"), "a")
        .join(sets.toDF("b", "of_b"), "b")
        .withColumn("overlap", expr("bigint(size(array_intersect(of_a, of_b)))"))
        .withColumn("sizes", expr("bigint(size(of_a)) + size(of_b)"))
        .filter(similarity.reached("overlap", "sizes"))
        .selectExpr("a", "b", "overlap / (sizes - overlap) AS jaccard")
    )


def _label_components(links: DataFrame) -> DataFrame:
    """Label each linked node with ``part``, the smallest node ID in its connected component."""
    nodes = links.selectExpr("explode(array(a, b))")
    return find_connected_components(nodes, links.select("a", "b")).selectExpr(
        "node", "group_id AS part"
    )


def _prepare_join_inputs(
    documents: DataFrame, similarity: JaccardThreshold, boundary: int | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    members = build_set_members(documents, similarity)
    sets = find_candidate_sets(documents, members, similarity)
    prefixes = _build_prefixes(sets, similarity)
    signatures = _build_signatures(
        prefixes, choose_size_boundary(prefixes) if boundary is None else boundary
    )
    return members, sets, _with_pivots(signatures, similarity)


def find_similar_pairs(
    documents: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a document-to-set mapping.

    Pairs have ``left_id`` <= ``right_id`` and ``jaccard``, with each set identified by its smallest
    doc_id. The mapping has doc_id and that ``set_id`` for every row containing words. The number of
    pairs is quadratic in the size of a near-duplicate group; ``find_similar_components`` avoids
    enumerating them all.
    """
    members, sets, entries = _prepare_join_inputs(documents, similarity, boundary)
    singleton_components = entries.filter("entries > 2").withColumn("part", col("node"))
    pairs = _pivot_pairs(entries, similarity).union(
        _cross_component_pairs(singleton_components, similarity)
    )
    set_ids = store(members.groupBy("fingerprint").agg(F.min("doc_id").alias("set_id")))
    node_to_set_id = materialize_lookup(
        sets.join(set_ids, "fingerprint").select("node", "set_id")
    )
    links = (
        _verified(pairs, sets, similarity)
        .join(node_to_set_id.toDF("a", "x"), "a")
        .join(node_to_set_id.toDF("b", "y"), "b")
        .selectExpr("least(x, y) AS left_id", "greatest(x, y) AS right_id", "jaccard")
    )
    return links, members.join(set_ids, "fingerprint").select("doc_id", "set_id")


def find_similar_components(
    documents: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    boundary: int | None = None,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per input row: doc_id, n_shingles, component_id, component_size, kept, text_hash.
    ``component_id`` is the smallest doc_id in the component, with nulls ordered last, and exactly
    one row with that ID is marked ``kept``. A null or blank text has no shingles and forms its own
    component. ``boundary`` overrides the cost-based size boundary and never changes the result.
    """
    members, sets, entries = _prepare_join_inputs(documents, similarity, boundary)
    components = store(
        _label_components(
            store(_verified(_pivot_pairs(entries, similarity), sets, similarity))
        )
    )
    candidates = entries.filter("entries > 2").join(components, "node", "left")
    pairs = _cross_component_pairs(
        store(candidates.withColumn("part", coalesce("part", "node"))), similarity
    )
    cross_component_links, metrics = store_with_metrics(
        _verified(pairs, sets, similarity), links="count(*)"
    )
    if metrics["links"]:
        components = _label_components(
            cross_component_links.select("a", "b").union(components)
        )

    component_lookup = materialize_lookup(
        sets.join(components, "node").select("fingerprint", "part")
    )
    labelled_members = store(
        members.join(component_lookup, "fingerprint", "left")
        .withColumn("component", expr("coalesce(string(part), hex(fingerprint))"))
        .drop("fingerprint", "part")
    )
    representatives = (
        labelled_members.filter("size > 0")
        .groupBy("component")
        .agg(
            expr("min(struct(doc_id IS NULL, doc_id, place)) AS head"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return labelled_members.join(
        materialize_lookup(representatives), "component", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(head.doc_id, doc_id) AS component_id",
        "coalesce(n, 1L) AS component_size",
        "coalesce(place = head.place, true) AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Keep one document per component from ``find_similar_components``, preserving all columns."""
    return filter_kept_documents(
        documents, find_similar_components(documents, similarity)
    )
