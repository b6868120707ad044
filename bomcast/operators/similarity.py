"""Exact set-similarity joins on products' raw materials, without an all-pairs comparison.

Identical material sets are deduplicated first, followed by positional prefix filtering (Xiao, Wang,
Lin and Yu, 2008). With materials sorted by ascending frequency, two similar sets must share a
material in their prefixes, so a ubiquitous material such as packaging generates almost no
candidates. Sets that share no rare material must share a pair of common ones in their prefixes,
which limits the candidate count when all products use the same pool of materials.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from bomcast.functions.numbers import set_fingerprint
from bomcast.operators.groups import assign_component_ids
from bomcast.operators.shuffles import prepare_lookup_table
from bomcast.sources.scratch import checkpoint

# A material is common if more sets than this contain it. Affects performance only, not results.
COMMON_SETS = 50

# Sets whose sizes differ by less than this factor may share a size class.
_SIZE_CLASS_RATIO = 1.2
# Common materials are paired within hash buckets (colors), one per this many required matches.
_COLOR_SIZE = 10
# Materials with equal frequency are hashed across this many ranks.
_TIE_RANKS = 64
# Approximate block size for pairing products that have the same material set.
_PAIRING_BLOCK = 500


def build_material_sets(explosion: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each product's ``set_id`` and ``set_products``, and each distinct set's materials.

    Each row of the second DataFrame includes the set's ``size``, whether the material is
    ``common``, and ``rest``, the number of materials in the set with an equal or higher frequency
    rank.
    """
    fingerprints_df = explosion.groupBy(
        col("product_id").cast("long").alias("node")
    ).agg(
        set_fingerprint(col("material_id")).alias("label"), F.count("*").alias("size")
    )
    products_df = assign_component_ids(fingerprints_df).selectExpr(
        "node AS product_id", "group_id AS set_id", "group_size AS set_products", "size"
    )
    representatives_df = products_df.filter("product_id = set_id").selectExpr(
        "string(product_id) AS product_id", "set_id", "size"
    )
    members = checkpoint(
        explosion.join(representatives_df, "product_id").select(
            "set_id", "size", "material_id"
        )
    )
    ranks_df = members.groupBy("material_id").agg(
        expr(
            f"count(*) * {_TIE_RANKS} + pmod(xxhash64(material_id), {_TIE_RANKS}) AS rank"
        ),
        expr(f"count(*) > {COMMON_SETS} AS common"),
    )
    members = members.join(prepare_lookup_table(ranks_df), "material_id")
    # Apply the window to per-rank counts so that no single task has to sort a very large BOM.
    rank_window = Window.partitionBy("set_id").orderBy(desc("rank"))
    rank_counts_df = members.groupBy("set_id", "rank").count()
    suffix_sizes_df = rank_counts_df.select(
        "set_id", "rank", F.sum("count").over(rank_window).alias("rest")
    )
    return products_df.drop("size"), checkpoint(
        members.join(suffix_sizes_df, ["set_id", "rank"]).drop("rank")
    )


def find_similar_products(explosion: DataFrame, threshold: Fraction) -> DataFrame:
    """Return product pairs with Jaccard ``similarity`` of at least ``threshold``, smaller ID first.

    Distinct sets are compared once, regardless of how many products share them. Products are then
    paired in blocks to distribute the pairs of a large group across many tasks.
    """
    products_df, members = build_material_sets(explosion)
    candidates = _find_candidate_pairs(members, members, threshold).filter(
        "set_a < set_b"
    )
    self_pairs_df = members.selectExpr(
        "set_id AS set_a", "set_id AS set_b", "size", "1D"
    ).distinct()
    block_sql = (
        f"pmod(xxhash64(product_id), ceil(set_products / {_PAIRING_BLOCK})) AS block"
    )
    products_df = products_df.selectExpr("product_id", "set_id", block_sql)
    blocks_df = products_df.select("set_id", "block").distinct()
    return (
        _compare(candidates, members, threshold)
        .union(self_pairs_df)
        .join(blocks_df.toDF("set_a", "block_a"), "set_a")
        .join(blocks_df.toDF("set_b", "block_b"), "set_b")
        .join(products_df.toDF("a", "set_a", "block_a"), ["set_a", "block_a"])
        .join(products_df.toDF("b", "set_b", "block_b"), ["set_b", "block_b"])
        .filter("set_a <> set_b OR a < b")
        .selectExpr("least(a, b)", "greatest(a, b)", "shared", "similarity")
        .toDF("product_a", "product_b", "shared_materials", "similarity")
    )


def find_nearest_products(
    query_df: DataFrame,
    reference_df: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    count: int,
) -> DataFrame:
    """Return up to ``count`` nearest neighbors in ``reference_df`` for each set in ``query_df``.

    Both inputs hold products from ``build_material_sets``. Each result row has the query
    ``set_id``, a ``similarity`` of at least ``threshold``, and its rank in ``place``. Ties are
    broken by the smaller product ID.
    """

    def get_set_members(products_df: DataFrame) -> DataFrame:
        sets_df = products_df.groupBy("set_id").agg(
            F.min("product_id").alias("first_id")
        )
        return members.join(prepare_lookup_table(sets_df), "set_id")

    pruned_df = _prune_dominated_members(get_set_members(reference_df), count)
    similar_sets_df = _compare(
        _find_candidate_pairs(get_set_members(query_df), pruned_df, threshold),
        members,
        threshold,
    )
    smallest_ids_df = _top_n_per_group(reference_df, count, "set_id", "product_id")
    neighbors_df = similar_sets_df.join(
        smallest_ids_df.withColumnRenamed("set_id", "set_b"), "set_b"
    )
    nearest_df = _top_n_per_group(
        neighbors_df, count, "set_a", desc("similarity"), "product_id"
    )
    return nearest_df.withColumnRenamed("set_a", "set_id").drop("set_b", "shared")


def _prune_dominated_members(members: DataFrame, count: int) -> DataFrame:
    """Drop common materials from sets that can only be selected through a shared rare material.

    If a query shares only common materials with a set, any equal-sized or smaller set with the same
    common materials is at least as similar, so only the first ``count`` such sets can be selected.
    This prevents a widely used sub-assembly from pairing all the products that contain it.
    """
    common_df = members.filter("common")
    fingerprints_df = common_df.groupBy("set_id", "size", "first_id").agg(
        set_fingerprint(col("material_id")).alias("kind")
    )
    top_sets_df = _top_n_per_group(
        fingerprints_df, count, "kind", "size", "first_id"
    ).select("set_id")
    return members.filter("NOT common").unionByName(
        common_df.join(top_sets_df, "set_id")
    )


def _top_n_per_group(
    rows: DataFrame, count: int, group_column: str, *order: Column | str
) -> DataFrame:
    """Return the first ``count`` rows per group, with their rank in ``place``.

    Spark pushes this limit below the shuffle, so no task receives an entire large group.
    """
    row_number = F.row_number().over(Window.partitionBy(group_column).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= count)


def _find_candidate_pairs(
    left_df: DataFrame, right_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return set pairs that share a signature and pass the size and positional filters."""
    a = _build_signatures(left_df, threshold).alias("a")
    b = _build_signatures(right_df, threshold).alias("b")
    join_condition = """a.signature = b.signature
        AND a.size_class = b.partner_class AND a.size <= b.largest_partner
        AND b.size_class = a.partner_class AND b.size <= a.largest_partner"""
    pairs_df = a.join(b, expr(join_condition)).select(
        "a.set_id", "b.set_id", "a.size", "b.size"
    )
    return pairs_df.toDF("set_a", "set_b", "size_a", "size_b").distinct()


def _compare(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidates meeting ``threshold``, with Jaccard ``similarity`` and ``shared`` count."""
    union_size = "(size_a + size_b - shared)"
    return (
        candidates.join(members.selectExpr("set_id AS set_a", "material_id"), "set_a")
        .join(
            members.selectExpr("set_id AS set_b", "material_id"),
            ["set_b", "material_id"],
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .filter(
            f"shared * {threshold.denominator} >= {union_size} * {threshold.numerator}"
        )
        .selectExpr("set_a", "set_b", "shared", f"shared / {union_size} AS similarity")
    )


def _build_signatures(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Build signatures per set and partner size class, such that similar sets share at least one.

    Each rare material is a signature, as it may be the first that two sets share. If they share
    only common materials, two of the first ``colors + 1`` must fall in the same hash bucket
    (``color``), and that pair is a signature. Bucketing keeps the pair count linear in the set
    size. If a set is small enough to match on one material, each material is also a signature.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_size_sql = f"(size * {numerator} + {denominator - 1}) div {denominator}"

    def max_size_sql(overlap: str) -> str:
        return (
            f"least({overlap}, size) * {numerator + denominator} div {numerator} - size"
        )

    partner_classes = f"sequence({_size_class_sql(min_size_sql)}, {_size_class_sql(max_size_sql('size'))})"
    smaller_size = f"pow({_SIZE_CLASS_RATIO}, least(size_class, partner_class))"
    bucketed_df = (
        members.selectExpr(
            "*",
            f"{_size_class_sql('size')} AS size_class",
            f"explode({partner_classes}) AS partner_class",
        )
        .selectExpr(
            "*",
            f"ceil({smaller_size} * {numerator} / {denominator * _COLOR_SIZE}) AS colors",
        )
        .filter(
            f"{max_size_sql('rest + colors')} >= floor(pow({_SIZE_CLASS_RATIO}, partner_class))"
        )
        .selectExpr("*", "pmod(xxhash64(material_id), colors) AS color")
        .groupBy("set_id", "size", "size_class", "partner_class", "colors", "color")
        .agg(
            expr(
                "sort_array(collect_list(struct(material_id AS id, rest, common))) AS own"
            )
        )
    )
    single_signatures = """transform(own, a ->
        struct(xxhash64(a.id) AS signature, if(a.common, 1, a.rest) AS most))"""
    pair_signatures = """flatten(transform(commons, (b, i) -> transform(slice(commons, 1, i), a ->
        struct(xxhash64(a.id, b.id) AS signature, least(a.rest, b.rest) + colors AS most))))"""
    return (
        bucketed_df.selectExpr("*", "filter(own, a -> a.common) AS commons")
        .selectExpr("*", f"inline({single_signatures} || {pair_signatures})")
        .selectExpr("*", f"{max_size_sql('most')} AS largest_partner")
        .filter(f"largest_partner >= floor(pow({_SIZE_CLASS_RATIO}, partner_class))")
    )


def _size_class_sql(size: str) -> str:
    return f"floor(log({_SIZE_CLASS_RATIO}, {size}))"
