"""Exact deduplication in Spark SQL, using a binomial tree merge of sorted digest runs.

Each input partition produces one run: its sorted digests, each with a top-ranked row and a count.
Each round merges ``fan_in`` adjacent runs into the first of them, until one remains. Merged runs
are hash-partitioned by digest and each partition is merged independently, so the root of the tree
is as parallel as its leaves. A text appears once per run regardless of its duplicate count, so a
merge processes it at most ``fan_in`` times.

Entries merge only if their SHA-256, length and a second, independent hash all match. This verifies
the retained id at every level without shuffling any text.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    unhex,
)

from bomcast.llm.decisions import filter_kept_documents, materialize_lookup, text_hash
from bomcast.sources.scratch import store_with_metrics

KeepStrategy = Literal["smallest", "largest"]

_DEDUP_KEY = ["digest", "n_bytes", "text_hash"]
_RANK_EXPRESSIONS = {"smallest": "doc_id", "largest": "~doc_id"}


def mark_exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = 16
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, text_sha256 and text_hash for each input row.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per group is
    ``kept``, even if rows are identical: the one with the smallest or largest id, per ``keep``.
    Null ids rank last, so ``keep_id`` is null only if every id in the group is null.
    """
    if keep not in _RANK_EXPRESSIONS or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    text = coalesce("text", lit(""))
    fingerprints, metrics = store_with_metrics(
        documents.select(
            col("doc_id").cast("long"),
            unhex(sha2(text, 256)).alias("digest"),
            octet_length(text).alias("n_bytes"),
            text_hash().alias("text_hash"),
            spark_partition_id().alias("run"),
            monotonically_increasing_id().alias("place"),
        ),
        last_run="coalesce(max(run), 0)",
    )
    rank_expr = f"struct(doc_id IS NULL AS unnamed, {_RANK_EXPRESSIONS[keep]} AS rank, place, doc_id) AS best"
    runs = fingerprints.selectExpr("run", *_DEDUP_KEY, rank_expr, "1L AS copies")
    width = fan_in
    while width <= metrics["last_run"]:
        runs = merge_runs(runs, width)
        width *= fan_in
    duplicate_groups = materialize_lookup(
        merge_runs(runs, width).filter("copies > 1").drop("run")
    )
    return fingerprints.join(duplicate_groups, _DEDUP_KEY, "left").selectExpr(
        "doc_id",
        "if(copies IS NULL, doc_id, best.doc_id) AS keep_id",
        "coalesce(copies, 1L) AS group_size",
        "coalesce(place = best.place, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
        "text_hash",
    )


def merge_runs(runs: DataFrame, width: int) -> DataFrame:
    """Perform one merge round, grouping runs by their id rounded down to a multiple of ``width``.

    Taking the minimum of a struct forces sort-based aggregation, so map tasks emit entries in
    digest order and reducers combine adjacent equal keys in one pass, spilling if necessary.
    """
    target_run = (col("run") - col("run") % width).alias("run")
    return runs.groupBy(target_run, *_DEDUP_KEY).agg(
        F.min("best").alias("best"), F.sum("copies").alias("copies")
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = 16
) -> DataFrame:
    """Return the rows retained by ``mark_exact_duplicates``, preserving all columns."""
    return filter_kept_documents(
        documents, mark_exact_duplicates(documents, keep, fan_in)
    )
