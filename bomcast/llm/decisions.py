"""Join keep/drop decisions back to documents, so operators do not have to shuffle the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)

from bomcast.llm.batches import sanitize_text
from bomcast.operators.shuffles import broadcast_if_small, row_size_sql
from bomcast.sources.scratch import store_with_metrics


def text_hash(text: Column | str = "text") -> Column:
    """Hash the text to form a composite key with ``doc_id``, which may be null or duplicated."""
    return xxhash64(coalesce(text, lit("")))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and sanitized ``text``."""
    doc_id = col("doc_id").cast("long")
    return documents.select(doc_id, text_hash().alias("text_hash"), sanitize_text())


def document_join_condition(documents: DataFrame, decisions: DataFrame) -> Column:
    """Build a null-safe condition joining documents to decisions on doc_id and text_hash."""
    same_text = text_hash(documents["text"]) == decisions["text_hash"]
    return documents["doc_id"].eqNullSafe(decisions["doc_id"]) & same_text


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if its measured size is small enough.

    Otherwise the join reads both sides directly from a shuffle, so AQE can split skewed partitions.
    """
    materialized, metrics = store_with_metrics(df, size=f"sum({row_size_sql(df)})")
    return broadcast_if_small(materialized, metrics["size"] or 0)


def drop_rejected_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose (doc_id, text_hash) is in ``rejected``, preserving all columns."""
    keys = materialize_lookup(rejected.select("doc_id", "text_hash").distinct())
    return documents.join(keys, document_join_condition(documents, keys), "left_anti")


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, preserving all columns.

    If rows with the same id and text have conflicting decisions, exactly one is retained.
    """
    rejected_keys = (
        decisions.groupBy("doc_id", "text_hash")
        .agg(bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays"))
        .filter("NOT all_stay")
        .drop("all_stay")
    )
    rejected_keys, metrics = store_with_metrics(
        rejected_keys,
        size=f"sum({row_size_sql(rejected_keys)})",
        repeated="count_if(one_stays)",
    )

    def join_documents(keys: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(keys, metrics["size"] or 0)
        return documents.join(keys, document_join_condition(documents, keys), how)

    retained = join_documents(rejected_keys, "left_anti")
    if not metrics["repeated"]:
        return retained
    duplicates = join_documents(rejected_keys.filter("one_stays"), "left_semi").groupBy(
        "doc_id", text_hash()
    )
    return retained.union(
        duplicates.agg(any_value(struct("*")).alias("row")).select("row.*")
    )
