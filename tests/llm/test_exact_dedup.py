"""Tests comparing exact deduplication with SQL and Python references across merge tree shapes."""

import hashlib
import random
import re

import pytest

from bomcast.llm import exact_dedup, queries, queries_sql
from bomcast.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


def test_query_matches_reference_sql(spark, tiny):
    assert_matches_sql(
        queries.exact_copies(spark, tiny), tiny, queries_sql.EXACT_DUPLICATES
    )


@pytest.mark.parametrize(
    "keep, fan_in, rounds", [("smallest", 2, 4), ("largest", 3, 2)]
)
def test_merge_tree_groups_duplicates_and_reduces_skew_for_any_fan_in(
    spark, monkeypatch, nothing_broadcast, plan_of, keep, fan_in, rounds
):
    rng = random.Random(1)
    text_pool = [*EDGE_CASE_TEXTS, "a", "A", "a ", "long " * 100_000, *["hot text"] * 6]
    ids = [-(2**63), 2**63 - 1, *range(-50, 100)]
    rows = [(id_, rng.choice([*text_pool, f"own {id_}"])) for id_ in ids]
    merge_levels = []
    original_merge = exact_dedup.merge_runs

    def spy_merge(runs, width):
        merge_levels.append(original_merge(runs, width))
        return merge_levels[-1]

    monkeypatch.setattr(exact_dedup, "merge_runs", spy_merge)
    marked_df = mark_exact_duplicates(
        make_documents(spark, rows, partitions=9), keep, fan_in
    )
    expected = []
    for id_, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        canonical_id = {"smallest": min, "largest": max}[keep](group_ids)
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append(
            (id_, canonical_id, len(group_ids), id_ == canonical_id, digest)
        )
    assert_rows_equal(marked_df.drop("text_hash"), expected)
    assert len(merge_levels) == rounds
    assert merge_levels[0].where("n_bytes = 8").count() <= -(-9 // fan_in)
    plan = plan_of(merge_levels[-1])
    assert plan.count("SortAggregate") == 2 * rounds
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plan + plan_of(marked_df))


def test_keeps_one_row_per_text_and_prefers_non_null_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (None, "a"),
        (1, "b"),
        (None, "c"),
        (None, "c"),
    ]
    rows += [(3, None), (3, "")]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual_df = deduped_df.selectExpr("doc_id", "coalesce(text, '')")
    assert_rows_equal(actual_df, [(1, "a"), (1, "b"), (None, "c"), (3, "")])


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).collect() == []
