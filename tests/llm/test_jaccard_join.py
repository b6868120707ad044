"""Tests comparing the Jaccard similarity join with a brute-force reference across size boundaries."""

import random
import re
from itertools import combinations

import pytest

from bomcast.llm import jaccard_join, queries, queries_sql
from bomcast.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
    choose_size_boundary,
)
from bomcast.llm.shingle_sets import JaccardThreshold
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.graphs import shortest_distances
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, words


def shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def make_near_duplicate_texts(seed):
    """Generate clusters of successively edited texts that form chains of pairs near the similarity threshold."""
    rng = random.Random(seed)
    vocabulary = words(rng, 150)
    texts = [*EDGE_CASE_TEXTS, "", "X", "x\x0b", "É", "é", "a b", "a\xa0b"]
    for length in [1, 2, 3, 5, 7, 8, 9, 12, 20, 20, 45, 45, 90, 300]:
        cluster = [rng.choices(vocabulary, k=length)]
        for _ in range(24):
            variant = rng.choice(cluster[-4:])[:]
            pos = rng.choice([0, len(variant), rng.randint(0, len(variant))])
            new_words = rng.choices(vocabulary, k=rng.randint(0, 1 + length // 9))
            variant[pos : pos + rng.randrange(2)] = new_words
            cluster.append(variant)
        texts += map(" ".join, cluster)
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    return [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    ]


def test_query_matches_reference_sql(spark, small):
    actual_df = queries.near_copy_components(spark, small)
    assert_matches_sql(actual_df, small, queries_sql.NEAR_DUPLICATE_COMPONENTS)


@pytest.mark.parametrize(
    "similarity, boundary",
    [
        (JaccardThreshold(), 0),
        (JaccardThreshold(), 10**6),
        (JaccardThreshold(1, 50), 9),
    ],
    ids=["all large", "all small", "mixed"],
)
def test_finds_all_similar_pairs_of_distinct_sets(
    spark, monkeypatch, similarity, boundary
):
    monkeypatch.setattr(jaccard_join, "_TILE", 5)
    texts = make_near_duplicate_texts(seed=8)
    sets = [shingles(text, similarity.words) for text in texts]
    deduped_sets = [
        shingle_set if sets.index(shingle_set) == i else set()
        for i, shingle_set in enumerate(sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        make_documents(spark, enumerate(texts)), similarity, boundary
    )
    assert_rows_equal(
        pairs_df, brute_force_similar_pairs(deduped_sets, similarity.percent)
    )
    assert_rows_equal(
        members_df,
        [
            (i, sets.index(shingle_set))
            for i, shingle_set in enumerate(sets)
            if shingle_set
        ],
    )


def test_connected_components_match_brute_force(spark, nothing_broadcast):
    texts = make_near_duplicate_texts(seed=9)
    similarity = JaccardThreshold(1, 80)
    sets = [shingles(text, similarity.words) for text in texts]
    edges = [pair[:2] for pair in brute_force_similar_pairs(sets, similarity.percent)]
    reachable = shortest_distances(
        edges + [edge[::-1] for edge in edges] + [(i, i) for i in range(len(sets))]
    )
    components_df = find_similar_components(
        make_documents(spark, enumerate(texts)), similarity, boundary=16
    )
    assert_rows_equal(
        components_df.drop("text_hash"),
        [
            (i, len(sets[i]), min(component), len(component), i == min(component))
            for i, component in reachable.items()
        ],
    )


def test_candidate_count_is_linear_for_near_duplicates_and_shared_passage(
    spark, monkeypatch
):
    rng = random.Random(10)
    base = words(rng, 100)
    passage = words(rng, 60)
    long_text = " ".join(words(rng, 100_000))
    near_duplicates = [
        [*base[: i % 100], f"own{i}", *base[i % 100 + 1 :]] for i in range(1000)
    ]
    shared_passage_docs = [words(rng, 13) + passage for _ in range(1000)]
    rows = list(enumerate(map(" ".join, near_duplicates + shared_passage_docs)))
    edge_case_rows = [
        (-1, long_text),
        (-2, f"{long_text} more"),
        (-3, None),
        (-4, None),
        (None, "alone"),
    ]
    candidate_counts = []
    original_verify = jaccard_join._verified

    def spy_verify(pairs, *args):
        candidate_counts.append(pairs.toDF("a", "b").distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", spy_verify)
    docs_df = make_documents(
        spark, [*rows, *edge_case_rows, rows[0], (None, rows[5][1])]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [rows[0], *rows[1000:], *edge_case_rows[1:]],
    )
    assert sum(candidate_counts) < 10 * len(rows)


def test_size_boundary_is_cost_crossover_between_subsets_and_inverted_lists(spark):
    def make_prefixes(doc_frequency):
        prefix_expr = f"array_repeat(named_struct('holders', {doc_frequency}), int(size / 4) + 2) AS prefix"
        return spark.sql("SELECT explode(array(6, 20, 900)) AS size").selectExpr(
            "size", prefix_expr
        )

    assert [
        choose_size_boundary(make_prefixes(doc_frequency))
        for doc_frequency in (2, 1000, 10**6)
    ] == [0, 32, 1024]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
