"""Tests comparing fuzzy matching with a full edit-distance matrix. Benchmark items and edits are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from bomcast.llm import queries
from bomcast.llm.decontamination import (
    drop_contaminated,
    find_test_items,
    infix_distance,
    mark_contaminated,
    normalize,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_sentence,
    with_clashing_columns,
)
from tests.tables import make_df


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (text_char != pattern_char),
                )
            )
    return min(row)


def items(spark, rows):
    return with_clashing_columns(
        make_df(spark, list(rows), "item_id bigint, text string")
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.text("abé", max_size=70), st.text("abé", max_size=90))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert infix_distance(pattern, text) == reference_edit_distance(pattern, text)


def test_finds_all_matches_within_edit_threshold_across_blocks(spark):
    rng = random.Random(11)
    benchmark_texts = [random_sentence(rng, length) for length in (5, 8, 12, 16)] + [
        "ab" * 20
    ]
    texts = []
    for _ in range(120):
        edited = list(rng.choice(benchmark_texts))
        for _ in range(rng.randrange(12)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = rng.choice(["", "a", "Z"])
        texts.append(
            random_sentence(rng, 3) * rng.randrange(2)
            + "".join(edited)
            + "ab" * rng.randrange(3)
        )
    expected = [
        (doc_id, item_id, distance, len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(benchmark_texts)
        if (distance := reference_edit_distance(item, normalize(text)))
        <= len(item) // 10
    ]
    assert 30 < len(expected) < 110
    docs_df = make_documents(spark, enumerate(texts))
    benchmark_df = items(spark, enumerate(benchmark_texts))
    matches_df = find_test_items(
        docs_df, benchmark_df, error_percent=10, block_chars=100
    )
    assert_rows_equal(matches_df.drop("text_hash"), expected)


def test_query_flags_documents_containing_benchmark_items(spark, small):
    benchmark_rows = queries.table(spark, small, "benchmark").collect()
    normalized_items = [(id_, normalize(text)) for id_, text in benchmark_rows]
    expected = []
    for row in queries.table(spark, small, "documents").collect():
        text = normalize(row.text)
        matched_ids = [id_ for id_, item in normalized_items if item in text]
        expected.append((row.doc_id, bool(matched_ids), matched_ids))
    marked_df = queries.benchmark_leaks(spark, small).drop("distance")
    assert sorted(map(tuple, marked_df.collect())) == expected


def test_handles_edge_cases_in_documents_and_benchmark(spark, nothing_broadcast):
    question = "Which river flows through the made-up town of Quor?"
    benchmark_df = items(
        spark, [(1, question), (1, question), (None, "yes"), (2, None), (3, " ")]
    )
    contaminated_rows = [
        (1, "filler " * 200_000 + question.upper().replace(" ", "\n ")),
        (None, "Yes"),
    ] * 2
    clean_rows = [
        (None, "yes and no"),
        (1, question[:30]),
        *((2, text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = make_documents(spark, contaminated_rows + clean_rows)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows_equal(clean_df.select("doc_id", "text"), clean_rows)
    contaminated_df = mark_contaminated(
        docs_df, find_test_items(docs_df, benchmark_df)
    ).filter("contaminated")
    assert_rows_equal(contaminated_df, [(1, True, [1], 0), (None, True, [], 0)] * 2)


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(make_documents(spark, [(1, "a")]), items(spark, [])).count()
        == 1
    )
    assert (
        drop_contaminated(make_documents(spark, []), items(spark, [(1, "a")])).count()
        == 0
    )
