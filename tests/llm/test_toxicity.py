"""Test the index against dense dot products and scores on held-out rows. Insults are synthetic."""

import math
import os
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from bomcast.llm import queries
from bomcast.llm.block_max import BlockMaxIndex
from bomcast.llm.term_vectors import TermSpace
from bomcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_sentence,
    with_clashing_columns,
)
from tests.tables import make_df


def make_labels(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "doc_id bigint, toxic int"))


@pytest.mark.parametrize("k", [1, 9, 5000])
def test_index_returns_exact_top_k_with_ties(k):
    rng = np.random.default_rng(6)
    dense = rng.integers(1, 5, (3000, 40)) / 4 * (rng.random((3000, 40)) < 0.1)
    index = BlockMaxIndex(
        *np.nonzero(dense), dense[dense > 0], n_terms=41, block_size=4
    )
    for query in dense[:60]:
        dot_products = dense @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        neighbors, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (neighbors.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )


def test_vectors_use_corpus_wide_tf_idf(spark):
    texts = ["Zork, zorkish! fine day", "zork", "fine", None]
    space = TermSpace.over(
        make_documents(spark, enumerate(texts)), ["zorkish", "zork*", "absent"]
    )
    idf = [1 + math.log(5 / (1 + doc_freq)) for doc_freq in (1, 2, 0, 4)]
    assert space.idf == pytest.approx(idf)
    lengths, indices, weights = space.vectors(pa.array([texts[0], ""]))
    raw_weights = np.array([idf[0], idf[1] * (1 + math.log(2)), 1 + math.log(3)])
    assert (lengths.tolist(), indices.tolist()) == ([3, 1], [0, 1, 3, 3])
    assert weights == pytest.approx([*raw_weights / np.linalg.norm(raw_weights), 1])


def test_detects_unseen_variants_and_insults_at_end_of_long_text(spark):
    rng = random.Random(7)
    insults = ["zorkface", "zorkhead", "zorks", "snurg"]
    rows = [
        (id_, f"{random_sentence(rng, 30)} {rng.choice(insults) * (id_ % 4 == 0)}")
        for id_ in range(160)
    ]
    labels = [(id_, int(id_ % 4 == 0)) for id_, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        make_documents(spark, [*rows, *rows[:9], (None, None)]),
        make_labels(spark, labels),
    )

    toxic = [(1, "You ZORKY thing"), (None, f"{random_sentence(rng, 200_000)} Snurg!")]
    clean = [
        (2, random_sentence(rng, 50)),
        (None, "fine"),
        *((1, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    for row in score_toxicity(make_documents(spark, toxic), model).collect():
        assert row.predicted == 1 and 0.9 < row.score <= 1 and row.terms
        assert all(example.example_id % 4 == 0 for example in row.evidence)
    documents_df = make_documents(spark, toxic + clean)
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean)


def test_learns_every_insult_in_large_vocabulary(spark):
    # Synthetic insults, each with six unique stems.
    insults = ["".join(prefix) + "zorkish" for prefix in product("klmnopqr", repeat=3)]
    texts = [f"{word} {i}" for i, word in enumerate(insults * 6 + ["fine"] * 7000)]
    labels = [(id_, int("zork" in text)) for id_, text in enumerate(texts)]
    model = fit_toxicity(
        make_documents(spark, enumerate(texts)), make_labels(spark, labels)
    )
    unseen_df = make_documents(
        spark, enumerate(f"{word} thing" for word in ["fine", *insults])
    )
    assert [row.text for row in drop_toxic(unseen_df, model).collect()] == [
        "fine thing"
    ]
    assert set(insults) <= set(model.space.terms)


def test_held_out_scores_are_accurate_and_calibrated(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = queries.toxicity_scores(spark, source).filter("held_out")
    precision, recall, bias, brier_score = (
        scores_df.join(queries.table(spark, source, "labels"), "doc_id")
        .selectExpr(
            "sum(toxic * predicted) / sum(predicted)",
            "sum(toxic * predicted) / sum(toxic)",
            "avg(score - toxic)",
            "avg(pow(score - toxic, 2))",
        )
        .first()
    )
    assert precision > 0.95 and recall > 0.88
    assert abs(bias) < 0.02 and brier_score < 0.02


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    assert_rows_equal(
        score_toxicity(make_documents(spark, [(1, "a")]), model), [(1, 0.0, 0, [], [])]
    )
    assert drop_toxic(make_documents(spark, []), model).collect() == []
