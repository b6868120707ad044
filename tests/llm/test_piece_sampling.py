"""Tests checking sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

import math
from collections import Counter

import pytest

from bomcast.llm import queries
from bomcast.llm.piece_sampling import decode_pieces, sample_segmentations
from bomcast.llm.vocabularies import load_sentencepiece_model
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


def segmentation_probabilities(model, text, alpha):
    """Return the probability of every segmentation of an ASCII text, keyed by its tuple of piece IDs."""
    piece_ids = {model.surfaces[id_]: id_ for id_ in model.text_ids}

    def segment(suffix):
        ends = [end for end in range(1, len(suffix) + 1) if suffix[:end] in piece_ids]
        return [
            (piece_ids[suffix[:end]], *tail)
            for end in ends
            for tail in segment(suffix[end:])
        ] or [()]

    weights = {
        path: math.exp(alpha * model.scores[[*path]].sum())
        for path in segment(b" " + text)
    }
    total = sum(weights.values())
    return {path: weight / total for path, weight in weights.items()}


def test_excess_sample_count_returns_each_segmentation_once(spark, piece_model):
    expected_probs = segmentation_probabilities(piece_model, b"the  cat", alpha=1.0)
    (row,) = sample_segmentations(
        make_documents(spark, [(1, "the  cat")]), piece_model, 500
    ).collect()
    assert row.n_samples == len(expected_probs) > 50
    actual_probs = {
        tuple(sample.ids): math.exp(sample.log_probability) for sample in row.samples
    }
    assert actual_probs == pytest.approx(expected_probs, rel=1e-9, abs=0)
    perturbed_scores = [sample.perturbed for sample in row.samples]
    assert perturbed_scores == sorted(perturbed_scores, reverse=True)
    assert {sample.log_inclusion for sample in row.samples} == {0}


def test_samples_without_replacement_with_unbiased_weights(spark, piece_model):
    expected_probs = segmentation_probabilities(piece_model, b"in a", alpha=0.1)
    num_trials = 12_000
    docs_df = make_documents(spark, [(id_, "in a") for id_ in range(num_trials)])
    first_draw_freqs = Counter()
    second_draw_freqs = Counter()
    mean_weights = Counter()
    for row in sample_segmentations(
        docs_df, piece_model, samples=3, alpha=0.1
    ).collect():
        first_draw_freqs[tuple(row.samples[0].ids)] += 1 / num_trials
        second_draw_freqs[tuple(row.samples[1].ids)] += 1 / num_trials
        for sample in row.samples:
            weight = math.exp(sample.log_probability - sample.log_inclusion)
            mean_weights[tuple(sample.ids)] += weight / num_trials
    second_draw_probs = {
        path: sum(
            first_prob * prob / (1 - first_prob)
            for first_path, first_prob in expected_probs.items()
            if first_path != path
        )
        for path, prob in expected_probs.items()
    }
    assert dict(first_draw_freqs) == pytest.approx(expected_probs, abs=0.015)
    assert dict(second_draw_freqs) == pytest.approx(second_draw_probs, abs=0.015)
    assert dict(mean_weights) == pytest.approx(expected_probs, abs=0.01)


def test_edge_case_texts_round_trip_and_sampling_is_deterministic_per_id_and_seed(
    spark, piece_model
):
    texts = [*EDGE_CASE_TEXTS, "  two  spaces ", "the inner thing " * 150_000]
    rows = [*enumerate(texts), (None, "no id at all")]
    sampled_df = sample_segmentations(
        make_documents(spark, rows, partitions=1), piece_model
    ).cache()
    results_by_id = {row.doc_id: row for row in sampled_df.collect()}
    assert all(row.round_trip for row in results_by_id.values())
    assert [
        (sample.ids, sample.log_probability) for sample in results_by_id[0].samples
    ] == [([], 0)]
    decoded_df = decode_pieces(
        sampled_df.selectExpr("doc_id", "samples[0].ids AS ids"), piece_model
    )
    assert_rows_equal(decoded_df, [(id_, text or "") for id_, text in rows])
    sampled_df.unpersist()

    short_rows = [row for row in rows if len(row[1] or "") < 100]
    resampled_df = sample_segmentations(
        make_documents(spark, short_rows[::-1] * 2, partitions=3), piece_model
    )
    assert all(row == results_by_id[row.doc_id] for row in resampled_df.collect())
    reseeded_df = sample_segmentations(
        make_documents(spark, short_rows), piece_model, seed=1
    )
    assert all(row != results_by_id[row.doc_id] for row in reseeded_df.collect())


def test_sentencepiece_decodes_all_query_samples(spark, tiny):
    texts = dict(
        queries.table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    decoder = load_sentencepiece_model()
    rows = queries.sampled_encodings(spark, tiny).collect()
    assert len(rows) == len(texts)
    for row in rows:
        first, second = (sample.ids for sample in row.samples)
        assert (
            first != second
            and decoder.decode([first, second]) == [texts[row.doc_id]] * 2
        )


def test_handles_edge_case_piece_ids_and_empty_input(spark, piece_model):
    world_id, byte_id = load_sentencepiece_model().piece_to_id(["▁world", "<0xFF>"])
    edge_case_df = spark.sql(
        f"FROM VALUES (1, array(1, {world_id}, NULL, -5, 99999, {byte_id}, 2)), (2, NULL)"
        " AS t(doc_id, ids) SELECT *"
    )
    assert_rows_equal(
        decode_pieces(edge_case_df, piece_model), [(1, "world\ufffd"), (2, "")]
    )
    assert sample_segmentations(make_documents(spark, []), piece_model).collect() == []
