"""Tests for rank-order language profiles: agreement with a Python reference and held-out accuracy."""

import random
from collections import Counter

import regex

from bomcast.llm import queries
from bomcast.llm.language_id import identify_languages, fit_language_profiles
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    with_clashing_columns,
    words,
)
from tests.tables import make_df

ALPHABETS = {"one": "aabbcde", "two": "abcddeé", "three": "茶水火\U00020000a"}


def reference_ngram_profile(texts, size):
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", " ".join(texts).lower()):
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(word) + 3 - n)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def make_labelled_texts(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "lang string, text string"))


def test_profiles_and_distances_match_reference(spark):
    rng = random.Random(3)
    rows = [
        (lang, ", ".join(words(rng, 30, alphabet)))
        for lang, alphabet in [*ALPHABETS.items()] * 5
    ]
    expected_profiles = {
        lang: reference_ngram_profile([row[1] for row in rows if row[0] == lang], 60)
        for lang in ALPHABETS
    }
    invalid_rows = [(None, "zzz"), ("one", None), ("digits", "123")]
    profiles = fit_language_profiles(
        make_labelled_texts(spark, rows + invalid_rows), size=60
    )
    assert profiles == expected_profiles

    texts = [
        " ".join(words(rng, n, alphabet)).upper()
        for alphabet in ALPHABETS.values()
        for n in (1, 4, 50)
    ]
    texts += [*EDGE_CASE_TEXTS, "12 + 3", "\u0301", "abc " * 100 + "dédé " * 100_000]
    expected_predictions = []
    for text in texts:
        doc_profile = reference_ngram_profile([text or ""], 25)
        (best_distance, lang), (second_distance, _), _ = sorted(
            (
                sum(
                    abs(ngrams.index(g) - i) if g in ngrams else 60
                    for i, g in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, ngrams in profiles.items()
        )
        has_letter = any(map(str.isalpha, text or ""))
        prediction = (
            (lang, 1 - best_distance / second_distance) if has_letter else ("und", 0.0)
        )
        expected_predictions.append((None, *prediction, best_distance))
    docs_df = make_documents(spark, [(None, text) for text in texts])
    assert_rows_equal(
        identify_languages(docs_df, profiles, document_grams=25), expected_predictions
    )


def test_identifies_language_of_held_out_documents(spark, small):
    labelled_df = queries.table(spark, small, "documents")
    held_out_df = (
        queries.document_languages(spark, small)
        .join(labelled_df, "doc_id")
        .filter("held_out")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 200 < count < 300 and accuracy > 0.98


def test_language_is_undetermined_without_training_data(spark):
    profiles = fit_language_profiles(make_labelled_texts(spark, []))
    actual_df = identify_languages(make_documents(spark, [(1, "abc")]), profiles)
    assert_rows_equal(actual_df.drop("distance"), [(1, "und", 0.0)])
    assert identify_languages(make_documents(spark, []), profiles).collect() == []
