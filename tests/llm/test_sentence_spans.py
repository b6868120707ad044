"""Tests comparing sentence span deduplication with a brute-force search over all spans."""

import random
from collections import Counter
from itertools import combinations

import pytest

from bomcast.llm import sentence_spans
from bomcast.llm.sentence_spans import SpanRule, remove_duplicate_spans, split_sentences
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_sentence, words


@pytest.mark.parametrize(
    "sentences",
    [
        ["Version 2.0 is out. ", '"Really?!"  ', "no stop\n\n", "end"],
        ["茶。", "水！", "a.b.c"],
        ["...\n", "." * 50_000 + "x"],
        [],
    ],
)
def test_split_sentences_recovers_original_sentences(sentences):
    assert split_sentences("  " + "".join(sentences)) == sentences


def reference_deduplicate(texts, rule):
    seen, deduped_texts = set(), []
    for text in texts:
        sentences, duplicate_indices = split_sentences(text), set()
        for start, end in combinations(range(len(sentences) + 1), 2):
            span = tuple(sentence.rstrip() for sentence in sentences[start:end])
            num_chars = len("".join(span))
            if (
                num_chars >= rule.enough_chars
                or len(span) >= rule.sentences
                and num_chars >= rule.min_chars
            ):
                duplicate_indices.update(range(start, end) if span in seen else ())
                seen.add(span)
        retained_sentences = (
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        deduped_texts.append(
            text[: len(text) - len(text.lstrip())] + "".join(retained_sentences)
        )
    return deduped_texts


def test_sentence_span_deduplication_matches_reference(spark, nothing_broadcast):
    rng = random.Random(4)
    rule = SpanRule(sentences=3, min_chars=25, enough_chars=60)
    sentence_pool = [
        random_sentence(rng, length) for length in (1, 1, 1, 2, 2, 3, 5, 8, 16)
    ] + ["茶\U0001f375!"]
    texts = [
        " " * (i % 2)
        + "".join(rng.choice(sentence_pool) + rng.choice(" \n") for _ in range(i % 12))
        for i in range(150)
    ]
    actual = sorted(
        remove_duplicate_spans(make_documents(spark, enumerate(texts)), rule).collect()
    )
    assert [row.text for row in actual] == reference_deduplicate(texts, rule)
    for row, text in zip(actual, texts):
        assert row.removed_chars == len(text) - len(row.text)
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text


def test_keeps_shared_passage_only_in_first_document(spark):
    rng = random.Random(5)
    passage = " ".join(random_sentence(rng, 12) for _ in range(5))
    long_text = " ".join(random_sentence(rng, 9) for _ in range(20_000))
    rows = [(1, passage), (1, passage), (2, f"{long_text}\n{passage}"), (None, passage)]
    rows += [
        (3, "Yes. No. So."),
        (4, "Yes. No. So."),
        *((5, text) for text in EDGE_CASE_TEXTS),
    ]
    expected = [
        *rows[:2],
        (2, f"{long_text}\n"),
        (None, ""),
        *((i, text or "") for i, text in rows[4:]),
    ]
    assert_rows_equal(
        remove_duplicate_spans(make_documents(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_splits_only_run_on_sentences_into_clauses():
    rng = random.Random(6)
    normal_sentence = random_sentence(rng, 50) + " "
    run_on = "\xa0 \t".join(words(rng, 300, "aé茶\U0001f375"))
    first, *clauses = SpanRule().split(normal_sentence + run_on)
    assert first == normal_sentence and "".join(clauses) == run_on and len(clauses) > 20
    assert SpanRule().split("la " * 5000) == ["la " * 5000]
    assert SpanRule(run_on_words=1).split("too few words") == ["too few words"]


def test_deduplicates_unpunctuated_passages_and_preserves_surrounding_words(spark):
    rng = random.Random(7)
    passages = [" ".join(words(rng, 51)) for _ in range(100)]
    texts = [
        " ".join([*words(rng, i % 30), passage, *words(rng, i % 7)])
        for i, passage in enumerate(passages * 2)
    ]
    actual = sorted(
        remove_duplicate_spans(make_documents(spark, enumerate(texts))).collect()
    )
    assert [row.text for row in actual[:100]] == texts[:100]
    for row, text, passage in zip(actual[100:], texts[100:], passages):
        [(start, end)] = row.removed
        assert text[start:end] in passage and end - start >= SpanRule.min_chars


def test_removes_entire_duplicate_passage_starting_inside_run_on_sentence(spark):
    rng = random.Random(8)
    passage = " ".join(random_sentence(rng, length) for length in (31, 11, 11))
    first_text = f"{random_sentence(rng, 9)} {passage} {random_sentence(rng, 9)}"
    prefix = " ".join(words(rng, 22))
    deduped_df = remove_duplicate_spans(
        make_documents(spark, [(1, first_text), (2, f"{prefix} {passage}")])
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, first_text), (2, f"{prefix} ")]
    )


def test_word_window_deduplication_matches_reference(spark, nothing_broadcast):
    rng = random.Random(9)
    window_only_rule = SpanRule(min_chars=10**6, enough_chars=10**6)
    source_words = (
        words(rng, 3000, "abé茶\U0001f375.") + ["la"] * 70 + ["to", "fro"] * 40
    )
    rows = []
    for doc_id in [*range(40), *range(10), None, None]:
        doc_words = []
        for start in rng.choices([*range(0, len(source_words), 37), 2990, 3060], k=4):
            doc_words += source_words[
                start : start + rng.choice([49, 50, 51, 140])
            ] + words(rng, start % 3)
        doc_words += doc_words[: rng.choice([0, 49, 60])]
        rows.append(
            (
                doc_id,
                "".join(
                    rng.choice([" ", "\n", "\u3000\xa0"]) + word for word in doc_words
                ),
            )
        )

    def get_windows(text):
        tokens = text.split()
        return [tuple(tokens[pos : pos + 50]) for pos in range(len(tokens) - 49)]

    expected = []
    for doc_id, text in rows:
        earlier_texts = (
            other_text
            for i, other_text in rows
            if i is not None and (doc_id is None or i < doc_id)
        )
        seen, duplicate_indices = {
            window for other_text in earlier_texts for window in get_windows(other_text)
        }, set()
        for pos, window in enumerate(get_windows(text)):
            duplicate_indices.update(range(pos, pos + 50) if window in seen else ())
            seen.add(window)
        retained_words = (
            word
            for pos, word in enumerate(text.split())
            if pos not in duplicate_indices
        )
        expected.append((doc_id, *retained_words))
    actual = remove_duplicate_spans(
        make_documents(spark, rows), window_only_rule
    ).collect()
    assert Counter((row.doc_id, *row.text.split()) for row in actual) == Counter(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_corpus_without_sentences_is_unchanged(spark, rows):
    assert_rows_equal(
        remove_duplicate_spans(make_documents(spark, rows)).select("doc_id", "text"),
        rows,
    )


def test_unique_spans_are_materialized_only_once(spark, monkeypatch):
    rng = random.Random(10)
    window_only_rule = SpanRule(min_chars=10**6, enough_chars=10**6)
    row_counts = []
    original_store = sentence_spans.store

    def spy_store(df):
        stored_df = original_store(df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(sentence_spans, "store", spy_store)
    passage = " ".join(words(rng, 60))
    rows = [
        (0, passage),
        *((doc_id, random_sentence(rng, 2000)) for doc_id in range(1, 20)),
    ]
    deduped_df = remove_duplicate_spans(
        make_documents(spark, [*rows, (20, f"x {passage} y")]), window_only_rule
    )
    assert_rows_equal(deduped_df.select("doc_id", "text"), [*rows, (20, "x  y")])
    assert sum(row_counts) < 1.1 * max(row_counts)


def test_merges_adjacent_removed_ranges_within_each_document(spark):
    rule = SpanRule(sentences=1, min_chars=1)
    rows = [(1, "a. 茶。b! c?"), (2, " a. 茶。x. b!  "), (3, "\n c?"), (4, "y.")]
    actual = sorted(
        remove_duplicate_spans(
            make_documents(spark, rows, partitions=1), rule
        ).collect()
    )
    assert [(row.text, row.removed_chars, row.removed) for row in actual] == [
        ("a. 茶。b! c?", 0, []),
        (" x. ", 9, [(1, 6), (9, 13)]),
        ("\n ", 2, [(2, 4)]),
        ("y.", 0, []),
    ]
