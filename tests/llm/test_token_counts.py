"""Tests comparing the automaton with greedy matching, and token counts with Hugging Face tokenizers."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from bomcast.llm import queries
from bomcast.llm.token_counts import LongestMatchAutomaton, _TokenCounter, count_tokens
from bomcast.llm.vocabularies import load_wordpiece_vocabulary
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=5)
)


def greedy_token_count(vocabulary, word):
    prefix, count = "", 0
    while word:
        match_ends = [
            end for end in range(1, len(word) + 1) if prefix + word[:end] in vocabulary
        ]
        if not match_ends:
            return 0
        prefix, count, word = "##", count + 1, word[max(match_ends) :]
    return count


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sets(PIECES, min_size=4, max_size=25),
    st.lists(st.text("ab", max_size=14), max_size=20),
)
def test_automaton_counts_match_greedy_reference(vocabulary, words):
    automaton = LongestMatchAutomaton(vocabulary)
    assert list(map(automaton.count, words)) == [
        greedy_token_count(vocabulary, word) for word in words
    ]


def test_query_matches_wordpiece_tokenizer(spark, tiny):
    vocabulary = {
        piece: id_ for id_, piece in enumerate(["[UNK]", *load_wordpiece_vocabulary()])
    }
    tokenizer = Tokenizer(models.WordPiece(vocabulary, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    expected = []
    for row in queries.table(spark, tiny, "documents").collect():
        encoded = tokenizer.encode(row.text)
        expected.append(
            (row.doc_id, len({*encoded.word_ids}), len(encoded), encoded.ids.count(0))
        )
    assert_rows_equal(queries.token_counts(spark, tiny), expected)


def test_counts_tokens_in_edge_case_rows(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("a\n##a\n##aa\n,\n", encoding="utf-8")
    cases = [
        ((1, None), (0, 0, 0)),
        ((1, " \n\xa0"), (0, 0, 0)),
        ((None, "aaaa,a b"), (4, 6, 1)),
        ((2, "a" * 1_000_001), (1, 500_001, 0)),
        ((3, "a" * 100_000 + "b"), (1, 1, 1)),
    ]
    vocabulary = load_wordpiece_vocabulary(str(tmp_path / "vocab.txt"))
    counts_df = count_tokens(
        make_documents(spark, [row for row, _ in cases] * 2), vocabulary
    )
    assert_rows_equal(counts_df, [(row[0], *counts) for row, counts in cases] * 2)
    assert count_tokens(make_documents(spark, []), vocabulary).collect() == []


def test_invalid_utf8_is_decoded_as_replacement_character(spark):
    # The bytes are deliberately corrupted for this test.
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(x'6120FF') AS text")
    assert_rows_equal(count_tokens(invalid_utf8_df, ["a"]), [(1, 2, 2, 1)])


def test_long_strings_without_spaces_are_counted_but_not_cached():
    counter = _TokenCounter(["茶", "##茶"])
    _, _, token_counts, _ = counter(
        pa.array([1, 2]), pa.array(["茶" * 5000, "茶茶 " + "茶" * 5000])
    )
    assert token_counts.tolist() == [5000, 5002] and list(counter.known) == ["茶茶"]
