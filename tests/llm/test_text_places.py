"""Tests comparing offset-based word extraction with Python's str.split."""

import pytest

from bomcast.llm.text_places import WordOffsets
from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    "texts", [[""], [*EDGE_CASE_TEXTS[1:], "a\u3000b\x85c\x1cd\u200be\u3001"]]
)
def test_word_offsets_match_str_split(texts):
    offsets = WordOffsets.of(texts)
    actual = zip(
        offsets.rows_at(offsets.start), offsets.spellings(offsets.start, offsets.end)
    )
    expected = [
        (row_index, word.encode())
        for row_index, text in enumerate(texts)
        for word in text.split()
    ]
    assert list(actual) == expected


def test_hash_covers_entire_word_and_ignores_context():
    # Synthetic words that differ only by one character, by length or by character order.
    distinct_words = [
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(20)
        for char in "b\x00é\U0001f375"
        for suffix_len in range(20)
    ]
    distinct_words += ["a" * length for length in range(1, 40)]
    distinct_words += [
        "".join(8 * letter for letter in order) for order in ("xyz", "xzy", "yxz")
    ]
    hashes = WordOffsets.of(distinct_words).hashes().tolist()
    assert len(set(hashes)) == len(distinct_words)
    assert (
        WordOffsets.of(["\xa0".join(distinct_words[::-1])]).hashes().tolist()
        == hashes[::-1]
    )
