"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent n-grams of one to three characters by descending frequency, with
ties broken alphabetically. N-grams are extracted from lowercased words padded with a space on each
side. The out-of-place distance from a document to a language sums the rank differences of the
n-grams in the document's profile. An n-gram missing from the language's profile incurs a penalty
equal to the maximum profile length.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from bomcast.llm.batches import (
    select_id_and_text,
    map_chunks,
    positions_within_runs,
    count_unique_values,
    sanitize_text,
)

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 400
MAX_PROFILE_ROWS = 1_000_000

# All letters are below U+40000, so three code points and the row index within a chunk fit in 64 bits.
_LETTER_BITS = 18
_NGRAM_BITS = 3 * _LETTER_BITS
_SPACE = ord(" ")
_CHUNK_BYTES = 2**18


def _letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and code points of lowercased, space-padded texts; non-letters become spaces."""
    padded_texts = [f" {text.lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    unique_points = np.flatnonzero(np.bincount(code_points))
    categories = np.array(
        [unicodedata.category(chr(point))[0] for point in unique_points]
    )
    letter_points = unique_points[
        np.isin(categories, ("L", "M")) & (unique_points < 1 << _LETTER_BITS)
    ]
    char_map = np.full(unique_points[-1] + 1, _SPACE, np.uint64)
    char_map[letter_points] = letter_points
    return (
        np.repeat(np.arange(len(texts), dtype=np.uint64), list(map(len, padded_texts))),
        char_map[code_points],
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, integer-encoded n-grams and counts, sorted by row, then alphabetically."""
    char_rows, code_points = _letter_code_points(texts)
    is_letter = code_points != _SPACE
    unigrams = (char_rows << _NGRAM_BITS) | (code_points << 2 * _LETTER_BITS)
    bigrams = unigrams[:-1] | (code_points[1:] << _LETTER_BITS)
    trigrams = bigrams[:-1] | code_points[2:]
    valid_grams = (
        unigrams[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    )
    keys, counts = count_unique_values(np.concatenate(valid_grams))
    rows = keys >> _NGRAM_BITS
    grams = keys & np.uint64((1 << _NGRAM_BITS) - 1)
    return rows.astype(np.int64), grams.astype(np.int64), counts


def _decode_ngram(gram: int) -> str:
    code_points = (
        gram >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        for position in (2, 1, 0)
    )
    return "".join(chr(point) for point in code_points if point)


def _encode_ngram(gram: str) -> int:
    return sum(
        ord(char) << (2 - position) * _LETTER_BITS for position, char in enumerate(gram)
    )


def _count_by_language(languages: pa.Array, texts: pa.Array) -> list:
    encoded = languages.dictionary_encode()
    text_by_language = [
        " ".join(texts.filter(pc.equal(encoded.indices, index)).to_pylist())
        for index in range(len(encoded.dictionary))
    ]
    rows, grams, counts = _count_ngrams(pa.array(text_by_language))
    return [encoded.dictionary.take(rows), grams, counts]


def fit_language_profiles(
    labelled_documents: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> dict[str, list[str]]:
    """Build an n-gram profile for each language from the ``lang`` and ``text`` columns of all rows.

    Rows with a null language or no letters are ignored; duplicate rows count each time. Only the
    profiles are collected to the driver. Raises ``ValueError`` if they contain more than
    ``MAX_PROFILE_ROWS`` n-grams in total.
    """
    texts = labelled_documents.filter("lang IS NOT NULL").select(
        "lang", sanitize_text()
    )
    counts = map_chunks(texts, _count_by_language, "lang string, gram long, n long")
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    profile_rows = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", rank.alias("rank"), "gram")
        .filter(col("rank") <= size)
        .take(MAX_PROFILE_ROWS + 1)
    )
    if len(profile_rows) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"the profiles have over {MAX_PROFILE_ROWS} n-grams; is lang a language?"
        )
    profiles: dict[str, list[str]] = {}
    for language, _, gram in sorted(profile_rows):
        profiles.setdefault(language, []).append(_decode_ngram(gram))
    return profiles


class _ProfileMatcher:
    """Matches each text in a chunk to the nearest language profile."""

    def __init__(self, profiles: dict[str, list[str]], document_grams: int) -> None:
        self.languages = sorted(profiles)
        self.document_grams = document_grams
        self.penalty = max([document_grams, *map(len, profiles.values())])
        encoded_profiles = [
            list(map(_encode_ngram, profiles[language])) for language in self.languages
        ]
        self.grams = np.array(sorted(set().union(*encoded_profiles)), np.int64)
        self.members = [
            np.searchsorted(self.grams, grams) for grams in encoded_profiles
        ]

    def _distances(self, texts: pa.Array) -> np.ndarray:
        """Return a language-by-text distance matrix, with an extra last row for an empty profile."""
        rows, grams, counts = _count_ngrams(texts)
        ranks = positions_within_runs(np.bincount(rows, minlength=len(texts)))
        in_profile = ranks < self.document_grams
        frequency_order = np.argsort((rows << 40) - counts, kind="stable")
        rows = rows[in_profile]
        grams = grams[frequency_order[in_profile]]
        ranks = ranks[in_profile]
        vocab_indices = (
            pc.index_in(pa.array(grams), pa.array(self.grams)).fill_null(-1).to_numpy()
        )
        distances = []
        for profile_indices in [*self.members, []]:
            language_ranks = np.full(len(self.grams) + 1, 2 * self.penalty)
            language_ranks[profile_indices] = np.arange(len(profile_indices))
            rank_diffs = np.minimum(
                np.abs(language_ranks[vocab_indices] - ranks), self.penalty
            )
            distances.append(np.bincount(rows, rank_diffs, len(texts)))
        return np.array(distances)

    def __call__(self, ids: pa.Array, texts: pa.Array) -> list:
        distances = self._distances(texts)
        best, runner_up = np.sort(distances, axis=0)[[0, min(1, len(self.languages))]]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predicted_indices = np.where(
            has_letter, distances.argmin(axis=0), len(self.languages)
        )
        score = has_letter * (runner_up - best) / np.maximum(runner_up, 1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return [ids, labels.take(predicted_indices), score, best.astype(np.int64)]


def identify_languages(
    documents: DataFrame,
    profiles: dict[str, list[str]],
    document_grams: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Return doc_id, lang_pred, score and distance for each input row, without a shuffle.

    ``lang_pred`` is the nearest language, with ties broken alphabetically. ``score`` is its margin
    as a fraction of the runner-up's distance, from 0 to 1. The result is ``und`` with score 0 if
    the text is null or has no letters, or if there are no profiles. IDs are passed through.
    """
    schema = "doc_id long, lang_pred string, score double, distance long"
    matcher = _ProfileMatcher(profiles, document_grams)
    return map_chunks(select_id_and_text(documents), matcher, schema, _CHUNK_BYTES)
