"""TF-IDF vectors over the words and stems that distinguish toxic from non-toxic texts.

With the full vocabulary, nearest neighbors are determined by topic and language, and two insults
in three hundred words have little effect. Features are therefore limited to terms correlated with
the label, plus one catch-all feature for all out-of-vocabulary (OOV) words.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bomcast.llm.batches import (
    TokenizedChunk,
    map_chunks,
    lengths_to_offsets,
    positions_within_runs,
    count_unique_values,
    sanitize_text,
)

STEM_LENGTHS = range(3, 9)
STEM_MARKER = "*"

# n is the number of texts containing the term; k is how many of those are toxic.
_DOC_FREQUENCY_SCHEMA = "term string, n int, k int"


class TermCounts(NamedTuple):
    """Sparse counts of ``terms`` per row, sorted by row, plus each row's OOV word count."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    terms: pa.Array
    other_words: np.ndarray


def count_terms(texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
    """Count lowercased words and their prefixes per text, limited to ``vocabulary`` if given."""
    tokens = TokenizedChunk.of(pc.ascii_split_whitespace(texts))
    words = TokenizedChunk.of(
        pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pN\pM]+")
    )
    lengths = pc.utf8_length(words.distinct)
    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.distinct, 0, length),
            pc.if_else(pc.greater_equal(lengths, length), STEM_MARKER, None),
            "",
        )
        for length in STEM_LENGTHS
    )
    all_terms = pa.concat_arrays([words.distinct, *stems])
    if vocabulary is None:
        vocabulary = all_terms.drop_null().unique()
    term_ids = pc.index_in(all_terms, vocabulary).fill_null(-1).to_numpy()
    term_ids = term_ids.reshape(1 + len(STEM_LENGTHS), -1).T[words.code]

    terms_per_token = np.bincount(
        words.row, (term_ids >= 0).sum(axis=1), len(tokens.distinct)
    ).astype(np.int64)
    match_counts = terms_per_token[tokens.code]
    indices = np.repeat(
        lengths_to_offsets(terms_per_token)[tokens.code], match_counts
    ) + positions_within_runs(match_counts)
    keys, counts = count_unique_values(
        np.repeat(tokens.row << 32, match_counts) | term_ids[term_ids >= 0][indices]
    )
    oov_counts = np.bincount(tokens.row[match_counts == 0], minlength=len(texts))
    return TermCounts(keys >> 32, keys & 0xFFFFFFFF, counts, vocabulary, oov_counts)


def select_discriminative_terms(labelled: DataFrame, base_rate: float) -> list[str]:
    """Select terms strongly associated with toxicity, using the ``toxic`` and ``text`` columns.

    A term qualifies if the Wilson lower bound of its toxic rate is at least a third of the way from
    the base rate to 1. All qualifying terms are returned, in descending order of that bound.
    """

    def count_doc_frequencies(labels: pa.Array, texts: pa.Array) -> list:
        term_counts = count_terms(texts)
        toxic_term_ids = term_counts.term[labels.to_numpy()[term_counts.row] == 1]
        counts = (
            np.bincount(ids, minlength=len(term_counts.terms))
            for ids in (term_counts.term, toxic_term_ids)
        )
        return [term_counts.terms, *counts]

    selected = (
        map_chunks(
            labelled.select("toxic", "text"),
            count_doc_frequencies,
            _DOC_FREQUENCY_SCHEMA,
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        .filter("k > 0")
        .selectExpr(
            "term",
            "(k + 2 - 2 * sqrt(k * (1 - try_divide(k, n)) + 1)) / (n + 4) AS share",
        )
        .filter(col("share") >= base_rate + (1 - base_rate) / 3)
        .collect()
    )
    return [
        row.term for row in sorted(selected, key=lambda row: (-row.share, row.term))
    ]


@dataclass(frozen=True)
class TermSpace:
    """TF-IDF feature space. Feature i is ``terms[i]``; the last is OOV, with an ``idf`` of 1."""

    terms: list[str]
    idf: np.ndarray

    @classmethod
    def over(cls, documents: DataFrame, terms: list[str]) -> TermSpace:
        """Fit smoothed IDF weights for the terms on all documents."""

        def count_doc_frequencies(texts: pa.Array) -> list:
            term_ids, counts = count_unique_values(
                count_terms(texts, pa.array(terms, pa.string())).term
            )
            return [np.append(term_ids, len(terms)), np.append(counts, len(texts))]

        counts = map_chunks(
            documents.select(sanitize_text()), count_doc_frequencies, "axis int, n long"
        )
        doc_freq = np.zeros(len(terms) + 1)
        for term_id, n in counts.groupBy("axis").sum("n").collect():
            doc_freq[term_id] = n
        return cls(terms, 1 + np.log((1 + doc_freq[-1]) / (1 + doc_freq)))

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse TF-IDF vectors as nonzero counts per text, feature indices and weights.

        Vectors use sublinear term frequency and are L2-normalized. The OOV count is incremented
        by one so that no vector is zero.
        """
        term_counts = count_terms(texts, pa.array(self.terms, pa.string()))
        rows = np.append(term_counts.row, np.arange(len(texts)))
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        term_ids = np.append(term_counts.term, np.full(len(texts), len(self.terms)))[
            order
        ]
        counts = np.append(term_counts.count, term_counts.other_words + 1)[order]
        weights = self.idf[term_ids] * (1 + np.log(counts))
        return (
            np.bincount(rows),
            term_ids,
            weights / np.sqrt(np.bincount(rows, weights**2))[rows],
        )
