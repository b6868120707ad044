"""Deduplicate passages, keeping only the first occurrence of each sentence span in the corpus.

A sentence ends at a line break, at a full-width terminator, or at ``.``, ``!`` or ``?`` followed by
whitespace. It includes its trailing whitespace, but is compared exactly without it.

Transcripts and scans may run for pages without a sentence boundary. Run-on sentences are therefore
split into clauses, each of which is treated as a sentence.

Sentence and clause boundaries depend on the surrounding text. Passages of at least ``WINDOW_WORDS``
words are therefore also matched word by word, so duplicates are fully removed in any context.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, sort_array

from bomcast.llm.batches import (
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    splitmix64,
    count_unique_values,
)
from bomcast.llm.decisions import select_keyed_texts
from bomcast.llm.text_places import WordOffsets, pack_range, unpack_ranges
from bomcast.llm.word_windows import hash_spans, stretch_spans, window_spans
from bomcast.sources.scratch import store

_CLOSING_PUNCTUATION = r"""["')\]»”’」]*+"""
_SENTENCE_RE = re.compile(
    rf"(?=\S)(?:[^.!?。！？\n]++|[.!?]++(?!{_CLOSING_PUNCTUATION}(?:\s|\Z)))*+(?:[.!?。！？]++{_CLOSING_PUNCTUATION})?\s*+"
)
# A clause ends at a word boundary whose hash is the minimum within this many on either side.
_CLAUSE_RADIUS = 3
_SPAN_SCHEMA = "doc_id long, text_hash long, high long, low long, start int, end int, again boolean"
_CLEANED_SCHEMA = "doc_id long, text string, removed_chars long, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds at which a sentence span is unlikely to repeat by chance.

    A span qualifies if it has at least ``sentences`` sentences and ``min_chars`` characters, which
    excludes spans of a few very short sentences. It also qualifies with at least ``enough_chars``
    characters, regardless of sentence count. Sentences longer than ``run_on_words`` words are split
    into clauses.
    """

    sentences: int = 3
    min_chars: int = 100
    enough_chars: int = 150
    run_on_words: int = 50

    def split(self, text: str) -> list[str]:
        """Split a text into sentences, and run-on sentences into clauses."""
        starts, _ = self.bounds(WordOffsets.of([text]))
        return [
            text[start:end] for start, end in pairwise([*starts.tolist(), len(text)])
        ]

    def bounds(self, words: WordOffsets) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of sentences and clauses, excluding trailing whitespace."""
        lengths = np.fromiter(map(len, split_sentences(words.joined)), np.int64)
        sentence_starts = (
            lengths_to_offsets(lengths)[:-1] + len(words.joined) - lengths.sum()
        )
        # A full-width terminator needs no trailing whitespace, so it can split a word in two.
        word_idx = np.searchsorted(words.start, sentence_starts, side="right") - 1
        mid_word = words.start[word_idx] < sentence_starts
        starts = np.insert(
            words.start, word_idx[mid_word] + 1, sentence_starts[mid_word]
        )
        ends = np.insert(words.end, word_idx[mid_word], sentence_starts[mid_word])

        first_words = np.append(word_idx + np.cumsum(mid_word), len(starts))
        word_counts = np.diff(first_words)
        is_run_on = word_counts > self.run_on_words
        run_on_idx = np.flatnonzero(np.repeat(is_run_on, word_counts))
        clause_starts = run_on_idx[
            _find_clause_starts(
                words.spellings(starts[run_on_idx], ends[run_on_idx]),
                word_counts[is_run_on],
            )
        ]
        first_words = np.sort(np.append(first_words, clause_starts))
        return starts[first_words[:-1]], ends[first_words[1:] - 1]

    def shortest_runs(self, lengths: np.ndarray) -> np.ndarray:
        """Return the sentence count of the shortest qualifying span starting at each sentence."""
        offsets = lengths_to_offsets(lengths)
        count_for_min, count_for_enough = (
            np.searchsorted(offsets, offsets[:-1] + threshold) - np.arange(len(lengths))
            for threshold in (self.min_chars, self.enough_chars)
        )
        return np.minimum(
            np.maximum(count_for_min, self.sentences), count_for_enough
        ).clip(1)


def split_sentences(text: str) -> list[str]:
    """Split a text into sentences, preserving everything except its leading whitespace."""
    return _SENTENCE_RE.findall(text)


def _find_clause_starts(words: Iterator[bytes], word_counts: np.ndarray) -> np.ndarray:
    """Return the indices of words that start a new clause in sentences of ``word_counts`` words.

    This is content-defined chunking, and selects about one word in seven.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    sentence_idx = np.repeat(np.arange(len(word_counts)), word_counts)
    window = 2 * _CLAUSE_RADIUS + 1
    if len(hashes) <= window:
        return np.zeros(0, np.int64)
    boundary_hashes = splitmix64(hashes[:-1]) + hashes[1:]
    is_local_min = (
        sliding_window_view(boundary_hashes, window).argmin(axis=1) == _CLAUSE_RADIUS
    )
    return (
        np.flatnonzero(is_local_min & (sentence_idx[:-window] == sentence_idx[window:]))
        + _CLAUSE_RADIUS
        + 1
    )


def _extract_spans(
    rule: SpanRule, ids: pa.Array, hashes: pa.Array, texts: pa.Array
) -> list:
    """Extract the shortest qualifying spans that start or end at each sentence.

    Together, these cover all longer qualifying spans.
    """
    words = WordOffsets.of(texts.to_pylist())
    starts, ends = rule.bounds(words)
    rows = words.rows_at(starts)
    lengths = ends - starts
    indices = np.arange(len(starts))

    first = np.append(indices, indices + 1 - rule.shortest_runs(lengths[::-1])[::-1])
    last = np.append(indices - 1 + rule.shortest_runs(lengths), indices)
    in_bounds = (first >= 0) & (last < len(rows))
    first, last = np.divmod(
        count_unique_values(first[in_bounds] * len(rows) + last[in_bounds])[0],
        max(len(rows), 1),
    )
    same_row = rows[first] == rows[last]
    first, stop = first[same_row], last[same_row] + 1

    digests = b"".join(map(xxhash.xxh3_128_digest, words.spellings(starts, ends)))
    rows = rows[first]
    high, low, seen_in_text = hash_spans(digests, 16 * first, 16 * stop, rows)

    text_start = words.text_start[rows]
    text_end = words.text_start[rows + 1] - 1
    span_ends = np.minimum(np.append(starts, len(words.joined))[stop], text_end)
    bounds = (starts[first] - text_start, span_ends - text_start)
    return [ids.take(rows), hashes.take(rows), high, low, *bounds, seen_in_text]


def _remove_ranges(ids: pa.Array, cuts: pa.Array, texts: pa.Array) -> list:
    """Merge adjacent or overlapping ranges in each text's sorted ``cuts`` and remove them."""
    rows, starts, ends = unpack_ranges(cuts)
    prev_max_end = np.maximum.accumulate(np.append(-1, rows << 32 | ends))[:-1]
    group_starts = np.flatnonzero((rows << 32 | starts) > prev_max_end)
    rows = rows[group_starts]
    starts = starts[group_starts]
    ends = np.maximum.reduceat(ends, group_starts)

    counts = np.bincount(rows, minlength=len(texts))
    offsets = lengths_to_offsets(counts)
    start_list = starts.tolist()
    end_list = ends.tolist()
    cleaned = []
    for text, (first, stop) in zip(texts.to_pylist(), pairwise(offsets.tolist())):
        keep_slices = map(
            slice, [0, *end_list[first:stop]], [*start_list[first:stop], None]
        )
        cleaned.append("".join(map(text.__getitem__, keep_slices)))
    removed = to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), counts
    )
    return [ids, cleaned, np.diff(lengths_to_offsets(ends - starts)[offsets]), removed]


def _mark_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Add ``repeats``: whether a span occurs under a smaller doc_id or earlier in the same text.

    ``spans`` should already be materialized.
    """
    first_occurrences = (
        spans.filter("NOT again")
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("holders"))
        .filter("holders > 1 AND first_id IS NOT NULL")
        .drop("holders")
    )
    is_duplicate = expr("again OR first_id IS NOT NULL AND NOT doc_id <=> first_id")
    joined = spans.join(store(first_occurrences).hint("merge"), ["high", "low"], "left")
    return joined.withColumn("repeats", is_duplicate).drop(
        "high", "low", "again", "first_id"
    )


def _with_ranges(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join texts to their spans, returning doc_id, text_hash, sorted packed ``ranges`` and text."""
    ranges = sort_array(collect_set(pack_range())).alias("ranges")
    doc_ranges = store(spans.groupBy("doc_id", "text_hash").agg(ranges)).hint("merge")
    join_condition = texts["doc_id"].eqNullSafe(doc_ranges["doc_id"]) & (
        texts["text_hash"] == doc_ranges["text_hash"]
    )
    return texts.join(doc_ranges, join_condition, how).select(
        texts["doc_id"], texts["text_hash"], "ranges", "text"
    )


def _find_duplicate_windows(texts: DataFrame) -> DataFrame:
    """Return spans covering exactly the word windows that occur earlier in the corpus.

    A segment from ``stretch_spans`` whose anchor is unique shares no window with any other segment,
    so it is pruned early.
    """
    segments = store(map_chunks(texts, stretch_spans, f"{_SPAN_SCHEMA}, anchor long"))
    has_variants = expr("min(high) < max(high) OR min(low) < max(low) AS forks")
    anchors = segments.groupBy("anchor").agg(has_variants, count("*").alias("holders"))
    anchors = store(anchors.filter("holders > 1").drop("holders"))
    candidates = store(segments.join(anchors.hint("merge"), "anchor").drop("anchor"))
    candidates = store(
        _mark_duplicate_spans(candidates).filter("repeats OR forks").drop("forks")
    )
    unresolved = _with_ranges(texts, candidates.filter("NOT repeats"), "inner")
    windows = store(map_chunks(unresolved, window_spans, _SPAN_SCHEMA))
    duplicate_windows = store(_mark_duplicate_spans(windows).filter("repeats"))
    return duplicate_windows.unionByName(candidates.filter("repeats"))


def remove_duplicate_spans(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Return doc_id, deduplicated text, removed_chars and ``removed`` ranges for each input row.

    A sentence is removed if it is part of a qualifying span that also occurs in a document with a
    smaller id, or earlier in the same document. The same applies to words in a duplicate window of
    ``WINDOW_WORDS`` words. Ranges are ``[start, end)`` code point offsets into the original text.
    Rows with the same id are not deduplicated against each other, and null ids sort last. Null and
    fully duplicated texts become empty strings.

    Spans are matched by 128-bit hash, and first occurrences are found with partial aggregation.
    First occurrences and removal ranges grow with the corpus, so both use shuffle joins, where
    adaptive query execution handles the skew from passages shared by very many documents.
    """
    texts = select_keyed_texts(documents)
    spans = store(map_chunks(texts, partial(_extract_spans, rule), _SPAN_SCHEMA))
    duplicates = store(_mark_duplicate_spans(spans).filter("repeats")).unionByName(
        _find_duplicate_windows(texts)
    )
    return map_chunks(
        _with_ranges(texts, duplicates, "left").drop("text_hash"),
        _remove_ranges,
        _CLEANED_SCHEMA,
    )
