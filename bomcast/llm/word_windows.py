"""Hashing to find all duplicate windows of ``WINDOW_WORDS`` words, ignoring sentence boundaries.

A window's anchor is its minimizer (the n-gram with the lowest hash), so identical windows have
identical anchors. Consecutive windows that share an anchor form a stretch. A duplicate stretch
marks all its windows as duplicates; per-window hashes are only needed where different stretches
have the same anchor, such as at both ends of a repeated passage. Words are compared exactly,
ignoring the whitespace between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from bomcast.llm.batches import positions_within_runs
from bomcast.llm.text_places import WordOffsets, iter_byte_slices, unpack_ranges

WINDOW_WORDS = 50

_ANCHOR_STEPS = (1, 2, 4, 8)
_ANCHOR_WORDS = 1 + sum(_ANCHOR_STEPS)
# Base of the polynomial n-gram hash. Collisions only cause extra per-window hashing.
_ANCHOR_BASE = 0xD1342543DE82EF95


def hash_spans(
    digests: bytes, start: np.ndarray, end: np.ndarray, row: np.ndarray
) -> tuple:
    """Hash slices of ``digests``, returning both 64-bit halves and a within-row duplicate flag."""
    slices = iter_byte_slices(digests, start, end)
    keys = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, slices)), "<i8").reshape(
        -1, 2
    )
    order = np.argsort(keys[:, 0], kind="stable")
    is_duplicate = np.zeros(len(row), bool)
    is_duplicate[order[1:]] = ~np.diff(np.column_stack((keys, row))[order], axis=0).any(
        axis=1
    )
    return keys[:, 0], keys[:, 1], is_duplicate


def _word_spans(
    words: WordOffsets,
    hashes: np.ndarray,
    first_word: np.ndarray,
    last_word: np.ndarray,
) -> list:
    """Return row, hash key, offsets and duplicate flag for ascending, inclusive word ranges."""
    start = words.start[first_word]
    end = words.end[last_word]
    row = words.rows_at(start)
    high, low, is_duplicate = hash_spans(
        hashes.tobytes(), 8 * first_word, 8 * (last_word + 1), row
    )
    return [
        row,
        high,
        low,
        start - words.text_start[row],
        end - words.text_start[row],
        is_duplicate,
    ]


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def stretch_spans(ids: pa.Array, hashes: pa.Array, texts: pa.Array) -> list:
    """Return the span and anchor of each stretch. Every window belongs to exactly one stretch."""
    words = WordOffsets.of(texts.to_pylist())
    last_offset = WINDOW_WORDS - 1
    ngram_hashes = word_hashes = words.hashes()
    for step in _ANCHOR_STEPS:
        ngram_hashes = (
            ngram_hashes[:-step] * np.uint64(pow(_ANCHOR_BASE, step, 2**64))
            + ngram_hashes[step:]
        )
    word_row = words.rows_at(words.start)
    window_starts = np.flatnonzero(word_row[:-last_offset] == word_row[last_offset:])
    anchors = _sliding_window_argmin(ngram_hashes, WINDOW_WORDS - _ANCHOR_WORDS + 1)[
        window_starts
    ]
    bounds = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1) != 0)
    first_word = window_starts[bounds[:-1]]
    last_word = window_starts[bounds[1:] - 1] + last_offset
    row, *spans = _word_spans(words, word_hashes, first_word, last_word)
    return [
        ids.take(row),
        hashes.take(row),
        *spans,
        ngram_hashes[anchors[bounds[:-1]]].view(np.int64),
    ]


def window_spans(
    ids: pa.Array, hashes: pa.Array, stretches: pa.Array, texts: pa.Array
) -> list:
    """Return the span of every window in each text's ``stretches``, which must be ascending."""
    words = WordOffsets.of(texts.to_pylist())
    last_offset = WINDOW_WORDS - 1
    row, start, end = unpack_ranges(stretches)
    first_word = np.searchsorted(words.start, words.text_start[row] + start)
    num_windows = (
        np.searchsorted(words.end, words.text_start[row] + end)
        - last_offset
        - first_word
        + 1
    )
    window_starts = np.repeat(first_word, num_windows) + positions_within_runs(
        num_windows
    )
    row, *spans = _word_spans(
        words, words.hashes(), window_starts, window_starts + last_offset
    )
    return [ids.take(row), hashes.take(row), *spans]
