"""Detect test set contamination in documents using approximate substring matching.

An item allowed k edits is split into k + 1 segments, so at least one must match exactly. A single
Aho-Corasick scan finds the segments of all items, and the text around each hit is verified with
Myers' bit-parallel edit distance. There are no false negatives within the edit limit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    pmod,
    sort_array,
    xxhash64,
)

from bomcast.llm.batches import map_chunks, sanitize_text
from bomcast.llm.decisions import (
    select_keyed_texts,
    materialize_lookup,
    drop_rejected_documents,
)
from bomcast.operators.shuffles import union_all
from bomcast.sources.scratch import store, store_with_metrics

MAX_ERROR_PERCENT = 8
MIN_PASSAGE_LENGTH = 20
BLOCK_CHARS = 2_000_000

_MATCH_SCHEMA = (
    "doc_id long, text_hash long, item_id long, distance int, item_chars int"
)


def normalize(text: str) -> str:
    """Lowercase the text, and collapse and trim whitespace."""
    return " ".join(text.lower().split())


def infix_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Each edit matrix column is stored as bit vectors of positive and negative vertical deltas
    (``vp``, ``vn``). ``hp`` and ``hn`` are horizontal deltas; ``d0`` marks zero diagonal deltas.
    """
    char_masks: dict[str, int] = defaultdict(int)
    for index, char in enumerate(pattern):
        char_masks[char] |= 1 << index
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vp, vn = mask, 0
    distance = min_distance = len(pattern)
    for char in text:
        xv = char_masks.get(char, 0) | vn
        d0 = ((xv & vp) + vp ^ vp) | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        min_distance = min(min_distance, distance)
        if not min_distance:
            break
        vp = (hn << 1 | ~(d0 | hp << 1)) & mask
        vn = hp << 1 & d0 & mask
    return min_distance


def _split_evenly(text: str, n_segments: int) -> list[tuple[int, str]]:
    """Split text into segments of near-equal length and return (end offset, segment) pairs."""
    bounds = [len(text) * i // n_segments for i in range(n_segments + 1)]
    return [(end, text[start:end]) for start, end in zip(bounds, bounds[1:])]


class _TestItem:
    """A normalized test item and all item ids that share its text."""

    def __init__(
        self, text: str, ids: set[int | None], max_edits: int, full_match_only: bool
    ) -> None:
        self.text = text
        self.ids = ids
        self.budget = max_edits
        self.whole_only = full_match_only

    @cached_property
    def _halves(self) -> list[str]:
        return [half for _, half in _split_evenly(self.text, 2 * (self.budget + 1))]

    def _windows(self, starts: list[int]) -> Iterator[slice]:
        """Yield candidate match windows, merging overlaps so no text is verified twice."""
        starts.sort()
        window_start = starts[0]
        max_length = len(self.text) + self.budget
        for start, next_start in zip(starts, [*starts[1:], None]):
            if next_start is None or next_start - self.budget > start + max_length:
                yield slice(max(window_start - self.budget, 0), start + max_length)
                window_start = next_start

    def distance(self, document: str, starts: list[int]) -> int:
        """Return the minimum distance near the candidate starts; exact if within the edit limit."""
        min_distance = self.budget + 1
        if self.whole_only:
            return 0 if document == self.text else min_distance
        for window in map(document.__getitem__, self._windows(starts)):
            # Cheap prefilter for false positives: each edit breaks at most one half-segment.
            if (
                len(self._halves) - sum(map(window.__contains__, self._halves))
                < min_distance
            ):
                min_distance = min(min_distance, infix_distance(self.text, window))
        return min_distance


class _Matcher:
    """Matches chunks of documents against one block of items."""

    def __init__(
        self,
        items: list[tuple[int | None, str]],
        error_percent: int,
        min_passage_length: int,
    ):
        ids_by_text = defaultdict(set)
        for item_id, text in items:
            ids_by_text[normalize(text)].add(item_id)
        self.items = [
            _TestItem(
                text,
                ids,
                len(text) * error_percent // 100,
                len(text) < min_passage_length,
            )
            for text, ids in ids_by_text.items()
            if text
        ]

    @cached_property
    def _pieces(self) -> ahocorasick.Automaton:
        postings_by_segment = defaultdict(list)
        for item in self.items:
            for end, segment in _split_evenly(item.text, item.budget + 1):
                postings_by_segment[segment].append((item, end - 1))
        automaton = ahocorasick.Automaton()
        for segment, postings in postings_by_segment.items():
            automaton.add_word(segment, postings)
        automaton.make_automaton()
        return automaton

    def _matches(self, document: str) -> Iterator[tuple[int | None, int, int]]:
        starts_by_item = defaultdict(list)
        for position, postings in self._pieces.iter(document) if self.items else ():
            for item, offset in postings:
                starts_by_item[item].append(position - offset)
        for item, starts in starts_by_item.items():
            if (distance := item.distance(document, starts)) <= item.budget:
                yield from ((item_id, distance, len(item.text)) for item_id in item.ids)

    def __call__(self, ids: pa.Array, hashes: pa.Array, texts: pa.Array) -> list:
        matches = [
            (doc_id, text_hash, *match)
            for doc_id, text_hash, text in zip(
                ids.to_pylist(), hashes.to_pylist(), texts.to_pylist()
            )
            for match in self._matches(normalize(text))
        ]
        return [[match[column] for match in matches] for column in range(5)]


def find_test_items(
    documents: DataFrame,
    items: DataFrame,
    error_percent: int = MAX_ERROR_PERCENT,
    min_passage_length: int = MIN_PASSAGE_LENGTH,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document-item match: doc_id, text_hash, item_id, distance and item_chars.

    ``items`` has item_id and text. After both sides are normalized, an item's edit limit is
    ``error_percent`` of its length, rounded down. Items shorter than ``min_passage_length`` must
    equal the entire document, to avoid chance matches. Null and blank texts never match. Duplicate
    items count once, while duplicate documents are each reported.

    Items are split into blocks of about ``block_chars`` characters based on their measured size.
    Each block is sent to the tasks for one scan of the documents, which are never shuffled.
    """
    if not 0 <= error_percent < 50:
        raise ValueError("error_percent must be at least 0 and below 50")
    items, metrics = store_with_metrics(
        items.select(col("item_id").cast("long"), sanitize_text()).distinct(),
        chars="coalesce(sum(length(text) + 1), 0)",
    )
    n_blocks = metrics["chars"] // block_chars + 1
    block_matches = []
    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block
        ).collect()
        matcher = _Matcher(block_items, error_percent, min_passage_length)
        block_matches.append(
            store(map_chunks(select_keyed_texts(documents), matcher, _MATCH_SCHEMA))
        )
    return union_all(block_matches)


def mark_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per document: doc_id, contaminated, sorted item_ids and minimum distance."""
    doc_matches = materialize_lookup(
        matches.groupBy("doc_id", "text_hash").agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.min("distance").alias("distance"),
        )
    )
    keyed_docs = select_keyed_texts(documents)
    join_condition = keyed_docs["doc_id"].eqNullSafe(doc_matches["doc_id"]) & (
        keyed_docs["text_hash"] == doc_matches["text_hash"]
    )
    return keyed_docs.join(doc_matches, join_condition, "left").select(
        keyed_docs["doc_id"],
        isnotnull("distance").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        "distance",
    )


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Drop documents matched by ``find_test_items``, preserving all columns."""
    return drop_rejected_documents(documents, find_test_items(documents, items))
