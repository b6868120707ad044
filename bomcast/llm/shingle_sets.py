"""Build hashed word shingle sets for documents and select candidates for the similarity join."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from bomcast.llm.batches import (
    TokenizedChunk,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    splitmix64,
    sanitize_text,
)
from bomcast.llm.decisions import (
    select_keyed_texts,
    document_join_condition,
    materialize_lookup,
)
from bomcast.sources.scratch import store

# The prefix filter checks an extra 1/N of a set's shingles, beyond those a similar set may lack.
_SCREENING_DIVISOR = 10


@dataclass(frozen=True)
class JaccardThreshold:
    """Minimum Jaccard similarity, as a ``percent``, between sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    def least_overlap(self, size: str) -> str:
        """Return SQL for the minimum overlap between a set of this size and any similar set."""
        return f"(({self.percent} * {size} + 99) div 100)"

    def reached(self, overlap: str, size_sum: str) -> str:
        """Return a SQL predicate for the threshold, given two sets' overlap and summed sizes."""
        return f"{100 + self.percent} * ({overlap}) >= {self.percent} * ({size_sum})"

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles.

        Texts are ASCII-lowercased and split on ASCII whitespace. A text with too few words yields
        a single shingle containing all of them.
        """
        words = TokenizedChunk.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
        counts = np.bincount(words.row, minlength=len(texts))
        # Zero-pad each text so that shingles cannot cross into the next one.
        padded = np.zeros(len(words.row) + self.words * len(texts), np.uint64)
        padded[np.arange(len(words.row)) + self.words * words.row] = words.hashes()
        hashes = padded
        for shift in range(1, self.words):
            hashes = splitmix64(hashes[:-1]) + padded[shift:]
        hashes, sets = hashes.view(np.int64), []
        for start, count in zip(
            lengths_to_offsets(counts + self.words).tolist(), counts.tolist()
        ):
            doc_hashes = np.sort(
                hashes[start : start + max(count - self.words + 1, min(count, 1))]
            )
            is_duplicate = doc_hashes[1:] == doc_hashes[:-1]
            sets.append(
                doc_hashes[np.append(True, ~is_duplicate)]
                if is_duplicate.any()
                else doc_hashes
            )
        return sets


def _fingerprints(sets: list[np.ndarray]) -> list[bytes | None]:
    return [
        xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None
        for hashes in sets
    ]


def _sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(np.concatenate(sets), np.array(list(map(len, sets))))


def build_set_members(documents: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Materialize doc_id, text_hash, shingle set fingerprint and size, and ``place`` for each row.

    ``fingerprint`` is a 128-bit hash of the set, or null if it is empty. ``place`` is a unique
    row id.
    """

    def fingerprint_chunk(ids: pa.Array, hashes: pa.Array, texts: pa.Array) -> list:
        sets = threshold.shingles(texts)
        return [ids, hashes, _fingerprints(sets), list(map(len, sets))]

    schema = "doc_id long, text_hash long, fingerprint binary, size long"
    members = map_chunks(select_keyed_texts(documents), fingerprint_chunk, schema)
    return store(members.withColumn("place", monotonically_increasing_id()))


def find_candidate_sets(
    documents: DataFrame, members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Materialize the distinct sets that pass the prefix filter: node, fingerprint, size, shingles.

    Similar sets differ by a bounded number of shingles, so their lowest common hashes fall in the
    sorted prefixes of both. Only those prefixes are shuffled for filtering. A set is pruned if too
    few of its prefix hashes appear in other prefixes, which eliminates most of a corpus.
    """

    def extract_prefixes(texts: pa.Array) -> list:
        sets = threshold.shingles(texts)
        sizes = np.array(list(map(len, sets)))
        prefix_lengths = (
            sizes
            - (threshold.percent * sizes + 99) // 100
            + sizes // _SCREENING_DIVISOR
            + 1
        )
        return [
            _fingerprints(sets),
            _sets_to_list_array(
                [hashes[:n] for hashes, n in zip(sets, prefix_lengths)]
            ),
        ]

    def extract_full_sets(texts: pa.Array) -> list:
        sets = threshold.shingles(texts)
        return [_fingerprints(sets), _sets_to_list_array(sets)]

    # Sets whose 64-bit keys collide are filtered as one, using their lowest required overlap.
    set_key = xxhash64("fingerprint").alias("owner")
    unshared_counts = (
        map_chunks(
            documents.select(sanitize_text()),
            extract_prefixes,
            "fingerprint binary, lowest array<long>",
        )
        .select(set_key, "lowest")
        .select("owner", explode("lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("other"))
        .filter("owner = other")
        .groupBy("owner")
        .agg(F.count("*").alias("unshared"))
    )
    distinct_sets = (
        members.filter("size > 0")
        .groupBy(set_key, "fingerprint", "size")
        .agg(F.min(struct("doc_id", "text_hash")).alias("row"))
    )
    min_overlap = threshold.least_overlap("size")
    candidates = materialize_lookup(
        distinct_sets.groupBy("owner")
        .agg(
            expr(
                f"sum(least(size, size - {min_overlap} + size div {_SCREENING_DIVISOR} + 1)) AS taken"
            ),
            expr(f"min({min_overlap} div {_SCREENING_DIVISOR} + 1) AS needed"),
            collect_list("row").alias("rows"),
        )
        .join(unshared_counts, "owner", "left")
        .filter("taken - coalesce(unshared, 0) >= needed")
        .select(inline("rows"))
    )
    texts = documents.join(
        candidates, document_join_condition(documents, candidates), "left_semi"
    ).select(sanitize_text())
    sets = map_chunks(
        texts, extract_full_sets, "fingerprint binary, shingles array<long>"
    )
    return store(
        sets.dropDuplicates(["fingerprint"]).selectExpr(
            "monotonically_increasing_id() AS node",
            "bigint(size(shingles)) AS size",
            "*",
        )
    )
