"""Vectorized text processing in small chunks, so task memory does not grow with input size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20
CHUNK_ROWS = 1024

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias(column)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select the operator input columns: ``doc_id`` and sanitized ``text``."""
    return documents.select(col("doc_id").cast("long"), sanitize_text())


def map_chunks(
    df: DataFrame,
    func: Callable[..., Sequence[Any]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk's columns; it must return columns matching ``schema``.

    The last input column must be a string or a list. Each chunk is limited to ``CHUNK_ROWS`` rows
    and ``chunk_bytes`` of that column. Rows are never split, so an oversized row is its own chunk.

    If the session has no explicit Arrow batch size limit, it is set to a few chunks. Otherwise,
    several copies of a default-sized batch would be held in the executor and its Python worker.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, 4 * CHUNK_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch, chunk_bytes):
                yield pa.record_batch(list(func(*chunk.columns)), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, spark_schema)


def _iter_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    last_col = batch.columns[-1]
    sizes = (
        pc.list_value_length(last_col)
        if pa.types.is_list(last_col.type)
        else pc.binary_length(last_col)
    )
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < batch.num_rows:
        rows_in_limit = (
            np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right")
            - 1
            - start
        )
        length = min(max(int(rows_in_limit), 1), CHUNK_ROWS)
        yield batch.slice(start, length)
        start += length


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def count_unique_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    first_indices = np.flatnonzero(is_first)
    return sorted_values[first_indices], np.diff(
        first_indices, append=len(sorted_values)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedChunk(NamedTuple):
    """A chunk's tokens in order, dictionary-encoded so each distinct token is processed once."""

    row: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> TokenizedChunk:
        """Build a chunk from one token list per row, skipping empty strings."""
        encoded = token_lists.flatten().dictionary_encode()
        row_indices = np.repeat(
            np.arange(len(token_lists)), token_lists.value_lengths().to_numpy()
        )
        codes = encoded.indices.to_numpy()
        is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(row_indices[is_nonempty], codes[is_nonempty], encoded.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        token_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, token_bytes), np.uint64, len(token_bytes)
        )
        return hashes[self.code]
