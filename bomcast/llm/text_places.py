"""Word and range offsets stored as arrays, to avoid allocating a Python object for each one."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import col, shiftleft

from bomcast.llm.batches import lengths_to_offsets, positions_within_runs, splitmix64

# U+3000 is the highest whitespace code point, so the next entry covers all higher code points.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])
_FIRST_BYTES = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_byte_slices(
    data: bytes, start: np.ndarray, end: np.ndarray
) -> Iterator[bytes]:
    """Iterate over ``data[start:end]`` for each pair of offsets."""
    return map(data.__getitem__, map(slice, start.tolist(), end.tolist()))


class WordOffsets(NamedTuple):
    """Word boundaries for a chunk, as code point offsets into its newline-joined texts."""

    joined: str
    utf8: bytes
    byte_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text_start: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> WordOffsets:
        """Compute word offsets, splitting on whitespace like ``str.split``."""
        joined = "\n".join(texts)
        is_space = _IS_SPACE.take(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip"
        )
        start, end = (
            np.flatnonzero(np.diff(is_space, prepend=True, append=True))
            .reshape(-1, 2)
            .T
        )
        # Pad the buffer so that ``hashes`` can read eight bytes at any offset.
        utf8 = joined.encode() + bytes(8)
        byte_offsets = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
        text_start = lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        return cls(joined, utf8, byte_offsets, start, end, text_start)

    def rows_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each offset. Offsets must be ascending."""
        counts = np.diff(np.searchsorted(offsets, self.text_start))
        return np.repeat(np.arange(len(counts)), counts)

    def spellings(self, start: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Iterate over the UTF-8 bytes of each code point range ``[start, end)``."""
        return iter_byte_slices(self.utf8, self.byte_at[start], self.byte_at[end])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, summing the hashes of all its eight-byte blocks."""
        blocks = np.ndarray(len(self.utf8) - 7, "<u8", self.utf8, strides=1)

        def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            masked_blocks = blocks[offsets] & _FIRST_BYTES.take(
                remaining_bytes, mode="clip"
            )
            return splitmix64(
                masked_blocks + remaining_bytes.view(np.uint64) * _GOLDEN_RATIO_64
            )

        starts = self.byte_at[self.start]
        sizes = self.byte_at[self.end] - starts
        hashes = hash_blocks(starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        extra_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offset = 8 * (positions_within_runs(extra_blocks) + 1)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(starts[word_idx] + offset, sizes[word_idx] - offset),
        )
        return hashes


def pack_range() -> Column:
    """Pack ``start`` and ``end`` into one long, much cheaper to collect and sort than a struct."""
    return shiftleft(col("start").cast("long"), 32) + col("end")


def unpack_ranges(ranges: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack lists of ``pack_range`` values into row, start and end arrays, skipping null lists."""
    row = np.repeat(
        np.arange(len(ranges)), ranges.value_lengths().fill_null(0).to_numpy()
    )
    packed = ranges.flatten().to_numpy()
    return row, packed >> 32, packed & 0xFFFFFFFF
