"""NumPy helpers for vectorised processing of row batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def make_salts(seeds: np.ndarray) -> np.ndarray:
    """Return one salt per seed. Adding a salt before ``mix64`` selects a distinct hash function."""
    return (seeds.astype(np.uint64) + 1) * GOLDEN_GAMMA


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        candidate_stop = int(
            np.searchsorted(
                cumulative_sizes,
                cumulative_sizes[start] - sizes[start] + max_size,
                "right",
            )
        )
        stop = max(candidate_stop, start + 1)
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> RaggedArray:
        """Build a ragged array from an Arrow list array, which must not contain nulls."""
        return cls.of_lengths(
            list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.lengths)

    def rows(self, row_slice: slice) -> RaggedArray:
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def where(self, keep: np.ndarray) -> RaggedArray:
        """Filter values by the boolean mask ``keep``, preserving the number of rows."""
        indices = np.flatnonzero(keep)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to 0."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(self), dtype or self.values.dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def neighbours(self, shifts: Sequence[int]) -> list[np.ndarray]:
        """For each shift, return the values that many positions ahead, or 0 outside the row."""
        pad_width = max(map(abs, shifts))
        padded_indices = np.arange(len(self.values)) + (self.owners + 1) * pad_width
        padded = np.zeros(
            len(self.values) + (len(self) + 1) * pad_width, self.values.dtype
        )
        padded[padded_indices] = self.values
        return [
            padded[padded_indices + shift] if shift else self.values for shift in shifts
        ]

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 as Spark's signed ``bigint``."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(values)
        )

    def to_binary(self) -> pa.BinaryArray:
        """Convert to an Arrow binary array, encoding each row as little-endian uint32 values."""
        offsets = pa.array(self.offsets * 4, pa.int32()).buffers()[1]
        data = pa.py_buffer(self.values.astype("<u4", copy=False))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])
