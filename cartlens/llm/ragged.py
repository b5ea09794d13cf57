"""Ragged arrays: variable-length rows in one flat array, for vectorized NumPy operations on a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal ``keys``."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_values`` for each target, returning the indices and a mask of exact matches."""
    if not len(sorted_values):
        return np.zeros(targets.shape, np.int64), np.zeros(targets.shape, bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence], dtype: type) -> Ragged:
        return cls(
            np.fromiter(chain.from_iterable(rows), dtype),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Ragged:
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Ragged:
        """Build from a numeric Arrow list array. Nulls become empty rows."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_numbers(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Ragged:
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def followed_by(self, tail: Ragged) -> Ragged:
        return Ragged(
            np.append(self.values, tail.values),
            np.append(self.offsets, tail.offsets[1:] + self.offsets[-1]),
        )

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean ``mask``, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def joined(self, bounds: np.ndarray) -> Ragged:
        """Concatenate the rows between each pair of consecutive ``bounds`` into one row."""
        return Ragged(self.values, self.offsets[bounds])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the given ``values`` per row, using this array's offsets. Empty rows sum to 0."""
        is_nonempty = self.lengths > 0
        sums = np.zeros((len(self), *values.shape[1:]), values.dtype)
        sums[is_nonempty] = np.add.reduceat(values, self.offsets[:-1][is_nonempty])
        return sums
