"""Ragged arrays: variable-length sequences stored in one flat array for vectorized processing with NumPy."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts, lengths) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which sequence i is `values[offsets[i]:offsets[i + 1]]`. The sequences cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_arrays(cls, arrays: Sequence, dtype) -> "Ragged":
        values = np.concatenate(
            [np.empty(0, dtype), *(np.asarray(array, dtype) for array in arrays)]
        )
        return cls.of_lengths(values, [len(array) for array in arrays])

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Create a zero-copy view of the bytes in an Arrow string or binary array, which must have no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Convert a numeric Arrow list array, treating null lists as empty sequences."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return each value's position within its sequence."""
        return concat_ranges(0, self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray) -> "Ragged":
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each sequence to the values where `mask` is true."""
        return Ragged.of_lengths(
            self.values[mask], self.holding(mask).reduce(np.add, np.int64)
        )

    def replacing(self, rows: np.ndarray, replacements: "Ragged") -> "Ragged":
        """Return these sequences with `replacements` substituted at the indices in `rows`."""
        if not len(rows):
            return self
        indices = np.arange(len(self))
        indices[rows] = len(self) + np.arange(len(rows))
        offsets = np.concatenate([self.starts, replacements.offsets + len(self.values)])
        return Ragged(np.concatenate([self.values, replacements.values]), offsets).take(
            indices
        )

    def reduce(self, operation: np.ufunc, dtype=None) -> np.ndarray:
        """Reduce each sequence to one value, such as its sum or minimum. Empty sequences reduce to 0."""
        result = np.zeros(len(self), dtype or self.values.dtype)
        non_empty = self.lengths > 0
        result[non_empty] = operation.reduceat(
            self.values, self.starts[non_empty], dtype=result.dtype
        )
        return result

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each sequence."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )
