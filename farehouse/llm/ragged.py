"""Ragged arrays: variable-length numeric rows, such as each text's word hashes, stored as flat values and offsets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, list_array: pa.ListArray) -> Ragged:
        offsets = list_array.offsets.to_numpy().astype(np.int64)
        return cls(list_array.flatten().to_numpy(), offsets - offsets[0])

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as int64 because Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def holding(self, values: np.ndarray) -> Ragged:
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], prefix_sums(mask)[self.offsets])

    def take(self, rows: np.ndarray) -> Ragged:
        return self.slices(self.offsets[rows], self.offsets[rows + 1])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Ragged:
        """Return one row for each `[start, end)` range of the flat values."""
        offsets = prefix_sums(ends - starts)
        indices = np.repeat(starts - offsets[:-1], ends - starts)
        indices += np.arange(len(indices))
        return Ragged(self.values[indices], offsets)

    def expand(self, table: Ragged) -> Ragged:
        """Replace each value with the entire row of `table` that it indexes."""
        gathered = table.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def ascending(self) -> tuple[Ragged, np.ndarray]:
        """Return each row sorted in ascending order, and a mask of each value's first occurrence in its row."""
        values = self.values.copy()
        for start, end in zip(self.offsets.tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return self.holding(values), is_first[:-1]

    def distinct(self) -> Ragged:
        """Return each row's distinct values in ascending order."""
        sorted_rows, is_first = self.ascending()
        return sorted_rows.where(is_first)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row. The values may be vectors."""
        sums = np.zeros((len(self), *self.values.shape[1:]), self.values.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums
