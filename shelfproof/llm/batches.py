"""Helpers for processing Arrow batches as NumPy arrays, in chunks that limit task memory usage."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

MAX_BATCH_BYTES = 2 << 20

_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + "\t\n\v\f\r").encode(),
    (string.ascii_lowercase + "     ").encode(),
)


class RaggedArray(NamedTuple):
    """Variable-length rows stored in a flat array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build from a numeric array column, which must not contain nulls."""
        return cls(
            column.flatten().to_numpy(),
            sizes_to_bounds(column.value_lengths().to_numpy()),
        )

    @classmethod
    def of_rows(cls, rows: list[np.ndarray], dtype: type) -> RaggedArray:
        values = np.concatenate(
            [np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe"
        )
        return cls(values, sizes_to_bounds([len(row) for row in rows]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return map(self.row, range(len(self.bounds) - 1))

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, with 0 for empty rows."""
        totals = np.zeros(len(self.bounds) - 1, self.values.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: `codes` has one row of `vocabulary` indices per text."""

    codes: RaggedArray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Lowercase A-Z, split on ASCII whitespace and dictionary-encode the words."""
        data, bounds = RaggedArray.of_bytes(texts)
        data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
        is_word_byte = data != ord(" ")
        follows_word_byte = np.concatenate(([False], is_word_byte))
        follows_word_byte[bounds] = False
        is_word_start = is_word_byte & ~follows_word_byte[:-1]
        word_bytes = data[is_word_byte]
        words = RaggedArray(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        encoded = words.to_binary().dictionary_encode()
        text_bounds = np.searchsorted(np.flatnonzero(is_word_start), bounds)
        return cls(
            RaggedArray(encoded.indices.to_numpy(), text_bounds), encoded.dictionary
        )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(values))


def sizes_to_bounds(sizes: Iterable[int]) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each (start, size) pair."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the last run's end offset."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than `np.unique` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_bounds(sorted_values)[:-1]]


def iter_row_slices(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of at most `limit` values in total. An oversized row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    limit: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `limit` bytes of `column`. An oversized value gets its own batch."""
    for batch in batches:
        for row_slice in iter_row_slices(
            RaggedArray.of_bytes(batch[column]).bounds, limit
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by a numeric `key` so that no group spans multiple batches.

    With many small groups, this is much cheaper than one `applyInArrow` call per group.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(find_run_bounds(keys)[-2])
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
