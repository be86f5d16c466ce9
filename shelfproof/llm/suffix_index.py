"""An LSM-style, multi-level suffix array index for finding suffixes with a long common prefix."""

from __future__ import annotations

import numpy as np

_SCAN_BLOCK_SIZE = 2048


class SuffixIndex:
    """An incremental index of the suffixes of `text`, sorted by their first `depth` bytes.

    Level k is either empty or holds the suffix array of 2**k batches, like the bits of a binary
    counter. Each batch is therefore compared with O(log n) levels, and each suffix is merged
    O(log n) times. When a new suffix matches an indexed one, both are flagged in `repeated` and the
    new one is not stored.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self._prefixes = np.ndarray(
            len(text) - depth + 1, f"S{depth}", text, strides=(1,)
        )
        self.levels: list[np.ndarray | None] = []
        self.repeated = np.zeros(len(text), bool)

    def add(self, positions: np.ndarray) -> None:
        """Index the suffixes that begin at `positions` as one batch."""
        batch = self._suffix_array(positions)
        for level in self.levels:
            if level is not None:
                batch = self._unmatched(batch, level)
        for level_index, level in enumerate(self.levels):
            if level is None:
                self.levels[level_index] = batch
                return
            batch = np.insert(level, self._merge_scan(batch, level)[0], batch)
            self.levels[level_index] = None
        self.levels.append(batch)

    def _suffix_array(self, positions: np.ndarray) -> np.ndarray:
        sorted_positions = positions[np.argsort(self._prefixes[positions])]
        prefixes = self._prefixes[sorted_positions]
        duplicates = np.flatnonzero(prefixes[1:] == prefixes[:-1])
        self.repeated[sorted_positions[duplicates]] = self.repeated[
            sorted_positions[duplicates + 1]
        ] = True
        return np.delete(sorted_positions, duplicates)

    def _unmatched(self, batch: np.ndarray, level: np.ndarray) -> np.ndarray:
        insertion_points, is_match = self._merge_scan(batch, level)
        self.repeated[batch[is_match]] = self.repeated[
            level[insertion_points[is_match]]
        ] = True
        return batch[~is_match]

    def _merge_scan(
        self, batch: np.ndarray, level: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's insertion point in `level` and whether it matches, in a single pass."""
        insertion_points = np.full(len(batch), len(level))
        is_match = np.zeros(len(batch), bool)
        batch_pos = level_pos = 0
        while batch_pos < len(batch) and level_pos < len(level):
            level_block = self._prefixes[
                level[level_pos : level_pos + _SCAN_BLOCK_SIZE]
            ]
            batch_block = self._prefixes[
                batch[batch_pos : batch_pos + _SCAN_BLOCK_SIZE]
            ]
            num_in_range = np.searchsorted(batch_block, level_block[-1:], "right")[0]
            offsets = np.searchsorted(level_block, batch_block[:num_in_range])
            insertion_points[batch_pos : batch_pos + num_in_range] = level_pos + offsets
            is_match[batch_pos : batch_pos + num_in_range] = (
                level_block[offsets] == batch_block[:num_in_range]
            )
            batch_pos += num_in_range
            if num_in_range < len(batch_block):
                level_pos += len(level_block)
        return insertion_points, is_match
