"""Pack documents into one byte buffer and split it into fragments around content-defined anchors.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is a
substring a little over half as long, selected from the window's bytes alone (Groot Koerkamp and
Pibiri 2024, "The mod-minimizer"). Identical windows therefore have identical anchors at any
position. Consecutive windows usually share an anchor, and the bytes of such a run are a *fragment*.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

_SEED_BYTES = 7
_WINDOWS_PER_PASS = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Runs(NamedTuple):
    """Runs of windows that share an anchor: start offset, window count and anchor hash."""

    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray) -> "Runs":
        return Runs(*(values[selection] for values in self))


def max_fragment_windows(window_size: int) -> int:
    """Return the maximum number of windows in a fragment."""
    return (window_size - _SEED_BYTES + 1) // 2


class TextBlock:
    """Document ``data`` concatenated in ``key`` order, with a separator byte after each."""

    def __init__(self, docs: pa.Table, window: int):
        self.docs = docs.sort_by("key")
        self.window = window
        texts = self.docs["data"].to_pylist()
        self.data = np.frombuffer(b"\0".join([*texts, bytes(2 * window)]), np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self._eight_bytes = np.ndarray(
            len(self.data) - 7, "<u8", self.data, strides=(1,)
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions)

    def runs(self) -> Runs:
        """Return the runs of all windows that do not cross a document boundary."""
        n_valid = np.maximum(self.ends - self.starts - self.window + 1, 0)
        mask_lengths = np.column_stack(
            [n_valid, self.ends + 1 - self.starts - n_valid]
        ).ravel()
        is_valid = np.repeat(np.tile([True, False], len(self.ends)), mask_lengths)
        batches = [
            self._runs_from(offset, is_valid[offset : offset + _WINDOWS_PER_PASS])
            for offset in range(0, len(is_valid), _WINDOWS_PER_PASS)
        ]
        start, n_windows, anchor_pos = np.hstack([np.empty((3, 0), np.int64), *batches])
        return Runs(
            start,
            n_windows,
            self._hash(anchor_pos, self.window - max_fragment_windows(self.window) + 1),
        )

    def single_windows(self, runs: Runs) -> Runs:
        """Expand runs into individual windows, using each whole window as its anchor."""
        shift = runs.start - (np.cumsum(runs.n_windows) - runs.n_windows)
        start = np.repeat(shift, runs.n_windows) + np.arange(runs.n_windows.sum())
        return Runs(start, np.ones_like(start), self._hash(start, self.window))

    def fragments(self, runs: Runs) -> pa.Array:
        """Return the bytes covered by each run."""
        sizes = runs.n_windows + self.window - 1
        max_size = self.window + max_fragment_windows(self.window) - 1
        padded = sliding_window_view(self.data, max_size)[runs.start]
        buffers = (
            np.append(0, np.cumsum(sizes)),
            padded[np.arange(max_size) < sizes[:, None]],
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
        )

    def _runs_from(self, offset: int, is_valid: np.ndarray) -> np.ndarray:
        """Return the start, length and anchor position of each run in a cache-sized batch."""
        n = len(is_valid)
        n_seeds = 2 * max_fragment_windows(self.window)
        period = max_fragment_windows(self.window)
        seeds = self._eight_bytes[offset : offset + n + n_seeds - 1] << np.uint64(8)
        positions = np.arange(len(seeds), dtype=np.int32)
        min_keys = (seeds * _HASH_MULTIPLIER >> np.uint64(48)).astype(
            np.int32
        ) << 16 | positions
        covered = 1
        while covered < n_seeds:
            step = min(covered, n_seeds - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered = covered + step

        seed_pos = min_keys & 0xFFFF
        anchor_pos = seed_pos - np.int32(period) * (seed_pos - positions[:n] >= period)
        anchor_pos[~is_valid] = -1
        start = np.flatnonzero(np.append(True, anchor_pos[1:] != anchor_pos[:-1]))
        runs = [
            start + offset,
            np.diff(start, append=n),
            anchor_pos[start] + np.int64(offset),
        ]
        return np.stack(runs)[:, is_valid[start]]

    def _hash(self, starts: np.ndarray, n_bytes: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, n_bytes - 8, 8), n_bytes - 8]:
            hashes = (hashes ^ self._eight_bytes[starts + offset]) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        return hashes.view(np.int64)
