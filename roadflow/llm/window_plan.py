"""Plan sequence packing into context windows from a histogram of piece lengths.

The histogram has at most one entry per length up to the longest window, regardless of corpus size
(Krell et al. 2021, "Efficient Sequence Packing without Cross-contamination").
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Slot(NamedTuple):
    """Placement of ``n_pieces`` pieces of one ``phase`` and ``length``, starting at ``first_rank``.

    A tier's windows are contiguous. The pieces start at ``position``, ``stride`` tokens apart.
    """

    phase: int
    length: int
    first_rank: int
    n_pieces: int
    tier: int
    position: int
    stride: int


def plan_slots(
    histograms: Sequence[dict[int, int]], tiers: Sequence[int]
) -> list[Slot]:
    """Pack all pieces so that only the last window of the longest tier can be partially filled.

    The longest remaining piece starts a window in the shortest tier that fits it, and shorter
    pieces fill the rest. If no exact fill is found, the piece overflows to the longest tier, where
    such pieces are concatenated and split at window boundaries. Within a tier, windows are sorted
    by attention cost so that adjacent windows take a similar time to train on.

    There is one histogram per training phase. The packed windows of each tier are laid out in phase
    order, as are the overflow pieces.
    """
    packed, overflow = [], []
    for phase, histogram in enumerate(histograms):
        for windows, phase_windows in zip(
            (packed, overflow), _fill_windows(histogram, tiers)
        ):
            windows += [(phase, *window) for window in phase_windows]

    slots = []
    tier_offsets = dict.fromkeys(tiers, 0)
    next_rank = Counter()
    for phase, tier, lengths, n_repeats in packed + overflow:
        stride = sum(lengths)
        position = tier_offsets[tier]
        for length in lengths:
            first_rank = next_rank[phase, length]
            slots.append(
                Slot(phase, length, first_rank, n_repeats, tier, position, stride)
            )
            next_rank[phase, length] += n_repeats
            position += length
        tier_offsets[tier] += n_repeats * stride
    return slots


def _fill_windows(histogram: dict[int, int], tiers: Sequence[int]) -> tuple[list, list]:
    """Return the packed windows, by descending attention cost, and the overflow pieces.

    Both lists contain ``(tier, lengths, n_repeats)`` tuples.
    """
    remaining = np.zeros(max(tiers) + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    windows, overflow = [], []
    for length in range(max(tiers), 0, -1):
        tier = min(size for size in tiers if size >= length)
        while remaining[length]:
            lengths = _find_exact_fill(length, tier, remaining)
            unique_lengths, counts = np.unique(lengths or [length], return_counts=True)
            n_windows = int((remaining[unique_lengths] // counts).min())
            remaining[unique_lengths] -= n_windows * counts
            if lengths:
                windows.append((tier, lengths, n_windows))
            else:
                overflow.append((max(tiers), [length], n_windows))

    windows.sort(key=lambda window: -sum(length**2 for length in window[1]))
    return windows, overflow


def _find_exact_fill(
    first_length: int, capacity: int, remaining: np.ndarray
) -> list[int] | None:
    """Return piece lengths that fill a window exactly, or ``None`` if the greedy search fails.

    Uses best fit until one or two pieces can fill the remaining gap.
    """
    remaining = remaining.copy()
    lengths = [first_length]
    gap = capacity - first_length
    remaining[first_length] -= 1
    while gap:
        candidates = np.flatnonzero(remaining[: gap + 1])
        if not len(candidates):
            return None
        residuals = gap - candidates
        exact_fits = candidates[
            (residuals == 0) | (remaining[residuals] > (residuals == candidates))
        ]
        length = int((exact_fits if len(exact_fits) else candidates)[-1])
        lengths.append(length)
        remaining[length] -= 1
        gap -= length
    return lengths
