"""Difference-cover (DC3) suffix array construction, run on each shard of a corpus.

Based on Kärkkäinen, Sanders and Burkhardt 2006, "Linear Work Suffix Array Construction". The
residues 1 and 2 form a difference cover modulo 3: advancing any two positions by at most two steps
reaches a pair of sampled positions, whose relative order is known.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Three symbols or ranks are packed into one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions in lexicographic order. ``symbols`` must be positive."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    if max(n, symbols.max()) > MAX_SYMBOLS:
        raise ValueError(f"a shard holds at most {MAX_SYMBOLS} symbols")
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    sample = _sort_sample_suffixes(text, n)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def pair_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] << 21 | rank[1:][positions]

    def triple_key(positions: np.ndarray) -> np.ndarray:
        return text[positions] << 42 | text[1:][positions] << 21 | rank[2:][positions]

    non_sample = np.arange(0, n, 3)
    non_sample = non_sample[np.argsort(pair_key(non_sample))]
    is_mod1 = sample % 3 == 1
    merge_indices = (
        np.arange(len(non_sample))
        + np.searchsorted(pair_key(sample.compress(is_mod1)), pair_key(non_sample))
        + np.searchsorted(triple_key(sample.compress(~is_mod1)), triple_key(non_sample))
    )
    merged = np.full(n, -1)
    merged[merge_indices] = non_sample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged


def find_min_owners(
    data: np.ndarray, ends: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """For each substring of ``length`` bytes, find the minimum owner among the texts containing it.

    ``data`` holds the concatenated texts, each followed by a separator byte at its offset in
    ``ends``. The result has one value per byte of ``data``, with the int64 maximum as a sentinel
    where no such substring starts.
    """
    symbols = data.astype(np.int64) + 1
    symbols[ends] = 257 + np.arange(len(ends))
    text_indices = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    suffixes = build_suffix_array(symbols)
    suffixes = suffixes.compress(
        (np.arange(len(data)) + length <= ends[text_indices])[suffixes]
    )

    prefixes = sliding_window_view(data, length)[suffixes]
    is_run_start = np.concatenate([[True], (prefixes[1:] != prefixes[:-1]).any(axis=1)])
    run_minima = np.minimum.reduceat(
        owners[text_indices[suffixes]], np.flatnonzero(is_run_start)
    )
    min_owners = np.full(len(data), np.iinfo(np.int64).max)
    min_owners[suffixes] = run_minima[np.cumsum(is_run_start) - 1]
    return min_owners


def _sort_sample_suffixes(text: np.ndarray, n: int) -> np.ndarray:
    """Sort the sampled suffixes by ranking their triples, recursing on the ranks if any tie."""
    # If the last mod-1 triple has no padding, an extra all-zero triple terminates the mod-1 ranks.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    triples = text[sample] << 42 | text[1:][sample] << 21 | text[2:][sample]
    order = np.argsort(triples)
    sorted_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if sorted_ranks[-1] < len(sample):
        ranks = np.empty_like(sorted_ranks)
        ranks[order] = sorted_ranks
        order = build_suffix_array(ranks)
    return sample[order[int(n % 3 == 1) :]]
