"""Build a suffix array over one shard of training text and search it for test suffixes.

Words are encoded as non-negative symbols. Matches never cross a negative symbol (a sentinel); both sequences end with one.
"""

import numpy as np

from edpulse.llm.words import concat_ranges

SENTINEL = -1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    prefix_length = 1
    # Give each sentinel a unique key so that no comparison runs past one.
    keys = np.where(symbols < 0, tied - size, symbols)
    suffix_array = np.argsort(keys)
    keys = keys[suffix_array]
    while True:
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(tied):
            return suffix_array
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        sort_order = np.argsort(keys)
        suffix_array[tied], keys, prefix_length = (
            suffixes[sort_order],
            keys[sort_order],
            2 * prefix_length,
        )


def find_maximal_matches(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    test_symbols: np.ndarray,
    min_lengths: np.ndarray,
) -> np.ndarray:
    """Return all maximal exact matches as three rows: offset in ``symbols``, offset in ``test_symbols`` and length.

    All test suffixes are searched together, each narrowing its suffix array range one word at a time. Entries that
    leave the range cannot match any further, and are reported if they meet that suffix's length in ``min_lengths``.
    """
    match_chunks = [np.empty((3, 0), np.int64)]
    active = np.flatnonzero(test_symbols >= 0)
    depth = 0
    low = np.zeros_like(active)
    high = np.full_like(active, len(suffix_array))
    while len(active):
        target = test_symbols[active + depth]
        next_low = _lower_bound(symbols, suffix_array, low, high, depth, target)
        next_high = np.where(
            target < 0,
            next_low,
            _lower_bound(symbols, suffix_array, next_low, high, depth, target + 1),
        )

        is_long_enough = depth >= min_lengths[active]
        for start, end in (
            (low[is_long_enough], next_low[is_long_enough]),
            (next_high[is_long_enough], high[is_long_enough]),
        ):
            train_offsets = suffix_array[concat_ranges(start, end - start)]
            test_offsets = np.repeat(active[is_long_enough], end - start)
            is_left_maximal = (
                symbols[train_offsets - 1] != test_symbols[test_offsets - 1]
            ) | (test_symbols[test_offsets - 1] < 0)
            match_chunks.append(
                np.stack(
                    [train_offsets, test_offsets, np.full_like(train_offsets, depth)]
                )[:, is_left_maximal]
            )

        # Prune a suffix that occurs only where the preceding one does, since its matches cannot be left-maximal.
        is_redundant = np.append(
            False,
            (np.diff(active) == 1) & ((next_high - next_low)[:-1] == (high - low)[1:]),
        )
        still_active = (next_low < next_high) & ~is_redundant
        active = active[still_active]
        low = next_low[still_active]
        high = next_high[still_active]
        depth = depth + 1
    matches = np.concatenate(match_chunks, axis=1)
    return matches[:, np.lexsort(matches[::-1])]


def _lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: int,
    target: np.ndarray,
) -> np.ndarray:
    """Binary search each range for the first suffix whose symbol at ``depth`` is >= ``target``."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_below = symbols[suffix_array[mid] + depth] < target[active]
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
    return low
