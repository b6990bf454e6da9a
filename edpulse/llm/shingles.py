"""Word shingling, min-max hash signatures, and exact Jaccard comparison within a bounded block of sets."""

from fractions import Fraction
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from edpulse.llm.words import (
    WHITE_SPACE_TABLE,
    lengths_to_offsets,
    hash_words,
    concat_ranges,
    splitmix64_finalise,
    split_words,
)

_CHUNK_SIZE = 1024


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return sorted, distinct 64-bit hashes of each text's ``width``-word shingles. Shorter non-blank texts yield one."""
    words = split_words(texts, WHITE_SPACE_TABLE)
    padding = width - 1
    padded = np.insert(
        hash_words(words.vocabulary)[0][words.codes],
        np.repeat(words.bounds[1:], padding),
        0,
    )
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(width):
        hashes = splitmix64_finalise(hashes + padded[offset : offset + len(hashes)])

    sets = []
    for start, length in zip(
        words.bounds + padding * np.arange(len(words.bounds)), np.diff(words.bounds)
    ):
        shingles = np.sort(
            hashes[start : start + min(length, max(length - padding, 1))]
        )
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


class MinMaxHasher(NamedTuple):
    """MinHash variant that keeps both the minimum and the maximum, giving two signature values per permutation.

    Two sets collide on each value with probability equal to their Jaccard similarity. The two events are negatively
    correlated, so the estimator is unbiased and has lower variance than MinHash with twice as many permutations.
    """

    multipliers: np.ndarray
    band_size: int

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, band_size: int = 6, seed: int = 0
    ) -> "MinMaxHasher":
        """Create a hasher with enough bands that the false negative rate at ``threshold`` is at most ``miss_rate``."""
        n_bands = log(miss_rate) / log(1 - threshold**band_size) if threshold < 1 else 1
        multipliers = np.random.default_rng(seed).integers(
            2**32, size=(ceil(n_bands / 2) * band_size, 1), dtype=np.uint32
        )
        return cls(multipliers | np.uint32(1), band_size)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return all minima followed by all maxima. Multiplying by an odd number permutes the 32-bit values."""
        minima = np.full(len(self.multipliers), 2**32 - 1, np.uint32)
        maxima = np.zeros_like(minima)
        for start in range(0, len(shingles), _CHUNK_SIZE):
            permuted = self.multipliers * shingles[start : start + _CHUNK_SIZE].astype(
                np.uint32
            )
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one 64-bit LSH bucket key per signature band for each set."""
        bands = np.array([self.signature(shingles) for shingles in sets]).reshape(
            len(sets), -1, self.band_size
        )
        keys = np.arange(bands.shape[1], dtype=np.uint64) << np.uint64(32)
        for offset in range(self.band_size):
            keys = splitmix64_finalise(keys + bands[:, :, offset])
        return keys.view(np.int64)


def merge_similar(
    sets: list[np.ndarray], groups: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Merge the ``groups`` of non-empty sets with Jaccard similarity >= ``threshold``, keeping the smallest group id.

    Two sets differ exactly where their diffs from the block's majority set differ. Near-duplicates have small diffs,
    so an inverted index over the diffs cheaply gives the distances from one set to all the others.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    set_indices, codes = _diff_from_majority(sets, sizes)
    diff_sizes = np.bincount(set_indices, minlength=len(sets))
    code_counts = np.bincount(codes)
    codes_by_set = codes[np.argsort(set_indices)]
    set_offsets = lengths_to_offsets(diff_sizes)
    sets_by_code = set_indices[np.argsort(codes)]
    code_offsets = lengths_to_offsets(code_counts)

    groups = groups.copy()
    for index in np.argsort(diff_sizes)[:-1]:
        diff_codes = codes_by_set[set_offsets[index] : set_offsets[index + 1]]
        n_shared = np.bincount(
            sets_by_code[
                concat_ranges(code_offsets[diff_codes], code_counts[diff_codes])
            ],
            minlength=len(sets),
        )
        distances = diff_sizes + diff_sizes[index] - 2 * n_shared
        size_sums = sizes + sizes[index]
        matched = groups[
            threshold.denominator * (size_sums - distances)
            >= threshold.numerator * (size_sums + distances)
        ]
        if matched.min() < matched.max():
            groups[np.isin(groups, matched)] = matched.min()
        if groups.min() == groups.max():
            break
    return groups


def _diff_from_majority(
    sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference with the majority set, as parallel arrays of set indices and shingle codes."""
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_indices = np.repeat(np.arange(len(sets)), sizes)
    is_majority = 2 * counts > len(sets)
    majority_codes = np.flatnonzero(is_majority)
    majority_mask = is_majority[codes]
    is_missing = np.ones((len(sets), len(majority_codes)), bool)
    is_missing[
        set_indices[majority_mask], (np.cumsum(is_majority) - 1)[codes[majority_mask]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return np.append(set_indices[~majority_mask], missing_rows), np.append(
        codes[~majority_mask], majority_codes[missing_cols]
    )
