"""Shingle sets, MinHash signatures, and a three-stage filter for similar pairs.

1. Candidate generation: the signatures must match in a whole band (locality-sensitive hashing).
2. Pruning: as more hashes are compared, the posterior probability of meeting the threshold must
   never fall below the tolerance (BayesLSH-Lite; Satuluri and Parthasarathy, 2012).
3. Verification: the exact Jaccard similarity of the shingle sets must meet the threshold.
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from shelfwise.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix_bits,
    iter_slices_by_size,
    split_words,
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Number of shingles hashed per chunk, sized to fit in the CPU cache.
_CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate similarity threshold and the MinHash LSH parameters that control recall.

    With the defaults, the false negative rate is about 1 in 100,000 at the threshold and about
    1 in 100 million at a similarity of 0.85. Pairs below the threshold are never reported.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 5
    step: int = 16
    tolerance: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        counts = self.shingle_words, self.bands, self.band_width, self.step
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "threshold must lie above 0 and be at most 1, and counts be positive"
            )
        if (1 - self.threshold**self.band_width) ** self.bands > 0.01:
            raise ValueError(
                "at this threshold, pairs would be missed: use more or narrower bands"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_width

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return the probability that the similarity meets the threshold, given a uniform prior.

        The posterior is a beta distribution, whose upper tail is a sum of binomial terms.
        """
        trials, t = num_compared + 1, self.threshold
        return sum(
            math.comb(trials, k) * t**k * (1 - t) ** (trials - k)
            for k in range(matches + 1)
        )

    def hurdles(self) -> list[tuple[int, int]]:
        """Return (hashes compared so far, minimum matches required) for each pruning step."""
        return [
            (
                n,
                next(
                    (m for m in range(n) if self.posterior(m, n) >= self.tolerance), n
                ),
            )
            for n in (*range(self.step, self.hashes, self.step), self.hashes)
        ]


class Sketches:
    """Shingle sets, MinHash signatures and LSH band keys for a batch of texts.

    Shingles are stored as 64-bit hashes. A text shorter than the shingle width gets a single padded
    shingle, so it only matches its exact duplicates.
    """

    def __init__(self, texts: pa.Array, config: SimilarityConfig):
        self.offsets, self.shingles = _build_shingle_sets(texts, config.shingle_words)
        self.sizes = np.diff(self.offsets)
        self.signatures = _compute_signatures(self.offsets, self.shingles, config)
        bands = self.signatures.reshape(len(texts), config.bands, config.band_width)
        keys = np.arange(config.bands, dtype=np.uint64) * _MULTIPLIER
        for pos in range(config.band_width):
            keys = mix_bits(keys + bands[:, :, pos])
        self.band_keys = keys.view(np.int64)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text. Identical shingle sets have the same digest."""
        bounds = itertools.pairwise(self.offsets.tolist())
        return [
            xxhash.xxh3_128_digest(self.shingles[start:end]) for start, end in bounds
        ]

    def colliding(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a ``(2, n)`` array of the left and right text indices that collide in any band."""
        left_idx, right_idx = (
            (self.band_keys[left, None] == self.band_keys[right]).any(2).nonzero()
        )
        return np.stack((left[left_idx], right[right_idx]))

    def plausible(
        self, pairs: np.ndarray, pruning_thresholds: list[tuple[int, int]]
    ) -> np.ndarray:
        """Return the pairs that pass every pruning step. Each step skips pairs already pruned."""
        matches = np.zeros(pairs.shape[1], np.int64)
        start = 0
        for end, min_matches in pruning_thresholds:
            values = self.signatures[:, start:end]
            matches += (values[pairs[0]] == values[pairs[1]]).sum(axis=1)
            pairs = pairs[:, matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return pairs

    def jaccard(self, pairs: np.ndarray) -> np.ndarray:
        """Return each pair's exact Jaccard similarity. Expects pairs grouped by left text."""
        text_ids = np.unique(pairs)
        shingles = self.shingles[
            concat_ranges(self.offsets[text_ids], self.sizes[text_ids])
        ]
        unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
        shingle_sets = dict(
            zip(
                text_ids.tolist(),
                np.split(shingle_ids, lengths_to_offsets(self.sizes[text_ids])[1:-1]),
            )
        )

        intersection = np.zeros(pairs.shape[1], np.int64)
        in_left = np.zeros(len(unique_shingles), np.int32)
        for start, end in itertools.pairwise(find_run_offsets(pairs[0]).tolist()):
            left_set, right_ids = shingle_sets[pairs[0, start]], pairs[1, start:end]
            in_left[left_set] = 1
            hits = in_left[
                np.concatenate(
                    [shingle_sets[right_id] for right_id in right_ids.tolist()]
                )
            ]
            intersection[start:end] = np.add.reduceat(
                hits, lengths_to_offsets(self.sizes[right_ids])[:-1]
            )
            in_left[left_set] = 0
        return intersection / (self.sizes[pairs].sum(axis=0) - intersection)


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the shingle hashes, deduplicated and sorted within each text."""
    word_offsets, word_ids, words = split_words(texts)
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words)
    )
    word_counts = np.diff(word_offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hashes[word_ids]

    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= _MULTIPLIER
        rolling_hashes += padded[step : step - width]
    sizes = np.maximum(word_counts - width + 1, 1)
    offsets = lengths_to_offsets(sizes)
    shingles = mix_bits(rolling_hashes[concat_ranges(padded_offsets[:-1], sizes)])
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1]] = True
    return (
        lengths_to_offsets(is_first_occurrence)[offsets],
        shingles[is_first_occurrence],
    )


def _compute_signatures(
    offsets: np.ndarray, shingles: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Compute each set's MinHash signature using 32-bit permutations of the form ``a * x + b``."""
    random_bits = mix_bits(
        np.arange(2 * config.hashes, dtype=np.uint64) + (config.seed << 32)
    )
    multipliers, increments = random_bits.astype(np.uint32).reshape(2, -1) | np.uint32(
        1
    )
    signatures = np.empty((config.hashes, len(offsets) - 1), np.uint32)
    for chunk in iter_slices_by_size(np.diff(offsets), _CACHED_SHINGLES):
        values = shingles[offsets[chunk.start] : offsets[chunk.stop]].astype(np.uint32)
        starts = offsets[chunk] - offsets[chunk.start]
        permuted = np.empty_like(values)
        for row, multiplier, increment in zip(signatures, multipliers, increments):
            np.multiply(values, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row[chunk])
    return np.ascontiguousarray(signatures.T)
