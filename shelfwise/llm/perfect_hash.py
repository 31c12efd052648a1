"""A minimal perfect hash that maps n known keys to slots 0 to n - 1 without collisions.

Uses "hash and displace" (Belazzougui, Botelho and Dietzfelbinger, 2009). Keys are hashed into
buckets, and each bucket stores a seed that maps its keys to free slots.
"""

import itertools
from collections.abc import Sequence

import numpy as np
import xxhash

from shelfwise.llm.arrays import lengths_to_offsets, mix_bits


class PerfectHash:
    """A perfect hash of distinct keys. Unknown keys also map to a slot, so check the stored key."""

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_keys(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._size = np.uint64(len(keys))
        buckets = self._buckets(hashes)
        sizes = np.bincount(buckets, minlength=len(keys))
        hashes = hashes[np.argsort(buckets)]
        offsets = lengths_to_offsets(sizes)

        self._seeds = np.zeros(len(keys), np.int64)
        is_occupied = np.zeros(len(keys), bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            bucket_hashes = hashes[offsets[bucket] : offsets[bucket + 1]]
            for seed in itertools.count(1):
                slots = self._displaced(bucket_hashes, np.uint64(seed))
                if (
                    len(set(slots.tolist())) == len(slots)
                    and not is_occupied[slots].any()
                ):
                    break
            self._seeds[bucket], is_occupied[slots] = seed, True
        # Single-key buckets need no search: a negative seed encodes a free slot directly.
        self._seeds[sizes == 1] = ~np.flatnonzero(~is_occupied)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = _hash_keys(keys)
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(
            seeds < 0, ~seeds, self._displaced(hashes, seeds.view(np.uint64))
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).view(np.int64)

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix_bits(hashes + seeds) % self._size).view(np.int64)


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
