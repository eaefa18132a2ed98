"""Word shingling and circulant MinHash signatures."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rollbook.llm.batches import lengths_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 256


def iter_shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingles of each text as sorted 64-bit hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    `words_per_shingle` words yields a single shingle. Null text or text with no words yields none.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
        words.indices
    ]
    for start, end in pairwise(
        lengths_to_offsets(is_word)[token_lists.offsets].tolist()
    ):
        width = min(words_per_shingle, end - start)
        num_shingles = end - start - width + 1 if width else 0
        columns = (hashes[start + i : start + i + num_shingles] for i in range(width))
        shingles = np.sort(hash_rows(np.zeros(num_shingles, np.uint64), columns))
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def hash_rows(seeds: np.ndarray, columns) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each row's seed and column values."""
    for column in columns:
        seeds = (seeds ^ column) * _HASH_MULTIPLIER
        seeds ^= seeds >> np.uint64(32)
    return seeds


class CirculantMinHash:
    """MinHash using two permutations for any signature length (Li and Li, "C-MinHash", 2022).

    Shingles are mapped to a universe of 2^20 indices. The first permutation randomizes the set's
    indices. Signature entry k is the minimum, over those indices, of the second permutation
    circularly shifted by k. All shifts for an index are adjacent in memory, so each shingle costs
    one contiguous read.
    """

    def __init__(self, bands: int, rows_per_band: int, seed: int):
        rng = np.random.default_rng(seed)
        self._scatter = rng.permutation(2**_UNIVERSE_BITS).astype(np.int32)
        ranks = rng.permutation(2**_UNIVERSE_BITS).astype(np.uint32)
        num_hashes = bands * rows_per_band
        wrapped = np.concatenate([ranks, ranks[: num_hashes - 1]])
        self._shifted = np.lib.stride_tricks.sliding_window_view(wrapped, num_hashes)
        self._band_seeds = rng.integers(2**64, size=bands, dtype=np.uint64)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self._scatter[shingles >> np.uint64(64 - _UNIVERSE_BITS)]
        min_hashes = self._shifted[indices[0]]
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            values = self._shifted[indices[start : start + _SHINGLE_BATCH_SIZE]]
            min_hashes = np.minimum(min_hashes, values.min(axis=0))
        return min_hashes

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per signature band, or no keys for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(len(self._band_seeds), -1)
        return hash_rows(self._band_seeds, bands.T).view(np.int64)
