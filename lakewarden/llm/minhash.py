"""Shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing
for Fast Similarity Search" (2012).
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakewarden.llm.batches import record
from lakewarden.llm.binomial import binomial_cdf
from lakewarden.llm.text import (
    HASH_MULTIPLIER,
    sizes_to_bounds,
    segment_ids,
    window_hashes,
    word_hashes,
)

SKETCH_SCHEMA = "fingerprint binary, n_shingles long, signature binary"

# Store 16 bits of each MinHash value. Collisions only make pruning slightly less effective.
SIGNATURE_DTYPE = np.dtype("<u2")

_WORDS_PER_STEP = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters for near-duplicate detection.

    A pair at exactly the ``threshold`` collides in no band with probability
    ``(1 - threshold ** band_rows) ** bands``, which is 3e-6 by default (7e-9 at similarity 0.85).
    Signature values are then compared ``step`` at a time, and a pair is pruned once the posterior
    probability that it reaches the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    step: int = 32
    tolerance: float = 1e-6

    @property
    def n_values(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that the similarity reaches the threshold, under a uniform prior."""
        # The upper tail of a beta distribution with integer parameters is a binomial sum.
        return binomial_cdf(n_matches, n_compared + 1, self.threshold)

    @cached_property
    def checkpoints(self) -> list[tuple[slice, int]]:
        """The signature slice for each step and the minimum cumulative matches to keep a pair."""
        steps = pairwise([*range(0, self.n_values, self.step), self.n_values])
        return [
            (slice(start, end), self._fewest_agreements(end)) for start, end in steps
        ]

    def _fewest_agreements(self, n_compared: int) -> int:
        passing_counts = (
            k
            for k in range(n_compared)
            if self.posterior(k, n_compared) >= self.tolerance
        )
        return next(passing_counts, n_compared)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased ``width``-word shingles.

    A text shorter than ``width`` words has one shingle, and a text with no words has none.
    """
    words, bounds = word_hashes(pc.utf8_lower(texts))
    hashes, _ = window_hashes(words, bounds, width)
    sets = []
    for start, end in pairwise(bounds.tolist()):
        sorted_hashes = np.sort(
            hashes[start : max(end - width + 1, min(start + 1, end))]
        )
        is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
        sets.append(
            np.delete(sorted_hashes, is_duplicate.nonzero())
            if is_duplicate.any()
            else sorted_hashes
        )
    return sets


def shingle_lists(width: int, texts: pa.Array) -> pa.ListArray:
    """Return the result of ``shingle_sets`` as an Arrow list array."""
    sets = shingle_sets(texts, width)
    bounds = sizes_to_bounds([len(shingles) for shingles in sets])
    return pa.ListArray.from_arrays(bounds, np.concatenate(sets).view(np.int64))


def sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    """Compute the 128-bit fingerprint, size and MinHash signature of each text's shingle set."""
    sets = shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    starts = sizes_to_bounds(sizes)[:-1][sizes > 0]
    # Multiplying by an odd number permutes the odd 32-bit integers.
    hashes = (np.concatenate(sets) * HASH_MULTIPLIER >> np.uint64(32)).astype(
        np.uint32
    ) | 1
    min_hashes = np.empty((similarity.n_values, len(starts)), np.uint32)
    permuted = np.empty_like(hashes)
    for perm_idx in range(similarity.n_values):
        np.multiply(
            hashes, xxhash.xxh32_intdigest(b"", seed=perm_idx) | 1, out=permuted
        )
        np.minimum.reduceat(permuted, starts, out=min_hashes[perm_idx])
    signatures = np.zeros((len(sets), similarity.n_values), SIGNATURE_DTYPE)
    signatures[sizes > 0] = min_hashes.T >> 1
    return record(
        fingerprint=[xxhash.xxh3_128_digest(shingles) for shingles in sets],
        n_shingles=sizes,
        signature=[signature.tobytes() for signature in signatures],
    )


class PairFilter:
    """Prunes candidate pairs using each row's signature, shingle set size and LSH band."""

    def __init__(
        self,
        similarity: SimilarityConfig,
        signatures: np.ndarray,
        sizes: np.ndarray,
        band: np.ndarray,
    ) -> None:
        self._similarity = similarity
        self._sizes = sizes
        self._band = band
        self._steps = [
            (signatures[:, span].copy(), min_matches)
            for span, min_matches in similarity.checkpoints
        ]
        self._band_keys = np.zeros((similarity.bands, len(signatures)), np.uint64)
        for row in range(similarity.band_rows):
            self._band_keys *= HASH_MULTIPLIER
            self._band_keys += signatures[:, row :: similarity.band_rows].T

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that need exact verification in this bucket."""
        # Keep a pair only in the first band where it collides, so it is counted once.
        band = self._band[left]
        for band_idx, keys in enumerate(self._band_keys[: band.max(initial=0)]):
            is_new = (band <= band_idx) | (keys[left] != keys[right])
            left = left[is_new]
            right = right[is_new]
            band = band[is_new]
        sizes = self._sizes[left], self._sizes[right]
        can_match = (
            np.minimum(*sizes) / np.maximum(*sizes) >= self._similarity.threshold
        )
        left, right = left[can_match], right[can_match]
        n_matches = np.zeros(len(left), np.int64)
        for values, min_matches in self._steps:
            n_matches += np.count_nonzero(
                values.take(left, 0) == values.take(right, 0), axis=1
            )
            is_candidate = n_matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
        return left, right


def exact_jaccard(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact Jaccard similarity of the given pairs using bitsets of shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq > 1
    shared_mask = is_shared[shingle_ids]
    bit_idx = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    bitsets = np.zeros((len(sets), np.count_nonzero(is_shared) // 64 + 1), np.uint64)
    word_idx = segment_ids(sizes_to_bounds(sizes))[shared_mask] * bitsets.shape[1] + (
        bit_idx >> 6
    )
    np.add.at(
        bitsets.reshape(-1), word_idx, np.uint64(1) << (bit_idx & 63).astype(np.uint64)
    )
    intersection_sizes = np.empty(len(left), np.int64)
    chunk_size = max(_WORDS_PER_STEP // bitsets.shape[1], 1)
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        intersection_sizes[chunk] = np.bitwise_count(
            bitsets[left[chunk]] & bitsets[right[chunk]]
        ).sum(axis=1)
    return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
