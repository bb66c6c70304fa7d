"""Compute and compare shingle sets and b-bit MinHash signatures within a single task.

Uses the estimator from Li and König, "b-Bit Minwise Hashing" (2010).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.batches import splitmix64, split_words

SHINGLES_PER_STEP = 512
MATRIX_CELLS = 1 << 21


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``size`` words.

    Only ASCII letters are lowercased. A text with fewer than ``size`` words yields one shingle, and
    a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.spellings.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices
    ]

    def hash_ngrams(sequence: np.ndarray, length: int) -> np.ndarray:
        combined = sequence
        for shift in range(1, length):
            combined = splitmix64(combined[:-1]) + sequence[shift:]
        return splitmix64(combined)

    shingles = hash_ngrams(word_hashes, size)
    sets = []
    for start, end in zip(
        words.text_bounds[:-1].tolist(), words.text_bounds[1:].tolist()
    ):
        if end - start < size:
            sets.append(hash_ngrams(word_hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - size + 1])
            sets.append(
                sorted_shingles[
                    np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
                ]
            )
    return sets


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute exact pairwise intersection sizes between the ``left`` and ``right`` shingle sets.

    Multiplies the two binary membership matrices, one chunk of shingles at a time. Shingles that
    occur only once across both lists cannot be shared and are skipped.
    """
    sets = left if left is right else [*left, *right]
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = set_ids[order]
    is_boundary = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]

    sizes = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        membership = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        membership[set_ids[chunk], columns[chunk] - start] = 1
        sizes += (membership[: len(left)] @ membership[-len(right) :].T).astype(
            np.int64
        )
    if left is right:
        np.fill_diagonal(sizes, [len(s) for s in sets])
    return sizes


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash signature settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``. The LSH
    band size and the cutoff for estimated similarity are derived from ``miss_rate``: the probability
    that either step misses a pair exactly at the threshold. This false negative rate drops sharply
    for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    n_minima: int = 256
    bits: int = 2
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the threshold is 1 to 100 percent"
            )
        if self.n_minima < 64 or self.n_minima % 64 or not 0 < self.bits <= 32:
            raise ValueError("Signatures take 1 to 32 bits of a multiple of 64 minima")

    @property
    def band_rows(self) -> int:
        """The largest LSH band size at which a matching pair still reliably shares a band."""
        similarity, n = self.percent / 100, self.n_minima
        valid_sizes = [
            r
            for r in range(1, n + 1)
            if (1 - similarity**r) ** (n // r) <= self.miss_rate / 2
        ]
        return max(valid_sizes, default=1)

    @property
    def least_estimate(self) -> float:
        """The estimated similarity that a matching pair rarely falls below, from the binomial tail."""
        collision_prob = 0.5**self.bits
        n = self.n_minima
        tail_prob = 0.0
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        for matches in range(n if match_prob < 1 else 0):
            log_comb = math.log(math.comb(n, matches))
            log_prob = matches * math.log(match_prob) + (n - matches) * math.log1p(
                -match_prob
            )
            tail_prob += math.exp(log_comb + log_prob)
            if tail_prob > self.miss_rate / 2:
                return (matches / n - collision_prob) / (1 - collision_prob)
        return 1.0

    def minima(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the MinHash values of each non-empty set under ``n_minima`` permutations."""
        hash_seeds = splitmix64(
            np.arange(self.n_minima, dtype=np.uint64) + np.uint64(self.seed << 32 | 1)
        )
        multipliers = hash_seeds.astype(np.uint32) | np.uint32(1)
        min_hashes = np.full(
            (len(sets), self.n_minima), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, sets):
            for start in range(0, len(shingles), SHINGLES_PER_STEP):
                chunk = shingles[start : start + SHINGLES_PER_STEP, None].astype(
                    np.uint32
                )
                np.minimum(row, (chunk * multipliers).min(axis=0), out=row)
        # Rehash because the low bits of a product depend only on the low bits of its factors.
        return splitmix64(min_hashes.astype(np.uint64) + hash_seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Compute one LSH key per row and band. Rows with equal minima in a band share its key."""
        rows_per_band = self.band_rows
        n_bands = self.n_minima // rows_per_band
        bands = minima[:, : n_bands * rows_per_band].reshape(
            len(minima), n_bands, rows_per_band
        )
        return bands.sum(axis=2, dtype=np.uint64).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low ``bits`` of each MinHash value into bytes, one bit plane after another."""
        planes = [(minima >> np.uint64(bit)) & np.uint64(1) for bit in range(self.bits)]
        return np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity between the ``left`` and ``right`` signatures.

        Two MinHash values match if all their stored bits are equal. Unrelated values collide with
        probability ``1 / 2 ** bits``, and the estimate corrects for this.
        """
        left, right = (
            side.view(np.uint64).reshape(len(side), self.bits, -1)
            for side in (left, right)
        )
        mismatches = left[:, None, 0] ^ right[None, :, 0]
        for bit in range(1, self.bits):
            mismatches |= left[:, None, bit] ^ right[None, :, bit]
        match_rate = 1 - np.bitwise_count(mismatches).sum(axis=2) / self.n_minima
        collision_prob = 0.5**self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def links(
        self, left: Sequence[np.ndarray], right: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a boolean matrix of which pairs of non-empty sets meet the Jaccard threshold."""
        intersections = intersection_sizes(left, right)
        size_sums = np.add.outer([len(s) for s in left], [len(s) for s in right])
        return 100 * intersections >= self.percent * (size_sums - intersections)
