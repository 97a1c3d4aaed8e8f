"""Word shingles, their MinHash signatures, and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rampwise.llm.batches import as_list, concat_ranges, slice_by_weight, split_words

# Number of 32-bit hashes per chunk, sized to stay in the CPU cache across all permutations.
_CACHED_SHINGLES = 1 << 16


def _combine_hashes(state: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix `values` element-wise into an array of 64-bit hashes."""
    state = (state ^ values) * np.uint64(0x9E3779B97F4A7C15)
    return state ^ state >> 29


@dataclass(frozen=True)
class MinHashScheme:
    """Similarity threshold and MinHash LSH parameters for finding similar pairs.

    With the defaults, a pair exactly at the threshold shares no band with probability 1.3e-7, and
    is even less likely to be pruned. Both false negative rates fall steeply as similarity rises.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 5
    tolerance: float = 1e-8
    hashes_per_step: int = 40

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.bands <= 256:
            raise ValueError(
                "the threshold must be in (0, 1], and there must be 1 to 256 bands"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 64-bit shingle hashes and the shingle count per text.

        Words are split on ASCII whitespace and lowercased. A text shorter than `shingle_words`
        yields one shingle, or none if it has no words.
        """
        words = split_words(pc.utf8_lower(texts))
        pad_len = self.shingle_words - 1
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(words.vocabulary)), np.uint64
        )
        # Zero-pad the end of each text so that short texts still fill one shingle.
        padded = np.insert(
            vocab_hashes[words.codes], np.repeat(words.offsets[1:], pad_len), 0
        )
        state = np.zeros(len(padded) - pad_len, np.uint64)
        for offset in range(self.shingle_words):
            state = _combine_hashes(state, padded[offset : offset + len(state)])
        counts = np.maximum(words.counts - pad_len, words.counts > 0)
        return (
            state[
                concat_ranges(
                    words.offsets[:-1] + pad_len * np.arange(len(texts)), counts
                )
            ],
            counts,
        )

    def sign(self, shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one signature per text: the low 16 bits of each permutation's minimum hash."""
        seeds = (xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(self.hashes))
        multipliers = np.fromiter(seeds, np.uint32)
        values = (shingles >> 32).astype(np.uint32)
        starts = np.cumsum(counts) - counts
        signatures = np.zeros((len(counts), self.hashes), "<u2")
        non_empty = np.flatnonzero(counts)
        for chunk in slice_by_weight(counts[non_empty], _CACHED_SHINGLES):
            text_indices = non_empty[chunk]
            chunk_starts = starts[text_indices] - starts[text_indices[0]]
            chunk_values = values[starts[text_indices[0]] :][
                : counts[text_indices].sum()
            ]
            min_hashes = [
                np.minimum.reduceat(chunk_values * factor, chunk_starts)
                for factor in multipliers
            ]
            signatures[text_indices] = np.column_stack(min_hashes)
        return signatures

    def band_hashes(self, signatures: np.ndarray) -> np.ndarray:
        state = np.zeros((len(signatures), self.bands), np.uint64)
        for row in range(self.band_rows):
            state = _combine_hashes(state, signatures[:, row :: self.band_rows])
        return state

    def least_matches(self) -> dict[int, int]:
        """Map each number of compared hashes to the minimum matches for a posterior >= `tolerance`.

        Under a uniform prior, m matches in n hashes give the similarity a Beta(m + 1, n - m + 1)
        posterior. The probability that it reaches the threshold t equals that of at most m
        successes in n + 1 trials with success probability t (Satuluri and Parthasarathy, "Bayesian
        locality sensitive hashing", 2012).
        """

        def compute_min_matches(n: int) -> int:
            t = self.threshold
            terms = (
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(posterior < self.tolerance for posterior in accumulate(terms))

        steps = range(self.hashes_per_step, self.hashes + 1, self.hashes_per_step)
        return {n_hashes: compute_min_matches(n_hashes) for n_hashes in steps}

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare hashes incrementally, dropping pairs whose posterior falls below `tolerance`."""
        matches, start = np.zeros(len(left), np.int64), 0
        for end, min_matches in self.least_matches().items():
            hashes = signatures[:, start:end]
            matches += np.count_nonzero(hashes[left] == hashes[right], axis=1)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            start = end
        return left, right
