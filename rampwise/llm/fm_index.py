"""An FM-index over the word IDs of one shard (Ferragina and Manzini, 2000).

Every step is vectorized over all phrases or all occurrences.
"""

import numpy as np

from rampwise.llm.batches import concat_ranges

# Suffix array sampling interval; locating an occurrence takes fewer steps than this.
SAMPLE_DISTANCE = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. The last symbol must be the only 0.

    Uses prefix doubling: suffixes are first sorted by as many symbols as fit in one integer. Each
    later round doubles the prefix length and re-sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // bit_width
    padded = np.append(symbols, np.zeros(prefix_len, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= bit_width
        keys |= padded[offset : offset + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        sort_order = np.argsort(keys)
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]
        suffix_array[rows] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_len]
        prefix_len *= 2
    return suffix_array


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        counts = np.bitwise_count(self._words)
        self._before = np.cumsum(counts, dtype=np.int64) - counts
        self.zeros = len(bits) - int(counts.sum())

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (
            self._words[indices >> 6] >> (indices & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - 1
        return self._before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & low_mask
        )


class WaveletTree:
    """A wavelet tree stored as one bit vector per level, branching on the lowest bit first.

    In this layout the leaves are sorted by symbol, so mapping an index down to a symbol's leaf
    gives the number of smaller symbols plus the symbol's rank before that index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, indices: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each index down to its symbol's leaf. Defaults to the symbol stored at that index."""
        for level, bits in enumerate(self._levels):
            branch_bits = bits[indices] if symbols is None else symbols >> level & 1
            ones = bits.rank(indices)
            indices = np.where(branch_bits, bits.zeros + ones, indices - ones)
        return indices


class FmIndex:
    """A phrase search index over a sequence of positive integers. The sequence is not stored."""

    def __init__(self, sequence: np.ndarray):
        symbols = np.append(sequence, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array % SAMPLE_DISTANCE == 0
        self._size = len(symbols)
        self._transform = WaveletTree(symbols[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each phrase's half-open range of suffix array rows, using backward search.

        A phrase is `symbols[start:start + length]`, and all its symbols must occur in the index.
        """
        rows = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for matched_len in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > matched_len) & (rows[0, active] < rows[1, active])
            ]
            prev_symbols = symbols[starts[active] + lengths[active] - 1 - matched_len]
            rows[:, active] = self._transform.descend(rows[:, active], prev_symbols)
        return rows

    def locate(self, start_rows: np.ndarray, end_rows: np.ndarray) -> np.ndarray:
        """Resolve row ranges to sequence positions by LF-mapping back to a sampled suffix."""
        rows = concat_ranges(start_rows, end_rows - start_rows)
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_DISTANCE):
            sampled = self._sampled[rows]
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            pending = pending[~sampled]
            rows = self._transform.descend(rows[~sampled])
        return positions
