"""Full-text index of one shard: Burrows-Wheeler transform, wavelet matrix and sampled suffixes.

The index answers where a phrase occurs by backward search: one step for each symbol,
from the last to the first, each by two rank queries. All phrases are searched at once
with numpy, so the cost of a step is spread over all of them.
"""

from __future__ import annotations

import numpy as np

_BITS = np.uint64(63)


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order, by doubling the compared length.

    Only suffixes that are still tied are sorted again.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    values = symbols[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    rank = np.empty(n + 1, dtype=np.int64)
    rank[n] = 0
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = first + 1
    length = 1
    tied = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(tied):
        suffixes = order[tied]
        after = rank[np.minimum(suffixes + length, n)]
        group = rank[suffixes]
        by = np.lexsort((after, group))
        suffixes, after, group = suffixes[by], after[by], group[by]
        order[tied] = suffixes
        new = np.concatenate([[True], (after[1:] != after[:-1]) | (group[1:] != group[:-1])])
        first = np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))
        rank[suffixes] = tied[first] + 1
        tied = tied[~(new & np.append(new[1:], True))]
        length *= 2
    return order


class BitRank:
    """Number of ones before any place of a bit row, from packed words and running sums."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        low = self.words[word] & ((np.uint64(1) << (at.astype(np.uint64) & _BITS)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low)

    def bit(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at.astype(np.uint64) & _BITS)) & np.uint64(1) == 1


class WaveletMatrix:
    """Rank of any symbol, one packed bit row for each bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, alphabet: int) -> None:
        self.levels = []
        for shift in reversed(range(max(1, int(alphabet - 1).bit_length()))):
            bits = (symbols >> shift) & 1
            self.levels.append((shift, BitRank(bits)))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``at``."""
        start = np.zeros_like(at)
        for shift, bits in self.levels:
            one = (symbol >> shift) & 1 == 1
            a, b = bits.ones(start), bits.ones(at)
            start = np.where(one, bits.zeros + a, start - a)
            at = np.where(one, bits.zeros + b, at - b)
        return at - start

    def access(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for shift, bits in self.levels:
            one, a = bits.bit(at), bits.ones(at)
            symbol |= one.astype(at.dtype) << shift
            at = np.where(one, bits.zeros + a, at - a)
        return symbol


class FMIndex:
    """Index over ``symbols``, whole numbers from 1 to below ``alphabet``; 0 is the end mark.

    Every ``sample``-th text position is stored; the others are found by walking back.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, sample: int = 8) -> None:
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(text)
        self.bwt = WaveletMatrix(text[order - 1], alphabet)
        self.below = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])
        sampled = order % sample == 0
        self.sampled, self.positions = BitRank(sampled), order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end place, in suffix order, of the suffixes that begin with each phrase.

        ``phrases`` has a row for each phrase, aligned to the right; ``lengths`` says how
        many symbols of the row count.
        """
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.below[-1])
        width = phrases.shape[1] if len(phrases) else 0
        live = np.arange(len(phrases))
        for step in range(width):
            live = live[(lengths[live] > step) & (low[live] < high[live])]
            symbol = phrases[live, width - 1 - step].astype(np.int64)
            low[live] = self.below[symbol] + self.bwt.rank(symbol, low[live])
            high[live] = self.below[symbol] + self.bwt.rank(symbol, high[live])
        return low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes at ``places`` of the suffix order."""
        places, steps = places.copy(), np.zeros(len(places), dtype=np.int64)
        live = np.flatnonzero(~self.sampled.bit(places))
        while len(live):
            symbol = self.bwt.access(places[live])
            places[live] = self.below[symbol] + self.bwt.rank(symbol, places[live])
            steps[live] += 1
            live = live[~self.sampled.bit(places[live])]
        return self.positions[self.sampled.ones(places)] + steps
