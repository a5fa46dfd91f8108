"""A compressed full-text index of word sequences, searched backwards for many patterns at once.

The sequences are sorted by what follows each word; the words before these
sorted places (the Burrows-Wheeler transform) are kept as a wavelet matrix: one
row of bits for each binary digit of a word number, with a count for every 64
bits.  Each step of a search puts one more word in front of the patterns and
narrows the range of sorted places that start with them.
"""

from __future__ import annotations

import numpy as np


def sorted_places(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the ``depth`` symbols from each on; ends count as lowest."""
    ranks = symbols.astype(np.int64)
    reach = 1
    while True:
        following = np.zeros(len(ranks), np.int64)
        following[:-reach] = ranks[reach:] + 1
        keys = ranks * (int(ranks.max(initial=0)) + 2) + following
        order = np.argsort(keys, kind="stable")
        reach *= 2
        if reach >= depth:
            return order
        steps = np.concatenate([[0], np.cumsum(np.diff(keys[order]) != 0)])
        ranks = np.empty_like(ranks)
        ranks[order] = steps


class WaveletMatrix:
    """Counts, for any symbol and place, how often the symbol occurs before the place."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            packed = np.zeros(len(symbols) // 64 + 1, np.uint64)
            packed.view(np.uint8)[:(len(symbols) + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int32)]).astype(np.int32)
            self.levels.append((bit, packed, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.starts = self._follow(np.arange(1 << bits), np.zeros(1 << bits, np.int64)) if bits else np.zeros(1, np.int64)

    def _follow(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            block = places >> 6
            mask = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[block] + np.bitwise_count(packed[block] & mask)
            places = np.where((symbols >> bit) & 1 == 1, zeros + ones, places - ones)
        return places

    def counts(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol before the place beside it."""
        return self._follow(symbols, places) - self.starts[symbols]


class FMIndex:
    """Index of a symbol sequence for patterns of up to ``depth`` symbols.  Symbol 0 separates texts."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.places = sorted_places(symbols, depth)
        self.matrix = WaveletMatrix(symbols[self.places - 1], int(symbols.max(initial=0)).bit_length())
        self.below = np.concatenate([[0], np.cumsum(np.bincount(symbols))])

    def ranges(self, symbols: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Search for the ``length`` symbols before each end, taken from ``symbols``.

        Returns the range of sorted places of the matches and how many symbols
        were matched when at most one place was left; such searches stop there.
        """
        last = symbols[ends - 1]
        first, beyond = self.below[last], self.below[last + 1]
        matched = np.ones(len(ends), np.int64)
        going = np.flatnonzero(beyond - first > 1)
        for step in range(2, length + 1):
            if not len(going):
                break
            symbol = symbols[ends[going] - step]
            low = self.matrix.counts(symbol, first[going]) + self.below[symbol]
            high = self.matrix.counts(symbol, beyond[going]) + self.below[symbol]
            first[going], beyond[going], matched[going] = low, high, step
            going = going[high - low > 1]
        return first, beyond, matched
