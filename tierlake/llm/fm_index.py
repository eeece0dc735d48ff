"""A full-text index of word ids: backward search through wavelet ranks and sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    rank, size = np.unique(symbols, return_inverse=True)[1].astype(np.int64), len(symbols)
    step = 1
    while True:
        after = np.full(size, -1, np.int64)
        after[:-step or None] = rank[step:]
        key = rank * (size + 1) + after + 1
        order = np.argsort(key, kind="stable")
        fresh = np.empty(size, np.int64)
        fresh[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
        if fresh[order[-1]] == size - 1 or step >= size:
            return order
        rank, step = fresh, step * 2


class FMIndex:
    """Finds all places of many phrases in one sequence of non-negative ids (0 parts passages)."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.concatenate([symbols + 1, [0]])  # 0 stands only at the end, below all others
        order = suffix_order(symbols)
        self.size = len(symbols)
        before = symbols[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels = []
        rest = before
        for shift in reversed(range(max(1, int(symbols.max()).bit_length()))):
            bit = (rest >> shift) & 1
            ones = np.concatenate([[0], np.cumsum(bit)])
            self.levels.append((shift, ones, self.size - int(ones[-1])))
            rest = np.concatenate([rest[bit == 0], rest[bit == 1]])
        self.before = before
        self.sampled = order % SAMPLE_EVERY == 0
        self.samples = order[self.sampled]
        self.sample_rank = np.cumsum(self.sampled) - 1

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place of the transformed sequence."""
        first = np.zeros_like(place)
        for shift, ones, zeros in self.levels:
            up = (symbol >> shift) & 1 == 1
            first = np.where(up, zeros + ones[first], first - ones[first])
            place = np.where(up, zeros + ones[place], place - ones[place])
        return place - first

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrases (rows of equal length) occur: phrase numbers and start positions."""
        live = np.flatnonzero(phrases.max(axis=1, initial=0) + 1 < len(self.smaller) - 1)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), self.size)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[live, column].astype(np.int64) + 1
            low = self.smaller[symbol] + self.rank(symbol, low)
            high = self.smaller[symbol] + self.rank(symbol, high)
            live, low, high = (x[low < high] for x in (live, low, high))
        counts = high - low
        rows = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
        return np.repeat(live, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows of the sorted suffixes, by walking back to a sampled one."""
        steps, open_ = np.zeros(len(rows), np.int64), np.flatnonzero(~self.sampled[rows])
        rows = rows.copy()
        while len(open_):
            symbol = self.before[rows[open_]]
            rows[open_] = self.smaller[symbol] + self.rank(symbol, rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.samples[self.sample_rank[rows]] + steps
