"""An FM-index over a sequence of symbols, held in numpy arrays."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling."""
    n, step = len(text), 1
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    while True:
        behind = np.zeros(n, dtype=np.int64)
        behind[:-step] = rank[step:] + 1
        key = rank * (n + 1) + behind
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        step *= 2
        if step >= n or rank[order[-1]] == n - 1:
            return order


class WaveletTree:
    """Counts and reads symbols of a sequence, one level of bits at a time."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before position ``end``."""
        start = np.zeros_like(end)
        for bit, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(one, zeros[-1] + end - zeros[end], zeros[end])
        return end - start

    def read(self, at: np.ndarray) -> np.ndarray:
        """Symbols at the given positions."""
        symbol = np.zeros_like(at)
        for bit, zeros in self.levels:
            one = zeros[at + 1] == zeros[at]
            symbol |= one.astype(np.int64) << bit
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
        return symbol


class PhraseIndex:
    """Finds phrases by backward search; every ``sample``-th text position is kept to locate them."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.append(text + 1, 0)  # one end mark, smaller than all symbols
        suffixes = suffix_array(text)
        self.size = len(text)
        self.tree = WaveletTree(text[suffixes - 1])
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])  # rows of all smaller symbols
        self.sampled = suffixes % sample == 0
        self.sampled_before = np.cumsum(self.sampled) - self.sampled
        self.positions = suffixes[self.sampled]

    def find(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences as (phrase number, text position); row ``i`` of ``phrases`` has ``sizes[i]`` symbols."""
        phrases = phrases + 1
        number = np.flatnonzero(phrases.max(axis=1, initial=0) < len(self.before) - 1)
        low, high = np.zeros(len(number), dtype=np.int64), np.full(len(number), self.size)
        found = []
        for done in range(int(sizes.max(initial=0)) + 1):
            ended = sizes[number] == done
            found.append((number[ended], low[ended], high[ended]))
            number, low, high = number[~ended], low[~ended], high[~ended]
            symbol = phrases[number, sizes[number] - 1 - done]
            low, high = (self.before[symbol] + self.tree.rank(symbol, x) for x in (low, high))
            there = low < high
            number, low, high = number[there], low[there], high[there]
        number, low, high = (np.concatenate(x) for x in zip(*found))
        counts = high - low
        rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.repeat(number, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Step back through the text until a kept position is met."""
        out = np.zeros(len(rows), dtype=np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            hit = self.sampled[rows]
            out[open_[hit]] = self.positions[self.sampled_before[rows[hit]]] + steps
            open_, rows = open_[~hit], rows[~hit]
            symbol = self.tree.read(rows)
            rows = self.before[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return out
