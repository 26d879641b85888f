"""A run-length grammar over long symbol sequences, built by recompression, and common extensions found on it.

Two kinds of levels alternate.  In the first, each stretch of one repeated
symbol becomes a single symbol; in the second, so does each pair whose left
symbol has one side of a coin and whose right symbol has the other.  Equal
stretches are cut alike except at their ends, so a comparison climbs the
levels as long as both places agree and comes down again where they part.
All places are compared together, level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from storepulse.llm.text import mixed


@dataclass
class Level:
    symbols: np.ndarray
    #: The symbol of the next level that each symbol goes into.
    parents: np.ndarray
    #: Equal symbols from each place on, itself included, and up to it.
    ahead: np.ndarray
    behind: np.ndarray
    #: Where each symbol of the next level begins here; one more entry than there are.
    starts: np.ndarray


def repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the equal symbols from there on and up to there."""
    edges = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1], True])
    lengths = np.diff(edges)
    places = np.arange(len(symbols))
    return np.repeat(edges[1:], lengths) - places, places - np.repeat(edges[:-1], lengths) + 1


def renamed(symbols: np.ndarray, starts: np.ndarray, changed: np.ndarray, second: np.ndarray, fresh: int) -> tuple[np.ndarray, int]:
    """The next level's symbols: the first of each stretch, or where ``changed`` a new one for it and ``second`` together."""
    out = symbols[starts].copy()
    _, names = np.unique(out[changed] << 32 | second[changed], return_inverse=True)
    out[changed] = names + fresh
    return out, fresh + (int(names.max()) + 1 if len(names) else 0)


class Grammar:
    """Levels over the texts' symbols (codes from 0 on), with a separator of its own before and after each text."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray):
        counts = np.diff(offsets)
        #: Places of each text's first symbol.
        self.first = offsets[:-1] + np.arange(1, len(counts) + 1)
        symbols = np.zeros(len(codes) + len(counts) + 1, np.int64)
        held = np.ones(len(symbols), bool)
        held[np.r_[0, self.first + counts]] = False
        separators = len(counts) + 1
        symbols[held] = codes.astype(np.int64) + separators
        symbols[~held] = np.arange(separators)
        self.levels: list[Level] = []
        fresh, turn = int(symbols.max()) + 1, 0
        while True:
            ahead, behind = repeats(symbols)
            if turn % 2 == 0:
                starts = np.flatnonzero(behind == 1)
                second = ahead[starts]
                changed = second > 1
            else:
                coin = (mixed(symbols + (turn << 40)) & np.uint64(1)).astype(bool)
                inner = symbols >= separators
                left = np.r_[inner[:-1] & inner[1:] & coin[:-1] & ~coin[1:], False]
                starts = np.flatnonzero(~np.r_[False, left[:-1]])
                changed = left[starts]
                second = np.r_[symbols, 0][starts + 1]
            self.levels.append(Level(symbols, np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(symbols)])), ahead, behind, np.r_[starts, len(symbols)]))
            # Texts of a few symbols each are compared symbol by symbol.
            if len(symbols) <= 4 * separators:
                break
            symbols, fresh = renamed(symbols, starts, changed, second, fresh)
            turn += 1

    def extension(self, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
        """How many symbols agree from the places ``a`` and ``b`` on, or with ``forward`` false, up to them."""
        step = 1 if forward else -1
        parted = []
        query, x, y = np.arange(len(a)), a, b
        for number, level in enumerate(self.levels):
            top = number == len(self.levels) - 1
            stops, climbs = [], []
            while len(query):
                same = level.symbols[x] == level.symbols[y]
                stops.append((query[~same], x[~same], y[~same]))
                query, x, y = query[same], x[same], y[same]
                if not top:
                    ready = self.at_edge(level, x, forward) & self.at_edge(level, y, forward)
                    climbs.append((query[ready], level.parents[x[ready]], level.parents[y[ready]]))
                    query, x, y = query[~ready], x[~ready], y[~ready]
                x, y = self.moved(level, x, y, forward)
            parted.append(merged(stops))
            query, x, y = merged(climbs)
        query = x = y = np.zeros(0, np.int64)
        for number in reversed(range(len(self.levels))):
            level = self.levels[number]
            if number < len(self.levels) - 1:
                x, y = (level.starts[p] if forward else level.starts[p + 1] - 1 for p in (x, y))
                moving = np.arange(len(x))
                while len(moving):
                    moving = moving[level.symbols[x[moving]] == level.symbols[y[moving]]]
                    x[moving], y[moving] = self.moved(level, x[moving], y[moving], forward)
            query, x, y = merged([(query, x, y), parted[number]])
        found = np.zeros(len(a), np.int64)
        found[query] = (x - a[query]) * step
        return found

    @staticmethod
    def at_edge(level: Level, places: np.ndarray, forward: bool) -> np.ndarray:
        """Whether a symbol of the next level begins at each place, or with ``forward`` false, ends there."""
        parents = level.parents[places]
        return places == (level.starts[parents] if forward else level.starts[parents + 1] - 1)

    @staticmethod
    def moved(level: Level, x: np.ndarray, y: np.ndarray, forward: bool) -> tuple[np.ndarray, np.ndarray]:
        """Both places after as many equal symbols as both have before them."""
        if forward:
            by = np.minimum(level.ahead[x], level.ahead[y])
            return x + by, y + by
        by = np.minimum(level.behind[x], level.behind[y])
        return x - by, y - by


def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    if not parts:
        return tuple(np.zeros(0, np.int64) for _ in range(3))
    return tuple(np.concatenate(x) for x in zip(*parts))
