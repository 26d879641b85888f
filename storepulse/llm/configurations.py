"""Bin packing over a length histogram by its configuration linear program.

A configuration is a set of lengths that fits one bin.  The linear program
asks for the fewest bins whose configurations together hold every length as
often as it occurs.  Multiplicative weights solve it: a length's price falls
with the share of it that is already held, and a knapsack over the prices
finds the next configuration.  The solution is then rounded down to whole
bins, and what remains goes where it fits best.

The work depends on the number of distinct lengths, not on that of items.
"""

from __future__ import annotations

import numpy as np

#: Rounds of pricing.
ROUNDS = 40
#: How strongly a length's price falls with the share of it that is held.  The next rate is tried where one leaves room to spare.
RATES = (2.0, 0.0)
SPARE = 1.002
#: A configuration gets bins for this share of what its scarcest length still needs.
STRIDE = 0.5


def dearest_sets(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> list[int]:
    """For each room up to ``capacity``, the item to take next in the dearest set that fits; -1 where none fits.

    Items are places in ``lengths``, which ascend.
    """
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    usable = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        fitting = usable[room]
        totals = best[room - lengths[:fitting]] + prices[:fitting]
        choice[room] = at = totals.argmax()
        best[room] = totals[at]
    return choice.tolist()


def solve(lengths: np.ndarray, needed: np.ndarray, capacity: int, rate: float) -> dict[tuple[int, ...], float]:
    """An approximate solution of the linear program: bins for each configuration, given by its places in ``lengths``.

    Each knapsack prices one configuration for every length, the dearest that contains it.
    """
    sizes = lengths.tolist()
    open_need = needed.astype(float).tolist()
    solution: dict[tuple[int, ...], float] = {}
    for _ in range(ROUNDS):
        prices = lengths * np.exp(rate * (np.array(open_need) / needed - 1))
        choice = dearest_sets(lengths, prices, capacity)
        # Short lengths fill up bins of longer ones before they get bins of their own.
        longest = max((size for size, need in zip(sizes, open_need) if need >= 1), default=0)
        for first in range(len(sizes) - 1, -1, -1):
            if sizes[first] * 2 < longest:
                break
            items, room = [first], capacity - sizes[first]
            while choice[room] >= 0:
                items.append(choice[room])
                room -= sizes[choice[room]]
            bins = STRIDE * min(open_need[i] / items.count(i) for i in set(items))
            if bins > 0:
                key = tuple(sorted(items))
                solution[key] = solution.get(key, 0.0) + bins
                for i in items:
                    open_need[i] -= bins
    return solution


def pack_histogram(lengths: np.ndarray, needed: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Pack items of ascending ``lengths``, ``needed`` of each, into few bins.

    Returns pairs of one bin's lengths and the number of such bins.  No length
    exceeds ``capacity`` or is below 1.
    """
    if not len(lengths):
        return []
    least = float((lengths * needed).sum()) / capacity
    fewest: dict[tuple[int, ...], int] = {}
    for rate in RATES:
        packed = rounded(lengths, needed, capacity, solve(lengths, needed, capacity, rate))
        if not fewest or sum(packed.values()) < sum(fewest.values()):
            fewest = packed
        if sum(fewest.values()) <= SPARE * least + 1:
            break
    return [(list(contents), bins) for contents, bins in fewest.items()]


def rounded(lengths: np.ndarray, needed: np.ndarray, capacity: int, solution: dict[tuple[int, ...], float]) -> dict[tuple[int, ...], int]:
    """Whole bins of the solution, and the items that they leave where they fit best."""
    left = needed.astype(np.int64).copy()
    packed: dict[tuple[int, ...], int] = {}
    for items, bins in solution.items():
        if bins >= 1:
            np.subtract.at(left, list(items), int(bins))
            packed[tuple(lengths[list(items)].tolist())] = int(bins)
    place_best_fit(lengths, left, capacity, packed)
    return packed


def place_best_fit(lengths: np.ndarray, left: np.ndarray, capacity: int, packed: dict[tuple[int, ...], int]) -> None:
    """Put the items ``left``, longest first, where the least room remains; bins with equal contents move together."""
    by_room: list[dict[tuple[int, ...], int]] = [{} for _ in range(capacity + 1)]
    in_use = np.zeros(capacity + 1, bool)

    def add(room: int, contents: tuple[int, ...], bins: int) -> None:
        by_room[room][contents] = by_room[room].get(contents, 0) + bins
        in_use[room] = True

    for contents, bins in packed.items():
        add(capacity - sum(contents), contents, bins)
    for length, count in zip(lengths[::-1].tolist(), left[::-1].tolist()):
        while count:
            room = length + int(in_use[length:].argmax())
            if not in_use[room]:
                each = min(capacity // length, count)
                add(capacity - each * length, (length,) * each, count // each)
                count %= each
                continue
            contents, bins = by_room[room].popitem()
            used = min(bins, count)
            if bins > used:
                by_room[room][contents] = bins - used
            in_use[room] = bool(by_room[room])
            add(room - length, (*contents, length), used)
            count -= used
    packed.clear()
    for same in by_room:
        packed.update(same)
