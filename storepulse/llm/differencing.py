"""Splitting sizes into parts of nearly equal sums by the differencing method of Karmarkar and Karp."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np


def differenced(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part, from 0 on, of each size.

    Every size begins as a partition of its own, with one filled part.  The two
    partitions whose greatest and least parts lie furthest apart are combined,
    the greatest part of one with the least of the other, until one is left.
    Equal spreads follow the order of ``sizes``.  Parts are numbered by falling sum.
    """
    count = len(sizes)
    if not count:
        return np.zeros(0, np.int64)
    empty = [0] * (parts - 1)
    heap = [(-int(size), at, [int(size), *empty]) for at, size in enumerate(sizes)]
    heapify(heap)
    places = range(parts)
    joined = []
    for number in range(count, 2 * count - 1):
        _, one, sums = heappop(heap)
        _, other, others = heappop(heap)
        total = [x + y for x, y in zip(sums, reversed(others))]
        order = sorted(places, key=total.__getitem__, reverse=True)
        sums = [total[x] for x in order]
        joined.append((one, other, order))
        heappush(heap, (sums[-1] - sums[0], number, sums))

    # From the last partition back to the sizes: the final part of each of a partition's parts.
    final: list = [None] * (2 * count - 1)
    final[-1] = list(places)
    for number in reversed(range(count, 2 * count - 1)):
        one, other, order = joined[number - count]
        own = [0] * parts
        for place, part in zip(order, final[number]):
            own[place] = part
        final[one], final[other], final[number] = own, own[::-1], None
    return np.array([x[0] for x in final[:count]])
