"""Multiway number partitioning using the Karmarkar-Karp largest differencing method.

A *partial partition* is a list of non-empty bins sorted by ascending load. Each item starts in its
own partial partition. The two with the largest load spread are merged repeatedly, pairing the
heaviest bin of one with the lightest of the other so that their imbalances cancel.
"""

import heapq
from bisect import insort
from collections.abc import Sequence
from operator import itemgetter

# A bin's total load and the indices of its items.
Bin = tuple[int, list[int]]

_BIN_LOAD = itemgetter(0)


def partition(sizes: Sequence[int], num_bins: int) -> list[Bin]:
    """Partition items into at most ``num_bins`` balanced bins, sorted by ascending load."""
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, max_spread_bins = heapq.heappop(heap)
        bins = _merge(max_spread_bins, heap[0][2], num_bins)
        min_load = bins[0][0] if len(bins) == num_bins else 0
        heapq.heapreplace(heap, (min_load - bins[-1][0], tiebreaker, bins))
    return heap[0][2] if heap else []


def fit(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items into bins, raising the bin count from its lower bound until none overflows."""
    if max(sizes, default=0) > capacity:
        raise ValueError(f"an item is larger than the capacity of {capacity}")
    num_bins = -(-sum(sizes) // capacity)
    while True:
        bins = partition(sizes, num_bins)
        excess = sum(load - capacity for load, _ in bins if load > capacity)
        if not excess:
            return bins
        num_bins += -(-excess // capacity)


def _merge(left: list[Bin], right: list[Bin], num_bins: int) -> list[Bin]:
    """Merge two partial partitions by pairing their bins in opposite load order.

    The heaviest bins on each side are paired with the other side's implicit empty bins.
    """
    if len(left) < len(right):
        left, right = right, left
    num_pairs = max(len(left) + len(right) - num_bins, 0)
    pairs = zip(left[:num_pairs], reversed(right[:num_pairs]), strict=True)
    new_bins = [(a[0] + b[0], a[1] + b[1]) for a, b in pairs] + right[num_pairs:]
    del left[:num_pairs]
    for new_bin in new_bins:
        insort(left, new_bin, key=_BIN_LOAD)
    return left
