"""Bin packing for a bounded pool of lengths: best-fit decreasing, followed by a swap-based local search.

A swap between two underfull bins is accepted if it increases the sum of their squared loads. This moves load toward
fuller bins and consolidates free space until a bin becomes empty and can be dropped.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bin = list[int]

# Underfull bins per batch in the cheap first pass. The least-loaded quarter carries over to the next batch.
NEIGHBOURHOOD_SIZE = 96


def pack(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items into bins of indices into `lengths`, sorted by descending load."""
    bins = improve(best_fit_decreasing(lengths, capacity), lengths, capacity)
    return sorted(bins, key=lambda items: -bin_load(items, lengths))


def bin_load(items: Sequence[int], lengths: Sequence[int]) -> int:
    return sum(lengths[item] for item in items)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the bin where it leaves the least free space."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        best_fit = bisect_left(open_bins, (lengths[item], 0))
        if best_fit == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = open_bins.pop(best_fit)
        bins[bin_idx].append(item)
        if free_space > lengths[item]:
            insort(open_bins, (free_space - lengths[item], bin_idx))
    return bins


def improve(bins: list[Bin], lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Swap items among all underfull bins until no swap improves the packing or the bin count hits its lower bound."""
    min_bins = -(-sum(lengths) // capacity)
    bins = _improve_nearby(bins, lengths, capacity, min_bins)
    if len(bins) <= min_bins:
        return bins
    full = [items for items in bins if bin_load(items, lengths) == capacity]
    underfull = [items for items in bins if bin_load(items, lengths) < capacity]
    return full + _Neighbourhood(underfull, lengths, capacity).search(
        min_bins - len(full)
    )


def _improve_nearby(
    bins: list[Bin], lengths: Sequence[int], capacity: int, min_bins: int
) -> list[Bin]:
    done = [items for items in bins if bin_load(items, lengths) == capacity]
    pending = [items for items in bins if bin_load(items, lengths) < capacity]
    pending.sort(key=lambda items: bin_load(items, lengths))
    carryover: list[Bin] = []
    while pending and len(done) + len(carryover) + len(pending) > min_bins:
        num_new_bins = NEIGHBOURHOOD_SIZE - len(carryover)
        repacked = _Neighbourhood(
            carryover + pending[:num_new_bins], lengths, capacity
        ).search()
        carryover = repacked[: NEIGHBOURHOOD_SIZE // 4]
        pending = pending[num_new_bins:]
        done += repacked[NEIGHBOURHOOD_SIZE // 4 :]
    return done + carryover + pending


class _Neighbourhood:
    """Local search state: a group of bins and their swap candidates (`offers`), each a subset of up to two items."""

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self.lengths = lengths
        self.capacity = capacity
        self.offers = [self._offers_of(bin_idx) for bin_idx in range(len(bins))]

    def search(self, min_bins: int = 0) -> list[Bin]:
        """Swap until reaching a local optimum or `min_bins` bins. Return the non-empty bins by ascending load."""
        improved = True
        while improved and sum(map(bool, self.bins)) > min_bins:
            improved = False
            for source_bin in sorted(
                range(len(self.bins)),
                key=lambda bin_idx: bin_load(self.bins[bin_idx], self.lengths),
            ):
                while self._make_best_exchange(source_bin):
                    improved = True
        return sorted(
            filter(None, self.bins), key=lambda items: bin_load(items, self.lengths)
        )

    def _offers_of(self, bin_idx: int) -> np.ndarray:
        """Return a bin's swap candidates. Full and empty bins have none.

        Each row holds the bin index, bin load, total item length, item count and two item indices padded with -1.
        """
        load = bin_load(self.bins[bin_idx], self.lengths)
        if load in (0, self.capacity):
            return np.empty((0, 6), np.int64)
        items_by_length = defaultdict(list)
        for item in self.bins[bin_idx]:
            items_by_length[self.lengths[item]].append(item)
        representatives = [items[0] for items in items_by_length.values()]
        equal_length_pairs = [
            items[:2] for items in items_by_length.values() if len(items) > 1
        ]
        candidates = [
            (),
            *zip(representatives),
            *combinations(representatives, 2),
            *equal_length_pairs,
        ]
        rows = [
            (bin_idx, load, bin_load(items, self.lengths), len(items), *items, -1, -1)[
                :6
            ]
            for items in candidates
        ]
        return np.array(rows, np.int64)

    def _make_best_exchange(self, source_bin: int) -> bool:
        """Apply the highest-gain move, one-for-one or two-for-one swap that reduces the load of `source_bin`."""
        source_candidates = self.offers[source_bin]
        target_candidates = np.concatenate(self.offers)
        if not len(source_candidates):
            return False
        _, source_load, source_length, source_count = source_candidates.T[:4, :, None]
        target_bins, target_load, target_length, target_count = target_candidates.T[:4]
        load_delta = source_length - target_length
        fits = (load_delta > 0) & (target_load + load_delta <= self.capacity)
        allowed = (
            fits & (target_bins != source_bin) & (source_count + target_count <= 3)
        )
        gain = np.where(
            allowed, load_delta * (target_load + load_delta - source_load), 0
        )
        row, column = np.unravel_index(gain.argmax(), gain.shape)
        if gain[row, column] <= 0:
            return False
        outgoing, incoming = (
            [item for item in candidate[4:].tolist() if item >= 0]
            for candidate in (source_candidates[row], target_candidates[column])
        )
        for bin_idx, removed, added in (
            (source_bin, outgoing, incoming),
            (int(target_bins[column]), incoming, outgoing),
        ):
            self.bins[bin_idx] = [
                item for item in self.bins[bin_idx] if item not in removed
            ] + added
            self.offers[bin_idx] = self._offers_of(bin_idx)
        return True
