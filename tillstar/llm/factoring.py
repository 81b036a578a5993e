"""Relative Lempel-Ziv (RLZ) factorization of a document against its reference blocks, on integer-encoded words."""

from collections.abc import Iterator

import numpy as np

from tillstar.llm.ragged import Ragged, concat_ranges


class ReferenceIndex:
    """Reference blocks indexed by window hash. Matches are verified word by word, so hash collisions are harmless."""

    def __init__(self, blocks: Ragged, window_hashes: np.ndarray, window_size: int):
        self.words = blocks.values
        self.width = window_size
        window_counts = np.maximum(blocks.lengths - window_size + 1, 0)
        positions = concat_ranges(blocks.starts, window_counts)
        block_ends = np.repeat(blocks.offsets[1:], window_counts)
        order = np.argsort(window_hashes, kind="stable")
        self.hashes = window_hashes[order]
        self.places = positions[order]
        self.room = (block_ends - positions)[order]

    def factors(
        self, words: np.ndarray, window_hashes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) of each factor that is at least one window long, in order.

        The factors cover every window that also occurs in the reference. A greedy parse resumes after the longest
        match and would miss windows that straddle that boundary. Those windows are therefore checked too, from right
        to left, so a factor may overlap the previous one.
        """
        if not len(self.hashes):
            return
        nearest_hashes = self.hashes.take(
            np.searchsorted(self.hashes, window_hashes), mode="clip"
        )
        seeds = np.flatnonzero(nearest_hashes == window_hashes)
        seed_idx = end = 0
        while seed_idx < len(seeds):
            stop_idx = max(int(np.searchsorted(seeds, end, "right")), seed_idx + 1)
            for start in seeds[seed_idx:stop_idx][::-1].tolist():
                length = self._longest_match(words[start:], window_hashes[start])
                if length >= self.width:
                    end = start + length
                    yield start, end
                    break
            seed_idx = max(
                stop_idx, int(np.searchsorted(seeds, end - self.width, "right"))
            )

    def _longest_match(self, words: np.ndarray, seed_hash: np.uint64) -> int:
        candidates = slice(
            self.hashes.searchsorted(seed_hash),
            self.hashes.searchsorted(seed_hash, "right"),
        )
        max_lengths = self.room[candidates]
        lookahead = words[: max_lengths.max()]
        is_match = (
            self.words.take(
                self.places[candidates, None] + np.arange(len(lookahead)), mode="clip"
            )
            == lookahead
        )
        return int(
            np.minimum(
                np.logical_and.accumulate(is_match, axis=1).sum(axis=1), max_lengths
            ).max()
        )


def merge_spans(factors: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping factors into spans."""
    spans: list[tuple[int, int]] = []
    for start, end in factors:
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans
