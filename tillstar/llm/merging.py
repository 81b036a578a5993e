"""Vectorized BPE merging.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges the lowest-ranked
pair of every sequence at once, and sequences with no remaining merges are dropped from the active set.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillstar.llm.pretokens import pretoken_bounds
from tillstar.llm.ragged import Ragged, lengths_to_offsets
from tillstar.llm.vocabulary import NO_MERGE, Vocabulary

# Vectorized merging takes up to one iteration per symbol, so longer sequences use an equivalent heap-based merge.
MAX_VECTORIZED_LENGTH = 2048


def count_tokens_batch(texts: Ragged, vocabulary: Vocabulary) -> np.ndarray:
    """Count the tokens in each UTF-8 text by summing the merged lengths of its pre-tokens."""
    pretokens, text_offsets = _pretokenize(texts, vocabulary)
    merged, inverse = _merge_distinct(pretokens, vocabulary)
    return Ragged(merged.lengths[inverse], text_offsets).reduce(np.add)


def encode_batch(texts: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Encode each UTF-8 text as token ids."""
    pretokens, text_offsets = _pretokenize(texts, vocabulary)
    token_ids = encode_pretokens(pretokens, vocabulary)
    return Ragged(token_ids.values, token_ids.offsets[text_offsets])


def encode_pretokens(pretokens: Ragged, vocabulary: Vocabulary) -> Ragged:
    merged, inverse = _merge_distinct(pretokens, vocabulary)
    return merged.take(inverse)


def _pretokenize(texts: Ragged, vocabulary: Vocabulary) -> tuple[Ragged, np.ndarray]:
    """Return all pre-tokens and each text's offset into them."""
    bounds = np.flatnonzero(pretoken_bounds(texts, vocabulary.added_ids))
    return Ragged(texts.values, bounds), np.searchsorted(bounds, texts.offsets)


def _merge_distinct(
    pretokens: Ragged, vocabulary: Vocabulary
) -> tuple[Ragged, np.ndarray]:
    """Return the token ids of the deduplicated pre-tokens and each input pre-token's index into them."""
    encoded = pretokens.to_binary().dictionary_encode()
    distinct = Ragged.of_bytes(encoded.dictionary)
    symbols = distinct.holding(vocabulary.byte_ids[distinct.values])

    is_added = pc.is_in(
        encoded.dictionary, pa.array(list(vocabulary.added_ids), pa.binary())
    )
    overrides = {
        row: [vocabulary.added_ids[distinct[row].tobytes()]]
        for row in pc.indices_nonzero(is_added).to_pylist()
    }
    for row in np.flatnonzero(symbols.lengths > MAX_VECTORIZED_LENGTH).tolist():
        overrides.setdefault(row, _merge_from_heap(symbols[row], vocabulary))
    symbols = symbols.replacing(
        np.array(list(overrides)), Ragged.of_arrays(list(overrides.values()), np.int32)
    )
    return _merge_vectorized(symbols, vocabulary), encoded.indices.to_numpy()


def _merge_vectorized(sequences: Ragged, vocabulary: Vocabulary) -> Ragged:
    symbols = sequences.values.copy()
    output_mask = np.ones(len(symbols), bool)
    # Track the remaining symbols of unfinished sequences, and the rank of the pair starting at each one.
    active = np.arange(len(symbols), dtype=np.int32)
    offsets = sequences.offsets
    ranks = vocabulary.ranks(symbols, np.roll(symbols, -1))
    while len(active):
        ranks[offsets[1:] - 1] = NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        target_ranks = np.repeat(min_ranks, np.diff(offsets))
        active_mask = target_ranks != NO_MERGE
        left = _drop_overlapping_pairs(
            np.flatnonzero((ranks == target_ranks) & active_mask)
        )

        symbols[active[left]] = vocabulary.merge_results[ranks[left]]
        output_mask[active[left + 1]] = active_mask[left + 1] = False
        is_merged = np.zeros(len(active), bool)
        is_merged[left] = True

        offsets = lengths_to_offsets(
            np.add.reduceat(active_mask, offsets[:-1], dtype=np.int32)[
                min_ranks != NO_MERGE
            ]
        )
        remaining = np.flatnonzero(active_mask)
        active = active[remaining]
        ranks = ranks[remaining]
        is_merged = is_merged[remaining]
        stale = np.flatnonzero(is_merged[:-1] | is_merged[1:])
        ranks[stale] = vocabulary.ranks(
            symbols[active[stale]], symbols[active[stale + 1]]
        )
    return sequences.holding(symbols).where(output_mask)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of consecutive start positions (as in "aaaa")."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _merge_from_heap(sequence: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    tombstone = -1
    symbols = [*sequence.tolist(), tombstone]
    prev_pos = list(range(-1, len(sequence)))
    next_pos = list(range(1, len(sequence) + 2))

    def get_rank(pos: int) -> int | None:
        pair = (
            tombstone
            if symbols[pos] == tombstone
            else symbols[pos] << 32 | symbols[next_pos[pos]]
        )
        return (
            vocabulary.merge_pairs.get_loc(pair)
            if pair in vocabulary.merge_pairs
            else None
        )

    heap = sorted(
        (rank, pos)
        for pos in range(len(sequence))
        if (rank := get_rank(pos)) is not None
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if get_rank(pos) == rank:
            symbols[pos], symbols[next_pos[pos]] = (
                int(vocabulary.merge_results[rank]),
                tombstone,
            )
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for neighbour in (prev_pos[pos], pos):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
    return [symbol for symbol in symbols if symbol != tombstone]
