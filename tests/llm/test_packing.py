import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    sorted_rows,
    create_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support.compare import stored_rows
from tillstar.llm import queries
from tillstar.llm.bins import best_fit_decreasing, bin_load, improve, pack
from tillstar.llm.packing import pack_documents, build_training_sequences


def expected_pieces(rows, tokenize, capacity):
    """Yield (doc_id, piece, start, length, tokens), splitting each document backwards from its end."""
    for doc_id, text in rows:
        ids = [*tokenize(text), 0]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def validate_sequences(pieces, capacity) -> dict:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for parts in sequences.values():
        *offsets, total = accumulate((part.length for part in parts), initial=0)
        assert [part.offset for part in parts] == offsets
        assert total <= capacity
    return sequences


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=60))
def test_pack_assigns_each_item_to_one_bin_within_capacity(lengths):
    bins = pack(lengths, 40)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < bin_load(items, lengths) <= 40 for items in bins)
    assert len(bins) <= len(best_fit_decreasing(lengths, 40))


@pytest.mark.parametrize(
    "lengths, bins",
    [
        pytest.param([6, 7, 4, 3], [[0], [1], [2, 3]], id="moves"),
        pytest.param([4, 4, 3, 3, 3, 3], [[0, 1], [2, 3, 4], [5]], id="two-for-one"),
        pytest.param([5, 4, 5, 2, 2, 2], [[0, 1], [2, 3, 4], [5]], id="one-for-one"),
    ],
)
def test_moves_and_swaps_eliminate_a_bin(lengths, bins):
    assert [bin_load(items, lengths) for items in improve(bins, lengths, 10)] == [
        10,
        10,
    ]


def test_local_search_outperforms_best_fit_on_medium_lengths():
    lengths = random.Random(1).choices(range(400, 1000), k=1500)
    assert len(pack(lengths, 2048)) < 0.99 * len(best_fit_decreasing(lengths, 2048))


def test_no_improving_swap_remains_among_many_underfull_bins():
    lengths = random.Random(1).choices(range(500, 1100), k=900)
    bins = pack(lengths, 2048)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert len(bins) > math.ceil(sum(lengths) / 2048)

    def get_swap_candidates(items):
        return [
            (count, bin_load(subset, lengths))
            for count in range(3)
            for subset in combinations(items, count)
        ]

    underfull = [
        (load, get_swap_candidates(items))
        for items in bins
        if (load := bin_load(items, lengths)) < 2048
    ]
    for (source_load, source_candidates), (
        target_load,
        target_candidates,
    ) in permutations(underfull, 2):
        deltas = [
            sent - received
            for (m, sent), (n, received) in product(
                source_candidates, target_candidates
            )
            if m + n <= 3 and sent > received
        ]
        assert not any(source_load < target_load + delta <= 2048 for delta in deltas)


def test_edge_case_rows_are_packed_losslessly_across_many_pools(
    spark, as_on_a_cluster, tokenize
):
    boundary_rows = [(900, " a" * 63), (901, " a" * 64), (902, " a" * 127)]
    rows = [
        *edge_case_rows(),
        *boundary_rows,
        *((100 + n, random_text(n, n % 37)) for n in range(600)),
    ]
    packed_df = pack_documents(
        create_documents_df(spark, rows, "length", "offset"),
        capacity=64,
        pool_pieces=48,
    )
    pieces = packed_df.collect()
    assert sorted_rows(piece[:5] for piece in pieces) == sorted_rows(
        expected_pieces(rows, tokenize, 64)
    )

    sequences = validate_sequences(pieces, 64).values()
    expected = [
        (b"".join(part.tokens for part in parts), [part.doc_id for part in parts])
        for parts in sequences
    ]
    assert sorted_rows(
        build_training_sequences(packed_df).select("tokens", "doc_ids").collect()
    ) == sorted_rows(expected)


def test_packing_is_independent_of_row_order(spark, as_on_a_cluster):
    rows = [(n, random_text(n % 7, 5 + n % 3)) for n in range(200)]
    forward_df, reversed_df = (
        pack_documents(create_documents_df(spark, ordered_rows), capacity=64)
        for ordered_rows in (rows, rows[::-1])
    )
    assert sorted_rows(forward_df.collect()) == sorted_rows(reversed_df.collect())


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []


def test_sequence_count_is_near_lower_bound_on_sample_data(spark, sample_dir, tokenize):
    rows = [
        (row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")
    ]
    expected = [
        (*metadata, zlib.crc32(tokens))
        for *metadata, tokens in expected_pieces(rows, tokenize, 2048)
    ]
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted_rows(piece[:5] for piece in pieces) == sorted_rows(expected)
    assert (
        len(validate_sequences(pieces, 2048))
        <= math.ceil(sum(piece.length for piece in pieces) / 2048) + 2
    )
