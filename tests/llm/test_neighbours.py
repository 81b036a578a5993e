import math

import numpy as np
import pytest

from tests.support.compare import assert_same_rows
from tillstar.llm import neighbours
from tillstar.llm.neighbours import QuantisedBlock, nearest_neighbours


def table(spark, rows):
    rows = [(vec_id, vector, "extra", "extra") for vec_id, vector in rows]
    return spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, score string, dimension string"
    )


def brute_force_neighbours(queries, corpus, k):
    for query_id, query in queries:
        cosines = [
            (
                math.sumprod(query, vector) / math.hypot(*query) / math.hypot(*vector),
                vec_id,
            )
            for vec_id, vector in corpus
        ]
        top_k = sorted(
            (-score, vec_id) for score, vec_id in cosines if vec_id != query_id
        )[:k]
        for rank, (negated_score, vec_id) in enumerate(top_k, 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -negated_score,
            }


@pytest.mark.parametrize("dimension", [1, 3, 64, 1500])
def test_exact_cosine_is_within_quantisation_bounds(dimension):
    vectors = np.random.default_rng(dimension).standard_cauchy((200, dimension))
    block = QuantisedBlock(np.arange(200), vectors)
    lower, upper = block.cosine_bounds(slice(None), block, slice(None))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert block.codes.dtype == np.int8
    assert (lower <= unit_vectors @ unit_vectors.T).all() and (
        unit_vectors @ unit_vectors.T <= upper
    ).all()


@pytest.mark.parametrize("block_values", [500, neighbours.BLOCK_VALUES])
def test_full_recall_with_near_and_exact_duplicates(spark, monkeypatch, block_values):
    monkeypatch.setattr(neighbours, "PATCH_QUERIES", 16)
    monkeypatch.setattr(neighbours, "PATCH_VECTORS", 20)
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    vectors = [
        *rng.normal(size=(400, 16)),
        *(centre + rng.normal(0, 0.003, (300, 16))),
        *[-centre] * 300,
    ]
    corpus = list(enumerate(rng.permutation(vectors).tolist()))
    neighbours_df = nearest_neighbours(
        table(spark, corpus[::12]), table(spark, corpus), 5, block_values
    )
    assert_same_rows(neighbours_df, brute_force_neighbours(corpus[::12], corpus, 5))


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (2, [3e200, 4e200]),
        (3, [0.0, 1e-200]),
        (3, [-1.0, 0.0]),
    ]
    vectors_df = table(
        spark,
        [
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 0.0]),
            (4, [1.0, 0.0, 0.0]),
            *valid_rows,
        ],
    )
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, 0.0),
        (2, 1, 3, 0.8),
        (2, 2, 1, 0.6),
        (3, 1, 2, 0.8),
        (3, 2, 1, 0.0),
    ]
    neighbours_df = nearest_neighbours(vectors_df, vectors_df, 5)
    assert_same_rows(
        neighbours_df, (dict(zip(neighbours_df.columns, row)) for row in expected)
    )


def test_empty_queries_or_corpus_return_no_neighbours(spark):
    non_empty_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    assert (
        nearest_neighbours(non_empty_df, empty_df, 5).collect()
        == nearest_neighbours(empty_df, non_empty_df, 5).collect()
        == []
    )
