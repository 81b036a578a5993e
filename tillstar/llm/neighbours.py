"""Nearest neighbour search by cosine similarity, using a block matrix join over int8-quantised vectors.

Queries and corpus are hash-partitioned into blocks of bounded size, and each pair of blocks forms a tile. Within a
tile, int8 dot products estimate each cosine with a guaranteed error bound. Only pairs that could be in a query's top k
are rescored in double precision and merged using heaps, so the result matches an exact brute-force search.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillstar.llm.ragged import run_starts
from tillstar.runtime.session import cores

# Target number of vector components per block. Each task loads one query block and one corpus block.
BLOCK_VALUES = 1 << 22
# Number of queries and corpus vectors compared at a time within a tile.
PATCH_QUERIES, PATCH_VECTORS = 256, 4096
INT8_LIMIT = 127
# Added to every error bound to cover floating-point rounding in the estimate and in the bound itself.
ROUNDING_TOLERANCE = 1e-5


def nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Find each query's `k` nearest neighbours in the corpus, using only `vec_id` and `embedding` from both inputs.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`, the cosine similarity of the original vectors. Ties go
    to the smaller id, and a query never matches its own id. Rows are skipped if the id is null, or the vector is null,
    empty or zero or has a null or non-finite component. Vectors of different dimensions are not compared. Duplicate
    ids count once, with their highest score. The result is empty if there are no queries or candidates.
    """
    queries = _filter_valid_vectors(queries)
    corpus = _filter_valid_vectors(corpus)
    query_blocks = _count_blocks(queries, block_values)
    # Each corpus block replicates all queries, so use only as many as needed to fit in memory and keep cores busy.
    min_corpus_blocks = math.ceil(2 * cores(corpus.sparkSession) / query_blocks)
    corpus_blocks = max(_count_blocks(corpus, block_values), min_corpus_blocks)

    def group_by_tile(rows: DataFrame, query_block: Column, corpus_block: Column):
        keys = {
            "dimension": size("embedding"),
            "query_block": query_block,
            "corpus_block": corpus_block,
        }
        return (
            rows.distinct()
            .select("*", *(key.alias(name) for name, key in keys.items()))
            .groupBy(*keys)
        )

    candidates = (
        group_by_tile(
            queries, _assign_block(query_blocks), _explode_block_ids(corpus_blocks)
        )
        .cogroup(
            group_by_tile(
                corpus, _explode_block_ids(query_blocks), _assign_block(corpus_blocks)
            )
        )
        .applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    vectors = rows.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    return vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )


def _count_blocks(rows: DataFrame, block_values: int) -> int:
    """Return the number of blocks needed. Counting duplicate rows avoids a shuffle and can only make blocks smaller."""
    return math.ceil(
        (rows.selectExpr("sum(size(embedding))").first()[0] or 1) / block_values
    )


def _assign_block(blocks: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(blocks)).cast("int")


def _explode_block_ids(blocks: int) -> Column:
    return explode(sequence(lit(0), lit(blocks - 1)))


class QuantisedBlock:
    """Vectors with their unit vectors quantised as int8 `codes` times `scales`, and the residual norms in `errors`."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        # Scale by a power of two to prevent overflow when squaring, without affecting the cosine.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
        )
        self.norms = np.sqrt(np.square(self.vectors).sum(axis=1))
        unit_vectors = self.vectors / self.norms[:, None]
        self.scales = (np.abs(unit_vectors).max(axis=1) / INT8_LIMIT).astype(np.float32)
        self.codes = np.rint(unit_vectors / self.scales[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.scales[:, None], axis=1
        ).astype(np.float32)

    def cosine_bounds(
        self, rows: slice, other: "QuantisedBlock", columns: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise cosines between slices of this block and `other`."""
        # Floats represent these integer products exactly, and NumPy's matrix multiplication is only fast for floats.
        exact_dtype = (
            np.float32 if self.codes.shape[1] * INT8_LIMIT**2 < 2**24 else np.float64
        )
        products = (
            self.codes[rows].astype(exact_dtype)
            @ other.codes[columns].astype(exact_dtype).T
        )
        estimates = products * self.scales[rows, None] * other.scales[columns]
        # By Cauchy-Schwarz, the dot product of unit vectors with errors e and f has an error of at most e + f + ef.
        errors = (1 + self.errors[rows, None]) * (1 + other.errors[columns]) - (
            1 - ROUNDING_TOLERANCE
        )
        return estimates - errors, estimates + errors

    def cosines(
        self, row: int, other: "QuantisedBlock", columns: np.ndarray
    ) -> np.ndarray:
        """Compute full-precision cosines, summing row by row so that identical vectors score the same in every tile."""
        return (other.vectors[columns] * self.vectors[row]).sum(axis=1) / (
            self.norms[row] * other.norms[columns]
        )


def _search_tile(query_rows: pa.Table, corpus_rows: pa.Table, k: int) -> pa.Table:
    matches = []
    if query_rows.num_rows and corpus_rows.num_rows:
        queries = QuantisedBlock(*_to_ids_and_matrix(query_rows))
        corpus = QuantisedBlock(
            *_limit_duplicate_vectors(*_to_ids_and_matrix(corpus_rows), keep=k + 1)
        )
        heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]
        for row, columns in _prune_candidates(queries, corpus, heaps, k):
            _update_top_k(
                heaps[row],
                queries.cosines(row, corpus, columns),
                corpus.ids[columns],
                k,
            )
        matches = [
            (query_id, -neg_id, score)
            for query_id, heap in zip(queries.ids, heaps)
            for score, neg_id in heap
        ]
    matches = np.array(
        matches, [("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64)]
    )
    return pa.table({name: matches[name].copy() for name in matches.dtype.names})


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        rows.num_rows, -1
    )


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, keep: int
) -> tuple[np.ndarray, np.ndarray]:
    """Retain the `keep` smallest ids per distinct vector. Duplicates always tie, so the rest cannot reach the top k."""
    group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    positions = np.arange(len(ids))
    selected = order[
        positions - np.maximum.accumulate(positions * run_starts(group_ids[order]))
        < keep
    ]
    return ids[selected], vectors[selected]


def _prune_candidates(
    queries: QuantisedBlock,
    corpus: QuantisedBlock,
    heaps: list[list[tuple[float, int]]],
    k: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """For each query and sub-tile, yield the vectors that could reach its top k given the bounds and its heap."""
    # This many rows are guaranteed to contain k distinct ids other than the query's own.
    effective_k = k + 1 + len(corpus.ids) - len(np.unique(corpus.ids))
    for row_start in range(0, len(queries.ids), PATCH_QUERIES):
        rows = slice(row_start, row_start + PATCH_QUERIES)
        for column_start in range(0, len(corpus.ids), PATCH_VECTORS):
            columns = slice(column_start, column_start + PATCH_VECTORS)
            lower, upper = queries.cosine_bounds(rows, corpus, columns)
            thresholds = np.array(
                [heap[0][0] if len(heap) == k else -np.inf for heap in heaps[rows]]
            )
            if lower.shape[1] >= effective_k:
                thresholds = np.maximum(
                    thresholds,
                    np.partition(lower, -effective_k, axis=1)[:, -effective_k],
                )
            is_candidate = (upper >= thresholds[:, None]) & (
                queries.ids[rows, None] != corpus.ids[columns]
            )
            for row in np.flatnonzero(is_candidate.any(axis=1)).tolist():
                yield row_start + row, column_start + np.flatnonzero(is_candidate[row])


def _update_top_k(
    heap: list[tuple[float, int]], scores: np.ndarray, ids: np.ndarray, k: int
) -> None:
    """Update the min-heap of the top k (score, negated id) entries in place, keeping one entry per id."""
    order = np.lexsort((ids, -scores))
    for score, vec_id in zip(scores[order].tolist(), ids[order].tolist()):
        entry = (score, -vec_id)
        if len(heap) == k and entry <= heap[0]:
            return
        existing_index = next(
            (i for i, item in enumerate(heap) if item[1] == -vec_id), None
        )
        if existing_index is not None:
            heap[existing_index] = max(heap[existing_index], entry)
            heapq.heapify(heap)
        elif len(heap) < k:
            heapq.heappush(heap, entry)
        else:
            heapq.heapreplace(heap, entry)
