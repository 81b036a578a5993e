"""Exact verification of the candidate pairs from a similarity join."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillstar.functions.columns import named_columns
from tillstar.llm.columns import make_text_udf
from tillstar.llm.ragged import Ragged
from tillstar.llm.shingles import Similarity
from tillstar.llm.shuffling import settle
from tillstar.operators.lookup import Lookup, join_lookups, narrow_to
from tillstar.runtime.session import cores

# Approximate number of shingles that a task holds in memory at a time.
SHINGLES_PER_BUCKET = 2_000_000

# Hamming distance between two parity bitmaps, after XOR-folding the longer one to the length of the shorter.
_DIFFERING_BITS = """aggregate(sequence(0, span - 1), 0, (bits, word) -> bits + bit_count(
    aggregate(sequence(word, size(one.parity) - 1, span), 0L, (folded, at) -> folded ^ one.parity[at])
    ^ aggregate(sequence(word, size(other.parity) - 1, span), 0L, (folded, at) -> folded ^ other.parity[at])))"""


def verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    shingle_stats: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the candidate pairs (a, b) that meet the threshold, with their `similarity`.

    Both `a` and `b` are `key` values in `texts` and `shingle_stats`. The `b` sets (build side) are bucketed by key.
    Each `a` set (probe side) is sent once to every bucket that holds any of its candidates, rather than once per pair.
    A task keeps one bucket in memory and streams the probe rows against it.
    """
    pairs = settle(
        _filter_by_parity_bitmap(
            settle(candidates, "candidates"), shingle_stats, similarity
        ),
        "close-candidates",
    )
    if pairs.isEmpty():
        return pairs.selectExpr("a", "b", "double(NULL) AS similarity")
    shingle_udf = make_text_udf(
        lambda batch: similarity.shingle_sets(batch).to_binary(), "binary"
    )
    sets = settle(
        _rows_for_pairs(pairs, texts, "text")
        .withColumn("shingles", shingle_udf("text"))
        .drop("text"),
        "sets",
    )
    total_shingles = sets.selectExpr("sum(octet_length(shingles) div 8)").first()[0]
    n_buckets = max(
        math.ceil(total_shingles / SHINGLES_PER_BUCKET), 4 * cores(texts.sparkSession)
    )

    probe_sets, build_sets = (
        sets.where(side).select("key", "shingles") for side in ("is_a", "is_b")
    )
    probes = pairs.groupBy(*named_columns(key="a", lot=f"pmod(b, {n_buckets})")).agg(
        *named_columns(partners="collect_list(b)")
    )
    bucketed = (
        build_sets.selectExpr("*", f"pmod(key, {n_buckets}) AS lot")
        .unionByName(probes.join(probe_sets, "key"), allowMissingColumns=True)
        .repartition("lot")
        .sortWithinPartitions("lot", col("partners").isNotNull())
    )
    matches = bucketed.mapInArrow(
        lambda batches: _verify_candidate_batches(batches, similarity),
        "a bigint, b bigint, similarity double",
    )
    return settle(matches, "links")


def _rows_for_pairs(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Return one row per key in `pairs`, with `is_a` and `is_b` flags for the sides on which it appears.

    The scan filter passes more false positives as the number of keys grows; the subsequent join removes them.
    """
    keys = pairs.selectExpr("posexplode(array(a, b)) AS (side, key)")
    side_flags = keys.groupBy("key").agg(
        *named_columns(is_a="bool_or(side = 0)", is_b="bool_or(side = 1)")
    )
    prefiltered = narrow_to(rows.select("key", *columns), keys, ["key"]).dropDuplicates(
        ["key"]
    )
    return prefiltered.join(side_flags.hint("shuffle_hash"), "key")


def _filter_by_parity_bitmap(
    candidates: DataFrame, shingle_stats: DataFrame, similarity: Similarity
) -> DataFrame:
    """Prune pairs whose parity bitmaps prove that they are below the threshold, to avoid fetching their texts.

    Long texts have long prefixes, so chance token matches under every ordering become more common as a corpus grows.
    """
    sketches = _rows_for_pairs(
        candidates, shingle_stats, "n_shingles", "parity"
    ).selectExpr("key", "struct(n_shingles, parity)")
    sketches = settle(sketches.toDF("key", "sketch"), "parities")
    lookups = Lookup(sketches.toDF("a", "one"), ["a"]), Lookup(
        sketches.toDF("b", "other"), ["b"]
    )
    max_overlap = expr(f"(one.n_shingles + other.n_shingles - {_DIFFERING_BITS}) div 2")
    return (
        join_lookups(candidates, *lookups, spread_by="a, b")
        .withColumn("span", expr("least(size(one.parity), size(other.parity))"))
        .where(
            similarity.reached(
                max_overlap, col("one.n_shingles"), col("other.n_shingles")
            )
        )
        .select("a", "b")
    )


def _verify_candidate_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    current_bucket, build_sets = None, {}
    for batch in batches:
        matches = []
        rows = zip(
            batch["lot"].to_pylist(),
            batch["key"].to_pylist(),
            Ragged.of_lists(batch["partners"]),
        )
        for (bucket, key, candidate_keys), shingle_bytes in zip(
            rows, Ragged.of_bytes(batch["shingles"])
        ):
            shingles = shingle_bytes.view(np.uint64)
            if bucket != current_bucket:
                current_bucket, build_sets = bucket, {}
            if not len(candidate_keys):
                build_sets[key] = shingles.copy()
                continue
            candidates = Ragged.of_arrays(
                [build_sets[build_key] for build_key in candidate_keys.tolist()],
                np.uint64,
            )
            is_shared = (
                shingles.take(np.searchsorted(shingles, candidates.values), mode="clip")
                == candidates.values
            )
            overlaps = candidates.holding(is_shared).reduce(np.add, np.int64)
            is_match = similarity.reached(overlaps, len(shingles), candidates.lengths)
            jaccard = overlaps / (len(shingles) + candidates.lengths - overlaps)
            matches.append(
                (
                    np.full(is_match.sum(), key),
                    candidate_keys[is_match],
                    jaccard[is_match],
                )
            )
        if matches:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*matches))), ["a", "b", "similarity"]
            )
