"""Utilities that reduce shuffle size for jobs that emit one record per word.

A shuffled row costs several times the roughly 12 bytes in such a record, so tasks pack the records for each bucket
into one compressed row, called a bundle. A large corpus needs more buckets than a text batch has records. In that
case the shuffle runs in two stages, each with a fan-out low enough to fill its bundles.
"""

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import spark_partition_id

from tillstar.llm.columns import ARROW_BATCH_CONFIG
from tillstar.llm.ragged import run_starts
from tillstar.runtime.scratch import materialize
from tillstar.runtime.session import settings, shuffle_partitions

BUNDLE_SCHEMA = "bucket bigint, bundle binary"
# A task holds one bucket's records in memory at a time.
RECORDS_PER_BUCKET = 300_000
# Above this bucket count, splitting a batch into tiny bundles costs more than a second shuffle.
MAX_FAN_OUT = 1 << 15
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and have Spark clean up the upstream shuffle files."""
    with settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONFIG | ARROW_BATCH_CONFIG):
        return materialize(rows, label)


def bucket_count(spark: SparkSession, records: int) -> int:
    """Return a bucket count high enough for buckets to fit in memory and spread evenly across partitions."""
    return max(math.ceil(records / RECORDS_PER_BUCKET), 4 * shuffle_partitions(spark))


def fan_out(n_buckets: int) -> int:
    """Return the first-stage bucket count: `n_buckets`, or its rounded-up square root if it exceeds `MAX_FAN_OUT`."""
    return n_buckets if n_buckets <= MAX_FAN_OUT else math.isqrt(n_buckets - 1) + 1


def group_by_bucket(
    bundles: DataFrame,
    n_buckets: int,
    rebundle: Callable[[pa.Table, int], pa.RecordBatch],
) -> GroupedData:
    """Group bundles built for `fan_out(n_buckets)` into at least `n_buckets` buckets, and by any extra columns.

    `rebundle` must redistribute the records of its input bundles across a given number of buckets by the same hashes.
    """
    keys = [name for name in bundles.columns if name != "bundle"]
    n_coarse = fan_out(n_buckets)
    if n_coarse < n_buckets:
        # A coarse bucket is too large for one task. Splitting by source partition keeps groups stable across retries.
        groups = bundles.withColumn("lot", spark_partition_id() % n_coarse).groupBy(
            *keys, "lot"
        )
        bundles = groups.applyInArrow(
            lambda group: pa.table(rebundle(group, n_coarse**2)), bundles.schema
        )
    return bundles.groupBy(*keys)


def bundle_records(
    records: np.ndarray, hashes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Partition a structured array by `hashes` and return one `BUNDLE_SCHEMA` row per non-empty bucket."""
    bucket_ids = ((hashes >> np.uint64(16)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    record_bytes = (
        records.view(np.uint8)
        .reshape(len(records), records.itemsize)
        .take(order, axis=0)
    )
    starts = np.flatnonzero(run_starts(bucket_ids))
    compressor = zstandard.ZstdCompressor(level=1)
    # Transpose so that the high bytes of ids and counts form long, highly compressible runs.
    bundles = [
        compressor.compress(record_bytes[start:end].T.tobytes())
        for start, end in pairwise([*starts, len(record_bytes)])
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts].astype(np.int64),
            "bundle": pa.array(bundles, pa.binary()),
        }
    )


def unbundle_records(
    bundles: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Decompress one or more bundles into a single structured array."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(bundle), np.uint8).reshape(dtype.itemsize, -1)
        for bundle in bundles.to_pylist()
    ]
    return np.frombuffer(b"".join(plane.T.tobytes() for plane in planes), dtype)


def deflate(texts: pa.Array) -> pa.Array:
    """Compress each text with Zstandard, which makes shuffles a third smaller than Spark's own fast codec does."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(text) for text in texts.cast(pa.large_binary()).to_pylist()],
        pa.binary(),
    )


def inflate(compressed: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array([decompress(text) for text in compressed.to_pylist()], pa.binary())


def null_padded_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a batch for a schema shared by several record types, filling the missing columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(n_rows, field.type)
        for field in schema
    ]
    return pa.record_batch(arrays, names=schema.names).cast(schema)
