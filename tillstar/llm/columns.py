"""Helpers for passing text columns to vectorized code in size-bounded sub-batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Approximate amount of text a task processes at once. Intermediate arrays use tens of times as much memory.
SUB_BATCH_BYTES = 2 << 20
# By default Spark sends 64 MB Arrow batches, and both the JVM and the Python worker keep off-heap copies.
ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": SUB_BATCH_BYTES}


def configure_arrow_batches(spark: SparkSession) -> None:
    """Apply `ARROW_BATCH_CONFIG` for the rest of the session. Call this from jobs; operators never modify a session."""
    for name, value in ARROW_BATCH_CONFIG.items():
        spark.conf.set(name, value)


def whole_text(column: Column | str = "text") -> Column:
    """Normalize text as all operators expect it: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_by_size(
    sizes: np.ndarray, target_size: int = SUB_BATCH_BYTES
) -> Iterator[slice]:
    """Split rows into balanced, contiguous slices of roughly `target_size` each. A single row is never split."""
    total_size = int(sizes.sum())
    slice_size = total_size // max(round(total_size / target_size), 1) + 1
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // slice_size)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    )


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def split_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into sub-batches by the byte size of their `text` column."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[row_slice]
                for row_slice in split_by_size(byte_sizes(batch["text"]))
            )
        _release_memory()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to sub-batches of a text column, which must not contain nulls."""

    def apply_in_sub_batches(texts: pa.Array) -> pa.Array:
        _release_memory()
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in split_by_size(byte_sizes(texts))]
        )

    return arrow_udf(apply_in_sub_batches, return_type)


def _release_memory() -> None:
    """Release unused Arrow memory, since the pool retains freed buffers and Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
