"""Repartition tables that have too few input splits to use all cores.

Spark cannot split a Parquet row group, and a file may contain only one. For expensive per-row work such as
JSON parsing, the added parallelism outweighs the cost of the shuffle.
"""

from statistics import fmean

from pyspark.sql import DataFrame

from tillstar.runtime import storage
from tillstar.runtime.session import cores, estimated_bytes

# Below this row count, a single task is faster than a shuffle.
MIN_ROWS = 5000
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20
# Number of files sampled to estimate a table's layout.
INSPECTED_FILES = 4


def is_underpartitioned(table: DataFrame) -> bool:
    """Return whether scanning a Parquet table would leave at least half of the cores idle."""
    spark = table.sparkSession
    files = [file for file in table.inputFiles() if file.endswith(".parquet")]
    if not 0 < len(files) <= cores(spark) / 2:
        return False
    layouts = [storage.parquet_layout(spark, file) for file in files[:INSPECTED_FILES]]
    num_rows = len(files) * fmean(layout.rows for layout in layouts)
    num_row_groups = len(files) * fmean(layout.row_groups for layout in layouts)
    return (
        num_rows >= MIN_ROWS
        and min(num_row_groups, estimated_bytes(table) / MIN_SPLIT_BYTES)
        <= cores(spark) / 2
    )


def repartition_across_cores(rows: DataFrame, *by: str) -> DataFrame:
    """Hash-partition `rows` evenly across all cores by a unique key, so a retried task receives the same rows."""
    return rows.repartition(cores(rows.sparkSession), *by)


def repartition_if_needed(table: DataFrame, *by: str) -> DataFrame:
    """Repartition a stored table by its unique key if it `is_underpartitioned`; large tables never are."""
    return repartition_across_cores(table, *by) if is_underpartitioned(table) else table
