"""Streaming ingestion of sale files from the landing folder into staging."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillstar.functions.columns import named_columns
from tillstar.functions.measures import sale_totals
from tillstar.operators.ids import observe_max
from tillstar.plans.staging import (
    StagingTable,
    to_staging_rows,
    last_row_key,
    load_staging,
)
from tillstar.runtime.session import fits_broadcast
from tillstar.sources.landing import SALE_FILES_GLOB, LandingFolder
from tillstar.streaming.job import run_stream

log = logging.getLogger(__name__)

MAX_FILES_PER_BATCH = 10_000

# Interleave record positions across a batch's partitions (at most one per file). Using monotonically_increasing_id()
# directly would consume 2^33 row keys per partition and exhaust the key space within months.
_POSITION_EXPR = f"monotonically_increasing_id() % {1 << 33} * {MAX_FILES_PER_BATCH} + spark_partition_id()"


def watch_landing(
    landing: LandingFolder, staging_path: str, checkpoint: str, every: str | None = None
) -> None:
    """Append each new sale file to staging exactly once. Runs can alternate with `load_staging` on the same table."""
    with landing.tuned_for_small_files():
        stream = landing.read_stream(SALE_FILES_GLOB, MAX_FILES_PER_BATCH)
        run_stream(
            stream.writeStream.foreachBatch(
                _IngestionRun(landing, staging_path).apply_batch
            ),
            checkpoint,
            every,
        )


class _IngestionRun:
    """Micro-batch handler and state for a single run of `watch_landing`.

    Reads the staging ledger once to get the last row key and the files already staged by an earlier attempt or the
    batch load. Later batches reuse this state, because the stream never delivers a file twice within a run.
    """

    def __init__(self, landing: LandingFolder, staging_path: str):
        self._landing = landing
        self._staging = StagingTable(landing.spark, staging_path)
        self._last_key: int | None = None
        self._staged_files: DataFrame | None = None
        self._oversized_files: int | None = None

    def apply_batch(self, records: DataFrame, batch_id: int) -> None:
        if self._last_key is None:
            self._scan_staging()
        new_records = self._not_yet_staged(
            records.selectExpr("*", f"{_POSITION_EXPR} AS position")
        )
        rows, observation = observe_max(
            to_staging_rows(new_records, self._last_key),
            "row_key",
            at_least=self._last_key,
        )
        rows_written = self._staging.add_load(rows)
        self._last_key = observation.get["highest"]
        rows_written += self._load_oversized_files()
        log.info("batch %d staged %d rows", batch_id, rows_written)

    def _scan_staging(self) -> None:
        self._last_key = last_row_key(self._staging.spark, self._staging.path)
        self._staged_files = self._staging.files().select("file_name")

    def _not_yet_staged(self, records: DataFrame) -> DataFrame:
        """Filter out already staged files without a shuffle, which would split the other files across partitions."""
        staged_files = self._staged_files
        if not fits_broadcast(staged_files):
            # Restrict to this batch's file names, which caps the broadcast at MAX_FILES_PER_BATCH rows.
            staged_files = staged_files.join(
                broadcast(records.select("file_name").distinct()), "file_name", "semi"
            )
        return records.join(broadcast(staged_files), "file_name", "anti")

    def _load_oversized_files(self) -> int:
        """Batch-load, in blocks, the files that the stream skips because they are too large for a single task."""
        signature = self._landing.oversized_signature(SALE_FILES_GLOB)
        if signature in (None, self._oversized_files):
            return 0
        self._oversized_files, self._last_key = signature, None
        return load_staging(self._landing, self._staging.path)


def summarize_staged_files(staging: DataFrame) -> DataFrame:
    """Return the row count, undated row count and sale totals for each staged file."""
    return (
        staging.groupBy("file_name")
        .agg(*sale_totals(), *named_columns(undated_rows="count_if(sale_date IS NULL)"))
        .selectExpr(
            "file_name",
            "sale_count AS rows_loaded",
            "undated_rows",
            "total_quantity",
            "total_revenue",
        )
    )
