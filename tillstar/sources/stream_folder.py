"""Streaming job output: a checkpoint and, for each table, one Parquet folder per micro-batch.

A batch writes only to folders named with its own id, so replaying it is idempotent. Readers see batches
up to the last one committed in Spark's checkpoint, so all of a job's tables advance together and a failed
batch is never visible.

Every `COMPACTION_INTERVAL` batches are compacted into one folder, every `COMPACTION_INTERVAL` of those into a larger
one, and so on. Both the number of folders read and write amplification grow logarithmically with the batch count.
"""

from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.runtime import storage
from tillstar.schema import Columns
from tillstar.sources.tables import (
    read_folders,
    read_table,
    write_by_month,
    write_table,
)

NO_BATCH = -1
COMPACTION_INTERVAL = 16


@dataclass(frozen=True)
class StreamFolder:
    """The output folder owned by a single streaming job."""

    spark: SparkSession
    path: str

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"

    def last_batch(self) -> int:
        """Return the id of the last committed micro-batch, or `NO_BATCH`."""
        commits = storage.list_child_names(self.spark, f"{self.checkpoint}/commits")
        return max((int(name) for name in commits if name.isdigit()), default=NO_BATCH)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table that each micro-batch appends to. Compaction retains only the `lasting` columns (all by default)."""

    folder: StreamFolder
    name: str
    columns: Columns
    _: KW_ONLY
    lasting: Sequence[str] = ("*",)

    def write(self, rows: DataFrame, batch_id: int) -> int:
        """Write a batch, overwriting any earlier attempt, compact if due, and return the batch's row count."""
        row_count = write_table(
            rows.selectExpr(*self.columns),
            self._part_path(batch_id, batch_id),
            "overwrite",
        )
        first_batch = self._fold_start(batch_id)
        if first_batch < batch_id:
            segments = [*self._parts(batch_id - 1, first_batch), (batch_id, batch_id)]
            self._write_fold(
                self._read_parts(segments).select(*self.lasting),
                self._part_path(first_batch, batch_id),
            )
        return row_count

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the output of a single batch, whether or not it is committed."""
        return read_table(
            self.folder.spark, self.columns, self._part_path(batch_id, batch_id)
        )

    def read(self, as_of_batch: int | None = None) -> DataFrame:
        """Read the table as of the given batch, by default the last committed one."""
        return self._read_parts(
            self._parts(
                self.folder.last_batch() if as_of_batch is None else as_of_batch
            )
        )

    def retire(self, applied_batches: range) -> None:
        """Delete the folders that `applied_batches` wrote and that the last of those batches compacted.

        Only the run that applied these batches may call this, so that no run deletes another run's output.
        """
        if (
            applied_batches
            and (first_batch := self._fold_start(last_batch := applied_batches[-1]))
            < last_batch
        ):
            for segment in [
                *self._parts(last_batch - 1, first_batch),
                (last_batch, last_batch),
            ]:
                if segment[1] in applied_batches:
                    storage.remove_folder(self.folder.spark, self._part_path(*segment))

    def _fold_start(self, batch_id: int) -> int:
        """Return the first batch of the compaction range ending at `batch_id`, or `batch_id` if there is none."""
        span = 1
        while (
            batch_id != NO_BATCH and (batch_id + 1) % (span * COMPACTION_INTERVAL) == 0
        ):
            span *= COMPACTION_INTERVAL
        return batch_id + 1 - span

    def _write_fold(self, rows: DataFrame, path: str) -> None:
        write_table(rows, path, "overwrite")

    def _parts(
        self, last_batch: int, first_batch: int = NO_BATCH
    ) -> list[tuple[int, int]]:
        """Return the fewest segments that cover the batch range, each as the (first, last) batch ids of a folder."""
        segments = []
        while last_batch >= first_batch:
            candidates = dict.fromkeys(
                [(self._fold_start(last_batch), last_batch), (last_batch, last_batch)]
            )
            segment = next(
                (
                    segment
                    for segment in candidates
                    if storage.exists(self.folder.spark, self._part_path(*segment))
                ),
                None,
            )
            if segment is None and (
                last_batch == NO_BATCH
                or not storage.exists(self.folder.spark, self._path)
            ):
                break
            # Keep a folder that is missing from the middle of the table in the list, so that the read fails.
            segments.append(segment or (last_batch, last_batch))
            last_batch = segments[-1][0] - 1
        return segments

    def _read_parts(self, segments: list[tuple[int, int]]) -> DataFrame:
        return read_folders(
            self.folder.spark,
            self.columns,
            [self._part_path(*segment) for segment in segments],
        )

    @property
    def _path(self) -> str:
        return f"{self.folder.path}/{self.name}"

    def _part_path(self, first_batch: int, last_batch: int) -> str:
        return (
            f"{self._path}/batch={last_batch}"
            if first_batch == last_batch
            else f"{self._path}/batches={first_batch}..{last_batch}"
        )


@dataclass(frozen=True)
class MonthPartitionedTable(AppendOnlyTable):
    """A sales table whose compacted output is partitioned by sale month."""

    def _write_fold(self, rows: DataFrame, path: str) -> None:
        write_by_month(rows, path)


@dataclass(frozen=True)
class UpsertTable(AppendOnlyTable):
    """A merge-on-read table whose rows are upserted by key.

    Each batch writes only its own changes, and `merge` reduces them to one row per key. `merge` must be
    commutative and associative, like a sum or last-write-wins. A table that stays small can be fully
    compacted into a snapshot every `snapshot_every` batches.
    """

    merge: Callable[[DataFrame], DataFrame]
    snapshot_every: int | None = None

    def read(self, as_of_batch: int | None = None) -> DataFrame:
        return self.merge(self.changes(as_of_batch)).selectExpr(*self.columns)

    def changes(self, as_of_batch: int | None = None) -> DataFrame:
        """Read the rows of the compacted folders and subsequent batches without merging them."""
        return super().read(as_of_batch)

    def start_from(self, rows: DataFrame) -> None:
        """Seed the table with its initial rows. This is a no-op once a batch has been committed."""
        if self.folder.last_batch() == NO_BATCH:
            self.write(rows, NO_BATCH)

    def _fold_start(self, batch_id: int) -> int:
        if self.snapshot_every is None:
            return super()._fold_start(batch_id)
        return batch_id if (batch_id + 1) % self.snapshot_every else NO_BATCH

    def _write_fold(self, rows: DataFrame, path: str) -> None:
        super()._write_fold(self.merge(rows), path)
