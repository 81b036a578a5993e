"""Ingestion from the landing folder, where point-of-sale terminals upload sales as CSV files."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader

from tillstar.functions.columns import named_columns
from tillstar.runtime import storage
from tillstar.runtime.scratch import materialize
from tillstar.runtime.session import bytes_per_task, cores, estimated_bytes, settings
from tillstar.sources.csv_blocks import split_records_by_block
from tillstar.sources.csv_records import split_files, with_parsed_fields
from tillstar.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, STRICT_READ_OPTIONS

# Globs for the files that the batch load ingests and the files that are published as messages.
SALE_FILES_GLOB = "MOCK_DATA*.csv"
ALL_CSV_GLOB = "*.csv"

# Lineage columns stored with each record, and the per-file aggregates that `FileProgress` uses.
FILE_LINEAGE_SCHEMA = {
    "file_name": "string",
    "record_no": "bigint",
    "file_records": "bigint",
}
FILE_COUNT_AGGREGATES = {"held": "count(*)", "file_records": "max(file_records)"}

# Maximum size of a file that a task loads fully into memory.
MAX_WHOLE_FILE_BYTES = 16 << 20
# New files are processed in batches of this size; only their names are collected to the driver.
FILES_PER_READ = 10_000

Reader = DataFrameReader | DataStreamReader


@dataclass(frozen=True)
class LandingFolder:
    """A folder of sale CSV files, read as raw records. Empty or missing fields are null; extra fields are ignored.

    Fields are mapped by each file's header: unknown columns are ignored, missing ones are null, and for duplicate
    names the last is used. With `assume_usual_order`, a header with no known field falls back to the default order.

    Each record has the `FILE_LINEAGE_SCHEMA` columns and a `position` that is unique within a read and consecutive
    within a file. A file within both `MAX_WHOLE_FILE_BYTES` and `spark.sql.files.maxPartitionBytes` is read whole by
    one task. Larger (oversized) files are read in blocks by multiple tasks, with the same result.

    Spark ignores files whose names start with a dot or an underscore, so upload under such a name and then
    rename. With `escaped_names`, file names are percent-encoded on disk.
    """

    spark: SparkSession
    path: str
    escaped_names: bool = False
    assume_usual_order: bool = True

    def read(self, pattern: str) -> DataFrame:
        """Read the records of all files whose name matches the glob `pattern`."""
        return self._records(
            self._texts(self.spark.read, pattern), lambda: self._lines(pattern)
        )

    def read_except(
        self, pattern: str, processed_files: DataFrame
    ) -> Iterator[DataFrame]:
        """Yield the records of matching files whose `file_name` is not in `processed_files`.

        Files are read in name order, in batches of `FILES_PER_READ`. Other files are never opened.
        """
        new_files = materialize(
            self._listing(pattern).join(
                processed_files.select("file_name"), "file_name", "anti"
            ),
            "new-files",
        )
        file_contents = self._texts(self.spark.read, pattern)
        remaining_files = new_files
        while (
            file_batch := remaining_files.orderBy("file_name")
            .selectExpr("file_name", "md5(file_name)")
            .take(FILES_PER_READ)
        ):
            batch_filter = "md5(file_name) IN ({})".format(
                ", ".join(f"'{digest}'" for _, digest in file_batch)
            )
            yield self._records(
                file_contents.where(batch_filter),
                lambda: self._lines(pattern).where(batch_filter),
            )
            remaining_files = new_files.where(
                col("file_name") > file_batch[-1].file_name
            )

    def read_stream(self, pattern: str, max_files: int) -> DataFrame:
        """Stream records without `position`, up to `max_files` files per micro-batch. Oversized files are skipped."""
        file_contents = self._texts(
            self.spark.readStream.options(
                maxFilesPerTrigger=max_files, **UNLIMITED_FILE_AGE_OPTIONS
            ),
            pattern,
        )
        return with_parsed_fields(
            split_files(file_contents.where("NOT oversized"), self.assume_usual_order)
        )

    def oversized_signature(self, pattern: str) -> int | None:
        """Return a hash of the oversized files' names, or None if there are no oversized files."""
        return (
            self._listing(pattern)
            .where("oversized")
            .selectExpr("bit_xor(xxhash64(file_name))")
            .first()[0]
        )

    def tuned_for_small_files(self) -> AbstractContextManager:
        """Return a context manager that tunes the session for reading many small files.

        By default Spark packs at most 32 files into a task regardless of size, and a stream lists each new
        file in a separate task. With small sale files, this produces tiny tasks that write tiny Parquet files.
        """
        return settings(
            self.spark,
            {
                "spark.sql.files.openCostInBytes": "64KB",
                "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores(
                    self.spark
                ),
            },
        )

    @property
    def _largest_whole_file(self) -> int:
        return min(MAX_WHOLE_FILE_BYTES, bytes_per_task(self.spark))

    def _records(
        self, file_contents: DataFrame, read_lines: Callable[[], DataFrame]
    ) -> DataFrame:
        small_file_records = split_files(
            file_contents.where("NOT oversized"), self.assume_usual_order
        )
        if (
            estimated_bytes(file_contents) <= self._largest_whole_file
            or (oversized_lines := read_lines().where("oversized")).isEmpty()
        ):
            return with_parsed_fields(small_file_records).withColumn(
                "position", monotonically_increasing_id()
            )
        oversized_records, position_offset = split_records_by_block(
            oversized_lines.drop("oversized"), self.assume_usual_order
        )
        return with_parsed_fields(
            small_file_records.withColumn(
                "position", monotonically_increasing_id() + position_offset
            ).unionByName(oversized_records)
        )

    def _listing(self, pattern: str) -> DataFrame:
        return self._scan(self.spark.read.format("binaryFile"), pattern)

    def _texts(self, reader: Reader, pattern: str) -> DataFrame:
        return self._scan(
            reader.format("text").option("wholetext", True), pattern, "value AS text"
        )

    def _lines(self, pattern: str) -> DataFrame:
        block_expr = "_metadata.file_block_start AS block"
        return self._scan(
            self.spark.read.format("text").option("lineSep", "\n"),
            pattern,
            block_expr,
            "value AS line",
        )

    def _scan(self, reader: Reader, pattern: str, *columns: str) -> DataFrame:
        """Select `columns` from matching files. Filters on `file_name` or `oversized` prune files before opening."""
        # Spark reports the file name URI-encoded, where a plus sign is a literal rather than a space.
        name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
        if self.escaped_names:
            name_expr = f"url_decode({name_expr})"
        name_expr = (
            f"IF(contains(_metadata.file_name, '%'), {name_expr}, _metadata.file_name)"
        )
        oversized_expr = f"_metadata.file_size > {self._largest_whole_file}"
        files = reader.options(pathGlobFilter=pattern, **STRICT_READ_OPTIONS).load(
            self.path
        )
        return files.selectExpr(
            f"{name_expr} AS file_name", f"{oversized_expr} AS oversized", *columns
        )


class FileProgress:
    """Tracks which landing folder records have been loaded into a table.

    `file_counts` holds the table's `FILE_COUNT_AGGREGATES`, in one or more rows per file. `rows` returns the table's
    records and is called only if an interrupted write left a file partially loaded.
    """

    def __init__(self, file_counts: DataFrame, rows: Callable[[], DataFrame]):
        self._rows = rows
        file_status = file_counts.groupBy("file_name").agg(
            *named_columns(complete="sum(held) >= coalesce(max(file_records), 0)")
        )
        self._files = materialize(file_status, "file-progress")

    def missing_records(
        self, landing: LandingFolder, pattern: str
    ) -> Iterator[DataFrame]:
        """Return the matching files' records that are not yet loaded, in batches of a bounded number of files."""
        batches = landing.read_except(pattern, self._files.where("complete"))
        incomplete_files = self._files.where("NOT complete")
        if incomplete_files.isEmpty():
            return batches
        loaded_records = materialize(
            self._rows()
            .join(incomplete_files, "file_name", "semi")
            .select(*FILE_LINEAGE_SCHEMA),
            "held-records",
        )
        return (
            records.join(loaded_records, ["file_name", "record_no"], "anti")
            for records in batches
        )


def unpack_files(files: DataFrame, path: str) -> LandingFolder:
    """Write each row of `file_name` and `csv_text` as a file in the folder `path`.

    Tasks write each file under a hidden name and then rename it, so retries are safe and readers never see
    a partial file. Names are percent-encoded to prevent path traversal and keep Spark from treating them as hidden.
    """
    folder_uri = storage.make_folder(files.sparkSession, path).replace(
        "s3a://", "s3://", 1
    )

    def write_files(rows):
        file_system, folder = FileSystem.from_uri(folder_uri)
        for file_name, csv_text in rows:
            encoded_name = quote(file_name, safe="")
            if encoded_name.startswith((".", "_")):
                encoded_name = f"%{ord(encoded_name[0]):X}{encoded_name[1:]}"
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(csv_text.encode())
            file_system.move(temp_path, f"{folder}/{encoded_name}")

    files.select("file_name", "csv_text").foreachPartition(write_files)
    return LandingFolder(files.sparkSession, path, escaped_names=True)
