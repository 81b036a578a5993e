"""Ingest sales files from the landing folder into the typed staging table.

Each load is written to its own `load=<name>` partition, so downstream stages can read only unprocessed loads.
A ledger inside the table records each load's source files, so new loads do not need to scan earlier ones.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.columns import named_columns
from tillstar.functions.parsing import FILE_DATE_FORMATS, typed_record
from tillstar.operators.ids import highest
from tillstar.runtime import storage
from tillstar.runtime.scratch import create_scratch_folder
from tillstar.schema import SALE_FIELDS, STAGED_SALES_SCHEMA
from tillstar.sources.landing import (
    FILE_COUNT_AGGREGATES,
    FILE_LINEAGE_SCHEMA,
    SALE_FILES_GLOB,
    FileProgress,
    LandingFolder,
    unpack_files,
)
from tillstar.sources.ledger import Ledger
from tillstar.sources.tables import read_folders, write_table

STAGING_SCHEMA = {**FILE_LINEAGE_SCHEMA, **STAGED_SALES_SCHEMA}

_LOAD_PREFIX = "load="
_EXTERNAL_LOAD_PREFIX = "files-"
_STAGED_FILES_SCHEMA = {
    "file_name": "string",
    "held": "bigint",
    "file_records": "bigint",
    "last_row_key": "bigint",
}


@dataclass(frozen=True)
class StagingTable:
    """The staging table at `path`. Parquet files written by external tools are treated as one additional load."""

    spark: SparkSession
    path: str

    def loads(self) -> dict[str, str]:
        """Return the path of each load, keyed by its globally unique name."""
        names = [
            name
            for name in storage.list_child_names(self.spark, self.path)
            if not name.startswith(("_", "."))
        ]
        loads = {
            name.removeprefix(_LOAD_PREFIX): f"{self.path}/{name}"
            for name in names
            if _LOAD_PREFIX in name
        }
        if len(loads) < len(names):
            external_path = f"{self.path}/*.parquet" if loads else self.path
            loads[self._name_by_listing(external_path)] = external_path
        return loads

    def closed_loads(self) -> dict[str, str]:
        """Return the loads that will receive no more rows. A load interrupted by a crash is closed by the next load."""
        committed = self._ledger.entries()
        return {
            name: path
            for name, path in self.loads().items()
            if name in committed or name.startswith(_EXTERNAL_LOAD_PREFIX)
        }

    def read(self, load_paths: Iterable[str] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default. `file_name` is null for rows without lineage."""
        return read_folders(
            self.spark,
            STAGING_SCHEMA,
            [self.path] if load_paths is None else load_paths,
        )

    def files(self) -> DataFrame:
        """Return one row per source file and load. Only loads missing from the ledger are scanned, then recorded."""
        loads = self.loads()
        for name in loads.keys() - self._ledger.entries():
            self._enter(name, loads[name])
        return self._ledger.read(_STAGED_FILES_SCHEMA, loads)

    def progress(self) -> FileProgress:
        return FileProgress(self.files(), self.read)

    def add_load(self, df: DataFrame) -> int:
        """Write `df` as a new load and return the number of rows written."""
        name = uuid.uuid4().hex
        path = f"{self.path}/{_LOAD_PREFIX}{name}"
        # With one Parquet file per task, a CSV file that was read unsplit is written atomically.
        rows_written = write_table(df, path, "errorifexists", maxRecordsPerFile=0)
        self._enter(name, path)
        return rows_written

    def start_anew(self) -> None:
        """Truncate the table, removing all loads."""
        write_table(
            self.read([]).selectExpr("*", "'' AS load"),
            self.path,
            "overwrite",
            partition_by=["load"],
        )

    @property
    def _ledger(self) -> Ledger:
        return Ledger(self.spark, f"{self.path}/_ledger")

    def _enter(self, name: str, path: str) -> None:
        aggregates = named_columns(**FILE_COUNT_AGGREGATES, last_row_key="max(row_key)")
        self._ledger.add(name, self.read([path]).groupBy("file_name").agg(*aggregates))

    def _name_by_listing(self, path: str) -> str:
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        return f"{_EXTERNAL_LOAD_PREFIX}{listing.selectExpr('hex(bit_xor(xxhash64(path, modificationTime)))').first()[0]}"


def read_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    """Read all rows of a staging table."""
    return StagingTable(spark, staging_path).read()


def load_staging(
    landing: LandingFolder, staging_path: str, overwrite: bool = False
) -> int:
    """Append the sales files that are not yet staged and return the number of rows written.

    With `overwrite`, the table is replaced by a full reload. Files are identified by name, so a renamed
    copy is loaded again.
    """
    spark = landing.spark
    table = StagingTable(landing.spark, staging_path)
    with landing.tuned_for_small_files():
        if overwrite or not table.loads():
            staged = to_staging_rows(
                landing.read(SALE_FILES_GLOB), last_row_key(spark, staging_path)
            )
            if overwrite:
                table.start_anew()
            return table.add_load(staged)
        batches = table.progress().missing_records(landing, SALE_FILES_GLOB)
        return sum(
            table.add_load(to_staging_rows(records, last_row_key(spark, staging_path)))
            for records in batches
        )


def stage_files_by_header(files: DataFrame) -> DataFrame:
    """Stage archived files (`file_name`, `csv_text`) in a scratch table and return its records.

    Columns are mapped by header only.
    """
    root = create_scratch_folder(files.sparkSession, "staging")
    load_staging(
        replace(unpack_files(files, f"{root}/landing"), assume_usual_order=False),
        f"{root}/sales",
    )
    return read_staging(files.sparkSession, f"{root}/sales").select(
        "file_name", "record_no", "source_id", *SALE_FIELDS
    )


def last_row_key(spark: SparkSession, staging_path: str) -> int:
    """Return the row key high-water mark. Keys increase monotonically, with gaps, even across an overwrite."""
    table = StagingTable(spark, staging_path)
    return highest(table.files(), "last_row_key") if table.loads() else 0


def to_staging_rows(records: DataFrame, max_row_key: int) -> DataFrame:
    """Add row keys to landing records and cast their fields. Text is unchanged; invalid numbers and dates become null."""
    return records.selectExpr(
        *FILE_LINEAGE_SCHEMA,
        f"{max_row_key}L + 1 + position AS row_key",
        *typed_record(FILE_DATE_FORMATS),
    )
