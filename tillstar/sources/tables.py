"""Parquet table reads with explicit schemas, and writes that return row counts."""

import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tillstar.functions.dates import sale_month
from tillstar.runtime import storage
from tillstar.schema import Columns, to_ddl

WriteMode = Literal["append", "overwrite", "errorifexists"]

# Corrupt or missing files must fail the job, even if the session is configured to ignore them.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}
# By default, a file stream silently skips new files that are over a week older than the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def read_table(spark: SparkSession, columns: Columns, *paths: str) -> DataFrame:
    """Read the given columns of a table. Columns missing from older files are read as null."""
    return (
        spark.read.schema(to_ddl(columns))
        .options(**STRICT_READ_OPTIONS)
        .parquet(*paths)
    )


def read_folders(
    spark: SparkSession, columns: Columns, paths: Iterable[str]
) -> DataFrame:
    """Recursively read all files under `paths`, or return an empty DataFrame if no paths are given."""
    reader = spark.read.schema(to_ddl(columns)).options(
        recursiveFileLookup=True, **STRICT_READ_OPTIONS
    )
    return (
        reader.parquet(*paths)
        if (paths := list(paths))
        else empty_table(spark, columns)
    )


def empty_table(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {name}" for name, sql_type in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def read_or_empty(spark: SparkSession, columns: Columns, path: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist. Any other error is raised."""
    return (
        read_table(spark, columns, path)
        if storage.exists(spark, path)
        else empty_table(spark, columns)
    )


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation whose "rows" metric holds the row count after the next action."""
    observation = Observation()
    return rows.observe(observation, expr("count(*) AS rows")), observation


def write_table(
    rows: DataFrame,
    path: str,
    mode: WriteMode,
    partition_by: Sequence[str] = (),
    **options,
) -> int:
    """Write `rows` and return the row count observed during the write."""
    rows, observation = observe_row_count(rows)
    # A job commits all task output under its attempt id. With the default of 0, an append would also commit
    # output left by a killed application, duplicating those rows.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    options = {"partitionOverwriteMode": "static", **attempt_options, **options}
    rows.write.mode(mode).options(**options).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return observation.get["rows"]


def write_by_month(sales: DataFrame, path: str, **options) -> int:
    """Overwrite `year=<y>/month=<m>` partitions. Rebalancing gives small months one file and splits large ones."""
    sales_by_month = sales.select("*", *sale_month()).hint("rebalance", "year", "month")
    return write_table(sales_by_month, path, "overwrite", ["year", "month"], **options)


class TableStore(Protocol):
    """A store of named tables, backed by a folder or a database."""

    spark: SparkSession

    def read(self, table: str, columns: Columns) -> DataFrame:
        """Read the given columns of a table, which must exist."""

    def write(self, table: str, rows: DataFrame, mode: WriteMode) -> int:
        """Write to a table and return the number of rows written."""


@dataclass(frozen=True)
class TableFolder:
    """A folder that stores each table as `<name>.parquet`."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def has(self, table: str) -> bool:
        return storage.exists(self.spark, self.path(table))

    def read(self, table: str, columns: Columns) -> DataFrame:
        return read_table(self.spark, columns, self.path(table))

    def read_or_empty(self, table: str, columns: Columns) -> DataFrame:
        return read_or_empty(self.spark, columns, self.path(table))

    def write(self, table: str, rows: DataFrame, mode: WriteMode) -> int:
        return write_table(rows, self.path(table), mode)
