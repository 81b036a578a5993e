"""A commit log of completed work, stored in a folder alongside the output tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillstar.runtime import storage
from tillstar.schema import Columns
from tillstar.sources.tables import empty_table, read_table, write_table


@dataclass(frozen=True)
class Ledger:
    """A log of named, atomically committed entries, each of which may hold rows."""

    spark: SparkSession
    path: str

    def entries(self) -> set[str]:
        return set(storage.list_child_names(self.spark, f"{self.path}/entries"))

    def add(self, name: str, rows: DataFrame | None = None) -> None:
        """Add an entry. The commit marker is written last, so rows left by a crash are ignored."""
        if rows is not None:
            write_table(rows, self.rows_path(name), "overwrite")
        storage.make_folder(self.spark, f"{self.path}/entries/{name}")

    def read(self, columns: Columns, names: Iterable[str]) -> DataFrame:
        """Read the rows of the named entries."""
        paths = [self.rows_path(name) for name in names]
        return (
            read_table(self.spark, columns, *paths)
            if paths
            else empty_table(self.spark, columns)
        )

    def rows_path(self, name: str) -> str:
        return f"{self.path}/rows/{name}"
