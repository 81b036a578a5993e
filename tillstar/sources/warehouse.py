"""A folder-backed star schema that combines the output of batch and streaming loads."""

from collections.abc import Collection, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import Month, in_month_partitions, in_months
from tillstar.operators.dedup import last_per_key
from tillstar.runtime.concurrency import run_concurrently
from tillstar.runtime.scratch import create_scratch_folder
from tillstar.schema import (
    DIMENSIONS,
    FACT_TABLE,
    FACTS_SCHEMA,
    FACTS_WITH_LINEAGE_SCHEMA,
    Columns,
    Dimension,
)
from tillstar.sources.ledger import Ledger
from tillstar.sources.stream_folder import (
    NO_BATCH,
    UpsertTable,
    MonthPartitionedTable,
    StreamFolder,
)
from tillstar.sources.tables import TableFolder, TableStore, WriteMode, read_table

# Sort key for the streamed versions of a dimension member; the highest is the current version.
VERSION_ORDER = "struct(precedence, last_seq)"


class StarSchema(Protocol):
    """The read interface that loads and reports use for a star schema in a folder or a database."""

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the current row for each dimension member."""

    def known_keys(self, dimension: Dimension) -> DataFrame:
        """Return the surrogate and natural key of each member, possibly with duplicates."""

    def traced_facts(self) -> DataFrame:
        """Return one row per sale, including the `FACT_LINEAGE_SCHEMA` columns."""


class Warehouse:
    """The five dimension tables and the fact table stored under `root`.

    Batch loads append to `<root>/<table>.parquet`. The streaming load writes under `<root>/stream`, and
    its rows take precedence. An instance reads the stream as of one micro-batch, by default the last one
    committed at construction, so readers never see a fact without its dimension rows. Concurrent reads
    are safe, but only one job may load the warehouse at a time.

    Loads pass `absent_is_empty` to treat missing tables as empty; for reports, a missing table is an error.
    `months` filters the facts to those months and prunes all other partitions of the compacted facts.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        absent_is_empty: bool = False,
        as_of_batch: int | None = None,
        months: Collection[Month] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.tables = TableFolder(spark, root)
        self.stream = StreamFolder(spark, f"{root}/stream")
        # Each entry is named after a sale id and holds all facts up to that id, partitioned by month.
        self.compactions = Ledger(spark, f"{root}/compacted")
        self._months = months
        self.as_of_batch = (
            self.stream.last_batch() if as_of_batch is None else as_of_batch
        )
        self._absent_is_empty = absent_is_empty or self.as_of_batch != NO_BATCH

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return the current row for each dimension member."""
        return self.traced_dimension(dimension).drop("last_seq")

    def traced_dimension(self, dimension: Dimension) -> DataFrame:
        """Return the current dimension rows with `last_seq`, the source message's `seq` (null for batch loads)."""
        batch_rows = self._loaded(dimension.table, dimension.columns).selectExpr(
            "*", "bigint(NULL) AS last_seq"
        )
        if self.as_of_batch == NO_BATCH:
            return batch_rows
        streamed_rows = (
            self.streamed_dimension(dimension).read(self.as_of_batch).drop("precedence")
        )
        return batch_rows.join(streamed_rows, dimension.id, "anti").unionByName(
            streamed_rows
        )

    def versions(self, dimension: Dimension) -> DataFrame:
        """Return the batch-loaded and streamed versions of each member. Unlike `dimension`, this needs no shuffle."""
        batch_rows = self._loaded(dimension.table, dimension.columns)
        batch_rows = batch_rows.selectExpr(
            "*", "bigint(NULL) AS last_seq", "bigint(NULL) AS precedence"
        )
        if self.as_of_batch == NO_BATCH:
            return batch_rows
        return batch_rows.unionByName(
            self.streamed_dimension(dimension).changes(self.as_of_batch)
        )

    def known_keys(self, dimension: Dimension) -> DataFrame:
        """Return the surrogate and natural key of each member, possibly with duplicates."""
        return self.versions(dimension).selectExpr(dimension.id, *dimension.key)

    def facts(self) -> DataFrame:
        """Return the fact table, with one row per sale."""
        return self.traced_facts().selectExpr(*FACTS_SCHEMA)

    def traced_facts(self) -> DataFrame:
        """Return the facts with the `FACT_LINEAGE_SCHEMA` columns, which identify the source staged row or message."""
        facts = self._loaded(FACT_TABLE, FACTS_WITH_LINEAGE_SCHEMA)
        if self.as_of_batch != NO_BATCH:
            facts = facts.unionByName(
                self.streamed_facts().read(self.as_of_batch), allowMissingColumns=True
            )
        if last_compacted_id := max(self.compactions.entries(), key=int, default=None):
            facts = self._compacted(last_compacted_id).unionByName(
                facts.where(f"sale_id > {last_compacted_id}")
            )
        return facts if self._months is None else facts.where(in_months(self._months))

    def streamed_dimension(self, dimension: Dimension) -> UpsertTable:
        """Return the dimension's streaming upsert table, which keeps the latest row per member by `VERSION_ORDER`."""
        columns = {**dimension.columns, "last_seq": "bigint", "precedence": "bigint"}
        keep_latest = partial(last_per_key, key=[dimension.id], order=VERSION_ORDER)
        return UpsertTable(self.stream, dimension.table, columns, keep_latest)

    def streamed_facts(self) -> MonthPartitionedTable:
        """Return the table of facts appended by the streaming load."""
        return MonthPartitionedTable(
            self.stream, FACT_TABLE, {**FACTS_SCHEMA, "seq": "bigint"}
        )

    def copy_to(
        self,
        target: TableStore,
        mode: WriteMode = "errorifexists",
        dimensions: Sequence[Dimension] = DIMENSIONS,
        with_facts: bool = True,
    ) -> dict[str, int]:
        """Write the current tables to a folder or a database and return the row count per table."""
        tables = {
            dimension.table: self.dimension(dimension) for dimension in dimensions
        }
        if with_facts:
            tables[FACT_TABLE] = self.traced_facts()
        writes = {
            name: partial(target.write, name, rows, mode)
            for name, rows in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def scratch_copy(
        self, dimensions: Sequence[Dimension] = DIMENSIONS, with_facts: bool = True
    ) -> str:
        """Create a temporary copy and return its root, so a load can run without modifying this warehouse."""
        target = TableFolder(self.spark, create_scratch_folder(self.spark, "warehouse"))
        self.copy_to(target, dimensions=dimensions, with_facts=with_facts)
        return target.root

    def _compacted(self, entry: str) -> DataFrame:
        columns = {**FACTS_WITH_LINEAGE_SCHEMA, "year": "int", "month": "int"}
        facts = read_table(self.spark, columns, self.compactions.rows_path(entry))
        return (
            facts
            if self._months is None
            else facts.where(in_month_partitions(self._months))
        ).drop("year", "month")

    def _loaded(self, table: str, columns: Columns) -> DataFrame:
        read = self.tables.read_or_empty if self._absent_is_empty else self.tables.read
        return read(table, columns)
