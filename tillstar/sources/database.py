"""JDBC access to relational database tables. The JDBC driver jar must be on Spark's classpath."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row, SparkSession

from tillstar.errors import IntegrityError
from tillstar.runtime import storage
from tillstar.runtime.session import runs_in_one_process, get_settings_with_prefix
from tillstar.schema import Columns
from tillstar.sources.tables import WriteMode

SETTING_PREFIX = "spark.tillstar.database."
MAX_WRITE_ATTEMPTS = 3
JDBC_BATCH_SIZE = 2000

# Spark-to-SQL type mapping, and the databases that use TEXT instead of CLOB for unbounded strings.
_SQL_TYPES = {"int": "INTEGER", "double": "DOUBLE PRECISION", "string": "CLOB"}
_TEXT_DATABASES = ("jdbc:postgresql:", "jdbc:sqlite:")

# Embedded Derby settings: disable the log file and disk syncs, and tune pages for bulk writes.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.system.durability": "test",
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "4000",
}


def quote_columns(names: Iterable[str], table_alias: str = "") -> str:
    """Return a comma-separated list of quoted column names for use in SQL."""
    return ", ".join(f'{table_alias}"{name}"' for name in names)


@dataclass(frozen=True)
class Database:
    """A database at a JDBC `url`, accessed with at most `connections` connections per table.

    `options` are Spark JDBC options, such as `user`, `password` or `createTableOptions`.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """The database that the session's `spark.tillstar.database.*` settings describe.

        `.url` and `.connections` fill the fields of those names; every other setting is a JDBC option.
        """
        options = get_settings_with_prefix(spark, SETTING_PREFIX)
        configured_url = options.pop("url", None)
        connections = int(options.pop("connections", cls.connections))
        return cls(
            spark,
            url or configured_url or _create_embedded_database(spark),
            options,
            connections,
        )

    def read(self, table: str, columns: Columns) -> DataFrame:
        """Read the given columns, range-partitioning the read on the first column if it is a `bigint`."""
        reader = self.spark.read.format("jdbc").options(**self._options(table))
        partition_column, partition_type = next(iter(columns.items()))
        if partition_type == "bigint":
            bounds_expr = f'MIN("{partition_column}") AS lowest, MAX("{partition_column}") AS highest'
            lower_bound, upper_bound = self.fetch_row(
                f"SELECT {bounds_expr} FROM {table}"
            )
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=partition_column,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                )
        return reader.load().selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
        )

    def write(self, table: str, rows: DataFrame, mode: WriteMode) -> int:
        """Write `rows` exactly once, creating the table if needed, and return the row count."""
        if mode != "append":
            return self._fill(table, rows, mode)
        self._save(table, rows.limit(0), "append")
        return self.append(table, rows)

    def append(
        self, table: str, rows: DataFrame, columns: Columns | None = None
    ) -> int:
        """Atomically append rows to an existing table. `columns` optionally gives the table's declared schema."""
        with self.incoming(table, rows, columns) as (staging_table, row_count):
            self.execute(
                f"INSERT INTO {table} ({quote_columns(rows.columns)}) SELECT {quote_columns(rows.columns)} FROM {staging_table}"
            )
        return row_count

    @contextmanager
    def incoming(
        self, table: str, rows: DataFrame, columns: Columns | None = None
    ) -> Iterator[tuple[str, int]]:
        """Write `rows` in parallel to a temporary staging table for `table`, and yield its name and row count.

        A single statement can then insert or merge the staged rows in one transaction.
        """
        staging_table = f"{table}_in_{uuid.uuid4().hex[:12]}"
        sized_columns = [
            f"{column} {dtype}"
            for column, dtype in (columns or {}).items()
            if "(" in dtype
        ]
        writer = (
            replace(
                self,
                options={
                    **self.options,
                    "createTableColumnTypes": ", ".join(sized_columns),
                },
            )
            if sized_columns
            else self
        )
        writer._save(staging_table, rows.limit(0), "errorifexists")
        try:
            yield staging_table, writer._fill(staging_table, rows, "append")
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def create(self, table: str, columns: Columns, unique_column: str) -> None:
        """Create a table if missing, with the first column as primary key and a unique constraint on `unique_column`."""
        if self._has(table):
            return
        sql_types = _SQL_TYPES | (
            {"string": "TEXT"} if self.url.startswith(_TEXT_DATABASES) else {}
        )
        constraints = {
            next(iter(columns)): " NOT NULL PRIMARY KEY",
            unique_column: " UNIQUE",
        }
        column_defs = (
            f'"{name}" {sql_types.get(dtype, dtype.upper())}{constraints.get(name, "")}'
            for name, dtype in columns.items()
        )
        self.execute(f"CREATE TABLE {table} ({', '.join(column_defs)})")

    def fetch_row(self, query: str) -> Row:
        """Run a query in the database's SQL dialect and return the first row."""
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, url=self.url, query=query)
            .load()
            .first()
        )

    def execute(self, statement: str) -> None:
        """Execute a statement that Spark's JDBC data source does not support."""
        with self._connect() as connection:
            connection.createStatement().execute(statement)

    def _fill(self, table: str, rows: DataFrame, mode: WriteMode) -> int:
        """Write `rows` as the full contents of a table and verify the row count.

        Each task commits independently, so a task whose executor is lost just after the commit is retried and
        duplicates its rows. The row count check detects this, and the table is overwritten.
        """
        expected_count = rows.count()
        for _ in range(MAX_WRITE_ATTEMPTS):
            self._save(table, rows, mode)
            (actual_count,) = self.fetch_row(
                f"SELECT COUNT(*) AS stored_rows FROM {table}"
            )
            if actual_count == expected_count:
                return expected_count
            mode = "overwrite"
        raise IntegrityError(
            f"{table} holds {actual_count} rows after {expected_count} were written"
        )

    def _save(self, table: str, rows: DataFrame, mode: WriteMode) -> None:
        rows.write.format("jdbc").options(**self._options(table)).mode(mode).save()

    def _options(self, table: str) -> dict:
        tuning_options = {
            "batchsize": JDBC_BATCH_SIZE,
            "fetchsize": JDBC_BATCH_SIZE,
            "numPartitions": self.connections,
        }
        return {**tuning_options, **self.options, "url": self.url, "dbtable": table}

    def _has(self, table: str) -> bool:
        """Return whether a table exists. Raises if the database is unreachable."""
        with self._connect() as connection:
            try:
                connection.createStatement().execute(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))


def _create_embedded_database(spark: SparkSession) -> str:
    """Return the URL of a new Derby database for local trial runs. It opens no port, so only this JVM can connect."""
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {SETTING_PREFIX}url to a database that all executors can reach"
        )
    for name, value in _DERBY_SETTINGS.items():
        spark._jvm.java.lang.System.getProperties().putIfAbsent(name, value)
    folder = storage.make_temporary_folder(
        spark, f"file:{tempfile.gettempdir()}", "tillstar-database"
    )
    return f"jdbc:derby:{folder.removeprefix('file:')}/trial;create=true"
