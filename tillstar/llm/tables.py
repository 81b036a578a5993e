"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.columns import configure_arrow_batches
from tillstar.operators.spreading import repartition_if_needed
from tillstar.sources.tables import STRICT_READ_OPTIONS, TableFolder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents (`doc_id`, `text`, `lang`, `source`, `n_chars`), partitioned for expensive per-row work."""
    return repartition_if_needed(stored(spark, data_dir, "documents"), "doc_id")


def stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Configure the session for corpus jobs and read a table with the schema of its Parquet files."""
    configure_arrow_batches(spark)
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(
        TableFolder(spark, data_dir).path(table)
    )
