"""Readers for the three input feeds, stored as Parquet tables alongside the star schema in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.spreading import repartition_if_needed
from tillstar.runtime import storage
from tillstar.runtime.scratch import create_scratch_folder
from tillstar.schema import STAGED_SALES_SCHEMA
from tillstar.sources.landing import LandingFolder, unpack_files
from tillstar.sources.tables import TableFolder
from tillstar.sources.topic import FolderTopic


def staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat staging table. Rows are typed but not cleaned, and `row_key` gives their load order."""
    return TableFolder(spark, data_dir).read("staged_sales", STAGED_SALES_SCHEMA)


def message_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    """Return the sale message topic, which consumers read in place."""
    path = TableFolder(spark, data_dir).path("sale_messages")
    if not storage.exists(spark, path):
        raise FileNotFoundError(path)
    return FolderTopic(spark, path)


def sale_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sale message topic as a DataFrame of `seq`, `sent_at` and JSON `payload`, ready for decoding."""
    return repartition_if_needed(message_topic(spark, data_dir).read(), "seq")


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived landing folder, with one row of `file_name` and `csv_text` per file."""
    return TableFolder(spark, data_dir).read(
        "csv_files", {"file_name": "string", "csv_text": "string"}
    )


def restore_landing_folder(spark: SparkSession, data_dir: str) -> LandingFolder:
    """Restore the archived CSV files to a landing folder in scratch space."""
    return unpack_files(
        csv_files(spark, data_dir), create_scratch_folder(spark, "landing")
    )
