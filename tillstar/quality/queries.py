"""Data quality checks exposed as queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.frames import labelled, union_all
from tillstar.plans.batch_run import run_batch
from tillstar.plans.dimensions import with_key_defaults
from tillstar.quality import chains, integrity, profiles, quarantine, senders
from tillstar.runtime.scratch import materialize, create_scratch_folder
from tillstar.schema import DIMENSIONS, REQUIRED_DIMENSIONS
from tillstar.sources import feeds
from tillstar.sources.landing import ALL_CSV_GLOB, SALE_FILES_GLOB
from tillstar.sources.tables import TableFolder
from tillstar.sources.topic import FolderTopic
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.stream_run import run_streaming_pipeline


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate natural keys in staging and in each dimension table."""
    staged_df = with_key_defaults(feeds.staged_sales(spark, data_dir))
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        labelled(
            integrity.profile_duplicate_keys(df, dimension),
            table_name=table,
            dimension=dimension.name,
        )
        for dimension in DIMENSIONS
        for table, df in (
            ("staged_sales", staged_df),
            (dimension.table, warehouse.dimension(dimension)),
        )
    )


def dq_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and blanks in the required columns of the staging and dimension tables."""
    warehouse = Warehouse(spark, data_dir)
    required_columns = [
        name for dimension in REQUIRED_DIMENSIONS for name in dimension.key
    ]
    tables = [
        ("staged_sales", feeds.staged_sales(spark, data_dir), required_columns),
        *(
            (dimension.table, warehouse.dimension(dimension), dimension.key)
            for dimension in REQUIRED_DIMENSIONS
        ),
    ]
    return union_all(
        labelled(profiles.profile_missing_values(df, columns), table_name=table)
        for table, df, columns in tables
    )


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact table with no matching dimension row."""
    return integrity.find_orphan_ids(Warehouse(spark, data_dir))


def dq_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staged strings that exceed the star schema's length limit, per column."""
    return profiles.profile_overlong_values(feeds.staged_sales(spark, data_dir))


def csv_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile values in the sales files that would become null when cast, per field."""
    return profiles.profile_cast_failures(
        feeds.restore_landing_folder(spark, data_dir).read(SALE_FILES_GLOB)
    )


def csv_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV files that duplicate another file's records and would cause sales to be double-counted."""
    return senders.find_duplicate_files(
        feeds.restore_landing_folder(spark, data_dir).read(ALL_CSV_GLOB)
    )


def messages_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unknown message fields relative to the declared schema."""
    return senders.detect_schema_drift(feeds.sale_messages(spark, data_dir))


def fact_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count surrogate key lookup matches and misses for staged sales, by dimension and miss reason."""
    staged_df = with_key_defaults(feeds.staged_sales(spark, data_dir))
    warehouse = Warehouse(spark, data_dir)
    return union_all(
        labelled(
            profiles.profile_lookup_misses(
                staged_df, warehouse.known_keys(dimension), dimension
            ),
            dimension=dimension.name,
        )
        for dimension in DIMENSIONS
    )


def staging_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that occur in at least 1% of staged rows, such as placeholder accounts."""
    return profiles.find_heavy_hitters(feeds.staged_sales(spark, data_dir))


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staging into clean and quarantine tables, and return the reasons each row was quarantined."""
    target = TableFolder(spark, create_scratch_folder(spark, "quarantine"))
    quarantine.split_staging(feeds.staged_sales(spark, data_dir), target)
    return quarantine.quarantine_reasons(target)


def batch_stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files through the batch and streaming pipelines, and return the sales that differ between them."""
    root = create_scratch_folder(spark, "chains")
    landing = feeds.restore_landing_folder(spark, data_dir)
    topic = FolderTopic(spark, f"{root}/topic")
    run_batch(
        landing, f"{root}/staging", f"{root}/batch", TableFolder(spark, f"{root}/marts")
    )
    run_streaming_pipeline(landing, topic, f"{root}/stream")
    warehouses = (
        Warehouse(spark, f"{root}/{pipeline}", absent_is_empty=True)
        for pipeline in ("batch", "stream")
    )
    return materialize(
        chains.reconcile_batch_and_stream(*warehouses, topic), "findings"
    )
