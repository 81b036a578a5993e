"""Batch jobs exposed as queries over a data directory.

Each query is a dry run: it runs its job on a scratch copy of the affected tables and returns the job's output,
leaving the data directory unchanged.
"""

from dataclasses import astuple, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.frames import create_metrics_df
from tillstar.operators.ids import highest
from tillstar.plans import batch_run, changes, compaction, dimensions, key_map, reloads
from tillstar.plans.staging import load_staging, read_staging
from tillstar.plans.strict_star import build_strict_star
from tillstar.runtime.concurrency import run_concurrently
from tillstar.runtime.scratch import materialize, create_scratch_folder
from tillstar.schema import (
    CUSTOMER,
    FACT_TABLE,
    FACTS_SCHEMA,
    MEASURES,
    PRODUCT,
    SALE_FIELDS,
    SELLER,
    STORE,
    SUPPLIER,
    Dimension,
)
from tillstar.sources import feeds
from tillstar.sources.database import Database
from tillstar.sources.tables import TableFolder
from tillstar.sources.warehouse import Warehouse


def csv_load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files into a new staging table and return its records."""
    staging_path = f"{create_scratch_folder(spark, 'staging')}/sales"
    load_staging(feeds.restore_landing_folder(spark, data_dir), staging_path)
    return read_staging(spark, staging_path).selectExpr(
        "file_name", "source_id", *SALE_FIELDS
    )


def dimensions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged members into the five dimensions and return audit metrics for each."""
    root = Warehouse(spark, data_dir, absent_is_empty=True).scratch_copy(
        with_facts=False
    )
    audits = dimensions.load_dimensions_audited(
        feeds.staged_sales(spark, data_dir), root
    )
    schema = {"dimension": "string"} | {
        field.name: "bigint" for field in fields(dimensions.LoadAudit)
    }
    return create_metrics_df(
        spark, schema, [(name, *astuple(audit)) for name, audit in audits.items()]
    )


def dim_customer_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension and return the inserted rows."""
    return _load_and_get_new_members(spark, data_dir, CUSTOMER)


def dim_seller_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the seller dimension and return the inserted rows."""
    return _load_and_get_new_members(spark, data_dir, SELLER)


def dim_product_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension and return the inserted rows."""
    return _load_and_get_new_members(spark, data_dir, PRODUCT)


def dim_store_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store dimension and return the inserted rows."""
    return _load_and_get_new_members(spark, data_dir, STORE)


def dim_supplier_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supplier dimension and return the inserted rows."""
    return _load_and_get_new_members(spark, data_dir, SUPPLIER)


def dim_product_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial product dimension load on an empty warehouse and return the new table."""
    root = create_scratch_folder(spark, "warehouse")
    dimensions.load_dimension(feeds.staged_sales(spark, data_dir), root, PRODUCT)
    return Warehouse(spark, root).dimension(PRODUCT)


def batch_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from CSV files to marts on an empty warehouse and return a summary per category."""
    root = create_scratch_folder(spark, "warehouse")
    landing = feeds.restore_landing_folder(spark, data_dir)
    batch_run.run_batch(
        landing, f"{root}/staging", root, TableFolder(spark, f"{root}/marts")
    )
    return batch_run.summarize_categories(Warehouse(spark, root))


def batch_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging and then the CSV files into the existing warehouse; return a summary per load and month."""
    root = Warehouse(spark, data_dir).scratch_copy()
    loads = [
        (None, TableFolder(spark, data_dir).path("staged_sales")),
        (feeds.restore_landing_folder(spark, data_dir), f"{root}/staging"),
    ]
    high_water_marks = []
    for landing, staging_path in loads:
        high_water_marks.append(batch_run.get_high_water_marks(Warehouse(spark, root)))
        batch_run.run_batch(
            landing, staging_path, root, TableFolder(spark, f"{root}/marts")
        )
    return batch_run.summarize_loads(Warehouse(spark, root), high_water_marks)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the key map from staging and return each key with its surrogate id."""
    staged = feeds.staged_sales(spark, data_dir)
    tables = TableFolder(spark, create_scratch_folder(spark, "keys"))
    key_map.extend_key_map(staged, tables)
    return key_map.staged_key_ids(staged, tables)


def dim_customer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer attributes that differ from the latest staged values."""
    customers = Warehouse(spark, data_dir).dimension(CUSTOMER)
    return changes.find_stale_attributes(feeds.staged_sales(spark, data_dir), customers)


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address history of each staged customer."""
    return changes.address_history(feeds.staged_sales(spark, data_dir))


def dim_product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list price history of each staged product."""
    return changes.price_history(feeds.staged_sales(spark, data_dir))


def fact_remove_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated fact table and return the removed duplicates."""
    facts = Warehouse(spark, data_dir).traced_facts()
    target_path = f"{create_scratch_folder(spark, 'facts')}/without_reloads"
    reloads.remove_reloads(facts, target_path)
    return reloads.find_removed_duplicates(facts, target_path)


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the facts by sale month and return a summary of each partition."""
    warehouse = Warehouse(spark, Warehouse(spark, data_dir).scratch_copy(dimensions=()))
    return compaction.summarize_partitions(
        compaction.read_compacted(spark, compaction.compact_warehouse(warehouse))
    )


def _load_and_get_new_members(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    original = Warehouse(spark, data_dir, absent_is_empty=True)
    root = original.scratch_copy([dimension], with_facts=False)
    dimensions.load_dimension(feeds.staged_sales(spark, data_dir), root, dimension)
    return (
        Warehouse(spark, root)
        .dimension(dimension)
        .join(original.known_keys(dimension), dimension.id, "anti")
    )
