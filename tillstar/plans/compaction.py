"""Compact the fact table's load batches into one partition per sale month."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.columns import named_columns
from tillstar.functions.dates import Month, in_months
from tillstar.functions.measures import sale_totals
from tillstar.operators.ids import highest
from tillstar.schema import FACTS_WITH_LINEAGE_SCHEMA
from tillstar.sources.tables import read_table, write_by_month
from tillstar.sources.warehouse import Warehouse


def compact_facts(
    facts: DataFrame, target_path: str, months: Collection[Month] | None = None
) -> int:
    """Write the facts to `year=<y>/month=<m>` partitions and return the number of rows written.

    Dynamic partition overwrite replaces only the partitions that receive rows, so reruns are idempotent.
    Pass `months` to rewrite only those months.
    """
    selected_facts = facts if months is None else facts.where(in_months(months))
    return write_by_month(selected_facts, target_path, partitionOverwriteMode="dynamic")


def compact_warehouse(warehouse: Warehouse) -> str:
    """Compact all current facts within the warehouse and return the output path, which subsequent reads use."""
    facts = warehouse.traced_facts()
    max_sale_id = str(highest(facts, "sale_id"))
    ledger = warehouse.compactions
    if max_sale_id not in ledger.entries():
        write_by_month(facts, ledger.rows_path(max_sale_id))
        ledger.add(max_sale_id)
    return ledger.rows_path(max_sale_id)


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Read the compacted facts. Filtering on `year` and `month` enables partition pruning."""
    return read_table(
        spark, {**FACTS_WITH_LINEAGE_SCHEMA, "year": "int", "month": "int"}, path
    )


def summarize_partitions(compacted: DataFrame) -> DataFrame:
    """Return the fact count, id range and totals for each monthly partition."""
    return (
        compacted.groupBy("year", "month")
        .agg(
            *sale_totals(),
            *named_columns(first_sale_id="min(sale_id)", last_sale_id="max(sale_id)")
        )
        .select(
            "year",
            "month",
            "sale_count",
            "first_sale_id",
            "last_sale_id",
            "total_quantity",
            "total_revenue",
        )
    )
