"""Build a new star schema from a denormalized table in a single run."""

from pyspark.sql import DataFrame

from tillstar.plans.dimensions import load_dimensions
from tillstar.plans.facts import load_facts
from tillstar.quality.integrity import verify_star
from tillstar.schema import FACT_TABLE
from tillstar.sources.warehouse import Warehouse


def build_strict_star(flat_sales: DataFrame, warehouse_root: str) -> dict[str, int]:
    """Create and validate the six tables using strict keys; return the number of rows written to each.

    No defaults are applied: a key with any null column, including a product's brand, color or size, gets no
    dimension row and leaves the fact's foreign key null. Rerunning on the same input completes an interrupted build.
    """
    rows_written = load_dimensions(flat_sales, warehouse_root, strict=True)
    rows_written[FACT_TABLE] = load_facts(flat_sales, warehouse_root, strict=True)
    verify_star(Warehouse(flat_sales.sparkSession, warehouse_root))
    return rows_written
