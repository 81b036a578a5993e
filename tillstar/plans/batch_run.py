"""The end-to-end batch pipeline, from CSV files to published marts."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Literal, TypeVar

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.functions.dates import sale_month
from tillstar.functions.measures import sale_totals
from tillstar.marts.export import export_marts
from tillstar.operators.ids import get_max_ids
from tillstar.plans.dimensions import load_dimensions
from tillstar.plans.facts import load_facts
from tillstar.plans.flatten import with_attributes
from tillstar.plans.staging import StagingTable, load_staging
from tillstar.runtime import storage
from tillstar.runtime.scratch import scratch_scope
from tillstar.schema import DIMENSIONS, FACT_TABLE
from tillstar.sources.landing import LandingFolder
from tillstar.sources.ledger import Ledger
from tillstar.sources.tables import TableStore
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Report = TypeVar("Report")


def run_batch(
    landing: LandingFolder | None,
    staging_path: str,
    warehouse_root: str,
    marts: TableStore,
) -> dict[str, dict[str, int]]:
    """Load staging, dimensions and facts, then overwrite the marts; return the row counts written per stage.

    If `landing` is None, the existing staging table is used as is. Each stage reads the previous stage's output,
    and the first failure aborts the run. Stages skip data that is already loaded, so rerun the pipeline to
    recover from any failure.
    """
    staging = StagingTable(marts.spark, staging_path)
    stages = {
        "staging": lambda: {
            "staging": load_staging(landing, staging_path) if landing else 0
        },
        "dimensions": lambda: process_pending_loads(
            "dimensions", load_dimensions, staging, warehouse_root
        ),
        "facts": lambda: {
            FACT_TABLE: process_pending_loads(
                "facts", load_facts, staging, warehouse_root
            )
        },
        "marts": lambda: export_marts(
            Warehouse(marts.spark, warehouse_root), marts, "overwrite"
        ),
    }
    rows_written = {}
    for stage, run_stage in stages.items():
        with scratch_scope(marts.spark):
            rows_written[stage] = run_stage()
        log.info("stage %s wrote %s", stage, rows_written[stage])
    return rows_written


def process_pending_loads(
    stage: Literal["dimensions", "facts"],
    load_fn: Callable[[DataFrame, str], Report],
    staging: StagingTable,
    warehouse_root: str,
) -> Report:
    """Run `load_fn` on the staging loads not yet in this stage's ledger, then record them as processed."""
    if not storage.exists(staging.spark, staging.path):
        raise FileNotFoundError(staging.path)
    ledger = Ledger(staging.spark, f"{warehouse_root}/finished_loads/{stage}")
    processed = ledger.entries()
    pending = {
        name: path
        for name, path in staging.closed_loads().items()
        if name not in processed
    }
    report = load_fn(staging.read(pending.values()), warehouse_root)
    for name in pending:
        ledger.add(name)
    return report


def get_high_water_marks(warehouse: Warehouse) -> dict[str, int]:
    """Return the maximum of each id column in the star schema. Rows loaded later get higher ids."""
    dimension_keys = {
        dimension.id: warehouse.known_keys(dimension) for dimension in DIMENSIONS
    }
    return get_max_ids({**dimension_keys, "sale_id": warehouse.facts()})


def summarize_loads(
    warehouse: Warehouse, high_water_marks: Sequence[Mapping[str, int]]
) -> DataFrame:
    """Return fact totals per load and sale month, with counts of the referenced members inserted by that load.

    `high_water_marks` holds the result of `get_high_water_marks` before each load. Loads are numbered from 1,
    and pre-existing facts belong to load 0.
    """
    load_no_expr = " + ".join(
        f"int(sale_id > {max_ids['sale_id']})" for max_ids in high_water_marks
    )
    new_member_counts = {}
    for dimension in DIMENSIONS:
        previous_max_id = "array(NULL, {})[load_no]".format(
            ", ".join(f"{max_ids[dimension.id]}L" for max_ids in high_water_marks)
        )
        new_member_counts[f"new_{dimension.name}s"] = (
            f"count(DISTINCT IF({dimension.id} > {previous_max_id}, {dimension.id}, NULL))"
        )
    facts = warehouse.facts().selectExpr("*", f"{load_no_expr} AS load_no")
    return facts.groupBy("load_no", *sale_month()).agg(
        *sale_totals(), *named_columns(**new_member_counts)
    )


def summarize_categories(warehouse: Warehouse) -> DataFrame:
    """Return sales totals and each dimension's distinct member count per product category."""
    member_counts = named_columns(
        **{
            f"{dimension.name}s": f"count(DISTINCT {dimension.id})"
            for dimension in DIMENSIONS
        }
    )
    return (
        with_attributes(warehouse, ["product_category"])
        .groupBy("product_category")
        .agg(*sale_totals(), *member_counts)
    )
