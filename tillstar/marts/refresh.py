"""Incremental refresh of the monthly marts without rescanning historical facts.

A ledger table next to the marts stores each load's monthly totals, partitioned by load id. The marts are
aggregated from the ledger, so late-arriving sales update the correct months. Loads are idempotent: a rerun
overwrites its own partition, so recovering from a crash only requires rerunning the load.
"""

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstar.functions.measures import rollup_totals
from tillstar.marts.periods import month_on_month, monthly_totals
from tillstar.marts.rollups import monthly_sales
from tillstar.runtime.concurrency import run_concurrently
from tillstar.sources.tables import TableFolder, write_table

LEDGER = "time_monthly_loads"
MONTH_TOTALS = {
    "year": "int",
    "month": "int",
    "sale_count": "bigint",
    "total_quantity": "bigint",
    "total_revenue": "double",
}


def refresh_monthly_marts(marts: TableFolder, sales: DataFrame, load_id: str) -> None:
    """Apply one load of sales to `time_monthly` and `time_revenue_comp`.

    The first call creates the marts and should be given the historical facts. `load_id` identifies the load.
    """
    if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
        raise ValueError(
            f"a load id holds only letters, digits, '_', '.' and '-': {load_id!r}"
        )
    load_totals = monthly_sales(sales).select(*MONTH_TOTALS)
    write_table(load_totals, f"{marts.path(LEDGER)}/load_id={load_id}", "overwrite")

    months = _ledger(marts).groupBy("year", "month").agg(*rollup_totals())
    refreshed = {
        "time_monthly": monthly_totals(months),
        "time_revenue_comp": month_on_month(months),
    }
    run_concurrently(
        marts.spark,
        {
            name: partial(marts.write, name, df, "overwrite")
            for name, df in refreshed.items()
        },
    )


def read_refreshed_months(marts: TableFolder, load_id: str) -> DataFrame:
    """Read the published `time_revenue_comp` with `added_rows`, the number of sales the load added per month."""
    ledger = _ledger(marts)
    published = marts.read("time_revenue_comp", dict(month_on_month(ledger).dtypes))
    load_counts = ledger.where(col("load_id") == load_id).selectExpr(
        "struct(year, month) AS period", "sale_count"
    )
    return (
        published.selectExpr("*", "struct(year, month) AS period")
        .join(load_counts, "period", "left")
        .selectExpr(
            "year",
            "month",
            "total_revenue",
            "total_quantity",
            "coalesce(sale_count, 0) AS added_rows",
            "prev_revenue",
            "mom_growth",
        )
    )


def _ledger(marts: TableFolder) -> DataFrame:
    return marts.read(LEDGER, {**MONTH_TOTALS, "load_id": "string"})
