"""Revenue and customer trends. All windows run over aggregates, so the date range bounds their partition sizes."""

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.functions.measures import cents, rollup_totals, sale_totals
from tillstar.plans.flatten import with_attributes
from tillstar.runtime.session import fits_broadcast
from tillstar.schema import STORE
from tillstar.sources.warehouse import Warehouse


def revenue_cube(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales by year, product category and store country, including all subtotals.

    `rolled_up` is the grouping ID bitmask that distinguishes subtotals from null values: 4 for year, 2 for category
    and 1 for country. Subtotals are computed from the finest-grained aggregates rather than from the facts.
    """
    cube_columns = ("year", "product_category", "store_country")
    year = named_columns(year="year(sale_date)")
    countries = warehouse.dimension(STORE).select("store_id", "store_country")
    if fits_broadcast(countries):
        base_totals = (
            with_attributes(warehouse, cube_columns[1:])
            .groupBy(*year, *cube_columns[1:])
            .agg(*sale_totals())
        )
    else:
        # Pre-aggregate by store before joining a large store dimension to avoid shuffling the facts.
        by_store = with_attributes(warehouse, ["product_category"]).groupBy(
            *year, "product_category", "store_id"
        )
        base_totals = (
            by_store.agg(*sale_totals())
            .join(countries, "store_id", "left")
            .groupBy(*cube_columns)
            .agg(*rollup_totals())
        )
    cube = base_totals.cube(*cube_columns).agg(
        *named_columns(rolled_up="int(grouping_id())"), *rollup_totals()
    )
    return cube.select(
        "rolled_up", *cube_columns, "sale_count", "total_quantity", "total_revenue"
    )


def rolling_store_revenue(
    facts: DataFrame, window_days: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Compute daily and rolling revenue for each store and day with sales. Window sizes are in calendar days."""
    rolling_sums = {
        f"revenue_{days}d": f"sum(revenue) OVER (PARTITION BY store_id ORDER BY sale_date RANGE {days - 1} PRECEDING)"
        for days in window_days
    }
    amounts = [
        f"{cents(amount)} / 100 AS {name}"
        for name, amount in {"day_revenue": "revenue", **rolling_sums}.items()
    ]
    return (
        facts.where("store_id IS NOT NULL AND sale_date IS NOT NULL")
        .groupBy("store_id", "sale_date")
        .agg(*sale_totals())
        .selectExpr("*", "coalesce(total_revenue, 0) AS revenue")
        .selectExpr("store_id", "sale_date", "sale_count", *amounts)
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each cohort, defined by month of first purchase."""
    active_months = (
        facts.where("customer_id IS NOT NULL AND sale_date IS NOT NULL")
        .selectExpr("customer_id", "trunc(sale_date, 'month') AS month")
        .distinct()
        .selectExpr(
            "month", "min(month) OVER (PARTITION BY customer_id) AS cohort_month"
        )
    )
    return (
        active_months.groupBy("cohort_month", "month")
        .agg(*named_columns(active_customers="count(*)"))
        .selectExpr(
            "cohort_month",
            "int(months_between(month, cohort_month)) AS months_since",
            "active_customers",
            "first_value(active_customers) OVER (PARTITION BY cohort_month ORDER BY month) AS cohort_size",
        )
        .selectExpr("*", "active_customers / cohort_size AS retention")
    )
