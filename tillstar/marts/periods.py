"""Time-based sales marts, derived from the monthly rollup."""

from pyspark.sql import DataFrame

from tillstar.functions.measures import cents, rollup_totals


def monthly_totals(months: DataFrame) -> DataFrame:
    """Return revenue and units sold per month."""
    return months.select("year", "month", "total_revenue", "total_quantity")


def yearly_totals(months: DataFrame) -> DataFrame:
    """Return revenue and units sold per year."""
    return (
        months.groupBy("year")
        .agg(*rollup_totals())
        .select("year", "total_revenue", "total_quantity")
    )


def month_on_month(months: DataFrame) -> DataFrame:
    """Return revenue growth over the previous month with sales in the same year; null if that revenue is zero."""
    growth_expr = "try_divide(total_revenue - prev_revenue, prev_revenue)"
    return (
        monthly_totals(months)
        .selectExpr(
            "*",
            "lag(total_revenue) OVER (PARTITION BY year ORDER BY month) AS prev_revenue",
        )
        .selectExpr(
            "*", f"IF({cents('prev_revenue')} = 0, NULL, {growth_expr}) AS mom_growth"
        )
    )


def average_order(months: DataFrame) -> DataFrame:
    """Return average order value per month, excluding orders with a null total."""
    return months.select("year", "month", "avg_order_value")
