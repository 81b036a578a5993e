"""Customer marts, derived from the customer rollup."""

from pyspark.sql import DataFrame

from tillstar.functions.measures import cents, rollup_totals
from tillstar.marts.ranking import top_n


def top_spenders(customers: DataFrame, count: int = 10) -> DataFrame:
    """Return the top customers by total spend."""
    spending = customers.selectExpr(
        "customer_id", "customer_email", "total_revenue AS total_spent"
    )
    return top_n(spending, count, cents("total_spent"), "customer_id")


def country_totals(customers: DataFrame) -> DataFrame:
    """Return order count and revenue per customer country."""
    totals = customers.groupBy("customer_country").agg(*rollup_totals())
    return totals.selectExpr(
        "customer_country", "sale_count AS orders_count", "total_revenue"
    )


def average_check(customers: DataFrame) -> DataFrame:
    """Return average order value per customer. Orders with a null total are included in the denominator."""
    return customers.selectExpr(
        "customer_id",
        "customer_email",
        "total_revenue AS total_spent",
        "sale_count AS orders_count",
        "total_revenue / sale_count AS avg_check",
    )
