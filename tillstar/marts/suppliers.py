"""Supplier marts, derived from the supplier rollup."""

from pyspark.sql import DataFrame

from tillstar.functions.measures import cents, rollup_totals
from tillstar.marts.ranking import top_n


def top_suppliers(suppliers: DataFrame, count: int = 5) -> DataFrame:
    """Return the top suppliers by revenue."""
    revenue = suppliers.select("supplier_id", "supplier_name", "total_revenue")
    return top_n(revenue, count, cents("total_revenue"), "supplier_id")


def average_price(suppliers: DataFrame) -> DataFrame:
    """Return average unit price per supplier, not weighted by quantity. Product returns have no unit price."""
    return suppliers.select("supplier_id", "supplier_name", "avg_unit_price")


def country_revenue(suppliers: DataFrame) -> DataFrame:
    """Return revenue per supplier country."""
    totals = suppliers.groupBy("supplier_country").agg(*rollup_totals())
    return totals.select("supplier_country", "total_revenue")
