"""Store marts, derived from the store rollup."""

from pyspark.sql import DataFrame

from tillstar.functions.measures import cents, rollup_totals
from tillstar.marts.ranking import top_n


def top_stores(stores: DataFrame, count: int = 5) -> DataFrame:
    """Return the top stores by revenue."""
    revenue = stores.select("store_id", "store_name", "total_revenue")
    return top_n(revenue, count, cents("total_revenue"), "store_id")


def city_revenue(stores: DataFrame) -> DataFrame:
    """Return revenue per store country and city."""
    totals = stores.groupBy("store_country", "store_city").agg(*rollup_totals())
    return totals.select("store_country", "store_city", "total_revenue")


def average_check(stores: DataFrame) -> DataFrame:
    """Return average order value per store, excluding orders with a null total."""
    return stores.selectExpr("store_id", "store_name", "avg_order_value AS avg_check")
