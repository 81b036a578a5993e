"""Reconciliation of published marts against results recomputed from the star schema.

The expected results inner join facts to products, while the marts keep facts with no matching product.
A mismatch therefore indicates either a stale mart or orphaned fact rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.columns import named_columns
from tillstar.functions.measures import rollup_totals, sale_totals
from tillstar.marts.ranking import top_n
from tillstar.operators.frames import labelled, union_all
from tillstar.runtime.scratch import materialize
from tillstar.schema import PRODUCT
from tillstar.sources.tables import TableStore
from tillstar.sources.warehouse import Warehouse

RECONCILED_MARTS = ("products_top10", "revenue_by_category", "product_rating_stats")
RELATIVE_TOLERANCE = 1e-9


def matched_product_sales(warehouse: Warehouse) -> DataFrame:
    """Return sales totals per product, excluding facts with no match in the product dimension."""
    products = warehouse.dimension(PRODUCT).select(
        "product_id", "product_name", "product_category"
    )
    return (
        warehouse.facts()
        .groupBy("product_id")
        .agg(*sale_totals())
        .join(products, "product_id")
    )


def matched_best_sellers(product_sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by units sold, given the output of `matched_product_sales`."""
    totals = product_sales.select(
        "product_id", "product_name", "total_quantity", "total_revenue"
    )
    return top_n(totals, count, "total_quantity", "product_id")


def matched_category_totals(product_sales: DataFrame) -> DataFrame:
    """Return revenue and units sold per category, given the output of `matched_product_sales`."""
    totals = product_sales.groupBy("product_category").agg(*rollup_totals())
    return totals.select("product_category", "total_revenue", "total_quantity")


def reconcile(warehouse: Warehouse, published: TableStore) -> DataFrame:
    """Read each of the `RECONCILED_MARTS` from `published` and return one `compare_tables` row per mart."""
    product_sales = materialize(matched_product_sales(warehouse), "sold")
    ratings = (
        warehouse.dimension(PRODUCT)
        .groupBy("product_id", "product_name")
        .agg(
            *named_columns(
                avg_rating="avg(product_rating)", total_reviews="sum(product_reviews)"
            )
        )
    )
    checks = {
        "products_top10": (matched_best_sellers(product_sales), "product_id"),
        "revenue_by_category": (
            matched_category_totals(product_sales).drop("total_quantity"),
            "product_category",
        ),
        "product_rating_stats": (ratings, "product_id"),
    }
    return union_all(
        labelled(
            compare_tables(published.read(name, dict(expected.dtypes)), expected, key),
            mart=name,
        )
        for name, (expected, key) in checks.items()
    )


def compare_tables(mart: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """Count the rows in each table, the keys found on only one side, and the shared keys with mismatched values.

    Keys and values use null-safe equality. `expected` must have one row per key. A mart that was appended to
    may have duplicate keys; a key counts as a mismatch if any of its rows differs.
    """
    match_expr = " AND ".join(
        _values_match_expr(name, sql_type)
        for name, sql_type in expected.dtypes
        if name != key
    )
    mart_side = mart.selectExpr(f"struct({key}) AS key", "struct(*) AS mart")
    expected_side = expected.selectExpr(
        f"struct({key}) AS key", "struct(*) AS expected"
    )
    key_stats = (
        mart_side.join(expected_side, "key", "full")
        .groupBy("key")
        .agg(
            *named_columns(
                mart_rows="count(mart)",
                in_check="count(expected) > 0",
                equal=f"every({match_expr})",
            )
        )
    )
    return key_stats.agg(
        expr("coalesce(sum(mart_rows), 0) AS mart_rows"),
        expr("count_if(in_check) AS check_rows"),
        expr("count_if(NOT in_check) AS only_in_mart"),
        expr("count_if(mart_rows = 0) AS only_in_check"),
        expr("count_if(in_check AND mart_rows > 0 AND NOT equal) AS differing"),
    )


def _values_match_expr(column: str, sql_type: str) -> str:
    left = f"mart.{column}"
    right = f"expected.{column}"
    if sql_type != "double":
        return f"{left} <=> {right}"
    within_tolerance = f"abs({left} - {right}) < {RELATIVE_TOLERANCE} * greatest(abs({left}), abs({right}))"
    return f"({left} <=> {right} OR coalesce({within_tolerance}, false))"
