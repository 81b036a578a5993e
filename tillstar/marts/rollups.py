"""Fact table rollups that the marts are derived from.

Facts are pre-aggregated by id before joining a dimension. The join then processes one row per dimension
member instead of one per sale, so high-volume members cause no skew. Spark prunes the measures a mart
does not use all the way down to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillstar.functions.columns import named_columns
from tillstar.functions.dates import sale_month
from tillstar.functions.measures import UNIT_PRICE, money_sum, sale_totals
from tillstar.schema import Dimension
from tillstar.sources.warehouse import Warehouse


def _measures() -> list[Column]:
    # Each order is a single sale_id, the fact table's primary key, so there is no need to group by order.
    return sale_totals() + named_columns(
        avg_order_value=f"try_divide({money_sum('sale_total_price')}, count(sale_total_price))",
        avg_unit_price=f"avg({UNIT_PRICE})",
    )


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate sales by `year` and `month`. Sales without a date are grouped into one row."""
    return sales.groupBy(*sale_month()).agg(*_measures())


def member_sales(
    warehouse: Warehouse, dimension: Dimension, fields: Sequence[str]
) -> DataFrame:
    """Aggregate facts by dimension id and left join the dimension's `fields`."""
    totals = warehouse.facts().groupBy(dimension.id).agg(*_measures())
    return totals.join(
        warehouse.dimension(dimension).selectExpr(dimension.id, *fields),
        dimension.id,
        "left",
    )
