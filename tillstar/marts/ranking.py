"""Top-N and bottom-N selection with deterministic tie-breaking."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, expr


def top_n(df: DataFrame, count: int, order_by: str, id_column: str) -> DataFrame:
    """Return the top `count` rows by the SQL expression `order_by`, nulls last, breaking ties by lowest id.

    Each task keeps only its local top rows, which avoids a global sort.
    """
    return df.orderBy(
        expr(order_by).desc_nulls_last(), asc_nulls_last(id_column)
    ).limit(count)


def bottom_n(df: DataFrame, count: int, order_by: str, id_column: str) -> DataFrame:
    """Return the bottom `count` rows by the SQL expression `order_by`, nulls first, breaking ties by lowest id."""
    return df.orderBy(
        expr(order_by).asc_nulls_first(), asc_nulls_first(id_column)
    ).limit(count)
