"""Deduplication by key, keeping one complete row chosen by an ordering expression.

Uses aggregations instead of window functions: with map-side partial aggregation, a hot key shuffles
only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_FIXED_WIDTH_TYPES = {"boolean", "int", "bigint", "double", "date", "timestamp"}


def first_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the lowest value of the SQL expression `order` for each key."""
    return _deduplicate_by_key(rows, key, "min_by", order)


def last_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest value of the SQL expression `order` for each key."""
    return _deduplicate_by_key(rows, key, "max_by", order)


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], agg_func: str, order: str
) -> DataFrame:
    value_columns = {
        name: sql_type for name, sql_type in rows.dtypes if name not in key
    }
    if _FIXED_WIDTH_TYPES.issuperset(value_columns.values()):
        # Aggregating fixed-width columns separately allows a hash aggregate; a struct or string forces a sort.
        agg_expr = "struct({})".format(
            ", ".join(
                f"{agg_func}({name}, {order}) AS {name}" for name in value_columns
            )
        )
    else:
        agg_expr = f"{agg_func}(struct({', '.join(value_columns)}), {order})"
    deduplicated = rows.groupBy(*key).agg(expr(f"{agg_expr} AS picked"))
    return deduplicated.selectExpr(
        *(name if name in key else f"picked.{name}" for name in rows.columns)
    )
