"""Conversion of SQL expression strings to columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for use in `groupBy` and `agg`."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]
