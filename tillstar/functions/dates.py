"""Date expressions and month filters for sales and messages."""

from collections.abc import Collection

from pyspark.sql import Column

from tillstar.functions.columns import named_columns

Month = tuple[int, int] | None
"""A (year, month) pair, or None for undated sales."""


def sale_month() -> list[Column]:
    """Return `year` and `month` grouping columns derived from `sale_date`; both are null for undated sales."""
    return named_columns(year="year(sale_date)", month="month(sale_date)")


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"


def in_months(months: Collection[Month]) -> str:
    """Build a filter for the given months directly on `sale_date`, which allows predicate pushdown."""
    template = "sale_date BETWEEN make_date({0:d}, {1:d}, 1) AND last_day(make_date({0:d}, {1:d}, 1))"
    return (
        " OR ".join(
            template.format(*month) if month else "sale_date IS NULL"
            for month in months
        )
        or "false"
    )


def in_month_partitions(months: Collection[Month]) -> str:
    """Build a filter for the given months on the `year` and `month` partition columns."""
    template = "(year = {:d} AND month = {:d})"
    return (
        " OR ".join(
            template.format(*month) if month else "year IS NULL" for month in months
        )
        or "false"
    )
