"""Expressions for monetary amounts and other sales measures."""

from pyspark.sql import Column

from tillstar.functions.columns import named_columns

UNIT_PRICE = "IF(sale_quantity > 0, try_divide(sale_total_price, sale_quantity), NULL)"


def cents(amount: str) -> str:
    """Convert an amount to whole cents, using a double to avoid overflow."""
    return f"rint(({amount}) * 100)"


def money_sum(amount: str) -> str:
    """Sum monetary amounts, returning null if all are null.

    A plain sum of doubles depends on row order, so reruns differ and returns do not cancel
    sales exactly. Whole cents sum exactly (up to 2^53 cents); any fractional cents are
    summed separately so they are not lost.
    """
    whole_cents = cents(amount)
    return (
        f"(sum({whole_cents}) / 100 + sum(nanvl(({amount}) - {whole_cents} / 100, 0)))"
    )


def sale_totals() -> list[Column]:
    """Return the `sale_count`, `total_quantity` and `total_revenue` aggregates over sales."""
    return named_columns(
        sale_count="count(*)",
        total_quantity="sum(sale_quantity)",
        total_revenue=money_sum("sale_total_price"),
    )


def rollup_totals() -> list[Column]:
    """Return aggregates that roll up `sale_totals` rows to a coarser grain."""
    return named_columns(
        sale_count="sum(sale_count)",
        total_quantity="sum(total_quantity)",
        total_revenue=money_sum("total_revenue"),
    )
