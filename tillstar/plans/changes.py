"""Track changes that the insert-only dimensions do not capture: stale attributes, address and price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstar.operators.dedup import last_per_key
from tillstar.operators.versions import build_version_history
from tillstar.plans.dimensions import with_key_defaults
from tillstar.schema import CUSTOMER, PRODUCT, Dimension


def find_stale_attributes(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per stored customer and attribute that differs from the customer's latest staged row."""
    records = staged.where(CUSTOMER.has_key).selectExpr("row_key", *CUSTOMER.fields)
    latest = last_per_key(records, CUSTOMER.key, "row_key")
    stack_args = ", ".join(
        f"'{name}', string(stored.{name}), string(latest.{name})"
        for name in CUSTOMER.attributes
    )
    return (
        customers.alias("stored")
        .join(latest.alias("latest"), list(CUSTOMER.key))
        .selectExpr(
            "customer_id",
            f"stack({len(CUSTOMER.attributes)}, {stack_args}) AS (column_name, stored_value, staged_value)",
            "row_key",
        )
        .where("NOT stored_value <=> staged_value")
    )


def address_history(staged: DataFrame) -> DataFrame:
    """Return the history of each customer's country and postal code, with version numbers and validity dates."""
    return _build_history(
        staged, CUSTOMER, ["customer_country", "customer_postal_code"]
    )


def price_history(staged: DataFrame) -> DataFrame:
    """Return the history of each product's list price, ignoring rows with a null price."""
    return _build_history(
        with_key_defaults(staged).where("product_price IS NOT NULL"),
        PRODUCT,
        ["product_price"],
    )


def _build_history(
    records: DataFrame, dimension: Dimension, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build versions by sale date and then load order, so late-arriving rows are sequenced correctly."""
    valid_records = records.where(f"{dimension.has_key} AND sale_date IS NOT NULL")
    return build_version_history(
        valid_records, dimension.key, tracked_cols, day="sale_date", serial="row_key"
    )
