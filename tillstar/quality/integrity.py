"""Primary key, unique key and foreign key checks for the star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstar.errors import IntegrityError
from tillstar.functions.columns import named_columns
from tillstar.operators.frames import union_all
from tillstar.schema import DIMENSIONS, FACT_TABLE, Dimension
from tillstar.sources.warehouse import Warehouse


def find_orphan_ids(warehouse: Warehouse) -> DataFrame:
    """Return foreign keys with no matching dimension row, checking all five dimensions in one fact table scan."""
    stack_args = ", ".join(
        f"{position}, {dimension.id}" for position, dimension in enumerate(DIMENSIONS)
    )
    fact_ids_df = (
        warehouse.facts()
        .selectExpr(
            "sale_id", f"stack({len(DIMENSIONS)}, {stack_args}) AS (position, id)"
        )
        .where("id IS NOT NULL")
        .groupBy("position", "id")
        .agg(*named_columns(fact_rows="count(*)", first_sale_id="min(sale_id)"))
    )
    dimension_ids_df = union_all(
        warehouse.known_keys(dimension).selectExpr(
            f"{position} AS position", f"{dimension.id} AS id"
        )
        for position, dimension in enumerate(DIMENSIONS)
    )
    dimension_names = ", ".join(f"'{dimension.name}'" for dimension in DIMENSIONS)
    return fact_ids_df.join(dimension_ids_df, ["position", "id"], "anti").selectExpr(
        f"array({dimension_names})[position] AS dimension",
        "id AS missing_id",
        "fact_rows",
        "first_sale_id",
    )


def profile_duplicate_keys(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return a one-row summary of duplicate natural keys in `df` and how many have conflicting attributes.

    Rows with a null key column are ignored. Attributes are compared by a 64-bit hash to avoid shuffling
    long descriptions.
    """
    # xxhash64 skips nulls, so add null flags to distinguish the same value appearing in adjacent columns.
    attribute_hash = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in dimension.attributes)})"
    return (
        df.where(dimension.has_key)
        .groupBy(*dimension.key)
        .agg(
            *named_columns(
                copies="count(*)",
                conflicting=f"min({attribute_hash}) < max({attribute_hash})",
            )
        )
        .selectExpr(
            "coalesce(sum(copies), 0) AS keyed_rows",
            "count(*) AS distinct_keys",
            "count_if(copies > 1) AS repeated_keys",
            "count_if(conflicting) AS conflicting_keys",
            "coalesce(max(copies), 0) AS largest_group",
        )
    )


def find_key_violations(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Return one `violation` row for each value of `key` that is duplicated or contains a null."""
    has_null = " OR ".join(f"{name} IS NULL" for name in key)
    invalid_keys_df = df.groupBy(*key).count().where(f"count > 1 OR {has_null}")
    return invalid_keys_df.selectExpr(
        f"'{table}: null or repeated {', '.join(key)}' AS violation"
    )


def assert_no_violations(violations_df: DataFrame) -> None:
    """Raise `IntegrityError` with a count per `violation` type if there are any violations."""
    violation_counts = violations_df.groupBy("violation").count().collect()
    if violation_counts:
        raise IntegrityError(
            "; ".join(
                f"{violation} ({count})"
                for violation, count in sorted(violation_counts)
            )
        )


def verify_star(warehouse: Warehouse) -> None:
    """Raise `IntegrityError` on null or duplicate surrogate or natural keys, or on orphaned foreign keys."""
    checks = [
        find_key_violations(warehouse.dimension(dimension), dimension.table, key)
        for dimension in DIMENSIONS
        for key in ([dimension.id], dimension.key)
    ]
    checks.append(find_key_violations(warehouse.facts(), FACT_TABLE, ["sale_id"]))
    checks.append(
        find_orphan_ids(warehouse).selectExpr(
            f"'{FACT_TABLE}: unknown ' || dimension || '_id' AS violation"
        )
    )
    assert_no_violations(union_all(checks))
