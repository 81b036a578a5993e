"""Map natural keys to surrogate ids, for systems that need stable ids but not the dimensions."""

from functools import partial

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.operators.frames import union_all
from tillstar.plans.dimensions import new_members, with_key_defaults
from tillstar.quality.integrity import find_key_violations, assert_no_violations
from tillstar.runtime.concurrency import run_concurrently
from tillstar.schema import KEY_MAPS, Dimension
from tillstar.sources.tables import TableFolder


def extend_key_map(staged: DataFrame, key_map: TableFolder) -> dict[str, int]:
    """Assign ids to new staged keys, preserving existing ids; return the number added per dimension."""
    records = with_key_defaults(staged)

    def append_new_keys(dimension: Dimension) -> int:
        table = _key_map_table_name(dimension)
        existing = key_map.read_or_empty(table, dimension.columns)
        rows_inserted = key_map.write(
            table, new_members(records, existing, dimension).rows, "append"
        )
        assert_no_violations(
            find_key_violations(
                key_map.read(table, dimension.columns), table, [dimension.id]
            )
        )
        return rows_inserted

    return run_concurrently(
        key_map.spark,
        {dimension.name: partial(append_new_keys, dimension) for dimension in KEY_MAPS},
    )


def staged_key_ids(staged: DataFrame, key_map: TableFolder) -> DataFrame:
    """Return the row count and surrogate id of each staged key, identified by its lowest `row_key`."""
    records = with_key_defaults(staged)
    return union_all(
        records.groupBy(*dimension.key)
        .agg(*named_columns(first_row_key="min(row_key)", row_count="count(*)"))
        .join(
            key_map.read(_key_map_table_name(dimension), dimension.columns),
            list(dimension.key),
        )
        .selectExpr(
            f"'{dimension.name}' AS dimension",
            "first_row_key",
            "row_count",
            f"{dimension.id} AS surrogate_id",
        )
        for dimension in KEY_MAPS
    )


def _key_map_table_name(dimension: Dimension) -> str:
    return f"{dimension.name}_keys"
