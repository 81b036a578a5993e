"""Insert-only dimension loads.

Keys are matched exactly: case and whitespace matter, and blank strings are valid values. Existing rows are never
updated.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast

from tillstar.functions.columns import named_columns
from tillstar.operators.frames import row_counts
from tillstar.operators.ids import assign_missing_ids, highest, min_id_per_key
from tillstar.operators.lookup import MAX_BROADCAST_KEYS, narrow_to
from tillstar.runtime.concurrency import run_concurrently
from tillstar.runtime.scratch import materialize
from tillstar.runtime.session import estimated_bytes, fits_broadcast
from tillstar.schema import DIMENSIONS, KEY_DEFAULTS, Dimension
from tillstar.sources.warehouse import Warehouse


@dataclass(frozen=True)
class NewMembers:
    """The `rows` to insert into a dimension, and the metrics collected while finding them."""

    rows: DataFrame
    rows_without_key: int
    staged_keys: int


@dataclass(frozen=True)
class LoadAudit:
    """Audit metrics for one dimension load."""

    rows_before: int
    rows_without_key: int
    staged_keys: int
    rows_inserted: int
    rows_after: int


def with_key_defaults(staged: DataFrame) -> DataFrame:
    """Fill null brand, color and size with the defaults that the product key expects."""
    return staged.fillna(KEY_DEFAULTS)


def get_known_ids(
    records: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the id of each existing key. For a small load, a large dimension's scan is pruned to the load's keys."""
    if not fits_broadcast(existing) and estimated_bytes(
        records.select(*dimension.key)
    ) < estimated_bytes(existing):
        existing = narrow_to(existing, records, dimension.key)
    return min_id_per_key(existing, dimension.id, dimension.key)


def new_members(
    records: DataFrame, existing: DataFrame, dimension: Dimension
) -> NewMembers:
    """Return one row, with a new surrogate id, for each complete key in `records` that is not in `existing`.

    All attributes come from the key's record with the lowest `row_key`. That record is found by aggregating only
    the keys, so only the attributes of new members are ever shuffled, and none are sorted.
    """
    key_cols = list(dimension.key)
    max_id = highest(existing, dimension.id)
    staged_keys = records.groupBy(*key_cols).agg(
        *named_columns(row_key="min(row_key)", records="count(*)")
    )
    joined = staged_keys.join(
        get_known_ids(records, existing, dimension), key_cols, "left"
    )
    is_new = f"{dimension.has_key} AND {dimension.id} > {max_id}"
    observation = Observation()
    keys_with_ids = assign_missing_ids(joined, dimension.id, key_cols, max_id).observe(
        observation,
        *named_columns(
            rows_without_key=f"coalesce(sum(IF({dimension.has_key}, 0, records)), 0)",
            staged_keys=f"count_if({dimension.has_key})",
            new_keys=f"count_if({is_new})",
        ),
    )
    new_ids = materialize(
        keys_with_ids.where(is_new).select("row_key", dimension.id), "new-members"
    )
    rows_without_key, key_count, new_key_count = observation.get.values()

    if new_key_count <= MAX_BROADCAST_KEYS:
        members = records.join(broadcast(new_ids), "row_key")
    else:
        members = narrow_to(records, new_ids, ["row_key"]).join(
            new_ids.hint("shuffle_hash"), "row_key"
        )
    return NewMembers(
        members.selectExpr(*dimension.columns), rows_without_key, key_count
    )


def load_dimension(
    staged: DataFrame, warehouse_root: str, dimension: Dimension, strict: bool = False
) -> int:
    """Append new members to a dimension, creating its table if needed; return the number of rows inserted.

    With `strict`, key defaults are not applied, so products with a null brand, color or size are skipped.
    """
    return _insert_new_members(
        staged if strict else with_key_defaults(staged), warehouse_root, dimension
    )[-1]


def load_dimensions(
    staged: DataFrame, warehouse_root: str, strict: bool = False
) -> dict[str, int]:
    """Load all five dimensions concurrently; return the number of rows inserted per table."""
    load_fn = partial(load_dimension, staged, warehouse_root, strict=strict)
    return run_concurrently(
        staged.sparkSession,
        {dimension.table: partial(load_fn, dimension) for dimension in DIMENSIONS},
    )


def load_dimensions_audited(
    staged: DataFrame, warehouse_root: str
) -> dict[str, LoadAudit]:
    """Load like `load_dimensions`; return staged key counts and before/after row counts by dimension name."""
    warehouse = Warehouse(staged.sparkSession, warehouse_root, absent_is_empty=True)

    def read_dimensions() -> dict[str, DataFrame]:
        return {
            dimension.name: warehouse.dimension(dimension) for dimension in DIMENSIONS
        }

    insert_fn = partial(_insert_new_members, with_key_defaults(staged), warehouse_root)
    steps = {dimension.name: partial(insert_fn, dimension) for dimension in DIMENSIONS}
    # These DataFrames have already listed their files, so concurrent appends do not affect the counts.
    results = run_concurrently(
        warehouse.spark, {**steps, "before": partial(row_counts, read_dimensions())}
    )
    before = results.pop("before")
    after = row_counts(read_dimensions())
    return {
        name: LoadAudit(before[name], *metrics, after[name])
        for name, metrics in results.items()
    }


def _insert_new_members(
    records: DataFrame, warehouse_root: str, dimension: Dimension
) -> tuple[int, int, int]:
    """Insert new members; return the counts of staged rows without a key, staged keys and inserted rows."""
    warehouse = Warehouse(records.sparkSession, warehouse_root, absent_is_empty=True)
    members = new_members(records, warehouse.known_keys(dimension), dimension)
    return (
        members.rows_without_key,
        members.staged_keys,
        warehouse.tables.write(dimension.table, members.rows, "append"),
    )
