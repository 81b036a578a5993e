"""Build slowly changing dimension (SCD Type 2) history: every version of a member with its validity period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.operators.ordered import with_range_partition_id


def build_version_history(
    df: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    day: str,
    serial: str,
) -> DataFrame:
    """Return one row per key and `version_no`, with `tracked_cols`, `valid_from`, `valid_to` and `row_count`.

    A version is a run of consecutive rows with equal `tracked_cols` (null-safe), ordered by `day` and the unique
    tiebreaker `serial`. It is valid until the next version starts. A skewed key can be too large for one task,
    so runs are detected within range partitions and then merged across partition boundaries.
    """
    df = df.selectExpr(
        *key,
        f"{day} AS day",
        f"{serial} AS serial",
        f"struct({', '.join(tracked_cols)}) AS state",
    )
    runs = _runs_within_partitions(
        with_range_partition_id(df, [*key, "day", "serial"]), key
    )
    runs_with_offsets = runs.join(
        _partition_version_offsets(runs, key), [*key, "slice"]
    )

    # Each run is emitted twice: once for its own version, and once to set the previous version's `valid_to`.
    aggregates = named_columns(
        **{name: f"max(state.{name}) FILTER (WHERE own)" for name in tracked_cols},
        valid_from="min(first_day) FILTER (WHERE own)",
        valid_to="min(first_day) FILTER (WHERE NOT own)",
        row_count="sum(row_count) FILTER (WHERE own)",
    )
    return (
        runs_with_offsets.selectExpr("*", "explode(array(true, false)) AS own")
        .groupBy(
            *key,
            *named_columns(version_no="int(versions_before + run_no - int(NOT own))"),
        )
        .agg(*aggregates)
        .where("version_no > 0")
    )


def _runs_within_partitions(partitioned: DataFrame, key: Sequence[str]) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(key)}, slice ORDER BY day, serial"
    return (
        partitioned.selectExpr(
            "*", f"NOT state <=> lag(state) OVER ({window_spec}) AS changed"
        )
        .selectExpr(
            "*",
            f"sum(int(changed)) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS run_no",
        )
        .groupBy(*key, "slice", "run_no", "state")
        .agg(*named_columns(first_day="min(day)", row_count="count(*)"))
    )


def _partition_version_offsets(runs: DataFrame, key: Sequence[str]) -> DataFrame:
    """For each key and partition, count the versions that ended before the partition's first run."""
    window_spec = f"PARTITION BY {', '.join(key)} ORDER BY slice"
    return (
        runs.groupBy(*key, "slice")
        .agg(
            *named_columns(
                runs="count(*)",
                opening="min_by(state, run_no)",
                closing="max_by(state, run_no)",
            )
        )
        .selectExpr("*", f"opening <=> lag(closing) OVER ({window_spec}) AS continues")
        .selectExpr(
            *key,
            "slice",
            f"sum(runs - int(continues)) OVER ({window_spec}) - runs AS versions_before",
        )
    )
