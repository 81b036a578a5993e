"""Lag and running totals over window partitions that are too large for a single task.

Spark evaluates each window partition in one task. These operators range-partition the data into roughly equal
parts instead, apply the window within each, and carry state across boundaries with per-partition summary rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, spark_partition_id

from tillstar.runtime.scratch import materialize


def with_range_partition_id(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` and add the partition id as `slice`, which is non-decreasing in that order.

    Higher-cardinality sort keys give more even partitions. The result is materialized because Spark resamples
    the range boundaries each time it plans the query.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("slice", spark_partition_id()),
        "slices",
    )


def with_lag(
    df: DataFrame, within: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Add `previous`: the preceding row's `value_col`, or null for the first row of each `within` group.

    `order` must be unique within a group. The result does not depend on the partition boundaries.
    """
    group_sql = ", ".join(within)
    order_sql = ", ".join(order)
    partitioned = with_range_partition_id(df, [*within, *order]).selectExpr(
        "*", f"struct(struct({group_sql}) AS scope, {value_col}) AS own"
    )
    boundary_values = (
        partitioned.groupBy("slice")
        .agg(F.expr(f"max_by(own, struct({group_sql}, {order_sql})) AS closing"))
        .selectExpr("slice", "lag(closing) OVER (ORDER BY slice) AS handed_on")
    )
    # There is one boundary row per shuffle partition, so they are small enough to broadcast.
    lag_expr = f"coalesce(lag(own) OVER (PARTITION BY {group_sql}, slice ORDER BY {order_sql}), handed_on)"
    return (
        partitioned.join(broadcast(boundary_values), "slice")
        .selectExpr("*", f"{lag_expr} AS before")
        .selectExpr(
            *df.columns,
            f"IF(before.scope = own.scope, before.{value_col}, NULL) AS previous",
        )
    )


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a running total, including the current row, for each column name and SQL expression in `totals`.

    Totals reset for each `within` group, and null is a valid group key. `order` must be unique within a group.
    """
    group_expr = f"struct({', '.join(within)})" if within else "0"
    partitioned = with_range_partition_id(
        df.selectExpr("*", f"{group_expr} AS scope"), [*within, *order]
    )

    offset_window = (
        Window.partitionBy("scope")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("scope", "slice")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
        .select(
            "scope",
            "slice",
            *(F.sum(name).over(offset_window).alias(name) for name in totals),
        )
    )

    running_window = (
        Window.partitionBy("scope", "slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (coalesce(name, lit(0)) + F.sum(F.expr(expr)).over(running_window)).alias(name)
        for name, expr in totals.items()
    ]
    return partitioned.join(offsets, ["scope", "slice"]).select(
        *df.columns, *running_totals
    )
