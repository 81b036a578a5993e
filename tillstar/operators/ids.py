"""Surrogate ids that cannot collide, given out without a central counter or a global sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tillstar.operators.frames import union_all

NUM_ID_BUCKETS = 4096


def highest(rows: DataFrame, column: str) -> int:
    """The number above which fresh values of `column` start: its maximum, and at least 0."""
    return rows.selectExpr(f"greatest(max({column}), 0)").first()[0]


def get_max_ids(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """`highest` for several id columns, each given with its table, in a single action."""
    parts = list(enumerate(tables))
    ids = union_all(
        tables[column].selectExpr(f"{part} AS part", f"{column} AS id")
        for part, column in parts
    )
    maxima = (
        f"greatest(max(id) FILTER (WHERE part = {part}), 0) AS {column}"
        for part, column in parts
    )
    return ids.selectExpr(*maxima).first().asDict()


def observe_max(
    rows: DataFrame, column: str, at_least: int
) -> tuple[DataFrame, Observation]:
    """`rows`, and an observation that holds the "highest" value of `column` once they are written."""
    observation = Observation()
    return (
        rows.observe(
            observation, expr(f"greatest(max({column}), {at_least}L) AS highest")
        ),
        observation,
    )


def assign_missing_ids(
    rows: DataFrame, id_column: str, key: Sequence[str], above: int
) -> DataFrame:
    """Give each row that has no id yet a unique one greater than `above`. Keys must be distinct.

    Keys are hashed to lanes; lane n numbers its keys in order and hands out n, n + LANES, n + 2 * LANES
    and so on. Unlike a hash of the key, such an id stays unique among billions of keys. It depends on the
    set of keys alone, so a retried task or a replayed batch gives the same ids again.
    """
    if id_column not in rows.columns:
        rows = rows.selectExpr(f"bigint(NULL) AS {id_column}", "*")
    key_list = ", ".join(key)
    place = f"row_number() OVER (PARTITION BY lane ORDER BY {id_column} NULLS FIRST, {key_list})"
    return (
        rows.selectExpr(
            "*", f"pmod(xxhash64({key_list}), {NUM_ID_BUCKETS}) + 1 AS lane"
        )
        .withColumn(
            id_column,
            expr(
                f"coalesce({id_column}, {above}L + lane + ({place} - 1L) * {NUM_ID_BUCKETS})"
            ),
        )
        .drop("lane")
    )


def min_id_per_key(members: DataFrame, id_column: str, key: Sequence[str]) -> DataFrame:
    """One id per key, the lowest, so that a key that is stored twice cannot multiply rows in a join."""
    return members.groupBy(*key).agg(expr(f"min({id_column}) AS {id_column}"))
