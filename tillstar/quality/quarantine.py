"""Quarantine staged rows that violate the star schema's constraints."""

from functools import partial

from pyspark.sql import DataFrame

from tillstar.errors import IntegrityError
from tillstar.functions.text import exceeds_length
from tillstar.operators.spreading import repartition_if_needed
from tillstar.runtime.concurrency import run_concurrently
from tillstar.schema import (
    KEY_DEFAULTS,
    LENGTH_LIMITED_COLUMNS,
    MAX_TEXT_LENGTH,
    REQUIRED_DIMENSIONS,
)
from tillstar.sources.tables import TableFolder

CLEAN_TABLE = "clean_sales"
QUARANTINE_TABLE = "quarantined_sales"
REASONS_TYPE = "array<struct<column_name: string, broken_rule: string>>"

# (column, rule name, SQL violation predicate). Key columns with a default may be null in staging.
VALIDATION_RULES = [
    *(
        (name, "required", f"{name} IS NULL")
        for dimension in REQUIRED_DIMENSIONS
        for name in dimension.key
        if name not in KEY_DEFAULTS
    ),
    *(
        (name, "length", exceeds_length(name, MAX_TEXT_LENGTH))
        for name in LENGTH_LIMITED_COLUMNS
    ),
]


def split_staging(staged_df: DataFrame, target: TableFolder) -> dict[str, int]:
    """Overwrite the clean and quarantine tables and return their row counts.

    Quarantined rows keep all columns and gain `reasons`. Raises `IntegrityError` if the two counts do not
    add up to the input row count.
    """
    is_invalid = f"coalesce({' OR '.join(predicate for _, _, predicate in VALIDATION_RULES)}, false)"
    reason_exprs = ", ".join(
        f"IF({predicate}, struct('{name}', '{rule}'), NULL)"
        for name, rule, predicate in VALIDATION_RULES
    )
    tables = {
        CLEAN_TABLE: repartition_if_needed(staged_df, "row_key").where(
            f"NOT {is_invalid}"
        ),
        QUARANTINE_TABLE: staged_df.where(is_invalid).selectExpr(
            "*",
            f"CAST(array_compact(array({reason_exprs})) AS {REASONS_TYPE}) AS reasons",
        ),
    }
    writes = {
        name: partial(target.write, name, df, "overwrite")
        for name, df in tables.items()
    }
    row_counts = run_concurrently(target.spark, {**writes, "input": staged_df.count})
    input_count = row_counts.pop("input")
    if sum(row_counts.values()) != input_count:
        raise IntegrityError(f"{input_count} staged rows were split into {row_counts}")
    return row_counts


def quarantine_reasons(target: TableFolder) -> DataFrame:
    """Return one row per invalid column of each quarantined row."""
    quarantined_df = target.read(
        QUARANTINE_TABLE, {"row_key": "bigint", "reasons": REASONS_TYPE}
    )
    return quarantined_df.selectExpr("row_key", "inline(reasons)")
