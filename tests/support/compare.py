"""Helpers for comparing results as multisets of rows."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


def collect_rows(result) -> list[dict]:
    """Collect a DataFrame or an iterable of dicts into a list of dicts."""
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def stored_rows(data_dir, table: str) -> list[dict]:
    """Read the rows of a Parquet table in `data_dir` without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sql_table(data_dir, query: str):
    """Run a DuckDB query against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir, query: str) -> list[dict]:
    return sql_table(data_dir, query).to_pylist()


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual = sorted(collect_rows(actual), key=_row_sort_key)
    expected = sorted(collect_rows(expected), key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def assert_new_unique_ids(rows, id_column: str, taken=()) -> None:
    """Assert that all IDs are non-null, unique and disjoint from the existing IDs in `taken`."""
    ids = [row[id_column] for row in rows]
    assert None not in ids
    assert len(set(ids)) == len(ids)
    assert set(ids).isdisjoint(taken)


def without(rows, *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in collect_rows(rows)
    ]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _row_sort_key(row: dict):
    values = [row[name] for name in sorted(row)]
    non_float_reprs = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_reprs, [
        (isinstance(value, float), value if isinstance(value, float) else 0)
        for value in values
    ]
