"""Check that reports expressible in plain SQL match their reference queries."""

import pytest

from tests.support.compare import assert_same_rows, sql_table
from tillstar.llm import queries
from tillstar.sql_text import load_sql


@pytest.mark.parametrize(
    "report",
    [queries.nearest_embeddings, queries.repeated_passages, queries.close_copy_groups],
)
def test_report_matches_reference_sql(spark, sample_dir, report):
    actual = report(spark, sample_dir).toArrow()
    expected = sql_table(sample_dir, load_sql(f"llm/{report.__name__}"))
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
