"""Check that each query with a reference SQL statement returns the same result as that statement."""

from importlib import resources

import pytest

from tests.support import made_up
from tests.support.compare import assert_same_rows, sql_table
from tillstar.query_index import PACKAGES, all_queries, get_package_queries
from tillstar.sql_text import load_sql

QUERIES_WITH_SQL = [
    f"{package}/{name}"
    for package in PACKAGES
    for name in get_package_queries(package)
    if resources.files(f"tillstar.{package}").joinpath("sql", f"{name}.sql").is_file()
]


@pytest.mark.parametrize("statement", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, statement):
    actual = all_queries()[statement.split("/")[1]](spark, data_dir).toArrow()
    expected = sql_table(data_dir, load_sql(statement))

    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return made_up.write_data_dir(tmp_path_factory.mktemp("empty"))
