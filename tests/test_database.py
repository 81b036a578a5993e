"""JDBC tests that use Derby embedded in Spark's JVM, so no database server is required."""

from datetime import date

import pytest
from tillstar.plans.staging import read_staging
from tillstar.runtime.session import settings
from tillstar.sources.database import Database


@pytest.fixture
def database(spark):
    return Database.from_settings(spark)


def stored_ids(database):
    return sorted(
        row.id for row in database.read("numbers", {"id": "bigint"}).collect()
    )


def test_overwrite_and_append_modes(spark, database):
    assert database.write("numbers", spark.range(100, 103), "append") == 3
    assert database.write("numbers", spark.range(50), "overwrite") == 50
    assert database.write("numbers", spark.range(49, 51), "append") == 2
    assert stored_ids(database) == [*range(50), 49, 50]
    assert (
        database.read("numbers", {"id": "bigint"}).rdd.getNumPartitions()
        == database.connections
    )


def test_partitioned_read_covers_full_bigint_range(spark, database):
    ids = [-(2**63), -1, 2**63 - 1]
    database.write(
        "numbers",
        spark.createDataFrame([(row_id,) for row_id in ids], "id bigint"),
        "overwrite",
    )
    assert stored_ids(database) == ids


def test_failed_append_leaves_table_unchanged(spark, database):
    database.write("numbers", spark.range(3), "overwrite")
    with pytest.raises(Exception, match="bad row"):
        database.write(
            "numbers",
            spark.range(800).selectExpr("IF(id = 799, raise_error('bad row'), id) id"),
            "append",
        )
    assert stored_ids(database) == [0, 1, 2]


@pytest.mark.parametrize("mode", ["append", "overwrite"])
def test_task_retry_after_commit_does_not_duplicate_rows(
    spark, database, monkeypatch, mode
):
    original_save = Database._save

    def save_with_one_retry(self, table, df, mode):
        original_save(self, table, df, mode)
        if not df.isEmpty():
            original_save(self, table, df.limit(2), "append")
            monkeypatch.undo()

    monkeypatch.setattr(Database, "_save", save_with_one_retry)
    assert database.write("numbers", spark.range(5), mode) == 5
    assert stored_ids(database) == list(range(5))


def test_reads_connection_settings_from_session_and_hides_password_in_repr(spark):
    # The URL and password are dummy values; no connection is opened.
    config = {
        "url": "jdbc:postgresql://db.example/sales",
        "password": "made-up",
        "connections": "3",
    }
    with settings(
        spark,
        {f"spark.tillstar.database.{name}": value for name, value in config.items()},
    ):
        database = Database.from_settings(spark)
    assert (database.url, database.options, database.connections) == (
        config["url"],
        {"password": "made-up"},
        3,
    )
    assert "made-up" not in repr(database)
