import os
from collections import Counter
from unittest.mock import Mock

import pytest

from tests.support import plain
from tests.support.compare import assert_new_unique_ids, assert_same_rows, collect_rows
from tests.support.made_up import CSV_HEADER, csv_text
from tillstar.plans.queries import csv_load_staging
from tillstar.plans.staging import StagingTable, load_staging, read_staging
from tillstar.quality.queries import csv_cast_failures
from tillstar.schema import SALE_FIELDS
from tillstar.sources import landing as landing_module
from tillstar.sources.landing import SALE_FILES_GLOB, LandingFolder
from tillstar.streaming import csv_intake
from tillstar.streaming.csv_intake import watch_landing


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def land(tmp_path):
    def write_csv(name, *ids, text=None):
        (tmp_path / "landing" / name).write_bytes(
            (text or csv_text(*({"id": str(n)} for n in ids))).encode()
        )

    return write_csv


@pytest.fixture
def staging(tmp_path):
    return str(tmp_path / "staging")


def staged_ids(spark, staging):
    return [
        row.source_id
        for row in read_staging(spark, staging).orderBy("row_key").collect()
    ]


def test_staging_matches_reference_csv_reader(spark, data_dir):
    records = plain.read_csv_records(data_dir, "MOCK_DATA*.csv")
    expected = [
        {"file_name": name, **plain.parse_record(record, plain.FILE_DATE_FORMATS)}
        for name, _, record in records
    ]
    assert_same_rows(csv_load_staging(spark, data_dir), expected)


def test_cast_failures_are_counted_per_field(spark, data_dir):
    records = [
        record for _, _, record in plain.read_csv_records(data_dir, "MOCK_DATA*.csv")
    ]
    expected = []
    for name, sql_type in {"id": "bigint", **SALE_FIELDS}.items():
        if sql_type != "string":
            raw_values = [
                record[name] for record in records if record[name] is not None
            ]
            failures = Counter(
                value
                for value in raw_values
                if plain.parse(value, sql_type, plain.FILE_DATE_FORMATS) is None
            )
            expected.append(
                {
                    "column_name": name,
                    "null_count": len(records) - len(raw_values),
                    "parsed_count": len(raw_values) - failures.total(),
                    "failed_count": failures.total(),
                    "commonest_failure": min(
                        failures,
                        key=lambda value: (-failures[value], value),
                        default=None,
                    ),
                }
            )
    assert_same_rows(csv_cast_failures(spark, data_dir), expected)


def test_reads_mixed_line_endings_and_preserves_quoted_newlines(landing, land):
    land(
        "MOCK_DATA (1)+%41.csv",
        text=f'\ufeff\r\n{CSV_HEADER}\r\n1,"a\r\nb"\r\n\r\n2,c\r\n3,d\n4,\r\n\n5,"e\rf"',
    )
    rows = (
        landing.read(SALE_FILES_GLOB)
        .select("id", "customer_first_name", "file_name")
        .collect()
    )
    assert [row[:2] for row in rows] == [
        ("1", "a\r\nb"),
        ("2", "c"),
        ("3", "d"),
        ("4", None),
        ("5", "e\rf"),
    ]
    assert {row.file_name for row in rows} == {"MOCK_DATA (1)+%41.csv"}


def test_rerun_loads_only_new_files(spark, landing, land, staging):
    land("MOCK_DATA (1).csv", 3, 1, 1)
    land("branch_1.csv", 9)
    assert load_staging(landing, staging) == 3
    assert load_staging(landing, staging) == 0
    land("MOCK_DATA (0).csv", 2)
    assert load_staging(landing, staging) == 1
    assert staged_ids(spark, staging) == [3, 1, 1, 2]


def test_rerun_ignores_uncommitted_output_of_killed_run(spark, landing, land, staging):
    land("MOCK_DATA.csv", 1, 2)
    # The output committer keeps completed task output at this path until the job commits.
    load_staging(landing, f"{staging}/_temporary/0/task_202401010000_0001_m_000000")
    assert load_staging(landing, staging) == 2
    assert staged_ids(spark, staging) == [1, 2]


def test_rerun_does_not_open_loaded_files(spark, landing, land, staging, tmp_path):
    land("MOCK_DATA_old.csv", 1)
    load_staging(landing, staging)
    land("MOCK_DATA_new.csv", 2)
    (records,) = landing.read_except(SALE_FILES_GLOB, read_staging(spark, staging))
    (tmp_path / "landing" / "MOCK_DATA_old.csv").unlink()
    assert [row.id for row in records.collect()] == ["2"]


def test_new_files_are_loaded_in_batches(spark, landing, land, staging, monkeypatch):
    monkeypatch.setattr(landing_module, "FILES_PER_READ", 2)
    land("MOCK_DATA_0.csv", 0)
    load_staging(landing, staging)
    for source_id, name in enumerate(["it's", "é", "a[1]"], 1):
        land(f"MOCK_DATA_{name}.csv", source_id)
    assert load_staging(landing, staging) == 3
    assert len(StagingTable(spark, staging).loads()) == 3
    assert sorted(staged_ids(spark, staging)) == [0, 1, 2, 3]
    assert_new_unique_ids(collect_rows(read_staging(spark, staging)), "row_key")


def test_overwrite_replaces_rows_without_reusing_keys(spark, landing, land, staging):
    land("MOCK_DATA.csv", 1, 2)
    load_staging(landing, staging)
    old_keys = [row["row_key"] for row in collect_rows(read_staging(spark, staging))]
    land("MOCK_DATA.csv", 3)
    assert load_staging(landing, staging, overwrite=True) == 1
    assert staged_ids(spark, staging) == [3]
    assert_new_unique_ids(
        collect_rows(read_staging(spark, staging)), "row_key", taken=old_keys
    )


def test_load_fails_if_landing_folder_is_missing(spark, staging, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_staging(LandingFolder(spark, str(tmp_path / "nowhere")), staging)


def test_watcher_loads_each_file_exactly_once(spark, landing, land, staging, tmp_path):
    checkpoint = tmp_path / "checkpoint"
    land("MOCK_DATA_1.csv", 1)
    load_staging(landing, staging)
    land("MOCK_DATA_2.csv", 2, 2)
    watch_landing(landing, staging, str(checkpoint))
    land("MOCK_DATA_3.csv", 3)
    watch_landing(landing, staging, str(checkpoint))
    # Simulate a crash after the second batch is written but before it is committed.
    for commit in (checkpoint / "commits").glob("*1*"):
        commit.unlink()
    watch_landing(landing, staging, str(checkpoint))

    assert staged_ids(spark, staging) == [1, 2, 2, 3]
    assert load_staging(landing, staging) == 0


def test_watcher_loads_late_arriving_file_with_old_mtime(
    spark, landing, land, staging, tmp_path
):
    land("MOCK_DATA_1.csv", 1)
    watch_landing(landing, staging, str(tmp_path / "checkpoint"))
    land("MOCK_DATA_2.csv", 2)
    os.utime(tmp_path / "landing" / "MOCK_DATA_2.csv", (1, 1))
    watch_landing(landing, staging, str(tmp_path / "checkpoint"))
    assert staged_ids(spark, staging) == [1, 2]


def test_watcher_handles_large_staged_file_list(
    spark, landing, land, staging, tmp_path, as_on_a_cluster
):
    land("MOCK_DATA_1.csv", 1)
    load_staging(landing, staging)
    land("MOCK_DATA_2.csv", 2)
    watch_landing(landing, staging, str(tmp_path / "checkpoint"))
    assert staged_ids(spark, staging) == [1, 2]


def test_watcher_scans_staging_once_per_run(
    spark, landing, land, staging, tmp_path, monkeypatch
):
    last_row_key_spy = Mock(wraps=csv_intake.last_row_key)
    monkeypatch.setattr(csv_intake, "last_row_key", last_row_key_spy)
    monkeypatch.setattr(csv_intake, "MAX_FILES_PER_BATCH", 2)
    for source_id in range(5):
        land(f"MOCK_DATA_{source_id}.csv", source_id, source_id)
    watch_landing(landing, staging, str(tmp_path / "checkpoint"))

    assert (
        tmp_path / "checkpoint/commits/2"
    ).exists() and last_row_key_spy.call_count == 1
    rows = collect_rows(read_staging(spark, staging))
    assert sorted(row["source_id"] for row in rows) == sorted([*range(5)] * 2)
    assert_new_unique_ids(rows, "row_key")
    assert max(row["row_key"] for row in rows) < 10**6
