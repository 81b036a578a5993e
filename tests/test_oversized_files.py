"""Test that reading files too large for one task in blocks gives the same result as a whole-file read."""

import random
from collections import Counter

import pytest

from tests.support import plain
from tests.support.compare import (
    assert_new_unique_ids,
    assert_same_rows,
    collect_rows,
    without,
)
from tests.support.made_up import CSV_HEADER, csv_text
from tillstar.plans.staging import load_staging, read_staging
from tillstar.runtime.session import settings
from tillstar.sources import feeds
from tillstar.sources.landing import ALL_CSV_GLOB, LandingFolder
from tillstar.sources.topic import FolderTopic
from tillstar.streaming import messages, publisher
from tillstar.streaming.csv_intake import watch_landing

LARGE_FILE = csv_text(
    *({"id": str(n), "product_description": 'a "b",\n\n' * (n % 4)} for n in range(200))
)


def with_max_partition_bytes(spark, size):
    return settings(spark, {"spark.sql.files.maxPartitionBytes": size})


@pytest.fixture
def landing(spark, tmp_path):
    """Yield a landing folder with two files, lowering maxPartitionBytes so the larger one is oversized."""
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "MOCK_DATA_large.csv").write_text(LARGE_FILE)
    (tmp_path / "landing" / "MOCK_DATA_small.csv").write_text(csv_text({"id": "200"}))
    with with_max_partition_bytes(spark, 3000):
        yield LandingFolder(spark, str(tmp_path / "landing"))


def staged_ids(spark, path):
    return [
        row.source_id
        for row in read_staging(spark, str(path))
        .orderBy("row_key")
        .select("source_id")
        .collect()
    ]


def read_whole_and_in_blocks(spark, folder, files, block_bytes):
    """Write the files and return their records from both the whole-file reader and the block reader."""
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    landing = LandingFolder(spark, str(folder))
    whole_file_rows = collect_rows(landing.read(ALL_CSV_GLOB))
    with with_max_partition_bytes(spark, block_bytes):
        block_rows = collect_rows(landing.read(ALL_CSV_GLOB))
    # Only the block reader assigns contiguous positions.
    assert sorted(row["position"] for row in block_rows) == list(range(len(block_rows)))
    return without(whole_file_rows, "position"), without(block_rows, "position")


def test_block_reader_matches_reference_csv_reader(spark, data_dir):
    with with_max_partition_bytes(spark, 4000):
        records = collect_rows(
            feeds.restore_landing_folder(spark, data_dir).read(ALL_CSV_GLOB)
        )
    expected = [
        {"file_name": name, "record_no": record_no, **record}
        for name, record_no, record in plain.read_csv_records(data_dir, ALL_CSV_GLOB)
    ]
    assert_same_rows(without(records, "position", "file_records"), expected)
    assert_new_unique_ids(records, "position")


def test_both_readers_agree_on_edge_case_files(spark, tmp_path):
    filler = "7,x\n" * 400
    # Synthetic files; the last two have deliberately malformed quoting.
    files = {
        "long.csv": f'{CSV_HEADER}\n1,"'
        + 'a,""b""\r\n\n' * 500
        + f'",c\n2,{"d" * 3000}\n3',
        "joined.csv": f"\ufeff\r\n{CSV_HEADER}\r\n{filler}\r\n{CSV_HEADER}\r\n \r\n#8,y\r\n",
        "renamed.csv": f"\nnumber,name\n{filler}",
        "inches.csv": f'{CSV_HEADER}\n1,5" bowl\n{filler}2,6" bowl\n',
        "unclosed.csv": f'{CSV_HEADER}\n{filler}1,"cut off',
    }
    whole_file_rows, block_rows = read_whole_and_in_blocks(
        spark, tmp_path, files, block_bytes=1000
    )
    counts = Counter(row["file_name"] for row in whole_file_rows)
    assert counts == {
        "long.csv": 3,
        "joined.csv": 402,
        "renamed.csv": 400,
        "inches.csv": 402,
        "unclosed.csv": 401,
    }
    assert_same_rows(block_rows, whole_file_rows)


def test_both_readers_agree_on_fuzzed_quotes_and_line_endings(spark, tmp_path):
    # Malformed input: random characters after a valid header.
    fuzzed_bodies = [
        "".join(random.Random(seed).choices('a,,""\n\r', k=1500)) for seed in range(6)
    ]
    files = {
        f"{index}.csv": f"id,store_name\n{body}end"
        for index, body in enumerate(fuzzed_bodies)
    }
    assert_same_rows(*read_whole_and_in_blocks(spark, tmp_path, files, block_bytes=200))


def test_both_readers_preserve_quoted_carriage_returns(spark, tmp_path):
    text = 'id,store_name,store_city\r\n1,"a\r",,\n4,"\r"\n5,"b\r"\r\n6,c\r\n7,"d\r\ne"\r\n'
    for records in read_whole_and_in_blocks(
        spark, tmp_path, {"a.csv": text}, block_bytes=30
    ):
        names = {row["id"]: row["store_name"] for row in records}
        assert names == {"1": "a\r", "4": "\r", "5": "b\r", "6": "c", "7": "d\r\ne"}


def test_both_readers_map_columns_by_per_file_header(spark, tmp_path):
    extra_columns = ",".join(f"extra_{index}" for index in range(60))
    files = {
        "swapped.csv": '\ufeff"sale_total_price",id,sale_quantity\r\n99.5,1,2,surplus\r\n',
        "repeated.csv": "id,sale_quantity,ID,sale_quantity\n2,7,x,3\n",
        "wide.csv": f"{extra_columns},id\n{extra_columns},3\n",
        "nameless.csv": "number,name of the customer\n4,x\n",
    }
    for records in read_whole_and_in_blocks(spark, tmp_path, files, block_bytes=30):
        sales = sorted(
            (row["id"], row["sale_quantity"], row["sale_total_price"])
            for row in records
        )
        assert sales == [
            ("1", "2", "99.5"),
            ("2", "3", None),
            ("3", None, None),
            ("4", None, None),
        ]


def test_staging_preserves_file_order_and_resumes_partial_load(
    spark, landing, tmp_path
):
    assert load_staging(landing, str(tmp_path / "whole")) == 201
    assert staged_ids(spark, tmp_path / "whole") == list(range(201))

    partial_path = str(tmp_path / "interrupted")
    read_staging(spark, str(tmp_path / "whole")).where(
        "source_id BETWEEN 50 AND 99"
    ).write.parquet(partial_path)
    assert [load_staging(landing, partial_path) for _ in range(2)] == [151, 0]
    assert sorted(staged_ids(spark, partial_path)) == list(range(201))


def test_staging_resumes_partial_load_when_file_is_no_longer_oversized(
    spark, landing, tmp_path
):
    load_staging(landing, str(tmp_path / "whole"))
    partial_path = str(tmp_path / "interrupted")
    read_staging(spark, str(tmp_path / "whole")).where("source_id < 50").write.parquet(
        partial_path
    )
    with with_max_partition_bytes(spark, "128MB"):
        assert load_staging(landing, partial_path) == 151
    assert sorted(staged_ids(spark, partial_path)) == list(range(201))


def test_watcher_loads_oversized_file_exactly_once(spark, landing, tmp_path):
    watch_landing(landing, str(tmp_path / "staging"), str(tmp_path / "checkpoint"))
    assert sorted(staged_ids(spark, tmp_path / "staging")) == list(range(201))


def test_oversized_file_is_published_in_order(spark, landing, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    publisher.publish_files(landing, topic)
    published = messages.decode(topic.read(), fields=()).select("seq", "id").collect()
    assert sorted(published) == [(n + 1, str(n)) for n in range(201)]
