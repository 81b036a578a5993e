import pytest

from tests.support.compare import sql_rows
from tillstar.sources.stream_folder import UpsertTable, StreamFolder
from tillstar.sql_text import load_sql


@pytest.fixture
def expected(awkward_dir):
    return lambda name: sql_rows(awkward_dir, load_sql(f"streaming/{name}"))


def test_snapshots_limit_directories_scanned_on_read(spark, tmp_path):
    def sum_ids(df):
        return df.selectExpr("sum(id) AS id")

    table = UpsertTable(
        StreamFolder(spark, str(tmp_path)),
        "total",
        {"id": "bigint"},
        sum_ids,
        snapshot_every=3,
    )
    table.start_from(spark.range(100, 101))
    for batch_id in range(8):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
        assert table.read(batch_id).first().id == 100 + sum(range(batch_id + 1))
        assert (
            len({path.rsplit("/", 1)[0] for path in table.read(batch_id).inputFiles()})
            <= 3
        )
