import json

import pytest

from tests.support.made_up import csv_text
from tillstar import cli

SALE = {
    "id": "1",
    "customer_email": "a",
    "sale_date": "3/4/2024",
    "sale_quantity": "2",
    "sale_total_price": "12.25",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands `@name` to a path under `tmp_path` and returns stdout."""
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "MOCK_DATA.csv").write_text(
        csv_text(SALE, SALE, {**SALE, "sale_date": "soon"})
    )

    def run_command(command: str) -> str:
        cli.main(
            [
                str(tmp_path / arg[1:]) if arg.startswith("@") else arg
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_batch_stages_run_individually(run):
    assert json.loads(run("load-staging --landing @landing --staging @staging")) == {
        "staging": 3
    }
    assert (
        json.loads(run("load-dimensions --staging @staging --warehouse @star"))[
            "customer"
        ]["rows_inserted"]
        == 1
    )
    assert json.loads(run("load-facts --staging @staging --warehouse @star")) == {
        "fact_sales": 3
    }
    assert (
        json.loads(run("export-marts --warehouse @star --marts @marts"))["time_monthly"]
        == 2
    )
    assert "only_in_mart" in run("reconcile-marts --warehouse @star --marts @marts")
    assert "36.75" in run("show-mart --warehouse @star --mart customers_top10")
    assert run("verify-star --warehouse @star") == ""


def test_maintenance_commands_after_batch_pipeline(run):
    summary = json.loads(
        run(
            "run-batch --landing @landing --staging @staging --warehouse @star --marts @marts"
        )
    )
    assert list(summary) == ["staging", "dimensions", "facts", "marts"]
    assert json.loads(
        run("compact-facts --warehouse @star --target @months --months 2024-03")
    ) == {"rows": 2}
    assert "last_sale_id" in run("compact-star --warehouse @star")
    assert "12.25" in run(
        "show-mart --warehouse @star --mart customers_top10 --months undated"
    )
    assert json.loads(run("remove-reloads --warehouse @star --target @unique")) == {
        "rows": 2
    }
    assert "null_after" in run(
        "backfill-facts --staging @staging --warehouse @star --target @backfilled"
    )
    assert json.loads(run("flatten-star --warehouse @star --target @wide")) == {
        "rows": 3
    }
    assert (
        json.loads(run("export-star --warehouse @star --target @copy"))["fact_sales"]
        == 3
    )
    assert json.loads(
        run("query --name time_yearly --data-dir @copy --target @years")
    ) == {"rows": 2}


def test_jobs_read_staging_table_written_by_watch_landing(run):
    run("watch-landing --landing @landing --staging @staging --checkpoint @progress")
    assert (
        json.loads(run("quarantine-staging --staging @staging --target @split"))[
            "quarantined_sales"
        ]
        == 3
    )
    assert (
        json.loads(run("map-keys --staging @staging --target @keys"))["customer"] == 1
    )
    assert (
        json.loads(run("build-strict-star --staging @staging --warehouse @star"))[
            "fact_sales"
        ]
        == 3
    )
    assert "24.5" in run(
        "refresh-marts --sales @staging --load-id first --target @marts"
    )


def test_streaming_commands(run):
    assert "MOCK_DATA.csv" in run("publish --landing @landing --outbox @topic")
    run("stream-star --topic @topic --warehouse @star")
    run("run-stream --landing @landing --outbox @topic --warehouse @star")
    assert "24.5" in run("show-mart --warehouse @star --mart time_yearly")
    assert "no_date_count" in run("show-batches --warehouse @star")
    assert json.loads(run("repair-rejects --outbox @topic --warehouse @star")) == {
        "messages": 0
    }
    assert run("rehearse-crash --outbox @topic --target @trial") == ""
    assert "no_date" in run("stream-outcomes --topic @topic --target @outcomes")
    assert "24.5" in run(
        "stream-monthly --topic @topic --warehouse @star --target @months"
    )
    assert "24.5" in run(
        "stream-store-days --topic @topic --warehouse @star --target @days"
    )
    assert "original_seq" in run("filter-redeliveries --topic @topic --target @once")


def test_reconciles_batch_and_streaming_pipelines(run):
    run(
        "run-batch --landing @landing --staging @staging --warehouse @star --marts @marts"
    )
    run("run-stream --landing @landing --outbox @topic --warehouse @live")
    report = run(
        "reconcile-chains --warehouse @star --streamed @live --outbox @topic --target @findings"
    )
    assert json.loads(report) == {"findings": 1}
    assert "old_text" in run("stream-dimensions --topic @topic --warehouse @members")


def test_list_queries_describes_every_query(run):
    descriptions = json.loads(run("list-queries"))
    assert "products_top10" in descriptions and all(descriptions.values())


@pytest.mark.parametrize(
    "line",
    ["load-facts --staging @staging", "query --name nothing --data-dir @landing"],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)
