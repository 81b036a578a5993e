"""Test that incremental loads into a warehouse neither drop nor duplicate sales and never reread completed loads."""

from collections import defaultdict

import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, stored_rows
from tests.support.made_up import csv_text, create_df
from tests.support.session import get_physical_plan
from tillstar.plans import dimensions, queries, staging
from tillstar.plans.batch_run import process_pending_loads, run_batch
from tillstar.plans.staging import load_staging
from tillstar.quality.queries import batch_stream_reconcile
from tillstar.schema import DIMENSIONS, PRODUCT, STAGED_SALES_SCHEMA
from tillstar.sources import feeds
from tillstar.sources.landing import LandingFolder
from tillstar.sources.tables import TableFolder, write_table
from tillstar.sources.warehouse import Warehouse


@pytest.fixture
def landing(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "MOCK_DATA_1.csv").write_text(
        csv_text(*[{"id": "1", "customer_email": "a"}] * 3)
    )
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def new_facts(spark, landing, tmp_path):
    """Provide a function that runs the batch pipeline and returns the number of fact rows inserted."""
    targets = (
        str(tmp_path / "staging"),
        str(tmp_path / "star"),
        TableFolder(spark, str(tmp_path / "marts")),
    )
    return lambda: run_batch(landing, *targets)["facts"]["fact_sales"]


def sales(spark, *totals):
    return create_df(
        spark,
        STAGED_SALES_SCHEMA,
        [
            {"row_key": key, "sale_total_price": total}
            for key, total in enumerate(totals)
        ],
    )


def test_restaging_files_does_not_duplicate_facts(landing, new_facts, tmp_path):
    assert new_facts() == 3
    (tmp_path / "landing" / "MOCK_DATA_0.csv").write_text(
        csv_text({"id": "1", "customer_email": "a"})
    )
    assert load_staging(landing, str(tmp_path / "staging"), overwrite=True) == 4
    assert new_facts() == 1


def test_incremental_run_skips_completed_loads(new_facts, tmp_path):
    assert new_facts() == 3
    processed_files = list(tmp_path.glob("staging/load=*/*.parquet"))
    for path in processed_files:
        # Corrupt the file so that any attempt to read it fails.
        path.write_text("damaged beyond repair")
    (tmp_path / "landing" / "MOCK_DATA_2.csv").write_text(
        csv_text({"id": "2", "customer_email": "b"})
    )
    assert processed_files and new_facts() == 1


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_finds_new_members_without_sorting_wide_rows(
    spark, sample_dir, as_on_a_cluster, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(dimensions, "MAX_BROADCAST_KEYS", broadcast_limit)
    staged_df = dimensions.with_key_defaults(feeds.staged_sales(spark, sample_dir))
    members_df = dimensions.new_members(
        staged_df, Warehouse(spark, sample_dir).known_keys(PRODUCT).limit(0), PRODUCT
    ).rows
    assert "Sort" not in get_physical_plan(members_df)
    expected = plain.first_members_by_key(
        stored_rows(sample_dir, "staged_sales"), PRODUCT
    )
    assert_same_rows(members_df.drop("product_id"), expected.values())


def test_reports_fact_totals_and_new_members_per_load(spark, data_dir):
    csv_rows = [
        plain.parse_record(record, plain.FILE_DATE_FORMATS)
        for *_, record in plain.read_csv_records(data_dir, "MOCK_DATA*.csv")
    ]
    known_keys = {
        d: {
            None,
            *(plain.get_natural_key(row, d) for row in stored_rows(data_dir, d.table)),
        }
        for d in DIMENSIONS
    }
    expected = []
    for load_no, rows in enumerate(
        [
            stored_rows(data_dir, "fact_sales"),
            stored_rows(data_dir, "staged_sales"),
            csv_rows,
        ]
    ):
        sales_by_month, inserted_keys = defaultdict(list), defaultdict(set)
        for row in rows:
            sales_by_month[
                (sale_date := row["sale_date"]) and sale_date.year,
                sale_date and sale_date.month,
            ].append(row)
        for (year, month), monthly_sales in sales_by_month.items():
            summary = {
                "load_no": load_no,
                "year": year,
                "month": month,
                "sale_count": len(monthly_sales),
            }
            for total_column, measure in (
                ("total_quantity", "sale_quantity"),
                ("total_revenue", "sale_total_price"),
            ):
                values = [
                    row[measure] for row in monthly_sales if row[measure] is not None
                ]
                summary[total_column] = sum(values) if values else None
            for dimension in DIMENSIONS:
                new_keys = {
                    plain.get_natural_key(plain.with_defaults(row), dimension)
                    for row in monthly_sales
                    if load_no
                } - known_keys[dimension]
                summary[f"new_{dimension.name}s"] = len(new_keys)
                inserted_keys[dimension] |= new_keys
            expected.append(summary)
        known_keys = {
            dimension: known_keys[dimension] | inserted_keys[dimension]
            for dimension in DIMENSIONS
        }
    assert_same_rows(queries.batch_incremental_run(spark, data_dir), expected)


def test_batch_and_streaming_outputs_differ_only_where_rules_differ(spark, data_dir):
    def to_comparison_row(row):
        row = plain.with_defaults(row)
        keys = {
            name: plain.get_natural_key(row, dimension) and row[name]
            for dimension in DIMENSIONS
            for name in dimension.key
        }
        return {
            name: value and str(value)
            for name, value in (keys | {"sale_date": row["sale_date"]}).items()
        }

    expected = []
    for file_name, record_no, record in plain.read_csv_records(data_dir, "*.csv"):
        batch_row = file_name.startswith("MOCK_DATA") and to_comparison_row(
            plain.parse_record(record, plain.FILE_DATE_FORMATS)
        )
        message = plain.trim_record(record)
        is_rejected = (
            message["product_name"]
            and message["product_category"]
            and not message["product_release_date"]
        )
        stream_row = (
            message["sale_date"] and not is_rejected and to_comparison_row(message)
        )
        if batch_row and stream_row:
            findings = [
                (column, batch_row[column], stream_row[column])
                for column in batch_row
                if batch_row[column] != stream_row[column]
            ]
        else:
            findings = [
                ("only_batch" if batch_row else "only_stream", None, None)
            ] * bool(batch_row or stream_row)
        expected += [(file_name, record_no, *finding) for finding in findings]
    findings_df = batch_stream_reconcile(spark, data_dir)
    assert_same_rows(
        findings_df, [dict(zip(findings_df.columns, row)) for row in expected]
    )
