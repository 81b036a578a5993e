from datetime import date

import pytest

from tests.support import plain
from tests.support.compare import (
    assert_new_unique_ids,
    assert_same_rows,
    collect_rows,
    sql_rows,
    stored_rows,
    without,
)
from tests.support.made_up import csv_text, create_df, write_data_dir
from tillstar.plans import batch_run, key_map, queries
from tillstar.plans.dimensions import load_dimension, load_dimensions
from tillstar.plans.strict_star import build_strict_star
from tillstar.quality.integrity import verify_star
from tillstar.schema import CUSTOMER, DIMENSIONS, PRODUCT, STAGED_SALES_SCHEMA
from tillstar.sources import feeds
from tillstar.sources.landing import LandingFolder
from tillstar.sources.tables import TableFolder
from tillstar.sources.warehouse import Warehouse
from tillstar.sql_text import load_sql

BALL_PRODUCT = {
    "product_name": "Ball",
    "product_category": "Toys",
    "product_release_date": date(2020, 1, 1),
}


def staged(spark, *rows):
    return create_df(
        spark,
        STAGED_SALES_SCHEMA,
        [{"row_key": row_key, **row} for row_key, row in enumerate(rows)],
    )


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_new_members_use_first_staged_row(spark, data_dir, dimension):
    existing_rows = stored_rows(data_dir, dimension.table)
    existing_keys = {plain.get_natural_key(row, dimension) for row in existing_rows}
    members = plain.first_members_by_key(
        stored_rows(data_dir, "staged_sales"), dimension
    )

    inserted_rows = collect_rows(
        getattr(queries, f"{dimension.table}_new")(spark, data_dir)
    )
    assert_same_rows(
        without(inserted_rows, dimension.id),
        [row for key, row in members.items() if key not in existing_keys],
    )
    assert_new_unique_ids(
        inserted_rows, dimension.id, taken=[row[dimension.id] for row in existing_rows]
    )


def test_initial_load_creates_dimension_table(spark, data_dir):
    inserted_rows = collect_rows(queries.dim_product_first_load(spark, data_dir))
    expected = plain.first_members_by_key(
        stored_rows(data_dir, "staged_sales"), PRODUCT
    )
    assert_same_rows(without(inserted_rows, "product_id"), expected.values())
    assert_new_unique_ids(inserted_rows, "product_id")


def test_dimension_load_is_idempotent(spark, awkward_dir):
    root = Warehouse(spark, awkward_dir).scratch_copy(with_facts=False)
    assert all(load_dimensions(feeds.staged_sales(spark, awkward_dir), root).values())
    assert not any(
        load_dimensions(feeds.staged_sales(spark, awkward_dir), root).values()
    )
    customers = collect_rows(Warehouse(spark, root).dimension(CUSTOMER))
    assert all(row in customers for row in stored_rows(awkward_dir, "dim_customer"))


def test_load_fails_on_corrupt_dimension_table(spark, tmp_path):
    table_path = tmp_path / "dim_product.parquet"
    table_path.mkdir()
    # Simulate corruption with a file that is not valid Parquet.
    (table_path / "part-0.parquet").write_text("damaged beyond repair")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_dimension(staged(spark, BALL_PRODUCT), str(tmp_path), PRODUCT)
    assert [path.name for path in table_path.iterdir()] == ["part-0.parquet"]


def test_null_brand_defaults_to_unknown_unless_strict(spark, tmp_path):
    product_with_defaults = {
        **BALL_PRODUCT,
        "product_brand": "Unknown",
        "product_color": "Unknown",
        "product_size": "Standard",
    }
    staged_df = staged(
        spark,
        {**BALL_PRODUCT, "product_price": 1.0},
        {**product_with_defaults, "product_price": 2.0},
    )
    for strict, expected_price in ((False, 1.0), (True, 2.0)):
        root = str(tmp_path / str(strict))
        assert load_dimension(staged_df, root, PRODUCT, strict) == 1
        assert (
            Warehouse(spark, root).dimension(PRODUCT).first().product_price
            == expected_price
        )


def test_each_natural_key_gets_unique_surrogate_id(spark, data_dir):
    keys = collect_rows(queries.surrogate_keys(spark, data_dir))
    assert_same_rows(
        without(keys, "surrogate_id"), sql_rows(data_dir, load_sql("plans/staged_keys"))
    )
    for dimension in DIMENSIONS:
        assert_new_unique_ids(
            [key for key in keys if key["dimension"] == dimension.name], "surrogate_id"
        )


def test_extend_key_map_preserves_existing_ids(spark, tmp_path):
    stores = [
        {"store_email": email, "store_phone": phone}
        for email, phone in [("ab", "c"), ("a", "bc"), ("", "abc")]
    ]
    tables = TableFolder(spark, str(tmp_path))
    key_map.extend_key_map(staged(spark, *stores[:2]), tables)
    before = collect_rows(key_map.staged_key_ids(staged(spark, *stores[:2]), tables))

    assert key_map.extend_key_map(staged(spark, *stores), tables)["store"] == 1
    after = collect_rows(key_map.staged_key_ids(staged(spark, *stores), tables))
    assert len(after) == 3 and all(key in after for key in before)
    assert_new_unique_ids(after, "surrogate_id")


def test_build_strict_star_returns_row_counts_per_table(spark, tmp_path):
    row_counts = build_strict_star(
        staged(spark, {**BALL_PRODUCT, "customer_email": "a"}, {"customer_email": "a"}),
        str(tmp_path),
    )
    assert {table: count for table, count in row_counts.items() if count} == {
        "dim_customer": 1,
        "fact_sales": 2,
    }


@pytest.mark.parametrize(
    "failing_stage", ["load_dimensions", "load_facts", "export_marts"]
)
def test_pipeline_stops_on_failure_and_recovers_on_rerun(
    spark, tmp_path, monkeypatch, failing_stage
):
    (tmp_path / "landing").mkdir()
    sale = {
        "id": "1",
        "customer_email": "a",
        "sale_date": "3/4/2024",
        "sale_total_price": "2.50",
    }
    (tmp_path / "landing" / "MOCK_DATA.csv").write_text(csv_text(sale, sale))
    marts = TableFolder(spark, str(tmp_path / "marts"))
    batch_args = (
        LandingFolder(spark, str(tmp_path / "landing")),
        str(tmp_path / "staging"),
        str(tmp_path / "star"),
        marts,
    )

    def raise_storage_error(*_):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(batch_run, failing_stage, raise_storage_error)
        batch_run.run_batch(*batch_args)
    assert not marts.has("time_yearly")

    assert batch_run.run_batch(*batch_args)["staging"] == {"staging": 0}
    verify_star(Warehouse(spark, str(tmp_path / "star")))
    assert stored_rows(marts.root, "time_yearly") == [
        {"year": 2024, "total_revenue": 5.0, "total_quantity": None}
    ]
