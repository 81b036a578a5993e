from datetime import date
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows, sql_rows, stored_rows
from tests.support.made_up import create_df
from tests.support.session import get_physical_plan
from tillstar.plans import backfill, compaction, reloads
from tillstar.plans.changes import address_history, price_history
from tillstar.schema import (
    CUSTOMER,
    FACTS_SCHEMA,
    STAGED_SALES_SCHEMA,
    FACTS_WITH_LINEAGE_SCHEMA,
)
from tillstar.sources.tables import TableFolder, read_table
from tillstar.sources.warehouse import Warehouse
from tillstar.sql_text import load_sql


def test_remove_reloads_drops_only_duplicate_facts(spark, awkward_dir, tmp_path):
    target = str(tmp_path / "facts")
    duplicate_ids = {
        row["sale_id"]
        for row in sql_rows(awkward_dir, load_sql("plans/fact_remove_reloads"))
    }
    expected = [
        fact
        for fact in stored_rows(awkward_dir, "fact_sales")
        if fact["sale_id"] not in duplicate_ids
    ]

    assert reloads.remove_reloads(
        Warehouse(spark, awkward_dir).traced_facts(), target
    ) == len(expected)
    assert_same_rows(read_table(spark, FACTS_SCHEMA, target), expected)

    deduplicated_df = read_table(spark, FACTS_WITH_LINEAGE_SCHEMA, target)
    second_target = str(tmp_path / "again")
    assert reloads.remove_reloads(deduplicated_df, second_target) == len(expected)
    assert reloads.find_removed_duplicates(deduplicated_df, second_target).isEmpty()


def test_compaction_is_lossless_and_idempotent(spark, awkward_dir, tmp_path):
    facts_df = Warehouse(spark, awkward_dir).facts().repartition(20)
    for _ in range(2):
        assert compaction.compact_facts(facts_df, str(tmp_path)) == facts_df.count()
    assert_same_rows(
        compaction.read_compacted(spark, str(tmp_path)).select(*FACTS_SCHEMA), facts_df
    )
    assert {
        len(list(month_dir.glob("*.parquet")))
        for month_dir in tmp_path.glob("year=*/month=*")
    } == {1}


def test_compaction_overwrites_only_selected_month_partitions(spark, tmp_path):
    days = [
        date(2024, 1, 31),
        date(2024, 2, 1),
        None,
        date(2024, 3, 1),
        date(2024, 2, 29),
        None,
    ]
    facts_df = create_df(
        spark,
        FACTS_SCHEMA,
        [{"sale_id": sale_id, "sale_date": day} for sale_id, day in enumerate(days)],
    )
    compaction.compact_facts(facts_df.where("sale_id < 3"), str(tmp_path))
    january_files = list(tmp_path.glob("year=2024/month=1/*.parquet"))

    assert (
        compaction.compact_facts(facts_df, str(tmp_path), months=[(2024, 2), None]) == 4
    )
    compacted_df = compaction.read_compacted(spark, str(tmp_path))
    assert sorted(row.sale_id for row in compacted_df.collect()) == [0, 1, 2, 4, 5]
    assert list(tmp_path.glob("year=2024/month=1/*.parquet")) == january_files
    assert "PartitionFilters: [isnotnull(month" in get_physical_plan(
        compacted_df.where("month = 2")
    )


def test_warehouse_reads_compacted_facts_with_partition_pruning(spark, tmp_path):
    def append_facts(*sale_ids):
        facts = [
            {"sale_id": sale_id, "sale_date": date(2024, sale_id % 2 + 1, 9)}
            for sale_id in sale_ids
        ]
        TableFolder(spark, str(tmp_path)).write(
            "fact_sales", create_df(spark, FACTS_SCHEMA, facts), "append"
        )

    append_facts(1, 2, 3)
    path = compaction.compact_warehouse(Warehouse(spark, str(tmp_path)))
    assert compaction.compact_warehouse(Warehouse(spark, str(tmp_path))) == path
    append_facts(4, 5)
    assert sorted(
        row.sale_id for row in Warehouse(spark, str(tmp_path)).facts().collect()
    ) == [1, 2, 3, 4, 5]

    # Corrupt the compacted January partition so that any read that scans it fails.
    next(Path(path).glob("year=2024/month=1/*.parquet")).write_text(
        "damaged beyond repair"
    )
    february_warehouse = Warehouse(spark, str(tmp_path), months=[(2024, 2)])
    assert sorted(row.sale_id for row in february_warehouse.facts().collect()) == [
        1,
        3,
        5,
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Warehouse(spark, str(tmp_path)).facts().collect()


def test_address_spanning_multiple_partitions_is_one_version(spark, as_on_a_cluster):
    countries = ["a"] * 700 + [None] * 3 + ["a"] * 700
    rows = [
        {
            "row_key": key,
            "customer_email": "walk.in",
            "customer_country": country,
            "sale_date": date(2024, 1, 1),
        }
        for key, country in enumerate(countries)
    ]
    versions = (
        address_history(create_df(spark, STAGED_SALES_SCHEMA, rows))
        .orderBy("version_no")
        .collect()
    )
    assert [
        (row.version_no, row.customer_country, row.row_count, row.valid_to)
        for row in versions
    ] == [
        (1, "a", 700, date(2024, 1, 1)),
        (2, None, 3, date(2024, 1, 1)),
        (3, "a", 700, None),
    ]


def test_null_price_does_not_close_version(spark):
    product = {
        "product_name": "Ball",
        "product_category": "Toys",
        "product_release_date": date(2020, 1, 1),
    }
    # The last row is late-arriving: its sale date falls between the first two.
    prices = [(1, 5.0), (3, None), (4, 5.0), (5, 6.0), (2, 5.0)]
    rows = [
        {
            **product,
            "row_key": key,
            "sale_date": date(2024, 1, day),
            "product_price": price,
        }
        for key, (day, price) in enumerate(prices)
    ]
    versions_df = price_history(create_df(spark, STAGED_SALES_SCHEMA, rows)).orderBy(
        "version_no"
    )
    assert versions_df.select("product_price", "valid_to", "row_count").collect() == [
        (5.0, date(2024, 1, 5), 3),
        (6.0, None, 1),
    ]


def test_backfill_fills_only_null_ids_with_a_dimension_match(spark, tmp_path):
    staged = [
        {"row_key": key, "customer_email": "a", "seller_email": "new"} for key in (1, 2)
    ]
    # Cases: null ID to backfill, ID already set to another value, missing staged row, and null row_key.
    facts = [{"row_key": 1}, {"row_key": 2, "customer_id": 3}, {"row_key": 9}, {}]
    tables = TableFolder(spark, str(tmp_path))
    tables.write(
        "fact_sales",
        create_df(
            spark,
            FACTS_WITH_LINEAGE_SCHEMA,
            [{"sale_id": n, **f} for n, f in enumerate(facts)],
        ),
        "append",
    )
    tables.write(
        "dim_customer",
        create_df(spark, CUSTOMER.columns, [{"customer_id": 7, "customer_email": "a"}]),
        "append",
    )

    warehouse = Warehouse(spark, tables.root, absent_is_empty=True)
    stats = backfill.backfill_ids(
        warehouse,
        create_df(spark, STAGED_SALES_SCHEMA, staged),
        tables.path("repaired"),
    ).collect()
    assert stats[:2] == [("customer", 3, 1, 2), ("seller", 4, 0, 4)]
    expected = [
        fact | ({} if fact["sale_id"] else {"customer_id": 7})
        for fact in stored_rows(tmp_path, "fact_sales")
    ]
    assert_same_rows(stored_rows(tmp_path, "repaired"), expected)
