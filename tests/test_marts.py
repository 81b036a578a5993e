from datetime import date

import pytest

from tests.support.compare import collect_rows, stored_rows
from tests.support.made_up import create_df, write_data_dir
from tests.support.session import get_physical_plan
from tillstar.marts import queries, reconcile, refresh
from tillstar.marts.catalog import MARTS
from tillstar.schema import FACTS_SCHEMA
from tillstar.sources.tables import TableFolder
from tillstar.sources.warehouse import Warehouse


def sales(*dated_totals):
    return [
        {"sale_id": n, "sale_date": day, "sale_total_price": total}
        for n, (day, total) in enumerate(dated_totals)
    ]


def test_mom_growth_resets_each_year_and_is_null_after_zero_revenue(spark, tmp_path):
    net_zero_sales = [(date(2024, 1, 1), total) for total in (0.1, 0.2, -0.3)]
    facts = sales(
        (date(2023, 12, 1), 5.0),
        *net_zero_sales,
        (date(2024, 3, 1), 4.0),
        (date(2024, 6, 1), 6.0),
        (None, 1.0)
    )
    months = queries.time_revenue_comp(
        spark, write_data_dir(tmp_path, fact_sales=facts)
    ).collect()
    assert {row.month: (row.prev_revenue, row.mom_growth) for row in months} == {
        12: (None, None),
        1: (None, None),
        3: (0.0, None),
        6: (4.0, 0.5),
        None: (None, None),
    }


def test_revenue_ties_break_by_ascending_id_with_nulls_last(spark, tmp_path):
    totals = [(None, 0.3), *((store, 0.3) for store in range(1, 6)), (6, 0.1), (6, 0.2)]
    facts = [
        {"sale_id": n, "store_id": store, "sale_total_price": total}
        for n, (store, total) in enumerate(totals)
    ]
    top_stores = queries.stores_top5(
        spark, write_data_dir(tmp_path, fact_sales=facts)
    ).collect()
    assert [row.store_id for row in top_stores] == [1, 2, 3, 4, 5]


def test_correlation_of_a_constant_is_null(spark, tmp_path):
    facts = [{"sale_id": n, "product_id": n, "sale_quantity": n} for n in range(7)]
    products = [{"product_id": n, "product_rating": 4.1} for n in range(7)]
    data_dir = write_data_dir(tmp_path, fact_sales=facts, dim_product=products)
    assert collect_rows(queries.rating_sales_corr(spark, data_dir)) == [
        {"rating_sales_correlation": None}
    ]


def test_report_raises_when_star_schema_is_missing(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        queries.time_yearly(spark, str(tmp_path))


def test_mart_prunes_columns_and_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(queries.stores_top5(spark, sample_dir))
    assert "ReadSchema: struct<store_id:bigint,sale_total_price:double>" in plan
    assert "ReadSchema: struct<store_id:bigint,store_name:string>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_every_mart_has_a_sort_order(spark, sample_dir):
    sorted_marts = {
        name: mart.in_reading_order(Warehouse(spark, sample_dir))
        for name, mart in MARTS.items()
    }
    revenues = [row.total_revenue for row in sorted_marts["stores_geo"].collect()]
    assert revenues == sorted(revenues, reverse=True)


def test_compare_tables_counts_missing_extra_and_mismatched_keys(spark):
    def create_amounts_df(*pairs):
        return create_df(
            spark,
            {"name": "string", "amount": "double"},
            [{"name": k, "amount": v} for k, v in pairs],
        )

    mart_df = create_amounts_df(
        (None, None),
        ("close", 1 + 1e-12),
        ("off", 1.0),
        ("off", 1.1),
        ("null", None),
        ("surplus", 1.0),
    )
    reference_df = create_amounts_df(
        (None, None), ("close", 1.0), ("off", 1.0), ("null", 0.0), ("missing", 1.0)
    )
    assert collect_rows(reconcile.compare_tables(mart_df, reference_df, "name")) == [
        {
            "mart_rows": 6,
            "check_rows": 5,
            "only_in_mart": 1,
            "only_in_check": 1,
            "differing": 2,
        }
    ]


def test_refresh_updates_past_months_and_is_idempotent(spark, tmp_path):
    marts = TableFolder(spark, str(tmp_path))
    refresh.refresh_monthly_marts(
        marts,
        create_df(
            spark, FACTS_SCHEMA, sales((date(2023, 1, 9), 1.0), (date(2023, 2, 9), 6.0))
        ),
        "history",
    )
    for _ in range(2):
        refresh.refresh_monthly_marts(
            marts,
            create_df(spark, FACTS_SCHEMA, sales((date(2023, 1, 20), 2.0))),
            "007",
        )

    months = refresh.read_refreshed_months(marts, "007").orderBy("month").collect()
    assert [(row.total_revenue, row.added_rows, row.mom_growth) for row in months] == [
        (3.0, 1, None),
        (6.0, 0, 1.0),
    ]
    assert sorted(
        row["total_revenue"] for row in stored_rows(tmp_path, "time_monthly")
    ) == [3.0, 6.0]


def test_refresh_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="load id"):
        refresh.refresh_monthly_marts(
            TableFolder(spark, str(tmp_path)),
            create_df(spark, FACTS_SCHEMA, []),
            "x/../..",
        )
