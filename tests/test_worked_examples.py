"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from tests.support.made_up import write_data_dir
from tillstar.query_index import all_queries

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)


def table(columns: str, *rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def facts(columns: str, *rows) -> list[dict]:
    return table(
        f"sale_id {columns}", *((sale_id, *row) for sale_id, row in enumerate(rows))
    )


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(
        query: str, expected: list[tuple], where: str = "true", **tables
    ) -> None:
        actual = (
            all_queries()[query](spark, write_data_dir(tmp_path / query, **tables))
            .where(where)
            .collect()
        )
        assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)

    return assert_query_result


def test_cube_distinguishes_null_groups_from_subtotals(expect):
    sales = [(JANUARY, 1, 2, 5.0), (JANUARY, 9, None, -1.5)]
    toys = (1, 2, 5.0)
    unmatched = (1, None, -1.5)
    combined = (2, 2, 3.5)
    expect(
        "sales_cube",
        [
            *((0, 2024, "Toys", None, *toys), (0, 2024, None, None, *unmatched)),
            *((1, 2024, "Toys", None, *toys), (1, 2024, None, None, *unmatched)),
            *((2, 2024, None, None, *combined), (3, 2024, None, None, *combined)),
            *((4, None, "Toys", None, *toys), (4, None, None, None, *unmatched)),
            *((5, None, "Toys", None, *toys), (5, None, None, None, *unmatched)),
            *((6, None, None, None, *combined), (7, None, None, None, *combined)),
        ],
        fact_sales=facts("sale_date product_id sale_quantity sale_total_price", *sales),
        dim_product=table("product_id product_category", (1, "Toys")),
    )


def test_sellers_with_equal_revenue_in_cents_share_rank(expect):
    sales = [
        (1, 7, 0.1),
        (1, 7, 0.2),
        (2, None, 0.3),
        (4, 8, -1.0),
        (4, 9, None),
        (99, 7, 50.0),
        (None, 7, 50.0),
    ]
    expect(
        "seller_ranking",
        [
            *(
                (1, None, "de", 2, 1, 0.3, 1),
                (2, None, "de", 1, 0, 0.3, 1),
                (3, None, "de", 0, 0, 0.0, 3),
            ),
            *(
                (4, None, None, 2, 2, -1.0, 2),
                (5, None, None, 0, 0, 0.0, 1),
                (6, None, "de ", 0, 0, 0.0, 1),
            ),
        ],
        fact_sales=facts("seller_id customer_id sale_total_price", *sales),
        dim_seller=table(
            "seller_id seller_country",
            *enumerate(["de", "de", "de", None, None, "de "], 1),
        ),
    )


def test_next_abc_class_starts_after_exactly_80_or_95_percent(expect):
    sales = [
        (2, 40.0),
        (1, 50.0),
        (1, -10.0),
        (3, 15.0),
        (4, 5.0),
        (5, 3.0),
        (5, -3.0),
        (9, 70.0),
        (None, 70.0),
    ]
    expect(
        "product_abc_classes",
        [
            (1, 40.0, 1, 0.4, "A"),
            (2, 40.0, 2, 0.8, "A"),
            (3, 15.0, 3, 0.95, "B"),
            (4, 5.0, 4, 1.0, "C"),
        ],
        fact_sales=facts("product_id sale_total_price", *sales),
        dim_product=table("product_id", *zip(range(1, 7))),
    )


def test_rolling_windows_count_days_without_sales(expect):
    day_1, day_7, day_8, day_28, day_29 = (
        date(2024, 2, day) for day in (1, 7, 8, 28, 29)
    )
    sales = [
        (1, day_1, 1.0),
        (1, day_7, 2.0),
        (1, day_8, 4.0),
        (1, day_28, 8.0),
        (1, day_29, -16.0),
    ]
    sales_with_nulls = [(1, day_1, None), (2, day_8, None), (1, None, 9.0)]
    expect(
        "store_rolling_revenue",
        [
            *(
                (1, day_1, 2, 1.0, 1.0, 1.0),
                (1, day_7, 1, 2.0, 3.0, 3.0),
                (1, day_8, 1, 4.0, 6.0, 7.0),
            ),
            *(
                (1, day_28, 1, 8.0, 8.0, 15.0),
                (1, day_29, 1, -16.0, -8.0, -2.0),
                (2, day_8, 1, 0.0, 0.0, 0.0),
            ),
        ],
        fact_sales=facts(
            "store_id sale_date sale_total_price", *sales, *sales_with_nulls
        ),
    )


def test_cohorts_use_calendar_months_and_omit_inactive_months(expect):
    sales = [
        (1, FEBRUARY),
        (1, JANUARY),
        (1, FEBRUARY),
        (2, JANUARY),
        (2, date(2025, 1, 1)),
        (3, FEBRUARY),
    ]
    cohort = date(2024, 1, 1)
    expect(
        "customer_cohorts",
        [
            (cohort, 0, 2, 2, 1.0),
            (cohort, 1, 1, 2, 0.5),
            (cohort, 12, 1, 2, 0.5),
            (FEBRUARY, 0, 1, 1, 1.0),
        ],
        fact_sales=facts("customer_id sale_date", *sales, (4, None), (None, JANUARY)),
    )


def test_top_products_break_ties_by_id_and_rank_nulls_last(expect):
    sales = [
        (4, JANUARY, 5),
        (3, JANUARY, 2),
        (3, JANUARY, 3),
        (2, JANUARY, -1),
        (1, JANUARY, None),
    ]
    expect(
        "category_top_products",
        [
            *(
                (2024, 1, "Toys", 1, 3, None, 5, None),
                (2024, 1, "Toys", 2, 4, None, 5, None),
            ),
            *(
                (2024, 1, "Toys", 3, 2, None, -1, None),
                (2024, 2, "Toys", 1, 1, None, None, None),
            ),
        ],
        fact_sales=facts(
            "product_id sale_date sale_quantity",
            *sales,
            (1, FEBRUARY, None),
            (9, JANUARY, 99),
        ),
        dim_product=table("product_id product_category", *enumerate(["Toys"] * 4, 1)),
    )


def test_rating_reports_handle_ties_unrated_products_and_null_id(expect):
    products = [*((n, 3.0, 10) for n in range(1, 20)), (20, 4.0, 6), (30, 5.0, 99)]
    tables = {
        "dim_product": table("product_id product_rating product_reviews", *products),
        "fact_sales": facts(
            "product_id sale_quantity", *((n, 1) for n in (*range(1, 21), 20, 40, None))
        ),
    }
    tied = [(n, None, 3.0, 10, 1) for n in range(1, 20)]
    sold_twice = (20, None, 4.0, 12, 2)
    unmatched = (40, None, None, None, 1)
    null_id = (None, None, None, None, 1)
    expect("products_best", [sold_twice, *tied[:9]], **tables)
    expect("products_worst", [null_id, unmatched, *tied[:8]], **tables)
    expect("products_most_reviewed", [sold_twice, *tied], **tables)


def test_avg_unit_price_is_unweighted_and_excludes_returns(expect):
    sales = [
        (1, 1, 10.0),
        (1, 10, 20.0),
        (1, -1, -50.0),
        (1, 2, None),
        (2, 0, 5.0),
        (None, 2, -3.0),
    ]
    expect(
        "suppliers_avg_price",
        [(1, "Acme", 6.0), (2, None, None), (None, None, -1.5)],
        fact_sales=facts("supplier_id sale_quantity sale_total_price", *sales),
        dim_supplier=table("supplier_id supplier_name", (1, "Acme"), (3, "Idle")),
    )


def test_drift_uses_exact_comparison_with_latest_staged_row(expect):
    columns = "customer_email customer_age customer_country"
    expect(
        "dim_customer_drift",
        [(1, "customer_age", "30", None, 9), (1, "customer_country", "de", "de ", 9)],
        dim_customer=table(
            f"customer_id {columns}",
            (1, "a", 30, "de"),
            (2, "b", None, "fr"),
            (3, "c", 1, "x"),
        ),
        staged_sales=table(
            f"row_key {columns}",
            (9, "a", None, "de "),
            (2, "a", 31, "de"),
            (3, "b", None, "fr"),
            (4, "C", 2, "y"),
        ),
    )


def test_lookup_misses_count_each_row_under_first_matching_reason(expect):
    keys = [("a", "1"), ("a", "1"), ("\xa0A", "1 "), ("a", "2"), ("", ""), ("a", None)]
    expect(
        "fact_lookup_misses",
        [
            ("store", 1, 2, 1, 2),
            *(
                (name, 6, 0, 0, 0)
                for name in ("customer", "seller", "product", "supplier")
            ),
        ],
        dim_store=table(
            "store_id store_email store_phone", (1, "a", "1"), (2, "A", "1")
        ),
        staged_sales=table(
            "row_key store_email store_phone",
            *((row_key, *key) for row_key, key in enumerate(keys)),
        ),
    )


def test_duplicate_keys_conflict_only_if_attributes_differ(expect):
    rows = [
        *((n, "a", None) for n in range(3)),
        (4, "b", None),
        (5, "b", ""),
        (6, "a ", "x"),
        (7, None, "x"),
    ]
    expect(
        "dq_duplicate_keys",
        [
            ("staged_sales", "seller", 6, 3, 2, 1, 3),
            ("dim_seller", "seller", 0, 0, 0, 0, 0),
        ],
        where="dimension = 'seller'",
        staged_sales=table("row_key seller_email seller_country", *rows),
    )


def test_nulls_and_blanks_are_counted_separately_without_defaults(expect):
    expect(
        "dq_nulls",
        [
            ("staged_sales", "product_brand", 5, 2, 2),
            ("dim_product", "product_brand", 0, 0, 0),
        ],
        where="column_name = 'product_brand'",
        staged_sales=table(
            "row_key product_brand", *enumerate([None, None, "", "　\t", " x"])
        ),
    )


def test_length_check_counts_code_points_and_allows_exactly_50(expect):
    expect(
        "dq_lengths",
        [("store_name", 2, 52, 3), ("store_city", 0, None, None)],
        where="column_name IN ('store_name', 'store_city')",
        staged_sales=table(
            "row_key store_name",
            (1, "🐈" * 50),
            (2, None),
            (7, "x" * 51),
            (3, "x" * 50 + "  "),
        ),
    )
