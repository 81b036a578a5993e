"""Registry of marts, with the source and transformation for each."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillstar.marts import customers, periods, products, stores, suppliers
from tillstar.marts.rollups import member_sales, monthly_sales
from tillstar.schema import CUSTOMER, PRODUCT, STORE, SUPPLIER, Dimension
from tillstar.sources.warehouse import Warehouse

Source = Callable[[Warehouse], DataFrame]


@dataclass(frozen=True)
class Mart:
    """A reporting table. Marts with the same `source` share one fact table scan when exported together.

    `order` is the SQL ORDER BY expression used for display. Stored tables are not sorted.
    """

    source: Source
    derive: Callable[[DataFrame], DataFrame]
    order: str

    def compute(self, warehouse: Warehouse) -> DataFrame:
        return self.derive(self.source(warehouse))

    def in_reading_order(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.spark.sql(
            f"SELECT * FROM {{mart}} ORDER BY {self.order}",
            mart=self.compute(warehouse),
        )


def _months(warehouse: Warehouse) -> DataFrame:
    return monthly_sales(warehouse.facts())


def _all_products(warehouse: Warehouse) -> DataFrame:
    return warehouse.dimension(PRODUCT)


def _member_sales_source(dimension: Dimension, *fields: str) -> Source:
    return partial(member_sales, dimension=dimension, fields=fields)


_product_sales = _member_sales_source(
    PRODUCT, "product_name", "product_category", "product_rating", "product_reviews"
)
_customer_sales = _member_sales_source(CUSTOMER, "customer_email", "customer_country")
_store_sales = _member_sales_source(STORE, "store_name", "store_city", "store_country")
_supplier_sales = _member_sales_source(SUPPLIER, "supplier_name", "supplier_country")

MARTS = {
    "time_monthly": Mart(_months, periods.monthly_totals, "year, month"),
    "time_yearly": Mart(_months, periods.yearly_totals, "year"),
    "time_revenue_comp": Mart(_months, periods.month_on_month, "year, month"),
    "time_avg_order": Mart(_months, periods.average_order, "year, month"),
    "products_top10": Mart(
        _product_sales, products.best_sellers, "total_quantity DESC"
    ),
    "revenue_by_category": Mart(
        _product_sales, products.category_revenue, "total_revenue DESC"
    ),
    "product_rating_stats": Mart(
        _all_products, products.rating_stats, "avg_rating DESC"
    ),
    "products_best": Mart(_product_sales, products.best_rated, "avg_rating DESC"),
    "products_worst": Mart(_product_sales, products.worst_rated, "avg_rating"),
    "products_most_reviewed": Mart(
        _product_sales, products.most_reviewed, "total_reviews DESC"
    ),
    "rating_sales_corr": Mart(
        _product_sales, products.rating_sales_correlation, "rating_sales_correlation"
    ),
    "customers_top10": Mart(
        _customer_sales, customers.top_spenders, "total_spent DESC"
    ),
    "customers_by_country": Mart(
        _customer_sales, customers.country_totals, "total_revenue DESC"
    ),
    "customer_avg_check": Mart(_customer_sales, customers.average_check, "customer_id"),
    "stores_top5": Mart(_store_sales, stores.top_stores, "total_revenue DESC"),
    "stores_geo": Mart(_store_sales, stores.city_revenue, "total_revenue DESC"),
    "stores_avg_check": Mart(_store_sales, stores.average_check, "store_id"),
    "suppliers_top5": Mart(
        _supplier_sales, suppliers.top_suppliers, "total_revenue DESC"
    ),
    "suppliers_avg_price": Mart(
        _supplier_sales, suppliers.average_price, "supplier_id"
    ),
    "suppliers_by_country": Mart(
        _supplier_sales, suppliers.country_revenue, "total_revenue DESC"
    ),
}
