"""Query entry points that run the analytics reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import (
    baskets,
    duplicates,
    estimates,
    identity,
    rankings,
    trends,
)
from tillstar.schema import CUSTOMER, PRODUCT, SELLER, STORE
from tillstar.sources import feeds
from tillstar.sources.warehouse import Warehouse


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales totals by year, product category and store country, with all subtotals."""
    return trends.revenue_cube(Warehouse(spark, data_dir))


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily revenue with rolling 7-day and 28-day totals."""
    return trends.rolling_store_revenue(Warehouse(spark, data_dir).facts())


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention rates by month for each monthly cohort of new customers."""
    return trends.cohort_retention(Warehouse(spark, data_dir).facts())


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per month and category."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.top_products_by_category(
        warehouse.facts(), warehouse.dimension(PRODUCT)
    )


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's sales metrics and revenue rank within their country."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.rank_sellers(warehouse.facts(), warehouse.dimension(SELLER))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: the first 80% (A), the next 15% (B) and the rest (C)."""
    warehouse = Warehouse(spark, data_dir)
    return rankings.classify_products_abc(
        warehouse.facts(), warehouse.dimension(PRODUCT)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with their lift."""
    return baskets.find_frequent_pairs(Warehouse(spark, data_dir).facts())


def monthly_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and products per month, per year and overall."""
    return estimates.estimate_distinct_counts(Warehouse(spark, data_dir).facts())


def store_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of sale totals per store."""
    return estimates.estimate_sale_total_quantiles(Warehouse(spark, data_dir).facts())


def store_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rows that represent the same store across phone and email changes, with their combined revenue."""
    warehouse = Warehouse(spark, data_dir)
    return identity.resolve_store_identities(
        warehouse.dimension(STORE), warehouse.facts()
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged customer emails into people or households by shared point-of-sale accounts."""
    return identity.resolve_customer_identities(feeds.staged_sales(spark, data_dir))


def customer_fuzzy_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored pairs of likely duplicates in the customer dimension."""
    return duplicates.find_fuzzy_duplicates(
        Warehouse(spark, data_dir).dimension(CUSTOMER)
    )


def customer_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the customer dimension into one golden record per person."""
    customers = Warehouse(spark, data_dir).dimension(CUSTOMER)
    pairs = duplicates.drop_conflicting_pairs(
        customers, duplicates.find_fuzzy_duplicates(customers)
    )
    return identity.build_golden_records(customers, pairs)
