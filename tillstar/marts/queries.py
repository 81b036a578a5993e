"""Query entry points that run marts and their jobs on a data directory. Publishing jobs write to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.marts import reconcile, refresh
from tillstar.marts.catalog import MARTS
from tillstar.operators.frames import create_metrics_df
from tillstar.runtime.scratch import create_scratch_folder
from tillstar.sources import feeds
from tillstar.sources.database import Database
from tillstar.sources.tables import TableFolder
from tillstar.sources.warehouse import Warehouse


def time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units sold per month."""
    return MARTS["time_monthly"].compute(Warehouse(spark, data_dir))


def time_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units sold per year."""
    return MARTS["time_yearly"].compute(Warehouse(spark, data_dir))


def time_revenue_comp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue to the previous month with sales in the same year."""
    return MARTS["time_revenue_comp"].compute(Warehouse(spark, data_dir))


def time_avg_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value per month."""
    return MARTS["time_avg_order"].compute(Warehouse(spark, data_dir))


def products_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold."""
    return MARTS["products_top10"].compute(Warehouse(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product category."""
    return MARTS["revenue_by_category"].compute(Warehouse(spark, data_dir))


def product_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating and review count for every product, including unsold products."""
    return MARTS["product_rating_stats"].compute(Warehouse(spark, data_dir))


def products_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated products that have sales."""
    return MARTS["products_best"].compute(Warehouse(spark, data_dir))


def products_worst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 lowest-rated products that have sales, with null ratings first."""
    return MARTS["products_worst"].compute(Warehouse(spark, data_dir))


def products_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by review count, weighted by number of sales."""
    return MARTS["products_most_reviewed"].compute(Warehouse(spark, data_dir))


def rating_sales_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation between product rating and units sold."""
    return MARTS["rating_sales_corr"].compute(Warehouse(spark, data_dir))


def customers_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by total spend."""
    return MARTS["customers_top10"].compute(Warehouse(spark, data_dir))


def customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per customer country."""
    return MARTS["customers_by_country"].compute(Warehouse(spark, data_dir))


def customer_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend, order count and average order value per customer."""
    return MARTS["customer_avg_check"].compute(Warehouse(spark, data_dir))


def stores_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 stores by revenue."""
    return MARTS["stores_top5"].compute(Warehouse(spark, data_dir))


def stores_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per store country and city."""
    return MARTS["stores_geo"].compute(Warehouse(spark, data_dir))


def stores_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average order value per store."""
    return MARTS["stores_avg_check"].compute(Warehouse(spark, data_dir))


def suppliers_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 suppliers by revenue."""
    return MARTS["suppliers_top5"].compute(Warehouse(spark, data_dir))


def suppliers_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average unit price per supplier."""
    return MARTS["suppliers_avg_price"].compute(Warehouse(spark, data_dir))


def suppliers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per supplier country."""
    return MARTS["suppliers_by_country"].compute(Warehouse(spark, data_dir))


def check_inner_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold, excluding facts with no matching product."""
    return reconcile.matched_best_sellers(
        reconcile.matched_product_sales(Warehouse(spark, data_dir))
    )


def check_inner_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units sold per category, excluding facts with no matching product."""
    return reconcile.matched_category_totals(
        reconcile.matched_product_sales(Warehouse(spark, data_dir))
    )


def marts_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly marts from the facts, apply staged sales incrementally and return the refreshed months."""
    marts = TableFolder(spark, create_scratch_folder(spark, "marts"))
    refresh.refresh_monthly_marts(marts, Warehouse(spark, data_dir).facts(), "history")
    refresh.refresh_monthly_marts(marts, feeds.staged_sales(spark, data_dir), "staged")
    return refresh.read_refreshed_months(marts, "staged")
