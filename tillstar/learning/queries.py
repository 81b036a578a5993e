"""Queries that run the models against a data folder. The default cutoffs hold out the end of 2023 for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.learning import categories, demand, recommendations, retention, segments
from tillstar.schema import CUSTOMER, PRODUCT
from tillstar.sources import feeds
from tillstar.sources.warehouse import Warehouse


def customer_segments(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    warehouse = Warehouse(spark, data_dir)
    return segments.segment_customers(
        warehouse.facts(), warehouse.dimension(CUSTOMER), cutoff
    )


def customer_return_scores(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict each customer's probability of a repeat purchase in the quarter starting at the cutoff."""
    warehouse = Warehouse(spark, data_dir)
    return retention.predict_repeat_purchases(
        warehouse.facts(), warehouse.dimension(CUSTOMER), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 7, 1)
) -> DataFrame:
    """Recommend ten products per customer, excluding those they purchased before the cutoff."""
    warehouse = Warehouse(spark, data_dir)
    customers = warehouse.dimension(CUSTOMER)
    products = warehouse.dimension(PRODUCT)
    return recommendations.recommend(warehouse.facts(), customers, products, cutoff)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 12, 4)
) -> DataFrame:
    """Return forecast and actual daily units per category for the four weeks starting at the cutoff."""
    warehouse = Warehouse(spark, data_dir)
    return demand.forecast_demand(
        warehouse.facts(), warehouse.dimension(PRODUCT), cutoff
    )


def product_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each staged product's category from its name and description."""
    products = Warehouse(spark, data_dir).dimension(PRODUCT)
    return categories.predict_categories(products, feeds.staged_sales(spark, data_dir))
