"""Product sales and quality marts. All except `rating_stats` are derived from the product rollup."""

from pyspark.sql import DataFrame

from tillstar.functions.measures import rollup_totals
from tillstar.marts.ranking import bottom_n, top_n


def best_sellers(sold: DataFrame, count: int = 10) -> DataFrame:
    """Return the top products by units sold."""
    totals = sold.select(
        "product_id", "product_name", "total_quantity", "total_revenue"
    )
    return top_n(totals, count, "total_quantity", "product_id")


def category_revenue(sold: DataFrame) -> DataFrame:
    """Return revenue per product category."""
    return (
        sold.groupBy("product_category")
        .agg(*rollup_totals())
        .select("product_category", "total_revenue")
    )


def rating_stats(products: DataFrame) -> DataFrame:
    """Return the rating and review count for every product dimension row, including unsold products."""
    return products.selectExpr(
        "product_id",
        "product_name",
        "product_rating AS avg_rating",
        "bigint(product_reviews) AS total_reviews",
    )


def best_rated(sold: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest-rated products that have sales."""
    return top_n(_select_quality_metrics(sold), count, "avg_rating", "product_id")


def worst_rated(sold: DataFrame, count: int = 10) -> DataFrame:
    """Return the lowest-rated products that have sales, with null ratings first."""
    return bottom_n(_select_quality_metrics(sold), count, "avg_rating", "product_id")


def most_reviewed(sold: DataFrame, count: int = 20) -> DataFrame:
    """Return the top sold products by review count multiplied by number of sales."""
    return top_n(_select_quality_metrics(sold), count, "total_reviews", "product_id")


def rating_sales_correlation(sold: DataFrame) -> DataFrame:
    """Return the Pearson correlation of rating and units sold, treating nulls as 0; null if either is constant."""
    points = sold.selectExpr(
        "coalesce(product_rating, 0) AS rating", "coalesce(total_quantity, 0) AS units"
    )
    # Computed manually because corr raises on constant input in ANSI mode.
    pearson_expr = (
        "try_divide(covar_pop(rating, units), stddev_pop(rating) * stddev_pop(units))"
    )
    has_variance = "min(rating) < max(rating) AND min(units) < max(units)"
    return points.selectExpr(
        f"IF({has_variance}, {pearson_expr}, NULL) AS rating_sales_correlation"
    )


def _select_quality_metrics(sold: DataFrame) -> DataFrame:
    return sold.selectExpr(
        "product_id",
        "product_name",
        "product_rating AS avg_rating",
        "product_reviews * sale_count AS total_reviews",
        "total_quantity",
    )
