"""Rankings of products and sellers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillstar.functions.columns import named_columns
from tillstar.functions.dates import sale_month
from tillstar.functions.measures import cents, rollup_totals, sale_totals
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.operators.ordered import with_running_totals
from tillstar.runtime.scratch import materialize


def top_products_by_category(
    facts: DataFrame, products: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` known products by units sold per month and category, breaking ties by lowest id."""
    # Filtering on `place` lets each task keep only its top rows per group before the shuffle.
    rank_expr = """row_number() OVER (
        PARTITION BY year, month, product_category ORDER BY total_quantity DESC NULLS LAST, product_id) AS place"""
    return (
        facts.where("sale_date IS NOT NULL")
        .groupBy(*sale_month(), "product_id")
        .agg(*sale_totals())
        .join(products, "product_id")
        .selectExpr(
            "year",
            "month",
            "product_category",
            rank_expr,
            "product_id",
            "product_name",
            "total_quantity",
            "total_revenue",
        )
        .where(f"place <= {top_n}")
    )


def rank_sellers(facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each seller's sale count, customer count, revenue and revenue rank within their country.

    Ties share a rank. Ranks are computed over range partitions of each country's distinct revenues, which avoids
    skew from a large country or from many tied sellers.
    """
    totals = (
        facts.groupBy("seller_id", "customer_id")
        .agg(*sale_totals())
        .groupBy("seller_id")
        .agg(*rollup_totals(), *named_columns(customers="count(customer_id)"))
    )
    metric_columns = ["sale_count", "customers", "total_revenue"]
    # Use a struct as the join key so the match on country is null-safe.
    join_key_expr = (
        f"struct(seller_country, {cents('total_revenue')} AS cents) AS standing"
    )
    seller_metrics = sellers.join(totals, "seller_id", "left").fillna(0, metric_columns)
    seller_metrics = seller_metrics.selectExpr(
        "seller_id", "seller_email", "seller_country", *metric_columns, join_key_expr
    )
    seller_metrics = materialize(seller_metrics, "sellers")

    tie_counts = (
        seller_metrics.groupBy("standing")
        .agg(*named_columns(tied="count(*)"))
        .select("*", "standing.*")
    )
    ranks = with_running_totals(
        tie_counts, [desc("cents")], {"at_or_above": "tied"}, within=["seller_country"]
    )
    ranks = materialize(
        ranks.selectExpr("standing", "at_or_above - tied + 1 AS country_rank"), "ranks"
    )
    return join_lookups(
        seller_metrics, Lookup(ranks, ["standing"]), spread_by="seller_id"
    ).drop("standing")


def classify_products_abc(
    facts: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank known products with positive revenue, highest first, and add their cumulative revenue share and ABC class.

    A product is class A if higher-ranked products account for less than `a_percent` of revenue, class B if they
    account for less than `b_percent`, and class C otherwise.
    """
    product_revenue = (
        facts.groupBy("product_id")
        .agg(*sale_totals())
        .join(products.select("product_id"), "product_id")
        .selectExpr("product_id", f"{cents('total_revenue')} AS cents")
        .where("cents > 0")
    )
    product_revenue = materialize(product_revenue, "earners")
    ranked = with_running_totals(
        product_revenue,
        [desc("cents"), "product_id"],
        {"place": "1", "so_far": "cents"},
    )
    return ranked.withColumn(
        "overall", product_revenue.selectExpr("sum(cents)").scalar()
    ).selectExpr(
        "product_id",
        "cents / 100 AS total_revenue",
        "place",
        "so_far / overall AS cumulative_share",
        f"""CASE WHEN (so_far - cents) * 100 < overall * {a_percent} THEN 'A'
                 WHEN (so_far - cents) * 100 < overall * {b_percent} THEN 'B' ELSE 'C' END AS abc_class""",
    )
