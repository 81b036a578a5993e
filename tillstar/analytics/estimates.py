"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.functions.dates import sale_month
from tillstar.operators.frames import create_metrics_df

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def estimate_distinct_counts(facts: DataFrame) -> DataFrame:
    """Count sales and estimate distinct customers and products per month, per year and overall.

    Sketches are built once per month, then merged into yearly rows (null month) and a total (null year and month).
    """
    id_columns = {"customers": "customer_id", "products": "product_id"}
    sketches = {
        name: f"hll_sketch_agg({column}, {HLL_BITS})"
        for name, column in id_columns.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in id_columns
    }
    monthly = (
        facts.where("sale_date IS NOT NULL")
        .groupBy(*sale_month())
        .agg(*named_columns(sale_count="count(*)", **sketches))
    )

    rollup_levels = "stack(3, year, month, year, NULL, NULL, NULL) AS (year, month)"
    periods = monthly.selectExpr(rollup_levels, "sale_count", *id_columns)
    empty_total = create_metrics_df(
        facts.sparkSession, dict(periods.dtypes), [(None, None, 0, None, None)]
    )
    return (
        periods.union(empty_total)
        .groupBy("year", "month")
        .agg(*named_columns(sale_count="sum(sale_count)", **estimates))
    )


def estimate_sale_total_quantiles(facts: DataFrame) -> DataFrame:
    """Return the count and approximate 50th, 90th and 99th percentiles of non-null sale totals per store."""
    quantiles = f"percentile_approx(sale_total_price, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    return (
        facts.where("sale_total_price IS NOT NULL")
        .groupBy("store_id")
        .agg(*named_columns(sale_count="count(*)", totals=quantiles))
        .selectExpr(
            "store_id",
            "sale_count",
            "totals[0] AS p50",
            "totals[1] AS p90",
            "totals[2] AS p99",
        )
    )
