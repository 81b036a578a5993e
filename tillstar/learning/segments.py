"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.columns import named_columns
from tillstar.functions.measures import money_sum
from tillstar.runtime.scratch import materialize

RFM_MEASURES = ("recency_days", "orders_count", "total_spent")


def segment_customers(
    facts: DataFrame, customers: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Return the `RFM_MEASURES` and `segment` of each known customer with sales before `as_of`.

    Segments are numbered in ascending order of spend, so segment ids are comparable across runs.
    """
    measures = named_columns(
        recency_days=f"datediff(DATE '{as_of}', max(sale_date))",
        orders_count="count(*)",
        total_spent=money_sum("coalesce(sale_total_price, 0)"),
    )
    profiles = (
        facts.where(f"sale_date < DATE '{as_of}'").groupBy("customer_id").agg(*measures)
    )
    profiles = materialize(
        profiles.join(customers.select("customer_id"), "customer_id"), "profiles"
    )
    if profiles.isEmpty():
        return profiles.selectExpr("*", "0 AS segment")

    features_df = profiles.withColumn(
        "features", array_to_vector(expr(_standardized_logs(profiles)))
    )
    model = KMeans(k=num_segments, seed=1, maxIter=50, tol=0.01).fit(features_df)
    centroid_spend = [
        center[RFM_MEASURES.index("total_spent")] for center in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment_expr = f"int(array_position(array({', '.join(map(str, clusters_by_spend))}), prediction) - 1) AS segment"
    return model.transform(features_df).selectExpr(
        "customer_id", *RFM_MEASURES, segment_expr
    )


def _standardized_logs(profiles: DataFrame) -> str:
    """Build a SQL array expression with the z-score of each log-transformed measure, or 0 for a constant measure."""
    log_exprs = [f"log1p(greatest({name}, 0))" for name in RFM_MEASURES]
    stats = profiles.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in log_exprs)
    ).first()
    scaled_exprs = [
        f"({x} - {mean!r}D) / {stddev!r}D" if has_variance else "0D"
        for x, (mean, stddev, has_variance) in zip(log_exprs, stats)
    ]
    return f"array({', '.join(scaled_exprs)})"
