"""Predict repeat-purchase probability with logistic regression on each customer's visit history."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillstar.functions.columns import named_columns
from tillstar.runtime.scratch import materialize

# Aggregations over a customer's visits. `age` is the number of days from the visit to the cutoff.
FEATURES = {
    "days_since_last": "min(age) FILTER (WHERE age > 0)",
    "days_since_first": "max(age)",
    "visits": "count_if(age > 0)",
    "visits_last_quarter": "count_if(age BETWEEN 1 AND 91)",
    "visits_last_year": "count_if(age BETWEEN 1 AND 365)",
}


def predict_repeat_purchases(
    facts: DataFrame, customers: DataFrame, cutoff: date, months: int = 3
) -> DataFrame:
    """Score each known customer with prior sales by the probability of a purchase within `months` of `cutoff`.

    The model is trained on two earlier snapshots whose labels are complete by `cutoff`: the most recent one, and one
    from a year earlier to capture seasonality. The returned `came_back` is the outcome observed so far in `facts`;
    it never leaks into `score`.
    """
    if not 1 <= months <= 12:
        raise ValueError(f"the horizon must be 1 to 12 months, not {months}")
    snapshots = materialize(
        _build_feature_snapshots(
            facts, customers, cutoff, months, sorted({0, months, 12})
        ),
        "snapshots",
    )
    log_features_expr = f"array({', '.join(f'log1p({name})' for name in FEATURES)})"
    snapshots = snapshots.withColumn(
        "features", array_to_vector(expr(log_features_expr))
    )
    scoring_df = snapshots.where("months_back = 0")
    training_df = snapshots.where("months_back > 0").selectExpr(
        "features", "double(came_back) AS label"
    )

    num_examples, num_positives = training_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positives in (0, num_examples):
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        return scoring_df.select(
            "customer_id",
            "came_back",
            lit((num_positives + 1) / (num_examples + 2)).alias("score"),
        )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-4, predictionCol="score"
    )
    return (
        regression.fit(training_df)
        .transform(scoring_df)
        .select("customer_id", "came_back", "score")
    )


def _build_feature_snapshots(
    facts: DataFrame,
    customers: DataFrame,
    cutoff: date,
    months: int,
    months_back: list[int],
) -> DataFrame:
    """Compute each customer's features and label as of each `months_back` offset before `cutoff`."""
    visits = (
        facts.where("sale_date IS NOT NULL")
        .select("customer_id", "sale_date")
        .distinct()
    )
    return (
        visits.selectExpr(
            "*", f"explode(array({', '.join(map(str, months_back))})) AS months_back"
        )
        .selectExpr(
            "*",
            f"datediff(add_months(DATE '{cutoff}', -months_back), sale_date) AS age",
            f"sale_date < add_months(DATE '{cutoff}', {months} - months_back) AS before_end",
        )
        .groupBy("customer_id", "months_back")
        .agg(*named_columns(**FEATURES, came_back="max(age <= 0 AND before_end)"))
        .where("visits > 0")
        .join(customers.select("customer_id"), "customer_id")
    )
