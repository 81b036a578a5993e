"""Market basket analysis."""

from pyspark.sql import DataFrame

from tillstar.operators.cooccurrence import frequent_pairs
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.runtime.concurrency import run_concurrently
from tillstar.runtime.scratch import materialize

BASKET_KEY = ("customer_id", "store_id", "sale_date")


def find_frequent_pairs(facts: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with their lift.

    A basket is the set of distinct products that one customer bought in one store on one day. Returns and
    sales with a null product, customer, store or date are excluded.
    """
    purchases = (
        facts.where("sale_quantity > 0")
        .selectExpr(*BASKET_KEY, "product_id AS item")
        .dropna()
    )
    basket_items = materialize(purchases.distinct(), "baskets")

    counts = run_concurrently(
        facts.sparkSession,
        {
            "pairs": lambda: materialize(
                frequent_pairs(basket_items, min_baskets), "pairs"
            ),
            "items": lambda: materialize(basket_items.groupBy("item").count(), "items"),
            "baskets": basket_items.select(*BASKET_KEY).distinct().count,
        },
    )
    item_count_lookups = [
        Lookup(counts["items"].toDF(side, f"baskets_{side}"), [side])
        for side in ("a", "b")
    ]
    return join_lookups(
        counts["pairs"], *item_count_lookups, spread_by="a, b"
    ).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "together AS pair_baskets",
        "baskets_a",
        "baskets_b",
        f"double(together) * {counts['baskets']} / (double(baskets_a) * baskets_b) AS lift",
    )
