"""Product recommendations based on association rules mined from purchase sequences.

Each customer's products are ordered by first purchase date. Products that are adjacent in many customers'
sequences form association rules in both directions. This needs one pair per purchased product, whereas comparing
all of a customer's products, or scoring all products for every customer, would be quadratic.

A product's score for a customer comes from the strongest rule linking one of their purchases to it. No rules are pruned.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillstar.functions.columns import named_columns
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.operators.ordered import with_running_totals, with_lag
from tillstar.runtime.concurrency import run_concurrently
from tillstar.runtime.scratch import materialize

# Chunk size for looking up fallback ranks, since a shared account can need a very long list.
PIECE = 10_000


def recommend(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    cutoff: date,
    count: int = 10,
) -> DataFrame:
    """Recommend `count` unpurchased products, ranked by `place`, to each known customer with purchases before `cutoff`.

    If the rules yield too few candidates, fall back to the products with the most buyers. The list is shorter
    than `count` only if no other products have been purchased.
    """
    purchases = materialize(
        _aggregate_purchases(facts, customers, products, cutoff), "bought"
    )
    product_counts = purchases.groupBy("customer_id").agg(
        *named_columns(owned="count(*)")
    )
    model = run_concurrently(
        facts.sparkSession,
        {
            "rules": lambda: materialize(_build_association_rules(purchases), "rules"),
            "popular": lambda: materialize(_rank_by_popularity(purchases), "popular"),
        },
    )

    fallbacks = join_lookups(
        _fallback_ranks(product_counts, count),
        Lookup(model["popular"], ["rank"]),
        spread_by="customer_id",
    )
    fallbacks = fallbacks.where("product_id IS NOT NULL").selectExpr(
        "customer_id", "product_id", "-rank", "false"
    )
    already_purchased = purchases.selectExpr("customer_id", "product_id", "0D", "true")

    rank_expr = "row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS place"
    return (
        _generate_candidates(purchases, product_counts, model["rules"], count)
        .union(fallbacks)
        .union(already_purchased)
        .groupBy("customer_id", "product_id")
        .agg(*named_columns(score="max(score)", has="max(has)"))
        .where("NOT has")
        .selectExpr("customer_id", rank_expr, "product_id")
        .where(f"place <= {count}")
    )


def _aggregate_purchases(
    facts: DataFrame, customers: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return the purchase count and first purchase date for each known customer and known product they bought."""
    totals = (
        facts.where(f"sale_quantity > 0 AND sale_date < DATE '{cutoff}'")
        .groupBy("customer_id", "product_id")
        .agg(*named_columns(times="count(*)", first_date="min(sale_date)"))
    )
    known_customers = Lookup(
        customers.selectExpr("customer_id", "true AS known_customer"), ["customer_id"]
    )
    known_products = Lookup(
        products.selectExpr("product_id", "true AS known_product"), ["product_id"]
    )
    flagged = join_lookups(
        totals, known_customers, known_products, spread_by="customer_id, product_id"
    )
    return flagged.where("known_customer AND known_product").select(*totals.columns)


def _build_association_rules(purchases: DataFrame) -> DataFrame:
    """Build association rules `product_id` -> `liked`, each with a `confidence` and its `rank` within `product_id`."""
    # Break ties with a hash so that products first bought on the same day are ordered differently for each customer.
    sequences = purchases.selectExpr(
        "customer_id",
        "product_id",
        "first_date",
        "xxhash64(customer_id, product_id) AS lot",
    )
    pair_counts = (
        with_lag(
            sequences,
            ["customer_id"],
            ["first_date", "lot", "product_id"],
            "product_id",
        )
        .where("previous IS NOT NULL")
        .selectExpr(
            "stack(2, product_id, previous, previous, product_id) AS (product_id, liked)"
        )
        .groupBy("product_id", "liked")
        .agg(*named_columns(links="count(*)"))
    )
    pair_counts = materialize(pair_counts, "links")
    product_totals = pair_counts.groupBy("product_id").agg(
        *named_columns(all_links="sum(links)")
    )
    # Discount each pair count by one: a pair seen for a single customer is treated as noise and has zero confidence.
    rules = join_lookups(
        pair_counts.where("links > 1"),
        Lookup(product_totals, ["product_id"]),
        spread_by="liked",
    )
    rules = rules.selectExpr(
        "product_id", "liked", "(links - 1) / all_links AS confidence"
    )
    return with_running_totals(
        rules, [desc("confidence"), "liked"], {"rank": "1"}, within=["product_id"]
    )


def _generate_candidates(
    purchases: DataFrame, product_counts: DataFrame, rules: DataFrame, count: int
) -> DataFrame:
    """Generate scored candidates from the rules, pruning only those that cannot reach a customer's top `count`.

    A product's top `owned + count` rules yield at least `count` products the customer has not purchased,
    all of which outrank any candidate scored by a later rule. Ranks are bucketed into tiers of doubling size for
    the join, so most of a product's buyers are never joined to its long tail of rules.
    """
    tier_expr = "length(bin({}))".format
    purchase_tiers = join_lookups(
        purchases, Lookup(product_counts, ["customer_id"]), spread_by="product_id"
    ).selectExpr(
        "customer_id",
        "product_id",
        "times",
        "owned",
        f"explode(sequence(1, {tier_expr(f'owned + {count}')})) AS tier",
    )
    return (
        purchase_tiers.join(
            rules.selectExpr("*", f"{tier_expr('rank')} AS tier"),
            ["product_id", "tier"],
        )
        .where(f"rank <= owned + {count}")
        .selectExpr(
            "customer_id",
            "liked AS product_id",
            "times * confidence AS score",
            "false AS has",
        )
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    buyer_counts = purchases.groupBy("product_id").agg(
        *named_columns(buyers="count(*)")
    )
    return with_running_totals(
        buyer_counts, [desc("buyers"), "product_id"], {"rank": "1"}
    ).select("rank", "product_id")


def _fallback_ranks(product_counts: DataFrame, count: int) -> DataFrame:
    """Generate ranks 1 to `owned + count` per customer, enough to leave `count` after excluding their purchases."""
    return (
        product_counts.selectExpr("customer_id", f"owned + {count} AS depth")
        .selectExpr("*", f"explode(sequence(1L, depth, {PIECE}L)) AS first")
        .repartition("customer_id", "first")
        .selectExpr(
            "customer_id",
            f"explode(sequence(first, least(first + {PIECE - 1}, depth))) AS rank",
        )
    )
