"""Naive Bayes classifier that predicts a product's category from its name and description.

A sale without a category has no product key and cannot be linked to its product; the prediction allows it to be
repaired. The model is a table with one row per word, and scoring is a join, so it scales to any vocabulary size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillstar.functions.columns import named_columns
from tillstar.functions.text import normalize_text
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.runtime.scratch import materialize

# Smoothing weight for interpolating each category's word frequencies with the overall frequencies. A word then has
# the same penalty in every category that lacks it, so only observed (word, category) pairs need a row.
BACKGROUND_SHARE = 0.02

_TEXT = "lower(concat_ws(' ', product_name, product_description))"
_WORDS = r"array_distinct(regexp_extract_all(text, r'[\p{L}\p{N}]+', 0))"


def predict_categories(products: DataFrame, staged_sales: DataFrame) -> DataFrame:
    """Return the given and predicted category for each staged row with a product name.

    Categories are normalized, and training uses only `products`. Text with no known words gets the majority category.
    """
    category = normalize_text("product_category")
    rows_to_classify = staged_sales.where(
        f"{normalize_text('product_name')} IS NOT NULL"
    ).selectExpr(
        "row_key",
        f"{category} AS given_category",
        f"{_TEXT} AS text",
        f"unhex(md5({_TEXT})) AS text_key",
    )
    # Variants of a product share the same text, so deduplicate them into one training example.
    examples = products.selectExpr(f"{category} AS category", f"{_TEXT} AS text").where(
        "category IS NOT NULL"
    )
    examples = materialize(
        examples.distinct().selectExpr("category", f"{_WORDS} AS words"), "examples"
    )
    if examples.isEmpty():
        return rows_to_classify.selectExpr(
            "row_key", "given_category", "string(NULL) AS predicted_category"
        )

    texts = materialize(
        rows_to_classify.select("text_key", "text").distinct(), "product-texts"
    )
    predictions = materialize(_classify(texts, examples), "predicted-categories")
    labelled = join_lookups(
        rows_to_classify.drop("text"),
        Lookup(predictions, ["text_key"]),
        spread_by="row_key",
    )
    return labelled.select("row_key", "given_category", "predicted_category")


def _classify(texts: DataFrame, examples: DataFrame) -> DataFrame:
    category_sizes = examples.groupBy("category").agg(
        *named_columns(examples="count(*)", category_words="sum(size(words))")
    )
    category_sizes = materialize(category_sizes, "category-sizes")
    majority_category, total_words = category_sizes.selectExpr(
        "min(struct(-examples, category)).category", "sum(category_words)"
    ).first()
    gain_lookup = Lookup(
        materialize(
            _word_log_likelihood_gains(examples, category_sizes, total_words),
            "word-gains",
        ),
        ["word"],
    )

    words = texts.selectExpr("text_key", f"explode({_WORDS}) AS word")
    word_gains = join_lookups(words, gain_lookup, spread_by="text_key").selectExpr(
        "text_key", "inline(gains)"
    )
    # Among categories with no matching words, only the majority category can have the highest score.
    grouped_gains = word_gains.union(
        texts.select("text_key", lit(majority_category), lit(0))
    ).groupBy("text_key", "category")
    return (
        join_lookups(
            grouped_gains.agg(*named_columns(gain="sum(gain)")),
            Lookup(category_sizes, ["category"]),
            spread_by="text_key",
        )
        .groupBy("text_key")
        .agg(
            *named_columns(
                predicted_category="min(struct(-gain / 1e6 - ln(examples), category)).category"
            )
        )
    )


def _word_log_likelihood_gains(
    examples: DataFrame, category_sizes: DataFrame, total_words: int
) -> DataFrame:
    """Compute each word's log-likelihood gain per category it occurs in, as integer millionths so sums are exact."""
    word_counts = (
        examples.selectExpr("category", "explode(words) AS word")
        .groupBy("word", "category")
        .count()
    )
    scale_factor = total_words * (1 - BACKGROUND_SHARE) / BACKGROUND_SHARE
    gain = f"bigint(1e6 * log1p({scale_factor}D * use.share / word_count))"
    return (
        join_lookups(
            word_counts, Lookup(category_sizes, ["category"]), spread_by="word"
        )
        .groupBy("word")
        .agg(
            *named_columns(
                uses="collect_list(struct(category, count / category_words AS share))",
                word_count="sum(count)",
            )
        )
        .selectExpr(
            "word",
            f"transform(uses, use -> struct(use.category AS category, {gain} AS gain)) AS gains",
        )
    )
