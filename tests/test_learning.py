"""Evaluate the models on held-out data against simple baselines."""

import bisect
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice, pairwise

import numpy as np
import pytest

from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    sql_rows,
    stored_rows,
    without,
)
from tests.support.made_up import write_data_dir
from tillstar.learning import categories, demand, queries, recommendations, retention
from tillstar.runtime.session import settings
from tillstar.schema import CUSTOMER, PRODUCT
from tillstar.sources.warehouse import Warehouse


def normalize_text(text):
    return (text or "").strip().lower() or None


def test_segment_rfm_metrics_match_sql(spark, data_dir):
    query = """
        SELECT customer_id, DATE '2024-01-01' - max(sale_date) AS recency_days, count(*) AS orders_count,
               coalesce(sum(sale_total_price), 0) AS total_spent
        FROM fact_sales JOIN dim_customer USING (customer_id) WHERE sale_date < '2024-01-01' GROUP BY customer_id"""
    assert_same_rows(
        without(queries.customer_segments(spark, data_dir), "segment"),
        sql_rows(data_dir, query),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, test_data, scale):
    segments_pdf = queries.customer_segments(spark, str(test_data / scale)).toPandas()
    log_rfm = np.log1p(
        segments_pdf[["recency_days", "orders_count", "total_spent"]]
        .clip(lower=0)
        .to_numpy()
    )
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (nearest_centroid == labels).mean() >= 0.95
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_models_handle_identical_customers(spark, tmp_path):
    sale = {
        "product_id": 1,
        "sale_date": date(2023, 1, 5),
        "sale_quantity": 1,
        "sale_total_price": -1.0,
    }
    data_dir = write_data_dir(
        tmp_path,
        fact_sales=[{"sale_id": n, "customer_id": n, **sale} for n in range(3)],
        dim_customer=[{"customer_id": n, "customer_email": str(n)} for n in range(3)],
        dim_product=[
            {"product_id": 1, "product_name": "", "product_category": " Toys"}
        ],
        staged_sales=[{"row_key": 1, "product_name": "?"}],
    )
    assert [
        row.segment for row in queries.customer_segments(spark, data_dir).collect()
    ] == [0, 0, 0]
    assert [
        row.score for row in queries.customer_return_scores(spark, data_dir).collect()
    ] == [0.2] * 3
    assert {
        row.forecast_quantity
        for row in queries.category_demand_forecast(spark, data_dir).collect()
    } == {0}
    assert queries.product_recommendations(spark, data_dir).isEmpty()
    assert (
        queries.product_category_prediction(spark, data_dir).first().predicted_category
        == "toys"
    )


def test_return_scores_cover_all_customers_before_cutoff(spark, data_dir):
    scores = collect_rows(queries.customer_return_scores(spark, data_dir))
    query = """
        SELECT customer_id, bool_or(sale_date BETWEEN '2023-10-01' AND '2023-12-31') AS came_back
        FROM fact_sales JOIN dim_customer USING (customer_id) GROUP BY ALL HAVING min(sale_date) < '2023-10-01'"""
    assert_same_rows(without(scores, "score"), sql_rows(data_dir, query))
    assert all(0 <= row["score"] <= 1 for row in scores)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_return_scores_meet_auc_and_calibration_thresholds(spark, test_data, scale):
    scores = queries.customer_return_scores(spark, str(test_data / scale)).collect()
    negatives = sorted(row.score for row in scores if not row.came_back)
    positives = [row.score for row in scores if row.came_back]
    u_stat = (
        sum(
            bisect.bisect_left(negatives, score) + bisect.bisect_right(negatives, score)
            for score in positives
        )
        / 2
    )
    assert u_stat / len(negatives) / len(positives) >= 0.75
    assert abs(np.mean(negatives + positives) - len(positives) / len(scores)) <= 0.1


def daily_units(data_dir) -> Counter:
    query = """
        SELECT product_category, sale_date, sum(sale_quantity)::BIGINT AS units
        FROM fact_sales JOIN dim_product USING (product_id)
        WHERE sale_quantity > 0 AND sale_date IS NOT NULL GROUP BY ALL"""
    return Counter(
        {
            (row["product_category"], row["sale_date"]): row["units"]
            for row in sql_rows(data_dir, query)
        }
    )


def test_forecast_covers_every_category_and_day(spark, data_dir):
    units = daily_units(data_dir)
    cutoff = date(2023, 12, 4)
    expected = [
        {
            "product_category": category,
            "sale_date": day,
            "actual_quantity": units[category, day],
        }
        for category in {category for category, day in units if day < cutoff}
        for day in (cutoff + timedelta(offset) for offset in range(28))
    ]
    forecast = collect_rows(queries.category_demand_forecast(spark, data_dir))
    assert_same_rows(without(forecast, "forecast_quantity"), expected)
    assert all(0 <= row["forecast_quantity"] < np.inf for row in forecast)


@pytest.mark.parametrize(("scale", "allowed"), [("sf0.01", 1.2), ("sf0.1", 0.8)])
def test_forecast_error_is_within_allowed_ratio_of_yearly_mean_baseline(
    spark, test_data, scale, allowed
):
    yearly_mean = Counter()
    for (category, day), units in daily_units(test_data / scale).items():
        if 1 <= (date(2023, 12, 4) - day).days <= 364:
            yearly_mean[category] += units / 364
    forecast = queries.category_demand_forecast(spark, str(test_data / scale)).collect()
    error = sum(abs(row.actual_quantity - row.forecast_quantity) for row in forecast)
    assert error <= allowed * sum(
        abs(row.actual_quantity - yearly_mean[row.product_category]) for row in forecast
    )


def split_purchases(data_dir):
    """Split each customer's purchased products into train (before 2023-07-01) and holdout sets."""
    query = """
        SELECT DISTINCT customer_id, product_id, sale_date < '2023-07-01' AS early
        FROM fact_sales JOIN dim_customer USING (customer_id) JOIN dim_product USING (product_id)
        WHERE sale_quantity > 0 AND sale_date IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in sql_rows(data_dir, query):
        (train if row["early"] else holdout)[row["customer_id"]].add(row["product_id"])
    return train, holdout


def collect_recommendations(spark, data_dir):
    recommended = defaultdict(list)
    for customer, rank, product in (
        queries.product_recommendations(spark, data_dir).orderBy("place").collect()
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    return recommended


def test_recommendations_fill_top_10_with_unpurchased_products(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(recommendations, "PIECE", 7)
    train, _ = split_purchases(data_dir)
    sold = set().union(*train.values())
    recommended = collect_recommendations(spark, data_dir)
    assert recommended.keys() <= train.keys()
    for customer, purchased in train.items():
        assert set(recommended[customer]) <= sold - purchased
        assert (
            len(recommended[customer])
            == len(set(recommended[customer]))
            == min(10, len(sold - purchased))
        )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recommendations_beat_popularity_baseline(spark, test_data, scale):
    train, holdout = split_purchases(test_data / scale)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    recommended = collect_recommendations(spark, str(test_data / scale))

    hits = baseline_hits = 0
    for customer, purchased in train.items():
        hits += not holdout[customer].isdisjoint(recommended[customer])
        baseline_hits += not holdout[customer].isdisjoint(
            islice((item for item in popular if item not in purchased), 10)
        )
    assert hits >= 1.1 * baseline_hits


def test_recommendations_match_brute_force_for_any_partition_count(
    spark, sample_dir, as_on_a_cluster
):
    warehouse = Warehouse(spark, sample_dir)
    train_df = warehouse.facts().where("sale_quantity > 0 AND sale_date < '2023-07-01'")
    train_df = train_df.join(warehouse.dimension(CUSTOMER), "customer_id").join(
        warehouse.dimension(PRODUCT), "product_id"
    )
    histories = defaultdict(Counter)
    adjacency = defaultdict(Counter)
    purchases_df = train_df.selectExpr(
        "sale_date", "xxhash64(customer_id, product_id)", "customer_id", "product_id"
    )
    for *_, customer, product in sorted(purchases_df.collect()):
        histories[customer][product] += 1
    for src, dst in (
        edge for history in histories.values() for edge in pairwise(history)
    ):
        adjacency[src][dst] += 1
        adjacency[dst][src] += 1
    buyer_counts = Counter(
        product for history in histories.values() for product in history
    )
    rules = {
        src: {dst: (n - 1) / counts.total() for dst, n in counts.items()}
        for src, counts in adjacency.items()
    }

    expected = {}
    for customer, history in histories.items():
        scores = Counter()
        for src, purchase_count in history.items():
            scores |= {
                dst: purchase_count * confidence
                for dst, confidence in rules.get(src, {}).items()
            }
        ranking = sorted(
            buyer_counts,
            key=lambda item: (
                -scores[item],
                0 if scores[item] else -buyer_counts[item],
                item,
            ),
        )
        expected[customer] = [item for item in ranking if item not in history][:10]
    for num_partitions in (1, 30):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            assert collect_recommendations(spark, sample_dir) == {
                customer: top for customer, top in expected.items() if top
            }


def test_sales_on_or_after_cutoff_do_not_leak_into_predictions(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir)
    cutoff = date(2023, 7, 1)
    customers_df = warehouse.dimension(CUSTOMER)
    products_df = warehouse.dimension(PRODUCT)
    models = [
        lambda facts_df: retention.predict_repeat_purchases(
            facts_df, customers_df, cutoff
        ).drop("came_back"),
        lambda facts_df: demand.forecast_demand(facts_df, products_df, cutoff).drop(
            "actual_quantity"
        ),
        lambda facts_df: recommendations.recommend(
            facts_df, customers_df, products_df, cutoff
        ),
    ]
    for predict in models:
        assert_same_rows(
            predict(warehouse.facts()),
            predict(warehouse.facts().where(f"sale_date < '{cutoff}'")),
        )


def test_every_named_product_gets_a_known_category(spark, data_dir):
    named_rows = [
        row
        for row in stored_rows(data_dir, "staged_sales")
        if normalize_text(row["product_name"])
    ]
    predictions = collect_rows(queries.product_category_prediction(spark, data_dir))
    expected = [
        {
            "row_key": row["row_key"],
            "given_category": normalize_text(row["product_category"]),
        }
        for row in named_rows
    ]
    assert_same_rows(without(predictions, "predicted_category"), expected)
    known_categories = {
        normalize_text(row["product_category"])
        for row in stored_rows(data_dir, "dim_product")
    } - {None}
    assert {row["predicted_category"] for row in predictions} <= known_categories


def test_large_vocabulary_is_not_truncated(spark):
    exprs = [
        "'w' || id AS product_name",
        "string(NULL) AS product_description",
        "string(id % 2) AS product_category",
    ]
    products_df = spark.range(100_000).selectExpr(
        "id AS product_id", "id AS row_key", *exprs
    )
    predictions_df = categories.predict_categories(products_df, products_df)
    assert (
        predictions_df.where("predicted_category = given_category").count() == 100_000
    )


def test_category_prediction_generalizes_to_unseen_names(spark, large_dir):
    products = stored_rows(large_dir, "dim_product")
    known_categories, known_names = (
        {normalize_text(row[column]) for row in products}
        for column in ("product_category", "product_name")
    )
    name_by_key = {
        row["row_key"]: normalize_text(row["product_name"])
        for row in stored_rows(large_dir, "staged_sales")
    }

    correct, correct_by_unseen_name = [], {}
    for key, label, predicted in (
        queries.product_category_prediction(spark, large_dir)
        .orderBy("row_key")
        .collect()
    ):
        if label in known_categories:
            correct.append(label == predicted)
            if name_by_key[key] not in known_names:
                correct_by_unseen_name.setdefault(name_by_key[key], label == predicted)
    assert np.mean(correct) >= 0.7
    assert (
        len(correct_by_unseen_name) >= 100
        and np.mean(list(correct_by_unseen_name.values())) >= 0.75
    )
