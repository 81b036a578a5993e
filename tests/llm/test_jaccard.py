import random
import string
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    sorted_rows,
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    split_words,
)
from tillstar.llm import shuffling, verification
from tillstar.llm.jaccard import JaccardJoin
from tillstar.llm.prefix_filter import PrefixFilter
from tillstar.llm.shingles import Similarity, compute_shingle_stats
from tillstar.llm.verification import verify_candidates

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, width) -> frozenset:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def all_links(shingle_sets, threshold):
    for i, j in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap
            and (
                jaccard := Fraction(
                    overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
                )
            )
            >= threshold
        ):
            yield i, j, jaccard


def brute_force_components(rows, similarity):
    """Yield (doc_id, n_shingles, component_id) for each row by comparing all pairs."""
    shingle_sets = [shingle_set(text, similarity.shingle_words) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j, _ in all_links(shingle_sets, similarity.threshold):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0]
            for row, row_label in zip(rows, labels)
            if row_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def make_near_duplicate_texts() -> list[str]:
    """Generate near-duplicates above and below any threshold, edit chains, variants of variants and small-vocabulary texts."""
    original = random_text("original", 120)
    chain = [random_text("chain", 150)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], step, 1))
    variants = [replace_random_words(original, n, n % 6) for n in range(90)]
    texts = [
        *variants,
        *(replace_random_words(variants[n % 6], -n, 1) for n in range(1, 60)),
        *chain,
        *(" ".join(original.split()[n : n + 60]) for n in range(0, 60, 2)),
        *(random_text(n, 5 + n % 30, vocabulary=2) for n in range(80)),
        *[
            "Same  SHORT",
            "same short",
            "same short É",
            "same short é",
            *[random_text("copy", 30)] * 30,
        ],
    ]
    return random.Random(1).sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity, options",
    [(Similarity(3, Fraction(9, 10)), {}), (Similarity(), {"orders": 2, "crowd": 20})],
    ids=["strict", "crowded"],
)
def test_components_match_brute_force(spark, as_on_a_cluster, similarity, options):
    rows = [*edge_case_rows(), (99, ""), *enumerate(make_near_duplicate_texts(), 100)]
    join = JaccardJoin(
        create_documents_df(spark, rows, "key", "label", "n_shingles"),
        similarity,
        **options,
    )
    assert sorted_rows(join.components().collect()) == sorted_rows(
        brute_force_components(rows, similarity)
    )


def test_components_match_brute_force_with_two_stage_shuffle(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(shuffling, "MAX_FAN_OUT", 4)
    rows = [*edge_case_rows(), *enumerate(make_near_duplicate_texts(), 100)]
    join = JaccardJoin(create_documents_df(spark, rows), crowd=20)
    assert sorted_rows(join.components().collect()) == sorted_rows(
        brute_force_components(rows, Similarity())
    )


def test_links_cover_distinct_similar_pairs_and_membership_maps_exact_duplicates(spark):
    pair_at_threshold = ["a b c d e f", "a b c d e f g"]
    texts = [*pair_at_threshold, *make_near_duplicate_texts()]
    similarity = Similarity(3, Fraction(4, 5))
    shingle_sets = [
        shingle_set(text if texts.index(text) == doc_id else None, 3)
        for doc_id, text in enumerate(texts)
    ]
    expected = [
        (i, j, float(jaccard))
        for i, j, jaccard in all_links(shingle_sets, similarity.threshold)
    ]
    join = JaccardJoin(create_documents_df(spark, list(enumerate(texts))), similarity)
    assert (0, 1, 0.8) in expected
    assert sorted_rows(join.links().collect()) == sorted_rows(expected)
    assert dict(join.membership().collect()) == dict(enumerate(map(texts.index, texts)))


def test_keeps_one_document_per_duplicate_group(spark):
    text = random_text(1, 200)
    near_duplicate = replace_random_words(random_text(1, 200), 1, 1)
    unrelated = random_text(2, 200)
    rows = [
        (7, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, text),
        (None, unrelated),
        (8, None),
        (9, None),
    ]
    deduplicated_df = JaccardJoin(
        create_documents_df(spark, rows, "key", "row", "identity")
    ).representatives()
    assert deduplicated_df.columns == ["doc_id", "text", "key", "row", "identity"]
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows([rows[1], *rows[4:]])


def build_prefix_filter(spark, texts, similarity, num_orders):
    keyed_df = create_documents_df(spark, list(enumerate(texts))).selectExpr(
        "doc_id", "xxhash64(text) AS key", "text"
    )
    stats_df, global_orders = compute_shingle_stats(
        keyed_df, similarity, num_orders, crowd=100
    )
    return stats_df, PrefixFilter.build(keyed_df, similarity, global_orders, postings=0)


def test_candidate_count_is_linear_for_large_near_duplicate_group(spark):
    original = random_text(1, 300)
    stats_df, index = build_prefix_filter(
        spark,
        [replace_random_words(original, n, 1) for n in range(1500)],
        Similarity(),
        3,
    )
    assert 1499 <= index.first_candidates().count() < 5 * 1500
    assert (
        index.remaining_candidates(stats_df.selectExpr("key", "0L AS label")).count()
        == 0
    )


def test_more_global_orders_reduce_false_positive_candidates(spark):
    # Every word occurs in two texts, so no ordering can use frequency to distinguish shared words from the rest.
    words = random.Random(1).sample([f"w{n // 2}" for n in range(16_000)], 16_000)
    texts = [" ".join(words[start : start + 40]) for start in range(0, 16_000, 40)]
    similarity = Similarity(1)
    one_order_count, three_order_count = (
        build_prefix_filter(spark, texts, similarity, num_orders)[1]
        .first_candidates()
        .count()
        for num_orders in (1, 3)
    )
    assert three_order_count < 0.1 * one_order_count


def test_dissimilar_candidates_are_pruned_without_reading_text(spark):
    keyed_df = create_documents_df(
        spark, [(n, random_text(n, 1200 + 10 * n)) for n in range(20)]
    ).selectExpr("*", "doc_id AS key")
    stats_df, _ = compute_shingle_stats(keyed_df, Similarity(), orders=1, crowd=100)
    fail_on_read_df = keyed_df.selectExpr(
        "key", "string(raise_error('a text was read')) AS text"
    )
    candidates_df = spark.range(19).selectExpr("id AS a", "id + 1 AS b")
    assert stats_df.selectExpr("count(DISTINCT size(parity))").first()[0] == 2
    assert verify_candidates(
        candidates_df, fail_on_read_df, stats_df, Similarity()
    ).isEmpty()


def test_only_candidates_are_shingled_even_without_scan_filter(spark, monkeypatch):
    materialized = {}

    def settle_spy(df, purpose):
        return materialized.setdefault(purpose, shuffling.settle(df, purpose))

    monkeypatch.setattr(verification, "narrow_to", lambda df, keys_df, key: df)
    monkeypatch.setattr(verification, "settle", settle_spy)
    texts = [
        replace_random_words(random_text(0, 200), 1, 1),
        *(random_text(n, 200) for n in range(20)),
    ]
    keyed_df = create_documents_df(spark, list(enumerate(texts))).selectExpr(
        "*", "doc_id AS key"
    )
    stats_df, _ = compute_shingle_stats(keyed_df, Similarity(), orders=1, crowd=100)
    links_df = verify_candidates(
        spark.sql("SELECT 0L AS a, 1L AS b"), keyed_df, stats_df, Similarity()
    )
    assert sorted_rows(links_df.select("a", "b").collect()) == [(0, 1)]
    assert sorted_rows(materialized["sets"].select("key").collect()) == [(0,), (1,)]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(create_documents_df(spark, [])).components().collect() == []
