from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    split_words,
)
from tillstar.llm.fingerprints import (
    NUM_SAMPLES,
    as_hex,
    fingerprint,
    estimate_similarity,
    compute_signatures,
)

BASE_TEXT = random_text(1, 300, vocabulary=60)


def generalised_jaccard(left_text: str, right_text: str) -> float:
    left = Counter(split_words(left_text))
    right = Counter(split_words(right_text))
    return (left & right).total() / (left | right).total()


@pytest.mark.parametrize(
    "one, other",
    [
        (BASE_TEXT, replace_random_words(BASE_TEXT, 1, 10)),
        (BASE_TEXT, replace_random_words(BASE_TEXT, 2, 150)),
        (BASE_TEXT, random_text(2, 300, vocabulary=60)),
        (BASE_TEXT, f"{BASE_TEXT} {BASE_TEXT} {BASE_TEXT}"),
        ("a " * 90 + "b " * 10, "a " * 10 + "b " * 90),
        ("a", "a a"),
        ("a b c", "x y z"),
    ],
    ids=range(7),
)
def test_signature_collision_rate_approximates_generalised_jaccard(one, other):
    left, right = compute_signatures(pa.array([one, other]), 3000)
    assert (left == right).mean() == pytest.approx(
        generalised_jaccard(one, other), abs=0.03
    )


def test_fingerprint_is_independent_of_other_rows(spark):
    rows = fingerprint(
        create_documents_df(spark, edge_case_rows(), "fingerprint", "note")
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert (
            row.fingerprint
            == compute_signatures(pa.array([row.text or ""]), NUM_SAMPLES)[0].tolist()
        )
        assert any(row.fingerprint) == bool(split_words(row.text))
        assert row.note == "extra"


def test_similarity_ignores_case_word_order_and_whitespace(spark):
    rows = [
        (1, "The cat\nsat", "sat  the CAT"),
        (2, None, ""),
        (3, "cat", None),
        (4, "cat", "dog"),
    ]
    fingerprints_df = fingerprint(
        spark.createDataFrame(rows, "pair int, one string, other string"),
        {"a": "one", "b": "other"},
    )
    results = (
        fingerprints_df.orderBy("pair")
        .select(estimate_similarity("a", "b"), as_hex("a"))
        .collect()
    )
    assert [similarity for similarity, _ in results] == [1, 1, 0, 0]
    assert {len(bytes.fromhex(hex_string)) for _, hex_string in results} == {
        4 * NUM_SAMPLES
    }


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint(create_documents_df(spark, [])).collect() == []
