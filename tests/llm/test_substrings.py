import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    sorted_rows,
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support.session import get_physical_plan
from tillstar.llm import shuffling
from tillstar.llm.factoring import ReferenceIndex, merge_spans
from tillstar.llm.ragged import Ragged
from tillstar.llm.substrings import deduplicate_passages, remove_repeated_passages
from tillstar.llm.words import window_hashes

SMALL_VOCABULARY_WORDS = st.lists(st.integers(0, 2), max_size=30)


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def brute_force_dedup(rows, width):
    """Yield (doc_id, n_words, n_removed, remaining words) after removing windows that occur in an earlier document."""
    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(split_words(text), width):
            first_doc_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for start, window in enumerate(sliding_windows(words, width)):
            if doc_id is not None and first_doc_by_window[window] < doc_id:
                removed.update(range(start, start + width))
        yield doc_id, len(words), len(removed), [
            word for position, word in enumerate(words) if position not in removed
        ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    SMALL_VOCABULARY_WORDS,
    st.lists(SMALL_VOCABULARY_WORDS, max_size=4),
    st.integers(1, 5),
    st.sampled_from([3, 2**64 - 1]),
)
def test_factors_cover_exactly_the_shared_windows_despite_hash_collisions(
    words, blocks, width, hash_mask
):
    def compute_masked_hashes(sequences):
        return window_hashes(
            Ragged.of_arrays(sequences, np.uint64), width
        ).values & np.uint64(hash_mask)

    reference = ReferenceIndex(
        Ragged.of_arrays(blocks, np.int64), compute_masked_hashes(blocks), width
    )
    spans = merge_spans(
        reference.factors(np.array(words), compute_masked_hashes([words]))
    )
    reference_windows = {
        window for block in blocks for window in sliding_windows(block, width)
    }
    starts = [
        start
        for start, window in enumerate(sliding_windows(words, width))
        if window in reference_windows
    ]
    expected_positions = sorted(
        {start + offset for start in starts for offset in range(width)}
    )
    assert [
        position for span in spans for position in range(*span)
    ] == expected_positions


@pytest.mark.parametrize(
    "width, block_words, in_two_steps", [(13, 64, False), (4, 3, False), (13, 64, True)]
)
def test_passage_removal_matches_brute_force(
    spark, as_on_a_cluster, monkeypatch, width, block_words, in_two_steps
):
    if in_two_steps:
        monkeypatch.setattr(shuffling, "MAX_FAN_OUT", 4)
    rng = random.Random(width)
    passage = random_text("passage", 70)
    original = random_text("original", 400)
    rows = [
        *edge_case_rows(),
        *(
            (100 + n, f"{random_text(n, n % 90)}\n{passage}\t{random_text(-n, n % 20)}")
            for n in range(150)
        ),
        *((300 + n, replace_random_words(original, n, n % 30)) for n in range(40)),
        *(
            (rng.randrange(400, 2**62), random_text(n, 120, vocabulary=2))
            for n in range(40)
        ),
    ]
    docs = create_documents_df(
        spark, rows, "n_words", "owner", "reference", "parse", "block", "words"
    )
    actual = remove_repeated_passages(docs, width, block_words).collect()
    assert sorted_rows(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in actual
    ) == sorted_rows(brute_force_dedup(rows, width))
    assert {(row.owner, row.reference, row.parse) for row in actual} == {("extra",) * 3}


def test_passage_removal_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "a b c a b c"),
        (2, " x\ty\na  b c\nz "),
        (3, "A b c"),
        (4, None),
        (5, "b c z y"),
    ]
    actual = (
        remove_repeated_passages(create_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "a b c a b c",
        " x\ty\nz ",
        "A b c",
        None,
        "y",
    ]
    assert [list(map(tuple, row.spans)) for row in actual] == [
        [],
        [(2, 5)],
        [],
        [],
        [(0, 3)],
    ]


def test_deduplication_drops_emptied_documents_and_preserves_schema(spark):
    rows = [
        (1, "a b c", 5, "p"),
        (2, "a b c", 5, "q"),
        (3, "a b c né", 8, "r"),
        (4, None, None, None),
    ]
    deduplicated_df = deduplicate_passages(
        spark.createDataFrame(
            rows, "doc_id int, text string, n_chars bigint, spans string"
        ),
        3,
    )
    assert get_physical_plan(deduplicated_df).count("parse_all(") == 1
    assert deduplicated_df.dtypes == [
        ("doc_id", "int"),
        ("text", "string"),
        ("n_chars", "bigint"),
        ("spans", "string"),
    ]
    assert sorted_rows(deduplicated_df.collect()) == [
        rows[0],
        (3, "né", 2, "r"),
        rows[3],
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
