import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import sorted_rows, create_documents_df, edge_case_rows
from tests.support.compare import assert_same_rows, stored_rows
from tests.support.session import get_physical_plan
from tillstar.llm import queries
from tillstar.llm.merging import MAX_VECTORIZED_LENGTH, count_tokens_batch, encode_batch
from tillstar.llm.ragged import Ragged
from tillstar.llm.token_counts import count_tokens
from tillstar.llm.vocabulary import read_vocabulary

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"ast'  \n\t1!é中", "re", "ll", " ", "\x85", "<|endoftext|>", "<|", "aaa"]
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=3), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_bpe_encoding_matches_tokenizers_library(tokenize, vocabulary, texts):
    text_bytes = Ragged.of_bytes(pa.array(texts))
    expected = list(map(tokenize, texts))
    assert [ids.tolist() for ids in encode_batch(text_bytes, vocabulary)] == expected
    assert count_tokens_batch(text_bytes, vocabulary).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize(
    "letters", [MAX_VECTORIZED_LENGTH, MAX_VECTORIZED_LENGTH + 1, 200_000]
)
def test_long_word_encoding_matches_tokenizers_library(tokenize, vocabulary, letters):
    word = "".join(random.Random(letters).choices("etaoinshr", k=letters))
    assert encode_batch(
        Ragged.of_bytes(pa.array([word])), vocabulary
    ).values.tolist() == tokenize(word)


def test_counts_tokens_for_edge_case_rows(spark, tokenize):
    counts_df = count_tokens(
        create_documents_df(spark, edge_case_rows(), "n_tokens", "note")
    )
    expected = [
        (doc_id, len((text or "").encode()), len(tokenize(text)), "extra")
        for doc_id, text in edge_case_rows()
    ]
    assert sorted_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "note").collect()
    ) == sorted_rows(expected)


def test_invalid_utf8_counts_as_replacement_character(spark, tokenize):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert count_tokens(invalid_utf8_df).select("n_tokens").first()[0] == len(
        tokenize("a�b")
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(create_documents_df(spark, [])).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_token_counts_query_matches_reference_without_shuffle(
    spark, sample_dir, tokenize
):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len(row["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 512,
        }
        for row in stored_rows(sample_dir, "documents")
        for count in [len(tokenize(row["text"]))]
    ]
    report_df = queries.token_counts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(report_df)
    assert_same_rows(report_df, expected)
