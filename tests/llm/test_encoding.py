from hashlib import sha256

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    create_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support.compare import assert_same_rows, stored_rows
from tillstar.llm import queries
from tillstar.llm.encoding import split_into_chunks, decode, encode
from tillstar.llm.ragged import Ragged


@pytest.mark.parametrize("chunk_bytes", [6, 40, 512])
def test_encoding_matches_reference_and_round_trips_for_any_chunk_size(
    spark, as_on_a_cluster, tokenize, chunk_bytes
):
    passage = "".join(filter(None, EDGE_CASE_TEXTS[:8])) * 3
    rows = [
        *edge_case_rows(),
        *(
            (100 + offset, random_text(offset, offset) + passage[offset:])
            for offset in range(25)
        ),
    ]
    decoded_df = decode(
        encode(
            create_documents_df(spark, rows, "ids", "chunk", "size"),
            chunk_bytes=chunk_bytes,
        )
    )
    expected = [(doc_id, tokenize(text), text or "") for doc_id, text in rows]
    assert sorted_rows(
        decoded_df.select("doc_id", "ids", "text").collect()
    ) == sorted_rows(expected)


def test_shared_passage_is_reused_at_any_offset(spark):
    passage = random_text("shared", 2000)
    rows = [
        (1, f"{random_text(1, 33)} {passage}"),
        (2, f"{random_text(2, 700)} {passage} end"),
        (3, random_text(3, 2000)),
    ]
    reused_bytes = dict(
        encode(create_documents_df(spark, rows), chunk_bytes=128)
        .select("doc_id", "n_reused_bytes")
        .collect()
    )
    assert reused_bytes[1] == reused_bytes[2] > 0.9 * len(passage)
    assert reused_bytes[3] == 0


def test_chunks_are_independent_of_other_texts_in_batch():
    def get_last_text_chunks(texts):
        chunks, chunk_offsets = split_into_chunks(Ragged.of_bytes(pa.array(texts)), 16)
        return [chunk.tobytes().decode() for chunk in chunks][chunk_offsets[-2] :]

    text = "größer 你好 " + random_text(5, 300)
    assert get_last_text_chunks([text]) == get_last_text_chunks(
        [random_text(6, 11), "", text]
    )
    assert "".join(get_last_text_chunks([text])) == text


def test_decode_handles_edge_case_token_ids(spark, tokenize):
    partial_char_ids = tokenize("😀")[:1]
    rows = [
        (1, None),
        (2, []),
        (3, [None, 64, -5, 10**6]),
        (4, partial_char_ids),
        (5, [50256]),
    ]
    decoded_df = decode(spark.createDataFrame(rows, "doc_id int, ids array<int>"))
    assert dict(decoded_df.select("doc_id", "text").collect()) == {
        1: "",
        2: "",
        3: "a",
        4: "�",
        5: "<|endoftext|>",
    }


def test_empty_input_returns_no_token_ids(spark):
    assert decode(encode(create_documents_df(spark, []))).collect() == []


def test_report_hashes_match_reference_on_sample_data(spark, sample_dir, tokenize):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(row["text"].encode()).hexdigest(),
        }
        for row in stored_rows(sample_dir, "documents")
        for ids in [tokenize(row["text"])]
    ]
    assert_same_rows(
        queries.encoding_round_trip(spark, sample_dir).drop("n_reused_bytes"), expected
    )
