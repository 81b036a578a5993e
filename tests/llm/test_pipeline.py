from collections import Counter

import corpus_pipeline
from tests.llm.corpora import replace_random_words, edge_case_rows, random_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_documents(spark, path, rows) -> str:
    labelled_rows = [
        (doc_id, text, "en" if doc_id != 2 else None, None, len(text or ""))
        for doc_id, text in rows
    ]
    spark.createDataFrame(labelled_rows, DOCUMENT_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenize):
    first_text = random_text(1, 300)
    second_text = random_text(2, 3000)
    unique_text = random_text(3, 100)
    passage = random_text(4, 60)
    clean_texts = {1: first_text, 2: f"{second_text} {passage}"}
    dirty_texts = {
        3: "12 34",
        4: None,
        5: first_text,
        6: replace_random_words(first_text, 1, 2),
        7: f"{passage} {unique_text}",
        8: passage,
    }
    sf_dir = write_documents(spark, tmp_path, (clean_texts | dirty_texts).items())

    docs, ids_per_stage = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{sf_dir}/{name}")
        assert spark.read.parquet(f"{sf_dir}/{name}").dtypes == docs.dtypes
        docs = spark.read.parquet(f"{sf_dir}/{name}")
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_per_stage == [[1, 2, 5, 6, 7, 8], [1, 2, 7, 8], [1, 2, 7]]

    expected_texts = clean_texts | {7: unique_text}
    assert (
        dict(
            docs.where("n_chars = char_length(text)").select("doc_id", "text").collect()
        )
        == expected_texts
    )
    token_counts = Counter()
    for piece in corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).collect():
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(tokenize(text)) + 1 for doc_id, text in expected_texts.items()
    }


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    pieces = (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, edge_case_rows()))
        .where("piece = 0")
        .collect()
    )
    assert sorted(piece.doc_id for piece in pieces) == [
        -(2**62),
        3,
        4,
        5,
        6,
        7,
        8,
        9,
        50,
        50,
    ]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
    )
