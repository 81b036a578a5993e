import zlib

import pytest

from tests.llm.corpora import sorted_rows, create_documents_df, edge_case_rows
from tests.support.compare import stored_rows
from tillstar.llm import queries
from tillstar.llm.language import (
    MAX_NGRAM_LENGTH,
    identify_language,
    filter_by_language_score,
    train_language_model,
)

# Synthetic test data.
TRAINING_EXAMPLES = [
    ("the dog and the cat are walking through the house", "en"),
    ("der Hund und die Katze suchen eine Wohnung mit Heizung", "de"),
    ("die Zeitung", "de"),
    ("die Zeitung", "de"),
    ("le chien", None),
    (None, "en"),
]


def train_model(spark, examples, **options):
    return train_language_model(
        spark.createDataFrame(examples, "text string, lang string"), **options
    )


def predict_languages(spark, model, *texts):
    predictions_df = identify_language(
        create_documents_df(spark, list(enumerate(texts)), "lang", "score"), model
    )
    return [
        (row.lang_pred, row.score) for row in predictions_df.orderBy("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, TRAINING_EXAMPLES)


def test_scores_known_words_and_falls_back_to_ngrams_for_unseen_words(spark, model):
    predictions = predict_languages(
        spark,
        model,
        "THE CAT!",
        "die Katze",
        "talking",
        "Leitung",
        "z",
        "der " + "the " * 50_000,
    )
    assert [lang for lang, _ in predictions] == ["en", "de", "en", "de", "de", "en"]
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_known_word_takes_precedence_over_its_ngrams(spark):
    model = train_model(
        spark, [("abc uvwxyz", "first"), ("abcd abce abcf dabc eabc", "second")]
    )
    assert [lang for lang, _ in predict_languages(spark, model, "abc", "abcg")] == [
        "first",
        "second",
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, None, "", "12 + 3 😀", "́") == [("und", 0)] * 4
    )


def test_ties_are_broken_alphabetically(spark):
    assert predict_languages(
        spark, train_model(spark, [("same", "b"), ("same", "a")]), "same"
    ) == [("a", 0.5)]


def test_every_edge_case_row_gets_a_prediction(spark, model):
    rows = identify_language(
        create_documents_df(spark, edge_case_rows(), "lang_pred"), model
    ).collect()
    assert sorted_rows((row.doc_id, row.text) for row in rows) == sorted_rows(
        edge_case_rows()
    )
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, row.text or ""))
        for row in rows
    )


def test_filter_keeps_high_confidence_documents_unchanged(spark, model):
    docs = create_documents_df(
        spark,
        [(1, "the dog and the cat"), (2, "1234"), (3, None), (4, "一二三")],
        "score",
        "row",
    )
    assert sorted_rows(filter_by_language_score(docs, model, 0.9).collect()) == [
        (1, "the dog and the cat", "extra", "extra")
    ]


@pytest.mark.parametrize("languages", [1, 2, 3])
def test_filter_drops_long_text_in_unseen_script(spark, languages):
    # The texts are synthetic.
    model = train_model(
        spark, [*TRAINING_EXAMPLES[:2], ("il y a un chat", "fr")][:languages]
    )
    docs = create_documents_df(
        spark, [(1, "the dog and the cat"), (2, "собака и кошка идут домой " * 200)]
    )
    assert sorted_rows(filter_by_language_score(docs, model).collect()) == [
        (1, "the dog and the cat")
    ]


def test_words_in_unseen_script_do_not_affect_prediction(spark, model):
    baseline, mixed_script = predict_languages(
        spark, model, "Katze", "Katze" + " кошка" * 1000
    )
    assert mixed_script == baseline


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = train_model(spark, [])
    assert predict_languages(spark, empty_model, "the dog") == [("und", 0)]
    assert sorted_rows(
        filter_by_language_score(
            create_documents_df(spark, [(1, "dog"), (2, "7")]), empty_model
        ).collect()
    ) == [(1, "dog")]
    assert (
        identify_language(create_documents_df(spark, []), empty_model).collect() == []
    )


def test_sampling_limits_model_size_and_keeps_rare_language(spark):
    examples = [
        ("".join(chr(0x4E00 + 10 * row + n) for n in range(10)), "common")
        for row in range(1500)
    ]
    model = train_model(spark, [*examples, ("rare words", "rare")], sample_chars=400)
    assert model.languages == ["common", "rare"]
    assert 400 < len(model.features) <= 400 * (MAX_NGRAM_LENGTH + 1)


def test_accuracy_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored_rows(large_dir, "documents")}
    rows = queries.document_languages(spark, large_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) / len(correct) > 0.99
