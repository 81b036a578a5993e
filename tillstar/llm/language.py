"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., VarDial 2016).

A word seen in any language during training is scored by its log frequency in each language. An out-of-vocabulary word
is scored by its longest known character n-grams. Each text is assigned the language with the highest likelihood.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    create_map,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tillstar.functions.columns import named_columns
from tillstar.llm.columns import make_text_udf, split_text_batches, whole_text
from tillstar.llm.ragged import Ragged, run_starts
from tillstar.llm.words import (
    byte_classes,
    code_points,
    hash_values,
    mix_hashes,
    split_words_by_mask,
    window_hashes,
)
from tillstar.operators.spreading import repartition_across_cores

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
# Character budget for the training sample, split equally across languages. This bounds the model size.
SAMPLE_CHARS = 16_000_000
# Per language, sample about one document per CHARS_PER_DRAW characters of budget, targeting at least MIN_DRAWS.
CHARS_PER_DRAW, MIN_DRAWS = 1000, 64
# Pseudo-count for features unseen in a language, relative to the language with the most training text.
SMOOTHING_COUNT = 0.25
MIN_SCORE = 0.5

_WHOLE_WORD = 0
_OTHER, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageModel:
    """Sparse map from word and n-gram hashes to per-language weights (log frequency relative to an unseen feature)."""

    languages: list[str]
    features: pd.Index
    offsets: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    def add_up(self, features: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed feature weights per language and sequence, and the known feature count per sequence."""
        indices = self.features.get_indexer(features.values.view(np.int64))
        known = features.holding(indices).where(indices >= 0)
        lang_ids = Ragged(self.speakers, self.offsets).take(known.values)
        weights = Ragged(self.gains, self.offsets).take(known.values).values
        sums = np.zeros((len(self.languages), len(features)), np.float32)
        np.add.at(
            sums.ravel(),
            lang_ids.values * len(features)
            + np.repeat(known.owners(), lang_ids.lengths),
            weights,
        )
        return sums, known.lengths


def train_language_model(
    labelled_docs: DataFrame, sample_chars: int = SAMPLE_CHARS
) -> LanguageModel:
    """Train on `text` and `lang` from a sample of whole documents totalling at most `sample_chars` characters.

    Rows with a null in either column are ignored, and texts are deduplicated. Sampling is by text hash, so the same
    rows always produce the same model. Documents longer than the per-language budget are not sampled.
    """
    feature_counts = (
        repartition_across_cores(_sample(labelled_docs, sample_chars), "text")
        .mapInArrow(_count_features, "lang string, n int, feature bigint, count bigint")
        .groupBy("feature", "n", "lang")
        .agg(*named_columns(count="sum(count)"))
        .toArrow()
        .sort_by("feature")
    )
    languages = sorted(feature_counts["lang"].unique().to_pylist())
    lang_ids = (
        pc.index_in(feature_counts["lang"], pa.array(languages, pa.string()))
        .to_numpy()
        .astype(np.int64)
    )
    features, sizes, counts = (
        feature_counts[name].to_numpy() for name in ("feature", "n", "count")
    )
    totals = np.zeros((MAX_NGRAM_LENGTH + 1, len(languages)))
    np.add.at(totals, (sizes, lang_ids), counts)
    weights = np.log(counts / totals[sizes, lang_ids]) - np.log(
        SMOOTHING_COUNT / totals.max(axis=1, initial=1)[sizes]
    )
    starts = np.flatnonzero(run_starts(features))
    offsets = np.append(starts, len(features))
    return LanguageModel(
        languages,
        pd.Index(features[starts]),
        offsets,
        lang_ids,
        weights.astype(np.float32),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (its probability among the model's languages), based only on the full `text`.

    Null texts and texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Ties are broken by language name, and the score is 0 if no character in the text's words is known to the model.
    All rows are preserved, including duplicates, and existing columns with either output name are overwritten.
    Empty input produces empty output. Requires no shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(vars(model))
    predict = make_text_udf(
        lambda texts: _predict(texts, LanguageModel(**model_bc.value)),
        "lang string, score double",
    )
    prediction = predict(whole_text())
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the documents whose language is identified with a score of at least `min_score`, unchanged.

    Text written entirely in an unseen script scores 0. Text in an unseen language but a known script is treated as
    the closest known language. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    scored = identify_language(docs.select(struct("*").alias("row"), "text"), model)
    return scored.where(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def _sample(labelled_docs: DataFrame, sample_chars: int) -> DataFrame:
    labelled_docs = labelled_docs.where("lang IS NOT NULL")
    doc_counts = dict(labelled_docs.groupBy("lang").count().collect())
    chars_per_lang = sample_chars // max(len(doc_counts), 1)
    target_docs = max(chars_per_lang / CHARS_PER_DRAW, MIN_DRAWS)
    map_args = [
        lit(arg)
        for lang, count in doc_counts.items()
        for arg in (lang, target_docs / count)
    ]
    sample_fraction = create_map(*map_args).cast("map<string, double>")[col("lang")]
    scaled_hash = shiftrightunsigned(xxhash64("text"), 1) / 2.0**63
    running_window = (
        Window.partitionBy("lang")
        .orderBy(scaled_hash, "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        labelled_docs.select("lang", whole_text().alias("text"))
        .where(
            (scaled_hash <= sample_fraction) & (char_length("text") <= chars_per_lang)
        )
        .distinct()
        .withColumn("chars", F.sum(char_length("text")).over(running_window))
        .where(col("chars") <= chars_per_lang)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        for lang in batch["lang"].unique():
            word_ids, words, _ = _tokenize_words(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            word_counts = np.bincount(word_ids.values, minlength=len(words))
            for n in range(MAX_NGRAM_LENGTH + 1):
                features = (
                    _hash_words(words) if n == _WHOLE_WORD else _hash_ngrams(words, n)
                )
                inverse, distinct = pd.factorize(features.values.view(np.int64))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(distinct)),
                        "n": np.full(len(distinct), n, np.int32),
                        "feature": distinct,
                        "count": np.bincount(
                            inverse, np.repeat(word_counts, features.lengths)
                        ).astype(np.int64),
                    }
                )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    word_ids, words, has_letter = _tokenize_words(texts)
    lang_ids = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        word_scores, is_scored = _score_words(words, model)
        totals = [
            word_ids.holding(row.take(word_ids.values)).reduce(np.add, np.float64)
            for row in word_scores
        ]
        log_likelihoods = np.array(totals)[:, has_letter]
        lang_ids[has_letter] = log_likelihoods.argmax(axis=0)
        scores[has_letter] = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(axis=0)
        ).sum(axis=0)
        scores[
            word_ids.holding(is_scored.take(word_ids.values)).reduce(np.maximum) == 0
        ] = 0
    labels = pa.array([*model.languages, UNDETERMINED]).take(lang_ids)
    return pa.StructArray.from_arrays([labels, pa.array(scores)], ["lang", "score"])


def _score_words(
    words: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-language word scores and a mask of scored words. Unseen words average their longest known n-grams."""
    scores, known_counts = model.add_up(_hash_words(words))
    unseen = np.flatnonzero(known_counts == 0)
    for n in range(MAX_NGRAM_LENGTH, 0, -1):
        sums, known_counts = model.add_up(_hash_ngrams(words.take(unseen), n))
        scores[:, unseen] = sums / np.maximum(known_counts, 1)
        unseen = unseen[known_counts == 0]
    is_scored = np.ones(len(words), np.uint8)
    is_scored[unseen] = 0
    return scores, is_scored


def _tokenize_words(texts: pa.Array) -> tuple[Ragged, pa.Array, np.ndarray]:
    """Split texts into runs of letters and marks. Return word ids, the lowercased word list and a has-letter mask."""

    def classify(character: str) -> int:
        return {"L": _LETTER, "M": _MARK}.get(
            unicodedata.category(character)[0], _OTHER
        )

    text_bytes = Ragged.of_bytes(texts)
    classes = byte_classes(text_bytes.values, classify)
    words = split_words_by_mask(text_bytes, classes != _OTHER)
    has_letter = text_bytes.holding(classes).reduce(np.maximum) == _LETTER
    return words.codes, pc.utf8_lower(words.distinct.cast(pa.string())), has_letter


def _hash_words(words: pa.Array) -> Ragged:
    return Ragged(hash_values(words), np.arange(len(words) + 1))


def _hash_ngrams(words: pa.Array, n: int) -> Ragged:
    """Hash each word's n-grams. Spaces mark word boundaries, except for unigrams, as a lone space carries no signal."""
    padded = pc.binary_join_element_wise(" ", words, " ", "") if n > 1 else words
    char_codes = code_points(Ragged.of_bytes(padded).values).astype(np.uint64)
    return window_hashes(
        Ragged.of_lengths(mix_hashes(char_codes, 0), pc.utf8_length(padded).to_numpy()),
        n,
    )
