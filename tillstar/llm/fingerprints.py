"""Weighted MinHash document fingerprints using consistent weighted sampling (Ioffe, ICDM 2010).

Each text is a bag of words weighted by term frequency. The probability that two fingerprints match at a given sample
equals the generalised Jaccard similarity of the texts: the sum of minimum weights over the sum of maximum weights.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrow_udf,
    lower,
    lpad,
    size,
    transform,
    zip_with,
)

from tillstar.llm.columns import SUB_BATCH_BYTES, byte_sizes, split_by_size, whole_text
from tillstar.llm.ragged import Ragged
from tillstar.llm.words import hash_values, mix_hashes, split_words

# With this many samples, the similarity estimate has a standard error of at most 1/16.
NUM_SAMPLES = 64
_LOW_32_BITS_MASK = 2**32 - 1


def fingerprint(
    docs: DataFrame,
    text_columns: Mapping[str, str] | None = None,
    num_samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Add fingerprint columns, each an array of `num_samples` integers.

    `text_columns` maps each output column to its source text column and defaults to `{"fingerprint": "text"}`. Words
    are split on whitespace and ASCII-lowercased. Identical texts have identical fingerprints; null, empty or blank
    text produces all zeros. All rows are preserved, including duplicates, as are existing columns unless an output
    column has the same name. Empty input produces empty output. No shuffle is required.
    """
    text_columns = text_columns or {"fingerprint": "text"}

    def fingerprint_batch(rows: pa.Array) -> pa.Array:
        texts = rows.flatten()
        signatures = [
            compute_signatures(texts[text_slice], num_samples)
            for text_slice in split_by_size(byte_sizes(texts), 2 * SUB_BATCH_BYTES)
        ]
        return Ragged.of_lengths(
            np.concatenate(signatures).ravel(),
            [len(text_columns) * num_samples] * len(rows),
        ).to_lists()

    # Texts in the same row tend to share words, so a single UDF call generates their random values only once.
    signatures_col = arrow_udf(fingerprint_batch, "array<int>")(
        array(*map(whole_text, text_columns.values()))
    )
    return docs.withColumns(
        {
            name: F.slice(signatures_col, 1 + i * num_samples, num_samples)
            for i, name in enumerate(text_columns)
        }
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two texts as the fraction of matching samples in their fingerprints."""
    matches = zip_with(left, right, lambda x, y: x == y)
    return size(array_remove(matches, False)) / size(left)


def as_hex(column: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per sample."""
    digits = transform(
        column,
        lambda sample: lpad(
            F.hex(sample.cast("bigint").bitwiseAND(_LOW_32_BITS_MASK)), 8, "0"
        ),
    )
    return lower(array_join(digits, ""))


def compute_signatures(texts: pa.Array, num_samples: int) -> np.ndarray:
    """Compute the weighted MinHash signature matrix, with one row per text."""
    distinct_texts = texts.dictionary_encode()
    terms, word_hashes, weights = _weighted_terms(distinct_texts.dictionary)
    log_weights = np.log(weights)
    signatures = np.empty((len(terms), num_samples), np.uint32)
    for sample_idx in range(num_samples):
        packed_values = _packed_minhash_values(word_hashes, log_weights, sample_idx)
        signatures[:, sample_idx] = terms.holding(
            packed_values.take(terms.values)
        ).reduce(np.minimum) & np.uint64(_LOW_32_BITS_MASK)
    return signatures.view(np.int32)[distinct_texts.indices.to_numpy()]


def _weighted_terms(texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Dictionary-encode (word hash, weight) terms. Return per-text term indices and the terms' hashes and weights."""
    words = split_words(pc.ascii_lower(texts))
    text_word_keys, counts = np.unique(
        words.codes.owners() << 32 | words.codes.values, return_counts=True
    )
    term_indices, terms = pd.factorize(
        counts << 32 | text_word_keys & _LOW_32_BITS_MASK
    )
    offsets = np.searchsorted(text_word_keys, np.arange(len(texts) + 1) << 32)
    return (
        Ragged(term_indices, offsets),
        hash_values(words.distinct)[terms & _LOW_32_BITS_MASK],
        terms >> 32,
    )


def _packed_minhash_values(
    word_hashes: np.ndarray, log_weights: np.ndarray, sample_idx: int
) -> np.ndarray:
    """Pack each term's random draw into the high 32 bits of an integer and its sample hash into the low 32 bits.

    A text's minimum packed value then contains its sample: a hash of the word and its quantized log weight.
    """
    step_bits, scale_bits, shift_bits = (
        mix_hashes(word_hashes, 3 * sample_idx + stream) for stream in range(3)
    )
    step_size = _gamma_variates(step_bits)
    shift = _uniforms(shift_bits)[0]
    steps = np.floor(log_weights / step_size + shift)
    draws = _gamma_variates(scale_bits) * np.exp(step_size * (shift - steps - 1))
    sample_hashes = mix_hashes(
        word_hashes + steps.astype(np.int64).view(np.uint64), -2
    ) >> np.uint64(32)
    # Positive floats sort in the same order as their bit patterns.
    return (
        draws.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
        | sample_hashes
    )


def _uniforms(bits: np.ndarray) -> np.ndarray:
    """Convert each random 64-bit value into two uniform variates in the open interval (0, 1)."""
    return ((bits.view(np.uint32) + 0.5) * 2.0**-32).reshape(-1, 2).T


def _gamma_variates(bits: np.ndarray) -> np.ndarray:
    """Generate Gamma(2, 1) variates, each as the sum of two exponential variates."""
    u1, u2 = _uniforms(bits)
    return -np.log(u1 * u2)
