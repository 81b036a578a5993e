"""Vectorized tokenization, character classification and 64-bit hashing for batches of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillstar.llm.ragged import Ragged, concat_ranges

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded words per text. `codes` indexes `distinct`; `starts` and `ends` are batch byte offsets."""

    codes: Ragged
    distinct: pa.Array
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> Ragged:
        return self.codes.holding(hash_values(self.distinct)[self.codes.values])


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    utf8 = Ragged.of_bytes(texts)
    return split_words_by_mask(
        utf8, (utf8.values != 0x20) & ((utf8.values < 0x09) | (utf8.values > 0x0D))
    )


def split_words_by_mask(texts: Ragged, word_mask: np.ndarray) -> Words:
    """Split texts into contiguous byte runs selected by `word_mask`. Words never cross text boundaries."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    encoded = (
        Ragged.of_lengths(texts.values[word_mask], ends - starts)
        .to_binary()
        .dictionary_encode()
    )
    codes = Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets))
    return Words(codes, encoded.dictionary, starts, ends)


def code_points(utf8: np.ndarray) -> np.ndarray:
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), "<u4")


def byte_classes(utf8: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Return the class of the character each byte belongs to. Each distinct character is classified once."""
    ascii_classes = bytes(classify(chr(point)) for point in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(utf8.data).translate(ascii_classes), np.uint8)
    multibyte_indices = np.flatnonzero(utf8 >= 0x80)
    unique_points, inverse = np.unique(
        code_points(utf8[multibyte_indices]), return_inverse=True
    )
    multibyte_classes = np.array(
        [classify(chr(point)) for point in unique_points.tolist()], np.uint8
    )
    classes[multibyte_indices] = multibyte_classes[inverse][
        np.cumsum(utf8[multibyte_indices] >= 0xC0) - 1
    ]
    return classes


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string or binary value."""
    as_bytes = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(values))


def mix_hashes(hashes: np.ndarray, seed: int) -> np.ndarray:
    """Mix hashes with SplitMix64. Each seed selects an independent permutation of the 64-bit integers."""
    mixed = hashes + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: Ragged, width: int) -> Ragged:
    """Hash every sliding window of `width` values in each sequence. Shorter sequences produce no hashes."""
    num_windows = max(len(hashes.values) - width + 1, 0)
    windows = hashes.values[:num_windows].copy()
    for offset in range(1, width):
        windows *= np.uint64(GOLDEN_GAMMA)
        windows += hashes.values[offset : offset + num_windows]
    lengths = np.maximum(hashes.lengths - width + 1, 0)
    return Ragged.of_lengths(windows[concat_ranges(hashes.starts, lengths)], lengths)
