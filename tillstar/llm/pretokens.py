"""Pre-tokenization for byte-level BPE. Merges never cross a pre-token boundary.

A pre-token is an added token, an English contraction, a run of whitespace, or a run of letters, digits or other
symbols with its leading space. Each rule depends only on adjacent characters, so the rules are applied as
vectorized masks over all bytes in a batch.
"""

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillstar.llm.ragged import Ragged, concat_ranges
from tillstar.llm.words import byte_classes

# Suffixes that form a separate pre-token together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One example per class: letter, digit and symbol. A character that groups with none of them is whitespace.
CLASS_EXAMPLES = "a1!"
WHITESPACE_CLASS = len(CLASS_EXAMPLES)


def pretoken_bounds(texts: Ragged, added_tokens: Collection[bytes]) -> np.ndarray:
    """Return a mask of pre-token boundaries, with one entry per byte plus one for the end of the data."""
    data = texts.values
    added_starts, added_ends = _find_added_tokens(texts, added_tokens)
    hard_bounds = np.zeros(len(data) + 1, bool)
    hard_bounds[np.concatenate([texts.offsets, added_starts, added_ends])] = True

    classes = byte_classes(data, _character_class)
    bounds = hard_bounds.copy()
    bounds[1:-1] |= classes[1:] != classes[:-1]
    _split_off_last_whitespace(bounds, data, classes == WHITESPACE_CLASS, hard_bounds)
    _split_off_contractions(bounds, data, hard_bounds)
    bounds[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False
    return bounds


def _character_class(character: str) -> int:
    """Classify a character with the tokenizers library, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            class_id
            for class_id, example in enumerate(CLASS_EXAMPLES)
            if len(split(example + character)) == 1
        ),
        WHITESPACE_CLASS,
    )


def _find_added_tokens(texts: Ragged, added_tokens: Collection[bytes]) -> np.ndarray:
    spans = []
    data = texts.values.tobytes()
    if present_tokens := sorted(
        (token for token in added_tokens if token in data), key=len, reverse=True
    ):
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        spans = [
            match.span()
            for bounds in pairwise(texts.offsets)
            for match in pattern.finditer(data, *bounds)
        ]
    return np.array(spans, np.int64).reshape(-1, 2).T


def _split_off_last_whitespace(
    bounds: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
    hard_bounds: np.ndarray,
) -> None:
    """Split off the last whitespace character before non-whitespace. A plain space joins the next pre-token."""
    is_last = is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_bounds[1:-1]
    bounds[1:-1] &= ~(is_last & (data[:-1] == 0x20))
    bounds[:-2] |= is_last & (data[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(is_last & (data[:-1] >= 0x80))
    # Non-ASCII whitespace takes two or three bytes in UTF-8.
    bounds[multibyte_ends - np.where(data[multibyte_ends - 1] >= 0xC0, 1, 2)] = True


def _split_off_contractions(
    bounds: np.ndarray, data: np.ndarray, hard_bounds: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & bounds[:-1])
    for suffix in CONTRACTIONS:
        starts = apostrophes[apostrophes + len(suffix) < len(data)]
        for offset, byte in enumerate(suffix, 1):
            starts = starts[
                (data[starts + offset] == byte) & ~hard_bounds[starts + offset]
            ]
        bounds[starts + 1] = False
        bounds[starts + 1 + len(suffix)] = True
