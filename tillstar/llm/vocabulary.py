"""An array-backed byte-level BPE vocabulary, loaded from a `tokenizers` JSON file."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from tillstar.llm.ragged import Ragged, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Sentinel rank for pairs with no merge rule. It is -1 cast to unsigned, so it sorts after every real rank.
NO_MERGE = np.uint32(2**32 - 1)


@dataclass(frozen=True)
class Vocabulary:
    """BPE lookup tables: the token id of each byte, the merge rules in rank order, and the bytes of each token."""

    byte_ids: np.ndarray
    merge_pairs: pd.Index
    merge_results: np.ndarray
    added_ids: dict[bytes, int]
    token_bytes: np.ndarray
    token_offsets: np.ndarray

    @property
    def spellings(self) -> Ragged:
        return Ragged(self.token_bytes, self.token_offsets)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or `NO_MERGE` if no rule applies."""
        return self.merge_pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def spell(self, ids: Ragged) -> Ragged:
        """Decode each sequence of token ids to bytes."""
        tokens = Ragged.of_bytes(self.spellings.to_binary().take(ids.values))
        return Ragged(tokens.values, tokens.offsets[ids.offsets])


def broadcast_vocabulary(
    spark: SparkSession, path: str | None
) -> Callable[[], Vocabulary]:
    """Broadcast the vocabulary and return a getter for tasks. Its size depends on the file, not the corpus."""
    fields = spark.sparkContext.broadcast(vars(read_vocabulary(path)))
    return lambda: Vocabulary(**fields.value)


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in the $TOKENIZER_DIR directory.

    Raises ValueError if the tokenizer is not plain byte-level BPE.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
        encoding="utf-8",
    ) as file:
        config = json.load(file)
    _validate_plain_byte_bpe(config)
    ids = config["model"]["vocab"]
    merges = [
        rule.split(" ") if isinstance(rule, str) else rule
        for rule in config["model"]["merges"]
    ]
    rules = np.array(
        [(ids[left], ids[right], ids[left + right]) for left, right in merges], np.int64
    ).reshape(-1, 3)
    added_ids = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }

    alphabet = _byte_alphabet()
    byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
    id_to_bytes = {
        id_: token.translate(byte_decoder).encode("latin-1", "replace")
        for token, id_ in ids.items()
    }
    id_to_bytes |= {id_: token for token, id_ in added_ids.items()}
    tokens = [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)]
    _validate_merge_order(rules, len(tokens))
    return Vocabulary(
        byte_ids=np.array([ids[symbol] for symbol in alphabet], np.int32),
        merge_pairs=pd.Index(rules[:, 0] << 32 | rules[:, 1]),
        merge_results=rules[:, 2].astype(np.int32),
        added_ids=added_ids,
        token_bytes=np.frombuffer(b"".join(tokens), np.uint8),
        token_offsets=lengths_to_offsets([len(token) for token in tokens]),
    )


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character mapping: visible bytes map to themselves, the rest to U+0100 onwards."""
    invisible = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    ]


def _validate_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _validate_merge_order(rules: np.ndarray, vocab_size: int) -> None:
    """Check that no merge can enable an earlier rule, so that all occurrences of a pair can be merged at once."""
    ranks = np.arange(len(rules))
    last_producer_rank = np.full(vocab_size, -1)
    np.maximum.at(last_producer_rank, rules[:, 2], ranks)
    if (last_producer_rank[rules[:, :2]] >= ranks[:, None]).any():
        raise ValueError("a merge rule uses a token that a later rule makes")
