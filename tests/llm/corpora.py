"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "It's  we'll 'sand''s   done.\r\n\n  　next\x0b\x1c\x85 ",
    "naïve Привет 你好，世界 😀😀 ²³ 12345",
    "before<|endoftext|> <|endoftext|><|endof after",
    "nul\x00byte",
    "a" * 5000,
    "ab" * 30 + " " * 3000 + "=" * 2500,
]


def random_text(seed, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    duplicates = [
        (50, random_text(1, 40)),
        (50, random_text(1, 40)),
        (50, random_text(2, 40)),
        (None, random_text(1, 40)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**62), random_text(3, 30_000)),
        *duplicates,
    ]


def create_documents_df(spark, rows, *extra_columns: str):
    """Create a DataFrame from (doc_id, text) rows, filling any extra columns with the string "extra"."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extras = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns | extras)).repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sorted_rows(rows) -> list:
    """Return the rows as tuples, sorted with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
