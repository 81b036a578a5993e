"""BPE token counting using vectorized merges in rank order, in a single scan with no shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tillstar.llm.columns import make_text_udf, whole_text
from tillstar.llm.merging import count_tokens_batch
from tillstar.llm.ragged import Ragged
from tillstar.llm.vocabulary import broadcast_vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full `text`, matching the tokenizers library for the same tokenizer file.

    No start or end tokens are added; a special token that appears in a text counts as one token.
    A null text has zero bytes and tokens. All rows, including duplicates, and all other columns, including nulls, are
    preserved, except that existing `n_bytes` and `n_tokens` columns are overwritten. Empty input produces empty output.
    """
    get_vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    count_udf = make_text_udf(
        lambda texts: pa.array(
            count_tokens_batch(Ragged.of_bytes(texts), get_vocabulary())
        ),
        "bigint",
    )
    text = whole_text()
    return docs.withColumns(
        {"n_bytes": octet_length(text).cast("bigint"), "n_tokens": count_udf(text)}
    )
