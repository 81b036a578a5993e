"""Deduplication of passages that occur in earlier documents, using relative Lempel-Ziv parsing.

Documents are split into reference blocks, and every window of every block is indexed by hash. The index identifies
the blocks of earlier documents that each document can match, so only those blocks are joined to it. The document is
then greedily factorized against them at word level. Factors at least one window long are its duplicate spans.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_set, expr

from tillstar.functions.columns import named_columns
from tillstar.llm.columns import (
    byte_sizes,
    document_id,
    split_by_size,
    split_text_batches,
    unique_column_name,
    whole_text,
)
from tillstar.llm.factoring import ReferenceIndex, merge_spans
from tillstar.llm.ragged import Ragged, concat_ranges, run_starts
from tillstar.llm.shuffling import (
    BUNDLE_SCHEMA,
    bucket_count,
    bundle_records,
    group_by_bucket,
    fan_out,
    settle,
    unbundle_records,
)
from tillstar.llm.words import mix_hashes, split_words, window_hashes

WINDOW_WORDS = 13
# Number of consecutive window start positions per block.
BLOCK_WORDS = 64
# Assumed bytes per word for sizing the index. The shortest possible words only double the load per bucket.
WORD_BYTES = 4

_POSTING_DTYPE = np.dtype([("window", "u8"), ("doc_id", "i8"), ("block", "i4")])
_BLOCK_REFERENCE_DTYPE = np.dtype(
    [("doc_id", "i8"), ("source_id", "i8"), ("block", "i4")]
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_DEDUP_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Remove from `text` every run of `window_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on whitespace and compared exactly, always against the original input. Adds `n_words`, `n_removed`
    and the removed `spans` (`start` and `end` as zero-based word offsets). The remaining text keeps its formatting.
    Texts without duplicates are unchanged, so a null text stays null and has zero words.

    Repeats within a document or between rows with the same `doc_id` are kept. Rows with a null `doc_id` are neither
    deduplicated nor used as a source. All rows and other columns are preserved, except that columns named like the
    new ones are overwritten. Empty input produces empty output.
    """
    texts = docs.select(document_id(), whole_text().alias("text")).where(
        "doc_id IS NOT NULL"
    )
    block_refs = settle(
        _find_block_references(texts, window_words, block_words), "citations"
    )
    blocks = _extract_referenced_blocks(texts, block_refs, window_words, block_words)
    references = (
        block_refs.join(blocks, ["source_id", "block"])
        .groupBy("doc_id")
        .agg(collect_set("words"))
    )

    key_col, blocks_col, result_col = (
        unique_column_name(docs, name) for name in ("owner", "reference", "parse")
    )

    def deduplicate_batch(batch_texts: pa.Array, ref_blocks: pa.Array) -> pa.Array:
        block_bytes = Ragged.of_lengths(
            byte_sizes(ref_blocks.flatten()), ref_blocks.value_lengths().fill_null(0)
        )
        chunks = split_by_size(
            byte_sizes(batch_texts) + block_bytes.reduce(np.add, np.int64)
        )
        return pa.concat_arrays(
            [
                _deduplicate_texts(batch_texts[rows], ref_blocks[rows], window_words)
                for rows in chunks
            ]
        )

    # The UDF is deterministic, but is marked otherwise so that Spark does not re-evaluate it for filters on its output.
    dedup_udf = arrow_udf(deduplicate_batch, _DEDUP_RESULT_SCHEMA).asNondeterministic()
    result = col(result_col)
    return (
        docs.join(
            settle(references, "references").toDF(key_col, blocks_col),
            col("doc_id") == col(key_col),
            "left",
        )
        .withColumn(result_col, dedup_udf(whole_text(), blocks_col))
        .withColumns({name: result[name] for name in ("n_words", "n_removed", "spans")})
        .withColumn("text", coalesce(result["text"], "text"))
        .drop(key_col, blocks_col, result_col)
    )


def deduplicate_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Apply `remove_repeated_passages`, keeping only the input columns and dropping fully duplicated documents.

    If an `n_chars` column exists, it is recomputed for the modified texts.
    """
    other_columns = [name for name in docs.columns if name not in ("doc_id", "text")]
    aliases = {name: f"other_{i}" for i, name in enumerate(other_columns)}
    names = [aliases.get(name, name) for name in docs.columns]
    deduped = remove_repeated_passages(docs.toDF(*names), window_words).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    if length_col := aliases.get("n_chars"):
        deduped = deduped.withColumn(
            length_col, expr(f"if(n_removed > 0, char_length(text), {length_col})")
        )
    return deduped.select(*names).toDF(*docs.columns)


def _find_block_references(
    texts: DataFrame, window_words: int, block_words: int
) -> DataFrame:
    """Find one source block for each window seen in an earlier document, as (`doc_id`, `source_id`, `block`) rows.

    Each batch resolves its duplicates locally and emits only the first occurrence of each window. This limits skew:
    even a passage in a third of all documents adds one posting per batch, and no block is referenced by all of them.
    """
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_buckets = bucket_count(texts.sparkSession, total_bytes // WORD_BYTES)
    n_coarse = fan_out(n_buckets)

    def build_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            windows = window_hashes(split_words(batch["text"]).hashes(), window_words)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), windows.lengths)
            postings = np.rec.fromarrays(
                [windows.values, doc_ids, windows.places() // block_words],
                _POSTING_DTYPE,
            )
            yield from (
                _bundle_postings_and_references(records, n_coarse)
                for records in _resolve_first_occurrences(np.asarray(postings))
            )

    def rebundle(group: pa.Table, n_fine: int) -> pa.RecordBatch:
        return _bundle_postings_and_references(_unbundle_by_type(group), n_fine)

    def resolve_references(bucket: pa.Table) -> pa.Table:
        records = _unbundle_by_type(bucket)
        block_refs = (
            records
            if records.dtype == _BLOCK_REFERENCE_DTYPE
            else _resolve_first_occurrences(records)[1]
        )
        return pa.table(
            {name: block_refs[name].copy() for name in _BLOCK_REFERENCE_DTYPE.names}
        )

    # Sort so that a retried task builds the same batches regardless of input row order.
    bundles = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        build_index, f"{BUNDLE_SCHEMA}, resolved boolean"
    )
    block_refs = group_by_bucket(bundles, n_buckets, rebundle).applyInArrow(
        resolve_references, "doc_id bigint, source_id bigint, block int"
    )
    return block_refs.distinct()


def _bundle_postings_and_references(
    records: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Bundle postings by window hash, or block references by document with `resolved` set, for the same shuffle."""
    resolved = records.dtype == _BLOCK_REFERENCE_DTYPE
    bundles = bundle_records(
        records,
        mix_hashes(records["doc_id"].view("u8"), 0) if resolved else records["window"],
        n_buckets,
    )
    return bundles.append_column("resolved", pa.repeat(resolved, bundles.num_rows))


def _unbundle_by_type(bundles: pa.Table) -> np.ndarray:
    return unbundle_records(
        bundles["bundle"],
        _BLOCK_REFERENCE_DTYPE if bundles["resolved"][0].as_py() else _POSTING_DTYPE,
    )


def _resolve_first_occurrences(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest posting of each window and the references to its block from later documents."""
    postings = postings.take(np.argsort(postings["doc_id"], kind="stable"))
    window_ids = pd.factorize(postings["window"])[0]
    # Window ids are assigned in order of first appearance.
    earliest = postings.take(
        np.flatnonzero(run_starts(np.maximum.accumulate(window_ids)))
    )
    duplicate_indices = np.flatnonzero(
        postings["doc_id"] > earliest["doc_id"][window_ids]
    )
    sources = earliest.take(window_ids[duplicate_indices])
    columns = [
        postings["doc_id"][duplicate_indices],
        sources["doc_id"],
        sources["block"],
    ]
    return (
        earliest,
        np.asarray(np.rec.fromarrays(columns, _BLOCK_REFERENCE_DTYPE))[
            run_starts(*columns)
        ],
    )


def _extract_referenced_blocks(
    texts: DataFrame, block_refs: DataFrame, window_words: int, block_words: int
) -> DataFrame:
    """Return `source_id`, `block` and `words` for each referenced block, extended to the end of its last window."""

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = split_words(batch["text"])
            block_ids = Ragged.of_lists(batch["blocks"])
            block_ids = block_ids.where(
                block_ids.values * block_words
                < np.repeat(words.codes.lengths, block_ids.lengths)
            )
            rows = block_ids.owners()
            first_word = words.codes.starts[rows] + block_ids.values * block_words
            last_word = (
                np.minimum(
                    first_word + block_words + window_words - 1,
                    words.codes.offsets[rows + 1],
                )
                - 1
            )
            starts = words.starts[first_word]
            sizes = words.ends[last_word] - words.starts[first_word]
            blocks = Ragged.of_lengths(
                Ragged.of_bytes(batch["text"]).values[concat_ranges(starts, sizes)],
                sizes,
            )
            source_ids = batch["source_id"].take(rows)
            yield pa.record_batch(
                {
                    "source_id": source_ids,
                    "block": block_ids.values,
                    "words": blocks.to_binary(),
                }
            )

    blocks_by_source = block_refs.groupBy("source_id").agg(
        *named_columns(blocks="collect_set(block)")
    )
    sources = texts.withColumnRenamed("doc_id", "source_id").join(
        blocks_by_source, "source_id"
    )
    return sources.mapInArrow(
        extract_blocks, "source_id bigint, block int, words binary"
    )


def _deduplicate_texts(
    texts: pa.Array, references: pa.Array, window_words: int
) -> pa.StructArray:
    """Return a `_DEDUP_RESULT_SCHEMA` struct for each text. Its `text` field is null if nothing was removed."""
    combined = pa.concat_arrays(
        [part.cast(pa.large_binary()) for part in (texts, references.flatten())]
    )
    raw = Ragged.of_bytes(combined)
    words = split_words(combined)
    codes = words.codes
    windows = window_hashes(words.hashes(), window_words)
    block_rows = Ragged.of_lengths(
        np.arange(len(texts), len(combined)), references.value_lengths().fill_null(0)
    )

    deduped_texts = [None] * len(texts)
    removed_spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(block_rows.lengths).tolist():
        index = ReferenceIndex(
            codes.take(block_rows[row]),
            windows.take(block_rows[row]).values,
            window_words,
        )
        removed_spans[row] = merge_spans(index.factors(codes[row], windows[row]))
        if removed_spans[row]:
            word_starts = (
                words.starts[codes.offsets[row] : codes.offsets[row + 1]]
                - raw.offsets[row]
            )
            deduped_texts[row] = _remove_spans(
                raw[row], word_starts, removed_spans[row]
            )
    fields = {
        "text": pa.array(deduped_texts, pa.binary()).cast(pa.string()),
        "n_words": pa.array(codes.lengths[: len(texts)]),
        "n_removed": pa.array(
            [sum(end - start for start, end in spans) for spans in removed_spans],
            pa.int64(),
        ),
        "spans": pa.array(removed_spans, _SPANS_TYPE),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _remove_spans(
    text: np.ndarray, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove the given word spans and their trailing whitespace from the text."""
    split_offsets = np.append(word_starts, len(text))[np.ravel(spans)]
    return b"".join(part.tobytes() for part in np.split(text, split_offsets)[::2])
