"""BPE encoding and decoding, with content-defined chunking to avoid re-encoding duplicate text.

A rolling hash picks chunk boundaries based only on the preceding bytes, so a passage produces the same chunks
wherever it appears. Each chunk that occurs more than once in the corpus is encoded once, and its token ids are joined
to the documents that contain it. Boundaries can fall inside words, so the text around each one is re-encoded up to
the point where the chunk and full-text pre-tokens align. Beyond that point, the BPE output is identical.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from tillstar.functions.columns import named_columns
from tillstar.llm.columns import (
    SUB_BATCH_BYTES,
    document_id,
    split_by_size,
    make_text_udf,
    split_text_batches,
    whole_text,
)
from tillstar.llm.merging import encode_batch, encode_pretokens
from tillstar.llm.pretokens import pretoken_bounds
from tillstar.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tillstar.llm.shuffling import deflate, inflate, settle
from tillstar.llm.vocabulary import Vocabulary, broadcast_vocabulary
from tillstar.llm.words import GOLDEN_GAMMA, hash_values
from tillstar.operators.lookup import Lookup, join_lookups, narrow_to

CHUNK_BYTES = 512
# Rolling hash window in bytes. The hash is the window read as an integer and multiplied by an odd constant.
HASH_WINDOW = 8


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize `text` and return `doc_id`, `ids` and `n_reused_bytes`.

    The ids match the tokenizers library's output for the full text. `chunk_bytes` is the mean chunk size; it affects
    how much work is reused but never the ids. No BOS or EOS token is added, and a special token's string in the text
    is encoded as that token. Null or empty text produces no ids. Each input row produces one output row, even if its
    `doc_id` is duplicated or null. Other columns are ignored.

    Setting `round_trip` is equivalent to calling `decode` on the result, but avoids a second Python worker per task.
    """
    get_vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    texts = docs.select(document_id(), whole_text().alias("text"))
    chunk_index = settle(
        _build_chunk_index(texts.where("doc_id IS NOT NULL"), chunk_bytes), "chunks"
    )
    shared_chunks = settle(
        _encode_shared_chunks(chunk_index, texts, chunk_bytes, get_vocabulary),
        "shared-chunks",
    )
    shared_chunks_by_doc = (
        join_lookups(
            chunk_index.select("doc_id", "chunk"),
            Lookup(shared_chunks, ["chunk"]),
            spread_by="doc_id",
        )
        .where("ids IS NOT NULL")
        .groupBy("doc_id")
        .agg(*named_columns(shared="collect_set(struct(chunk, ids))"))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_by_size(batch["size"].to_numpy()):
                encoded = _assemble_token_ids(
                    batch[row_slice], chunk_bytes, get_vocabulary()
                )
                yield (
                    encoded.append_column(
                        "text", _decode_token_ids(encoded["ids"], get_vocabulary())
                    )
                    if round_trip
                    else encoded
                )

    compressed_text = make_text_udf(deflate, "binary")("text").alias("deflated")
    return (
        texts.select("doc_id", compressed_text, octet_length("text").alias("size"))
        .join(shared_chunks_by_doc, "doc_id", "left")
        .mapInArrow(
            encode_partition,
            "doc_id bigint, ids array<int>, n_reused_bytes bigint"
            + ", text string" * round_trip,
        )
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode `ids`, including special tokens, into a `text` column, replacing any existing one.

    A null array decodes to an empty string, null or unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_vocabulary = broadcast_vocabulary(encoded.sparkSession, tokenizer_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                _decode_token_ids(id_lists[row_slice], get_vocabulary())
                for row_slice in split_by_size(lengths, SUB_BATCH_BYTES // 4)
            ]
        )

    return encoded.withColumn("text", arrow_udf(decode_batch, "string")("ids"))


def split_into_chunks(texts: Ragged, chunk_bytes: int) -> tuple[Ragged, np.ndarray]:
    """Split texts into chunks on UTF-8 character boundaries. Return the chunks and each text's offset into them."""
    data = texts.values
    windows = np.ndarray(max(len(data) - HASH_WINDOW, 0), "<u8", data, strides=1)
    split_points = (
        np.flatnonzero(
            windows * np.uint64(GOLDEN_GAMMA) <= np.uint64((2**64 - 1) // chunk_bytes)
        )
        + HASH_WINDOW
    )
    text_starts = texts.offsets[
        np.searchsorted(texts.offsets, split_points, "right") - 1
    ]
    split_points = split_points[
        (split_points - text_starts >= HASH_WINDOW)
        & (data[split_points] & 0xC0 != 0x80)
    ]
    # Repetitive text can trigger a split every few bytes, so keep only the first split point of each run.
    split_points = split_points[np.diff(split_points, prepend=0) >= HASH_WINDOW]
    bounds = np.union1d(split_points, texts.offsets)
    return Ragged(data, bounds), np.searchsorted(bounds, texts.offsets)


def _build_chunk_index(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Map chunk hashes to the documents containing them, so shared chunks can be found without shuffling text."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            chunks, doc_offsets = split_into_chunks(
                Ragged.of_bytes(batch["text"]), chunk_bytes
            )
            doc_ids = batch["doc_id"].take(Ragged(chunks.starts, doc_offsets).owners())
            yield pa.record_batch({"chunk": _hash_chunks(chunks), "doc_id": doc_ids})

    return texts.mapInArrow(index_partition, "chunk bigint, doc_id bigint")


def _encode_shared_chunks(
    chunk_index: DataFrame, texts: DataFrame, chunk_bytes: int, get_vocabulary: Callable
) -> DataFrame:
    """Return `chunk` and `ids` for each duplicated chunk, encoding it from the first document that contains it."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            chunks, _ = split_into_chunks(Ragged.of_bytes(batch["text"]), chunk_bytes)
            hashes, indices, _ = np.intersect1d(
                _hash_chunks(chunks), batch["wanted"].flatten(), return_indices=True
            )
            yield pa.record_batch(
                {
                    "chunk": hashes,
                    "ids": encode_batch(
                        chunks.take(indices), get_vocabulary()
                    ).to_lists(),
                }
            )

    first_occurrences = (
        chunk_index.groupBy("chunk")
        .agg(*named_columns(doc_id="min(doc_id)", uses="count(*)"))
        .where("uses > 1")
    )
    chunks_to_encode = settle(
        first_occurrences.groupBy("doc_id").agg(
            *named_columns(wanted="collect_list(chunk)")
        ),
        "wanted-chunks",
    )
    source_docs = narrow_to(texts, chunks_to_encode, ["doc_id"]).join(
        chunks_to_encode.hint("shuffle_hash"), "doc_id"
    )
    return source_docs.mapInArrow(
        encode_partition, "chunk bigint, ids array<int>"
    ).dropDuplicates(["chunk"])


def _hash_chunks(chunks: Ragged) -> np.ndarray:
    return hash_values(chunks.to_binary()).view(np.int64)


def _assemble_token_ids(
    batch: pa.RecordBatch, chunk_bytes: int, vocabulary: Vocabulary
) -> pa.RecordBatch:
    texts = Ragged.of_bytes(inflate(batch["deflated"]))
    chunks, doc_offsets = split_into_chunks(texts, chunk_bytes)
    reused_indices, reused_ids = _match_shared_chunks(
        chunks, batch["shared"].flatten(), vocabulary
    )
    needs_encoding = np.ones(len(chunks), bool)
    needs_encoding[reused_indices] = False
    new_ids = encode_batch(
        chunks.where(np.repeat(needs_encoding, chunks.lengths)), vocabulary
    )
    ids = _repair_chunk_boundaries(
        texts, chunks, new_ids.replacing(reused_indices, reused_ids).values, vocabulary
    )
    reused_bytes = Ragged(chunks.lengths * ~needs_encoding, doc_offsets).reduce(np.add)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "ids": ids.to_lists(),
            "n_reused_bytes": reused_bytes,
        }
    )


def _match_shared_chunks(
    chunks: Ragged, shared_chunks: pa.StructArray, vocabulary: Vocabulary
) -> tuple[np.ndarray, Ragged]:
    """Return the indices and token ids of the chunks found in `shared_chunks`.

    Each match is decoded and compared with the chunk to guard against hash collisions.
    """
    shared_indices = pc.index_in(_hash_chunks(chunks), shared_chunks.field("chunk"))
    chunk_indices = np.flatnonzero(shared_indices.is_valid())
    ids = Ragged.of_lists(shared_chunks.field("ids").take(shared_indices.drop_null()))
    verified = np.flatnonzero(
        pc.equal(
            vocabulary.spell(ids).to_binary(), chunks.to_binary().take(chunk_indices)
        )
    )
    return chunk_indices[verified], ids.take(verified)


def _repair_chunk_boundaries(
    texts: Ragged, chunks: Ragged, chunk_ids: np.ndarray, vocabulary: Vocabulary
) -> Ragged:
    """Build each text's token ids from the concatenated ids of its chunks, re-encoding around chunk boundaries."""
    full_text_bounds = pretoken_bounds(texts, vocabulary.added_ids)
    mismatched_bounds = np.flatnonzero(
        full_text_bounds != pretoken_bounds(chunks, vocabulary.added_ids)
    )
    pretokens = Ragged(texts.values, np.flatnonzero(full_text_bounds))
    # Take the pre-tokens on both sides of each mismatch, so every re-encoded span starts and ends on a common boundary.
    affected = np.union1d(
        *(
            np.searchsorted(pretokens.offsets, mismatched_bounds, side) - 1
            for side in ("left", "right")
        )
    )
    reencoded_ids = encode_pretokens(pretokens.take(affected), vocabulary)

    token_sizes = vocabulary.spellings.lengths
    token_starts = lengths_to_offsets(token_sizes[chunk_ids])
    span_starts, span_ends = (
        np.searchsorted(token_starts, pretokens.offsets[affected + side])
        for side in (0, 1)
    )
    valid_ids = np.delete(
        chunk_ids, concat_ranges(span_starts, span_ends - span_starts)
    )
    insert_positions = span_starts - lengths_to_offsets(span_ends - span_starts)[:-1]
    ids = np.insert(
        valid_ids,
        np.repeat(insert_positions, reencoded_ids.lengths),
        reencoded_ids.values,
    )
    return Ragged(
        ids, np.searchsorted(lengths_to_offsets(token_sizes[ids]), texts.offsets)
    )


def _decode_token_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = Ragged.of_lengths(
        id_lists.flatten().fill_null(-1).to_numpy(),
        id_lists.value_lengths().fill_null(0),
    )
    decoded_bytes = vocabulary.spell(
        ids.where((ids.values >= 0) & (ids.values < len(vocabulary.spellings)))
    )
    return pa.array(
        [text.tobytes().decode(errors="replace") for text in decoded_bytes], pa.string()
    )
