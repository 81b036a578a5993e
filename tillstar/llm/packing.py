"""Best-fit packing of tokenized documents into training sequences, without splitting documents that fit in one.

Pieces are hash-partitioned, so each partition gets a representative mix of lengths regardless of corpus order. Each
task packs one pool of pieces at a time and carries the least-filled sequences over to the next pool.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tillstar.functions.columns import named_columns
from tillstar.llm.bins import pack
from tillstar.llm.columns import document_id, split_text_batches, whole_text
from tillstar.llm.merging import encode_batch
from tillstar.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tillstar.llm.vocabulary import broadcast_vocabulary

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Approximate number of pieces a task packs at a time. Up to an eighth are carried over to the next pool.
POOL_PIECES = 8192
# The low bits of a sequence id hold a per-partition counter, and the high bits hold the partition id.
SEQUENCE_BITS = 36
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_token_id: int = END_OF_DOCUMENT,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Tokenize each `text`, append `end_token_id` and bin-pack the result into sequences of at most `capacity` tokens.

    Only documents exceeding `capacity` are split, and every piece but the first is full. Returns one row per piece:
    `doc_id`, `piece` (0-based), `start` within the document, `length`, `tokens` (little-endian uint32 ids),
    `sequence_id` and `offset` within that sequence. Pieces in a sequence are contiguous.

    A null or empty text produces just the end token. All rows are packed, including duplicates and those with a null
    `doc_id`. Other columns are ignored, and empty input produces empty output. Ties between pieces of equal length
    are broken by hash, so a retried task builds the same sequences.
    """
    get_vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            token_ids = encode_batch(Ragged.of_bytes(batch["text"]), get_vocabulary())
            yield _split_into_pieces(batch["doc_id"], token_ids, capacity, end_token_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << SEQUENCE_BITS
        for pool, sequences in _pack_pools(batches, capacity, pool_pieces):
            yield from _assign_sequence_positions(pool, sequences, next_id).to_batches()
            next_id += len(sequences)

    pieces = docs.select(document_id(), whole_text().alias("text")).mapInArrow(
        tokenize_and_split, PIECE_SCHEMA
    )
    piece_hash = xxhash64("doc_id", "piece", "tokens")
    shuffled = pieces.repartition(piece_hash).sortWithinPartitions(
        piece_hash, "doc_id", "piece"
    )
    return shuffled.mapInArrow(
        pack_partition, f"{PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into one row per sequence, with `tokens`, `doc_ids` and `offsets` in order."""
    return (
        pieces.groupBy("sequence_id")
        .agg(
            *named_columns(
                parts="sort_array(collect_list(struct(offset, doc_id, tokens)))"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(parts.tokens, binary(''), (joined, part) -> concat(joined, part)) AS tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: Ragged, capacity: int, end_token_id: int
) -> pa.RecordBatch:
    tokens = np.insert(token_ids.values, token_ids.offsets[1:], end_token_id).astype(
        "<u4"
    )
    extra_pieces, remainders = np.divmod(token_ids.lengths, capacity)
    rows = np.repeat(np.arange(len(token_ids)), extra_pieces + 1)
    piece_indices = concat_ranges(0, extra_pieces + 1)
    ends = remainders[rows] + 1 + piece_indices * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "tokens": Ragged.of_lengths(tokens, lengths).to_binary(),
        }
    )


def _pack_pools(
    batches: Iterator[pa.RecordBatch], capacity: int, pool_pieces: int
) -> Iterator[tuple[pa.Table, Ragged]]:
    """Yield each pool with its finished sequences as row indices. Every piece is assigned to exactly one sequence."""

    def pack_pool(pool: pa.Table) -> Ragged:
        return Ragged.of_arrays(pack(pool["length"].to_pylist(), capacity), np.int64)

    pending = None
    for batch in batches:
        pending = (
            pa.table(batch)
            if pending is None
            else pa.concat_tables([pending, pa.table(batch)])
        )
        while pending.num_rows > pool_pieces + pool_pieces // 8:
            pool = pending[:pool_pieces]
            sequences = pack_pool(pool)
            finished = sequences.take(
                np.flatnonzero(sequences.starts < pool_pieces - pool_pieces // 8)
            )
            yield pool, finished
            pending = pa.concat_tables(
                [
                    pool.take(sequences.values[len(finished.values) :]),
                    pending[pool_pieces:],
                ]
            )
    if pending is not None:
        yield pending, pack_pool(pending)


def _assign_sequence_positions(
    pool: pa.Table, sequences: Ragged, first_id: int
) -> pa.Table:
    pieces = pool.take(sequences.values)
    sequence_indices = sequences.owners()
    token_offsets = lengths_to_offsets(pieces["length"].to_numpy())[:-1]
    pieces = pieces.append_column("sequence_id", pa.array(first_id + sequence_indices))
    return pieces.append_column(
        "offset",
        pa.array(token_offsets - token_offsets[sequences.starts][sequence_indices]),
    )
