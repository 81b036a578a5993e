"""Word shingle sets and global shingle orderings for prefix filtering.

Prefix filtering is exact under any global ordering, and more selective when rare shingles sort first.
Each ordering is derived from one row of a corpus-wide count-min sketch. The rows use independent hashes, so all
orderings put frequent shingles last but differ in which rare shingles come first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.llm.columns import split_text_batches
from tillstar.llm.ragged import Ragged, run_starts
from tillstar.llm.shuffling import deflate, inflate, null_padded_batch, settle
from tillstar.llm.words import mix_hashes, split_words, window_hashes

# Counters per sketch row. The orderings sent to tasks take two bytes per counter.
SKETCH_CELLS = 1 << 21
# Per-task sketches are summed in strips of this many counters.
STRIP_CELLS = 1 << 13

_SHINGLE_STATS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "key": pa.int64(),
        "n_shingles": pa.int64(),
        "parity": pa.list_(pa.int64()),
    }
    | {"strip": pa.int64(), "counts": pa.binary()}
)


@dataclass(frozen=True)
class Similarity:
    """Match criterion: a Jaccard similarity of at least `threshold` over shingles of `shingle_words` words."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def reached(self, overlap, size, other_size):
        """Check whether the overlap meets the threshold, in integer arithmetic. Accepts scalars, arrays or columns."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return overlap * (numerator + denominator) >= (size + other_size) * numerator

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix lengths that guarantee similar sets share a prefix shingle under any global ordering."""
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        return np.minimum(sizes - min_overlap + 1, sizes)

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's sorted, distinct shingle hashes. Non-blank texts that are too short yield one shingle."""
        words = split_words(pc.ascii_lower(texts)).hashes()
        pad_lengths = np.where(
            words.lengths > 0, np.maximum(self.shingle_words - words.lengths, 0), 0
        )
        padded = np.insert(words.values, np.repeat(words.starts, pad_lengths), 0)
        shingles = window_hashes(
            Ragged.of_lengths(padded, words.lengths + pad_lengths), self.shingle_words
        )
        for doc_shingles in shingles:
            doc_shingles.sort()
        is_distinct = run_starts(shingles.values)
        is_distinct[shingles.starts[shingles.lengths > 0]] = True
        return shingles.where(is_distinct)

    def parity_maps(self, sets: Ragged) -> Ragged:
        """Build a parity bitmap of 64-bit words for each set, in which each shingle flips one bit.

        The Hamming distance between bitmaps is a lower bound on the number of differing shingles. A bitmap's bit
        length is a power of two, several times the number of shingles by which a similar set can differ.
        """
        n_words = 1 << np.frexp(self.prefix_lengths(sets.lengths) // 8)[1].astype(
            np.int64
        )
        bitmaps = Ragged.of_lengths(np.zeros(n_words.sum(), np.int64), n_words)
        hashes = sets.values.view(np.int64)
        word_indices = np.repeat(bitmaps.starts, sets.lengths) + (
            hashes >> 6 & np.repeat(n_words - 1, sets.lengths)
        )
        np.bitwise_xor.at(bitmaps.values, word_indices, 1 << (hashes & 63))
        return bitmaps


@dataclass(frozen=True)
class GlobalOrders:
    """The quantized frequency level of each sketch cell and the high-frequency threshold, per ordering."""

    levels: np.ndarray
    crowded_from: np.ndarray

    def prefixes(
        self, sets: Ragged, lengths: np.ndarray, order: int
    ) -> tuple[Ragged, np.ndarray]:
        """Return each set's prefix by (level, token) as ordering-specific tokens, plus a high-frequency mask."""
        tokens = mix_hashes(sets.values, order)
        levels = self.levels[order].take(_sketch_cell_indices(tokens))
        sort_keys = sets.holding(
            levels.astype(np.uint64) << np.uint64(48) | tokens >> np.uint64(16)
        )
        prefix_indices = [
            keys.argsort()[:length] for keys, length in zip(sort_keys, lengths.tolist())
        ]
        flat_indices = np.concatenate(prefix_indices) + np.repeat(sets.starts, lengths)
        return (
            Ragged.of_lengths(tokens[flat_indices], lengths),
            levels[flat_indices] >= self.crowded_from[order],
        )


def compute_shingle_stats(
    texts: DataFrame, similarity: Similarity, orders: int, crowd: int
) -> tuple[DataFrame, GlobalOrders]:
    """Compute per-row statistics (`doc_id`, `key`, `n_shingles`, `parity`) and the global orderings in one scan.

    A shingle is high-frequency if its sketch cell counts at least `crowd` more documents than the median cell.
    """

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((orders, SKETCH_CELLS), np.uint32)
        for batch in split_text_batches(batches):
            sets = similarity.shingle_sets(batch["text"])
            for order, counters in enumerate(sketch):
                np.add.at(
                    counters,
                    _sketch_cell_indices(mix_hashes(sets.values, order)),
                    np.uint32(1),
                )
            stat_columns = {
                "n_shingles": sets.lengths,
                "parity": similarity.parity_maps(sets).to_lists(),
            }
            yield null_padded_batch(
                _SHINGLE_STATS_SCHEMA,
                doc_id=batch["doc_id"],
                key=batch["key"],
                **stat_columns,
            )
        strips = sketch.reshape(-1, STRIP_CELLS)
        nonzero = np.flatnonzero(strips.any(axis=1))
        yield null_padded_batch(
            _SHINGLE_STATS_SCHEMA,
            strip=nonzero,
            counts=_compress_strips(strips[strip] for strip in nonzero),
        )

    stats = settle(
        texts.mapInArrow(
            compute_partition_stats, from_arrow_schema(_SHINGLE_STATS_SCHEMA)
        ),
        "census",
    )
    strips = stats.where("strip IS NOT NULL").select("strip", "counts")
    sums = settle(
        strips.repartition("strip").mapInArrow(_sum_strips, strips.schema), "sketch"
    ).toArrow()
    sketch = np.zeros((orders, SKETCH_CELLS), np.int64)
    for strip, counts in _decompress_strips(sums.to_batches()):
        sketch.reshape(-1, STRIP_CELLS)[strip] = counts
    sketch -= sketch.min(axis=1, keepdims=True)
    doc_stats = stats.where("strip IS NULL").drop(*strips.columns)
    return doc_stats, GlobalOrders(
        _quantize_counts(sketch), _quantize_counts(np.median(sketch, axis=1) + crowd)
    )


def _sketch_cell_indices(tokens: np.ndarray) -> np.ndarray:
    return tokens.view(np.int64) & (SKETCH_CELLS - 1)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to a 16-bit log scale, using the float32 exponent and leading mantissa bits."""
    return (counts.astype(np.float32).view(np.uint32) >> 15).astype(np.uint16)


def _sum_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for strip, counts in _decompress_strips(batches):
        sums[strip] = sums.get(strip, 0) + counts
    yield pa.record_batch(
        {
            "strip": pa.array(list(sums), pa.int64()),
            "counts": _compress_strips(sums.values()),
        }
    )


def _compress_strips(strips: Iterator[np.ndarray]) -> pa.Array:
    """Downcast each strip to the smallest integer type that fits, then compress it."""
    downcast = [
        counts.astype(np.min_scalar_type(counts.max())).tobytes() for counts in strips
    ]
    return deflate(pa.array(downcast, pa.binary()))


def _decompress_strips(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for strip, counts in zip(
            batch["strip"].to_pylist(), Ragged.of_bytes(inflate(batch["counts"]))
        ):
            yield strip, counts.view(f"u{len(counts) // STRIP_CELLS}").astype(np.int64)
