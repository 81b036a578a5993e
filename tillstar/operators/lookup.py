"""Left joins against lookup tables of any size, with skew handling for hot and null keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from tillstar.runtime.session import fits_broadcast, shuffle_partitions

# Keys are counted in this many hash buckets, which bounds the per-task shuffle size of hot key detection.
NUM_KEY_BUCKETS = 1 << 16
# Upper bound on salts per bucket; AQE skew join handling splits any partitions that are still skewed.
MAX_SALTS = 1000
# Maximum number of 8-byte key hashes to broadcast (tens of megabytes).
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per `key`. Join key columns must have the same names on both sides."""

    table: DataFrame
    key: Sequence[str]

    @property
    def bucket(self) -> str:
        return f"pmod(hash({', '.join(self.key)}), {NUM_KEY_BUCKETS})"


def join_lookups(rows: DataFrame, *lookups: Lookup, spread_by: str) -> DataFrame:
    """Left join each lookup table to `rows`. The added columns are null for null or unmatched keys.

    Tables within the session's broadcast threshold are joined without a shuffle. For larger tables, a single
    scan of the key columns counts key frequencies. Hot keys are then salted in proportion to their row count,
    and only the matching lookup rows are replicated. `spread_by` names the columns hashed into the salt;
    they should distinguish rows with the same key, as a row id does.
    """
    large_lookups = []
    for lookup in lookups:
        if fits_broadcast(lookup.table):
            rows = rows.join(lookup.table, list(lookup.key), "left")
        else:
            large_lookups.append(lookup)
    if large_lookups:
        for lookup, salt_counts in zip(
            large_lookups, _salts_per_hot_bucket(rows, large_lookups)
        ):
            rows = _salted_join(rows, lookup, salt_counts, spread_by)
    return rows


def narrow_to(
    table: DataFrame,
    wanted: DataFrame,
    key: Sequence[str],
    wanted_rows: int | None = None,
) -> DataFrame:
    """Prefilter a large `table` at scan time, dropping nearly all rows whose key is not in `wanted`.

    This reduces the shuffle in a subsequent join. If `wanted_rows`, an upper bound on the row count of `wanted`,
    is small enough, the key hashes are broadcast. Otherwise each key sets three bits in a Bloom filter of at most
    `MAX_BROADCAST_KEYS` words, which has a false positive rate of about 1% at ten million keys.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    if wanted_rows is not None and wanted_rows <= MAX_BROADCAST_KEYS:
        hashes = wanted.selectExpr(f"{key_hash} AS wanted_hash")
        return table.join(broadcast(hashes), expr(f"{key_hash} = wanted_hash"), "semi")
    word_index = f"shiftrightunsigned({key_hash}, 18) % {MAX_BROADCAST_KEYS}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom = wanted.groupBy(expr(f"{word_index} AS wanted_word")).agg(
        expr(f"bit_or({mask}) AS wanted_bits")
    )
    return table.join(
        broadcast(bloom),
        expr(f"{word_index} = wanted_word AND ({mask}) & ~wanted_bits = 0"),
        "semi",
    )


def _salts_per_hot_bucket(
    rows: DataFrame, lookups: Sequence[Lookup]
) -> list[dict[int, int]]:
    """For each lookup, map its hot key buckets to a salt count proportional to their share of the rows."""
    max_salts = min(4 * shuffle_partitions(rows.sparkSession), MAX_SALTS)
    # Position 0 puts all rows in one bucket to get the total row count in the same pass.
    bucket_exprs = ", ".join(["0", *(lookup.bucket for lookup in lookups)])
    top_buckets = (
        rows.selectExpr(f"posexplode(array({bucket_exprs})) AS (position, bucket)")
        .groupBy("position", "bucket")
        .count()
        .orderBy(desc("count"), "position")
        .take(1 + max_salts * len(lookups))
    )
    salt_counts: list[dict[int, int]] = [{} for _ in lookups]
    for position, bucket, row_count in top_buckets[1:]:
        salt_count = math.ceil(max_salts * row_count / top_buckets[0]["count"])
        if salt_count > 1:
            salt_counts[position - 1][bucket] = salt_count
    return salt_counts


def _salted_join(
    rows: DataFrame, lookup: Lookup, salt_counts: dict[int, int], spread_by: str
) -> DataFrame:
    if not salt_counts:
        return rows.join(lookup.table, list(lookup.key), "left")
    map_entries = ", ".join(
        f"{bucket}, {count}" for bucket, count in salt_counts.items()
    )
    salt_count_expr = (
        f"coalesce(try_element_at(map({map_entries}), {lookup.bucket}), 1)"
    )
    salted = rows.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {salt_count_expr})) AS salt"
    )
    replicated_lookup = lookup.table.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS salt"
    )
    return salted.join(replicated_lookup, [*lookup.key, "salt"], "left").drop("salt")
