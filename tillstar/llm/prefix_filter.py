"""Similarity join candidate generation by prefix filtering with multiple global orderings (Rong et al., TKDE 2013).

Similar sets share a prefix token under every ordering, while unrelated sets rarely do under more than one. Each shared
token is a vote for a pair under one ordering, and only pairs with votes under all orderings become candidates.

Sets that share a rare token are paired directly. Sets that share a frequent token, such as a large cluster of
near-duplicates, skip the all-pairs join. They are first paired with a single hub, and a second pass pairs only those
that are not yet in the same connected component.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, least, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.functions.columns import named_columns
from tillstar.llm.columns import split_text_batches
from tillstar.llm.ragged import run_starts
from tillstar.llm.shingles import GlobalOrders, Similarity
from tillstar.llm.shuffling import (
    BUNDLE_SCHEMA,
    bucket_count,
    bundle_records,
    group_by_bucket,
    fan_out,
    null_padded_batch,
    settle,
    unbundle_records,
)
from tillstar.operators.lookup import Lookup, join_lookups

# Tokens with more postings than this are treated as frequent.
RARE_TOKEN_THRESHOLD = 8
# Target shard size when joining the postings of a frequent token.
POSTINGS_PER_SHARD = 256

# `key` identifies a set, `place` is the token's position in it, and `vote` is the bit flag of the ordering.
_POSTING_DTYPE = np.dtype(
    [
        ("token", "i8"),
        ("key", "i8"),
        ("size", "i4"),
        ("place", "i4"),
        ("vote", "u1"),
        ("crowded", "?"),
    ]
)
_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["a", "b", "vote", "token", "key", "size", "place"], pa.int64())
)


@dataclass(frozen=True)
class PrefixFilter:
    """Rare-token `votes` (a, b, vote) and frequent-token postings in `holders` (token, key, size, place, vote)."""

    similarity: Similarity
    orders: int
    votes: DataFrame
    holders: DataFrame

    @classmethod
    def build(
        cls,
        texts: DataFrame,
        similarity: Similarity,
        orders: GlobalOrders,
        postings: int,
    ) -> "PrefixFilter":
        """Build a prefix index from `key` and `text`. `postings` estimates the prefix tokens across all orderings."""
        num_buckets = bucket_count(texts.sparkSession, postings)
        initial_buckets = fan_out(num_buckets)
        orders_bc = texts.sparkSession.sparkContext.broadcast(vars(orders))

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches):
                yield _bundle_postings(
                    _build_postings(batch, similarity, GlobalOrders(**orders_bc.value)),
                    initial_buckets,
                )

        def rebundle(bucket: pa.Table, target_buckets: int) -> pa.RecordBatch:
            return _bundle_postings(
                unbundle_records(bucket["bundle"], _POSTING_DTYPE), target_buckets
            )

        def match_bucket(bucket: pa.Table) -> pa.Table:
            return _match_postings(
                unbundle_records(bucket["bundle"], _POSTING_DTYPE), similarity
            )

        bundles = group_by_bucket(
            texts.select("key", "text").mapInArrow(emit_postings, BUNDLE_SCHEMA),
            num_buckets,
            rebundle,
        )
        matches = settle(
            bundles.applyInArrow(match_bucket, from_arrow_schema(_MATCH_SCHEMA)),
            "prefixes",
        )
        votes = matches.where("a IS NOT NULL").select("a", "b", "vote")
        frequent_postings = matches.where("a IS NULL").drop("a", "b")
        return cls(similarity, len(orders.levels), votes, frequent_postings)

    def first_candidates(self) -> DataFrame:
        """Return candidates (a, b) from rare tokens and from pairing each frequent token's hub with its other sets.

        The hub is the set with the fewest shingles rarer than the token, so it is the most likely to match the others.
        """
        hubs = self.holders.groupBy("token").agg(
            *named_columns(hub=_hub_column("key"), hub_size=_hub_column("size"))
        )
        hub_pairs = join_lookups(
            self.holders, Lookup(hubs, ["token"]), spread_by="key"
        ).where("key <> hub")
        max_overlap = least(col("size") - col("place"), "hub_size")
        candidates = hub_pairs.where(
            self.similarity.reached(max_overlap, col("size"), col("hub_size"))
        )
        return self._unanimous(candidates.select("hub", "key", "vote")).select("a", "b")

    def remaining_candidates(self, components: DataFrame) -> DataFrame:
        """Return candidates (a, b) that need a frequent token and are not connected in `components` (key, label)."""
        prefix_window = Window.partitionBy("key", "vote").orderBy("place")
        labelled = self.holders.join(components, "key", "left").withColumn(
            "label", coalesce("label", "key")
        )
        num_shards = f"int(ceil(count(*) / {POSTINGS_PER_SHARD}))"
        mixed_tokens = (
            labelled.groupBy("token")
            .agg(
                *named_columns(
                    main=_hub_column("label"),
                    shards=num_shards,
                    is_mixed="min(label) < max(label)",
                )
            )
            .where("is_mixed")
        )
        postings = labelled.withColumn("previous", lag("token").over(prefix_window))
        postings = join_lookups(
            postings,
            Lookup(settle(mixed_tokens, "mixed-tokens"), ["token"]),
            spread_by="key",
        ).where("is_mixed")
        postings = settle(postings, "open-holders").withColumn("one", struct("*"))

        explode_shards = "explode(sequence(0, shards - 1)) AS shard"
        replicated = postings.where("label <> main").selectExpr(
            "token", explode_shards, "one"
        )
        sharded = postings.selectExpr(
            "token", "int(pmod(key, shards)) AS shard", "one AS other"
        )
        max_overlap = expr("least(one.size - one.place, other.size - other.place)")
        pairs = (
            replicated.join(sharded, ["token", "shard"])
            .where("other.label = one.main OR other.label < one.label")
            # Skip pairs that also share the previous token, which already provides their vote.
            .where("coalesce(one.previous <> other.previous, true)")
            .where(
                self.similarity.reached(max_overlap, col("one.size"), col("other.size"))
            )
        )
        return (
            self._unanimous(pairs.select("one.key", "other.key", "one.vote"))
            .where("popular")
            .select("a", "b")
        )

    def _unanimous(self, frequent_votes: DataFrame) -> DataFrame:
        """Return pairs with votes in all orderings. `a` is the hub or replicated side, if any, as it has more pairs."""
        pair_votes = frequent_votes.toDF("lead", "other", "vote")
        pair_votes = pair_votes.selectExpr(
            "least(lead, other) AS a", "greatest(lead, other) AS b", "vote", "lead"
        )
        full_mask = 2**self.orders - 1
        return (
            self.votes.unionByName(pair_votes, allowMissingColumns=True)
            .groupBy("a", "b")
            .agg(
                *named_columns(
                    votes="bit_or(vote)",
                    rare="bit_or(if(lead IS NULL, vote, 0))",
                    lead="min(lead)",
                )
            )
            .where(f"votes = {full_mask}")
            .selectExpr(
                "if(lead = b, b, a) AS a",
                "if(lead = b, a, b) AS b",
                f"rare <> {full_mask} AS popular",
            )
        )


def _hub_column(column: str) -> str:
    """Return SQL for `column` of the posting with the lowest `place`. Key bits break ties the same for every token."""
    return f"min_by({column}, shiftleft(place, 32) + shiftrightunsigned(key, 32))"


def _build_postings(
    batch: pa.RecordBatch, similarity: Similarity, orders: GlobalOrders
) -> np.ndarray:
    keys, first_indices = np.unique(batch["key"].to_numpy(), return_index=True)
    shingle_sets = similarity.shingle_sets(batch["text"].take(first_indices))
    prefix_lengths = similarity.prefix_lengths(shingle_sets.lengths)
    postings = np.empty((len(orders.levels), prefix_lengths.sum()), _POSTING_DTYPE)
    for order, row in enumerate(postings):
        prefixes, row["crowded"] = orders.prefixes(shingle_sets, prefix_lengths, order)
        row["token"], row["place"], row["vote"] = (
            prefixes.values.view(np.int64),
            prefixes.places(),
            1 << order,
        )
        row["key"], row["size"] = np.repeat(keys, prefix_lengths), np.repeat(
            shingle_sets.lengths, prefix_lengths
        )
    return postings.ravel()


def _bundle_postings(postings: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Bucket postings by token. Known frequent (`crowded`) tokens need no co-location, so they are salted by key."""
    return bundle_records(
        postings,
        (postings["token"] + postings["key"] * postings["crowded"]).view("u8"),
        num_buckets,
    )


def _match_postings(postings: np.ndarray, similarity: Similarity) -> pa.Table:
    """Return the pair votes from a bucket's rare tokens and the postings of its frequent tokens."""
    postings = postings.take(
        np.flatnonzero((_posting_counts(postings) > 1) | postings["crowded"])
    )
    postings = postings.take(np.lexsort((postings["key"], postings["token"])))
    postings = postings[run_starts(postings["token"], postings["key"])]
    is_frequent = (_posting_counts(postings) > RARE_TOKEN_THRESHOLD) | postings[
        "crowded"
    ]
    frequent = postings[is_frequent]
    rare = postings[~is_frequent]

    batches = [
        null_padded_batch(
            _MATCH_SCHEMA,
            **{
                name: frequent[name].copy()
                for name in ("token", "key", "size", "place", "vote")
            },
        )
    ]
    sizes = rare["size"].astype(np.int64)
    suffix_lengths = sizes - rare["place"]
    for offset in range(1, RARE_TOKEN_THRESHOLD):
        left = np.flatnonzero(rare["token"][:-offset] == rare["token"][offset:])
        # Positional filter: if this is the first shared token, the overlap is bounded by the shorter suffix.
        left = left[
            similarity.reached(
                np.minimum(suffix_lengths[left], suffix_lengths[left + offset]),
                sizes[left],
                sizes[left + offset],
            )
        ]
        batches.append(
            null_padded_batch(
                _MATCH_SCHEMA,
                a=rare["key"][left],
                b=rare["key"][left + offset],
                vote=rare["vote"][left],
            )
        )
    return pa.Table.from_batches(batches)


def _posting_counts(postings: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(
        postings["token"], return_inverse=True, return_counts=True
    )
    return counts[inverse]
