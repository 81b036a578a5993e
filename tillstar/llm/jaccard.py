"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Exact duplicates are joined as a single set, keyed by a 64-bit hash of the text. Candidate pairs are generated by
prefix filtering under several global orderings, then verified against their full shingle sets.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct, xxhash64

from tillstar.functions.columns import named_columns
from tillstar.llm.columns import document_id, whole_text
from tillstar.llm.prefix_filter import PrefixFilter
from tillstar.llm.shingles import Similarity, compute_shingle_stats
from tillstar.llm.shuffling import settle
from tillstar.llm.verification import verify_candidates
from tillstar.operators.components import connected_components
from tillstar.operators.lookup import Lookup, join_lookups, narrow_to

NUM_ORDERS = 3
# Postings for a shingle that appears in this many documents are spread across tasks to mitigate skew.
HOT_SHINGLE_THRESHOLD = 1000


class JaccardJoin:
    """Find near-duplicates in `docs` using `doc_id` and `text`. Other columns have no effect, regardless of name.

    Words are split on whitespace and ASCII-lowercased. A text shorter than the shingle size forms a single shingle.
    Null or blank text has no shingles and never matches, even its own duplicates. The similarity threshold is
    inclusive. The constructor scans the corpus and writes its index to the shared scratch directory. Empty input
    produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        orders: int = NUM_ORDERS,
        crowd: int = HOT_SHINGLE_THRESHOLD,
    ):
        if not 1 <= orders <= 8:
            raise ValueError("there must be one to eight orders")
        self.docs, self.similarity = docs, similarity
        self._texts = docs.select(
            document_id(), _text_key().alias("key"), whole_text().alias("text")
        )
        self._census, global_orders = compute_shingle_stats(
            self._texts, similarity, orders, crowd
        )
        self.members = self._census.select("doc_id", "key", "n_shingles")
        num_rows, num_shingles = self.members.selectExpr(
            "count(*)", "coalesce(sum(n_shingles), 0)"
        ).first()
        estimated_postings = orders * (
            num_rows + math.ceil(num_shingles * (1 - similarity.threshold))
        )
        self._filter = PrefixFilter.build(
            self._texts, similarity, global_orders, estimated_postings
        )
        self._first_links = self._verify(self._filter.first_candidates())

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

        Duplicate rows are preserved. A row with a null id is matched normally but never supplies the component id.
        """
        labelled = self._labelled()
        min_ids = (
            labelled.where("n_shingles > 0")
            .groupBy("label")
            .agg(*named_columns(first_id="min(doc_id)"))
        )
        with_min_ids = join_lookups(
            labelled, Lookup(min_ids, ["label"]), spread_by="doc_id"
        )
        return with_min_ids.selectExpr(
            "doc_id", "n_shingles", "coalesce(first_id, doc_id) AS component_id"
        )

    def representatives(self) -> DataFrame:
        """Deduplicate documents, keeping the row with the smallest id in each component, with all its columns.

        Null ids sort last, and duplicate rows collapse to one. Texts without words never match, so they are kept.
        """
        # Wrap both columns in a struct to make the join key null-safe.
        row_key = struct("doc_id", "key").alias("identity")
        row_counts = self._labelled().groupBy("label", "n_shingles", row_key).count()
        canonical_keys = row_counts.groupBy("label").agg(
            *named_columns(
                best="min(struct(identity.doc_id IS NULL, identity)).identity"
            )
        )
        flagged = join_lookups(
            row_counts, Lookup(canonical_keys, ["label"]), spread_by="identity"
        )
        flagged = flagged.selectExpr(
            "identity", "count", "n_shingles = 0 OR identity = best AS stays"
        )
        duplicate_keys = settle(flagged.where("NOT stays OR count > 1"), "surplus-rows")

        keyed_docs = self.docs.select(
            document_id(), _text_key().alias("key"), struct("*").alias("row")
        )
        keyed_docs = keyed_docs.select(row_key, "row")
        deduplicated = keyed_docs.join(
            duplicate_keys.hint("shuffle_hash"), "identity", "anti"
        )
        if not (keys_to_restore := duplicate_keys.where("stays")).isEmpty():
            distinct_docs = narrow_to(
                keyed_docs, keys_to_restore, ["identity"]
            ).dropDuplicates(["identity"])
            deduplicated = deduplicated.unionByName(
                distinct_docs.join(keys_to_restore, "identity", "semi")
            )
        return deduplicated.select("row.*")

    def links(self) -> DataFrame:
        """Return `doc_id`, `other_id` and `similarity` for every matching pair of distinct texts.

        Each text is identified by the smallest id among its exact duplicates; see `membership`. The output is
        quadratic in the size of a near-duplicate cluster, so prefer `components` unless you need the pairs.
        """
        empty_labels = self.members.selectExpr("key", "key AS label").where("false")
        links = self._first_links.union(
            self._verify(self._filter.remaining_candidates(empty_labels))
        )
        min_ids = settle(self.members.groupBy("key").agg(F.min("doc_id")), "first-ids")
        id_lookups = [
            Lookup(min_ids.toDF(side, f"{side}_id"), [side]) for side in ("a", "b")
        ]
        pair_exprs = [
            "least(a_id, b_id) AS doc_id",
            "greatest(a_id, b_id) AS other_id",
            "similarity",
        ]
        return (
            join_lookups(links, *id_lookups, spread_by="a, b")
            .selectExpr(*pair_exprs)
            .distinct()
        )

    def membership(self) -> DataFrame:
        """Map each row's `doc_id` to the `text_id` that represents it in `links`."""
        min_ids = (
            self.members.where("n_shingles > 0")
            .groupBy("key")
            .agg(*named_columns(first_id="min(doc_id)"))
        )
        with_min_ids = join_lookups(
            self.members, Lookup(min_ids, ["key"]), spread_by="doc_id"
        )
        return with_min_ids.selectExpr(
            "doc_id", "coalesce(first_id, doc_id) AS text_id"
        )

    def _labelled(self) -> DataFrame:
        """Return `members` with a `label` column identifying each row's connected component."""
        labels = connected_components(self._first_links).toDF("key", "label")
        remaining_links = self._verify(self._filter.remaining_candidates(labels))
        if not remaining_links.isEmpty():
            labels = connected_components(
                labels.toDF("a", "b").union(remaining_links.select("a", "b"))
            ).toDF("key", "label")
        labelled = join_lookups(
            self.members, Lookup(labels, ["key"]), spread_by="doc_id"
        )
        return settle(
            labelled.withColumn("label", coalesce("label", "key")), "labelled"
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        return verify_candidates(candidates, self._texts, self._census, self.similarity)


def _text_key() -> Column:
    return xxhash64(whole_text())
