"""Repair and resend sale messages that were rejected for a missing product release date."""

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.functions.text import cleaned
from tillstar.operators.ids import assign_missing_ids
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.schema import PRODUCT
from tillstar.sources.topic import FolderTopic
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.messages import Outcome, classify_messages, decode
from tillstar.streaming.publisher import last_seq
from tillstar.streaming.star import rejects_table

_PARTIAL_PRODUCT_KEY = [name for name in PRODUCT.key if name != "product_release_date"]


def repair_rejects(rejects: DataFrame, products: DataFrame) -> DataFrame:
    """Return `seq`, `release_date` and the repaired `payload` for rejects with an unambiguous product match.

    A reject is repairable if its release date is missing, null or blank, and the stored products with the same name,
    category, brand, color and size share a single release date. An unparseable date is never replaced, since it may
    belong to another product. The date is appended as the last JSON field; the rest of the payload is unchanged.
    """
    date_bounds = named_columns(
        release_date="min(product_release_date)",
        last_release="max(product_release_date)",
    )
    unambiguous_products = (
        products.groupBy(*_PARTIAL_PRODUCT_KEY)
        .agg(*date_bounds)
        .where("release_date = last_release")
    )
    decoded = decode(
        rejects.where(f"reason = '{Outcome.NO_RELEASE_DATE}'"), ["product_release_date"]
    )
    undated = decoded.where(f"{cleaned('product_release_date')} IS NULL").select(
        "seq", "payload"
    )
    payload_suffix_expr = (
        """concat(', "product_release_date": "', release_date, '"}')"""
    )
    return (
        join_lookups(
            classify_messages(undated, _PARTIAL_PRODUCT_KEY),
            Lookup(unambiguous_products, _PARTIAL_PRODUCT_KEY),
            spread_by="seq",
        )
        .where("release_date IS NOT NULL")
        .selectExpr(
            "seq",
            "release_date",
            rf"regexp_replace(payload, r'[}}]\s*\z', {payload_suffix_expr}) AS payload",
        )
    )


def resend_repairs(topic: FolderTopic, warehouse: Warehouse) -> int:
    """Apply `repair_rejects` to the warehouse's rejects, send each to the topic only once, and return the count sent.

    The next streaming load consumes them. A repaired message gets a new `seq` and keeps the original as its
    `precedence`, so it does not overwrite dimension updates from later messages.
    """
    already_resent = topic.read({"precedence": "bigint", "repaired": "boolean"}).where(
        "repaired"
    )
    repaired = repair_rejects(
        rejects_table(warehouse.stream).read(warehouse.as_of_batch),
        warehouse.dimension(PRODUCT),
    )
    pending = repaired.selectExpr("seq AS precedence", "payload").join(
        already_resent, "precedence", "anti"
    )
    with_seq = assign_missing_ids(pending, "seq", ["precedence"], above=last_seq(topic))
    return topic.send(
        with_seq.selectExpr("*", "current_timestamp() AS sent_at", "true AS repaired")
    )
