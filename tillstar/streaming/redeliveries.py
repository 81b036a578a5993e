"""Deduplicate messages redelivered by an at-least-once producer."""

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.operators.lookup import Lookup, join_lookups, narrow_to
from tillstar.schema import MESSAGES_SCHEMA
from tillstar.sources.stream_folder import AppendOnlyTable, StreamFolder
from tillstar.sources.topic import Topic
from tillstar.streaming.job import TopicConsumer

_DELIVERY_SCHEMA = {"digest": "binary", "seq": "bigint", "sent_at": "timestamp"}


class RedeliveryFilter(TopicConsumer):
    """Splits a topic's messages into originals and duplicates, stored under `path`.

    Payloads are compared by SHA-256 digest over an unbounded deduplication window; null payloads are never
    duplicates. The original is the message with the lowest `seq`. If it arrives late, it supersedes the message
    previously treated as the original.
    """

    def __init__(self, topic: Topic, path: str):
        super().__init__(topic, StreamFolder(topic.spark, path))
        self._passed = AppendOnlyTable(
            self.folder, "passed", {**_DELIVERY_SCHEMA, "payload": "string"}
        )
        self._repeats = AppendOnlyTable(self.folder, "repeats", _DELIVERY_SCHEMA)

    def tables(self) -> list[AppendOnlyTable]:
        return [self._passed, self._repeats]

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.selectExpr("*", "unhex(sha2(payload, 256)) AS digest").persist()
        try:
            incoming = batch.where("digest IS NOT NULL").select(*_DELIVERY_SCHEMA)
            existing = narrow_to(
                self._passed.read(batch_id - 1), incoming, ["digest"], batch.count()
            )
            candidates = _first_deliveries(existing).unionByName(incoming)
            self._repeats.write(
                candidates.join(_first_deliveries(candidates), "seq", "anti"), batch_id
            )
            self._passed.write(
                batch.join(self._repeats.read_batch(batch_id), "seq", "anti"), batch_id
            )
        finally:
            batch.unpersist()

    def originals(self) -> DataFrame:
        """Return the topic's deduplicated messages."""
        last_batch_id = self.folder.last_batch()
        return (
            self._passed.read(last_batch_id)
            .join(self._repeats.read(last_batch_id), "seq", "anti")
            .select(*MESSAGES_SCHEMA)
        )

    def redeliveries(self) -> DataFrame:
        """Return each duplicate with its original's `seq` and the delay between their send times in whole milliseconds."""
        last_batch_id = self.folder.last_batch()
        originals = _first_deliveries(self._passed.read(last_batch_id)).toDF(
            "digest", "original_seq", "original_sent_at"
        )
        return join_lookups(
            self._repeats.read(last_batch_id),
            Lookup(originals, ["digest"]),
            spread_by="seq",
        ).selectExpr(
            "seq",
            "original_seq",
            "(unix_micros(sent_at) - unix_micros(original_sent_at)) div 1000 AS delay_ms",
        )


def _first_deliveries(deliveries: DataFrame) -> DataFrame:
    with_digest = deliveries.where("digest IS NOT NULL")
    return with_digest.groupBy("digest").agg(
        *named_columns(seq="min(seq)", sent_at="min_by(sent_at, seq)")
    )
