"""Publish the landing folder's CSV records as JSON messages."""

import uuid

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.functions.text import null_if_blank
from tillstar.operators.ids import highest
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.operators.ordered import with_running_totals
from tillstar.runtime.scratch import materialize
from tillstar.schema import MESSAGES_SCHEMA, RAW_RECORD_SCHEMA
from tillstar.sources.landing import (
    ALL_CSV_GLOB,
    FILE_COUNT_AGGREGATES,
    FILE_LINEAGE_SCHEMA,
    FileProgress,
    LandingFolder,
)
from tillstar.sources.ledger import Ledger
from tillstar.sources.topic import FolderTopic, KafkaTopic, to_kafka_records
from tillstar.streaming.job import run_stream

# In addition to its payload, a published message carries its source record's lineage and null field count.
PUBLISHED_MESSAGES_SCHEMA = {
    **MESSAGES_SCHEMA,
    **FILE_LINEAGE_SCHEMA,
    "null_fields": "int",
}
# A file's messages are assigned sequence numbers starting at `seq_before` + 1.
_RESERVATIONS_SCHEMA = {
    "file_name": "string",
    "file_records": "bigint",
    "seq_before": "bigint",
}


def publish_files(landing: LandingFolder, topic: FolderTopic) -> DataFrame:
    """Publish all records not yet in the topic; return `file_name` and the number of `messages` sent per file.

    Each payload contains every raw field as an unmodified string, or null if blank. `seq` continues from the topic's
    last message, ordered by file name and then record order. Each file's sequence range is reserved before sending,
    so a rerun after a crash sends exactly the remaining records, with the same numbers as an uninterrupted run.
    """
    published = topic.read(PUBLISHED_MESSAGES_SCHEMA)
    run_id = uuid.uuid4().hex
    with landing.tuned_for_small_files():
        if published.isEmpty():
            batches = [landing.read(ALL_CSV_GLOB)]
        else:
            progress = FileProgress(
                published.groupBy("file_name").agg(
                    *named_columns(**FILE_COUNT_AGGREGATES)
                ),
                lambda: published,
            )
            batches = progress.missing_records(landing, ALL_CSV_GLOB)
        for records in batches:
            _reserve_seq_ranges(records, topic)
            topic.send(
                _encode_messages(records, topic).selectExpr(
                    *PUBLISHED_MESSAGES_SCHEMA, f"'{run_id}' AS run"
                )
            )
    run_messages = topic.read({"file_name": "string", "run": "string"}).where(
        f"run = '{run_id}'"
    )
    return run_messages.groupBy("file_name").agg(*named_columns(messages="count(*)"))


def last_seq(topic: FolderTopic) -> int:
    """Return the highest used or reserved sequence number."""
    reserved = _read_reservations(topic).selectExpr("seq_before + file_records AS seq")
    return highest(reserved.union(topic.read().select("seq")), "seq")


def relay_to_kafka(
    outbox: FolderTopic, kafka: KafkaTopic, checkpoint: str, every: str | None = None
) -> None:
    """Forward published messages to Kafka. Delivery is at-least-once, so a crash may cause duplicates."""
    run_stream(kafka.writer(to_kafka_records(outbox.read_stream())), checkpoint, every)


def _ledger(topic: FolderTopic) -> Ledger:
    return Ledger(topic.spark, f"{topic.path}/_reservations")


def _read_reservations(topic: FolderTopic) -> DataFrame:
    return _ledger(topic).read(_RESERVATIONS_SCHEMA, _ledger(topic).entries())


def _reserve_seq_ranges(records: DataFrame, topic: FolderTopic) -> None:
    new_files = (
        records.select("file_name", "file_records")
        .distinct()
        .join(_read_reservations(topic), "file_name", "anti")
    )
    running_totals = with_running_totals(
        materialize(new_files, "new-files"), ["file_name"], {"so_far": "file_records"}
    )
    seq_before_expr = f"{last_seq(topic)}L + so_far - file_records AS seq_before"
    _ledger(topic).add(
        uuid.uuid4().hex,
        running_totals.selectExpr("file_name", "file_records", seq_before_expr),
    )


def _encode_messages(records: DataFrame, topic: FolderTopic) -> DataFrame:
    """Serialize records to JSON and assign `seq` from each file's reserved range, without sorting."""
    fields = ", ".join(RAW_RECORD_SCHEMA)
    payloads = records.selectExpr(
        *FILE_LINEAGE_SCHEMA,
        *(f"{null_if_blank(name)} AS {name}" for name in RAW_RECORD_SCHEMA),
    ).selectExpr(
        *FILE_LINEAGE_SCHEMA,
        f"to_json(struct({fields}), map('ignoreNullFields', 'false')) AS payload",
        f"{len(RAW_RECORD_SCHEMA)} - size(array_compact(array({fields}))) AS null_fields",
    )
    with_offsets = join_lookups(
        payloads,
        Lookup(_read_reservations(topic).drop("file_records"), ["file_name"]),
        spread_by="record_no",
    )
    return with_offsets.selectExpr(
        "*", "seq_before + record_no AS seq", "current_timestamp() AS sent_at"
    )
