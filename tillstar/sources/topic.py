"""Sale message topics, each read as a stream of `seq`, `sent_at`, `payload` and `precedence`.

`seq` is unique. Messages are ordered by `precedence` (higher is later), falling back to `seq` when it is null, as
it is for regular messages in a folder topic. Consumers produce the same result regardless of the order in which
messages arrive.
"""

import posixpath
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.streaming import DataStreamWriter

from tillstar.operators.spreading import is_underpartitioned, repartition_across_cores
from tillstar.runtime import storage
from tillstar.runtime.session import cores, get_settings_with_prefix
from tillstar.schema import MESSAGES_SCHEMA, Columns, to_ddl
from tillstar.sources.tables import (
    UNLIMITED_FILE_AGE_OPTIONS,
    STRICT_READ_OPTIONS,
    read_or_empty,
    write_table,
)

BATCH_BYTES_PER_CORE = 64 << 20
MAX_KAFKA_PARTITIONS = 1 << 16
KAFKA_SETTING_PREFIX = "spark.tillstar.topic."
PRECEDENCE_HEADER = "precedence"


class Topic(Protocol):
    """The topic interface used by consumers."""

    spark: SparkSession

    def read_stream(self) -> DataFrame:
        """Stream messages in bounded micro-batches, starting from the earliest."""

    def count_after(self, seq: int) -> int | None:
        """Return the current number of messages after `seq`, or None if the topic cannot report it."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet table, either a folder or a single file.

    Micro-batches are limited to `BATCH_BYTES_PER_CORE` per cluster core, or to `max_files_per_batch` files if set.
    """

    spark: SparkSession
    path: str
    max_files_per_batch: int | None = None

    def send(self, messages: DataFrame) -> int:
        """Append messages, which may have extra columns, and return the number written."""
        return write_table(messages, self.path, "append")

    def read(self, columns: Columns = MESSAGES_SCHEMA) -> DataFrame:
        """Read all messages sent so far."""
        return read_or_empty(self.spark, columns, self.path)

    def read_stream(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            storage.make_folder(self.spark, self.path)
        schema = to_ddl({**MESSAGES_SCHEMA, "precedence": "bigint"})
        reader = self.spark.readStream.schema(schema).options(
            **STRICT_READ_OPTIONS, **UNLIMITED_FILE_AGE_OPTIONS
        )
        if self.max_files_per_batch is None:
            reader = reader.option(
                "maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores(self.spark)
            )
        else:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        # Spark can stream from a single file only if the path is a glob.
        parent, name = posixpath.split(self.path.rstrip("/"))
        stream = reader.parquet(posixpath.join(parent, f"{{{name}}}"))
        return (
            repartition_across_cores(stream, "seq")
            if is_underpartitioned(self.read())
            else stream
        )

    def count_after(self, seq: int) -> int:
        return self.read().where(f"seq > {seq}").count()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's `spark-sql-kafka-0-10` connector, which receives `options`."""

    spark: SparkSession
    servers: str
    name: str
    max_messages_per_batch: int = 2_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, address: str) -> "KafkaTopic":
        """Build a `KafkaTopic` from `kafka://<host:port>[,<host:port>...]/<name>[?<option>=<value>&...]`.

        Options such as `kafka.group.id` can also be session settings prefixed with `spark.tillstar.topic.`, which
        keeps credentials off the command line.
        """
        address_match = re.fullmatch(r"kafka://([^/]+)/([^/?]+)(?:\?(.*))?", address)
        if address_match is None:
            raise ValueError(
                "expected an address of the form kafka://<servers>/<topic>"
            )
        servers, name, query = address_match.groups("")
        return cls(
            spark,
            servers,
            name,
            options=get_settings_with_prefix(spark, KAFKA_SETTING_PREFIX)
            | dict(parse_qsl(query)),
        )

    def reader_options(self) -> dict:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": True,
            "maxOffsetsPerTrigger": self.max_messages_per_batch,
            # Split a hot partition's offset range across multiple tasks.
            "minPartitions": cores(self.spark),
            **self.options,
        }

    def writer_options(self) -> dict:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def read_stream(self) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.reader_options())
            .load()
        )

    def count_after(self, seq: int) -> None:
        """Return None. Spark already reports Kafka lag as `maxOffsetsBehindLatest` in the query progress."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer for Kafka records with at-least-once delivery."""
        return records.writeStream.format("kafka").options(**self.writer_options())


def with_precedence(messages: DataFrame) -> DataFrame:
    """Default `precedence` to `seq` where it is null or missing."""
    precedence_columns = ["precedence"] if "precedence" in messages.columns else []
    return messages.withColumn("precedence", coalesce(*precedence_columns, "seq"))


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. A header stores their order, so they can spread evenly across partitions."""
    headers_expr = f"array(struct('{PRECEDENCE_HEADER}' AS key, binary(string(precedence)) AS value)) AS headers"
    return with_precedence(messages).selectExpr(
        "string(seq) AS key", "payload AS value", headers_expr
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. `seq` derives from the offset, so it orders them only within a partition.

    `precedence` therefore comes from the header written by `to_kafka_records`, falling back to the record timestamp.
    The two are not comparable, so do not mix records with and without the header in one topic.
    """
    precedence_expr = "unix_micros(timestamp)"
    if "headers" in records.columns:
        header_expr = f"get(filter(headers, header -> header.key = '{PRECEDENCE_HEADER}'), 0).value"
        precedence_expr = (
            f"coalesce(try_cast(string({header_expr}) AS bigint), {precedence_expr})"
        )
    return records.selectExpr(
        f"offset * {MAX_KAFKA_PARTITIONS} + partition AS seq",
        "timestamp AS sent_at",
        "string(value) AS payload",
        f"{precedence_expr} AS precedence",
    )
