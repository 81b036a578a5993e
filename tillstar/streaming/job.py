"""Checkpointed query runner and base consumer class shared by the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillstar.runtime.scratch import scratch_scope
from tillstar.sources.stream_folder import AppendOnlyTable, StreamFolder
from tillstar.sources.topic import Topic

# Retain folders superseded by compaction for this many batches so that in-flight reads can finish.
GRACE_BATCHES = 64


def run_stream(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> None:
    """Run a streaming query from its checkpoint and block until it terminates.

    By default, process all available data and return. If `every` is an interval such as "30 seconds",
    trigger at that interval until the query is stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class TopicConsumer(ABC):
    """Base class for topic consumers that store their checkpoint and tables in `folder`."""

    def __init__(self, topic: Topic, folder: StreamFolder):
        self.spark = topic.spark
        self.topic = topic
        self.folder = folder

    def run(self, every: str | None = None) -> None:
        """Consume all available messages, or keep consuming if `every` is an interval such as "30 seconds"."""
        first_batch_id = self.folder.last_batch() + 1

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply_batch(batch, batch_id)
            for table in self.tables():
                table.retire(range(first_batch_id, batch_id - GRACE_BATCHES))

        run_stream(
            self.topic.read_stream().writeStream.foreachBatch(process_batch),
            self.folder.checkpoint,
            every,
        )

    @abstractmethod
    def tables(self) -> list[AppendOnlyTable]:
        """Return the tables that every batch writes to."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. It is replayed after a crash, so it must depend only on state from earlier batches."""
