"""Reports maintained incrementally from a topic.

Each micro-batch adds its partial aggregates to a table. The table holds the state, so there is no watermark:
late-arriving messages always count toward their own day or month.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.functions.dates import sale_month, to_utc_date
from tillstar.functions.measures import money_sum, sale_totals
from tillstar.operators.dedup import first_per_key
from tillstar.schema import MEASURES, STORE, Columns
from tillstar.sources.stream_folder import AppendOnlyTable, UpsertTable, StreamFolder
from tillstar.sources.topic import Topic
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import messages
from tillstar.streaming.job import TopicConsumer
from tillstar.streaming.star import rejects_table


class LiveReport(TopicConsumer):
    """Base class for a report table stored under `path`. Subclasses define how to compute and merge batch aggregates."""

    columns: Columns
    # Sale record fields required by the report, in addition to the message's date and outcome.
    fields: tuple[str, ...] = ()
    # A report that grows only with the number of days or months is small enough to rewrite in full after every batch.
    snapshot_every: int | None = 1

    def __init__(self, topic: Topic, path: str):
        super().__init__(topic, StreamFolder(topic.spark, path))
        self.table = UpsertTable(
            self.folder, "report", self.columns, self.combine, self.snapshot_every
        )

    @abstractmethod
    def totals(self, classified: DataFrame) -> DataFrame:
        """Compute partial aggregates for one batch of classified messages."""

    @abstractmethod
    def combine(self, partial_totals: DataFrame) -> DataFrame:
        """Merge partial aggregates into a single report."""

    def tables(self) -> list[AppendOnlyTable]:
        return [self.table]

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(
            self.totals(messages.classify_messages(batch, self.fields)), batch_id
        )

    def read(self) -> DataFrame:
        """Return the report as of the last completed batch."""
        return self.table.read()


class DailyOutcomes(LiveReport):
    """Message count and `seq` range by UTC send date and outcome."""

    columns = {
        "sent_day": "date",
        "outcome": "string",
        "message_count": "bigint",
        "first_seq": "bigint",
        "last_seq": "bigint",
    }

    def totals(self, classified: DataFrame) -> DataFrame:
        return classified.groupBy(
            *named_columns(sent_day=to_utc_date("sent_at")), "outcome"
        ).agg(
            *named_columns(
                message_count="count(*)", first_seq="min(seq)", last_seq="max(seq)"
            )
        )

    def combine(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("sent_day", "outcome").agg(
            *named_columns(
                message_count="sum(message_count)",
                first_seq="min(first_seq)",
                last_seq="max(last_seq)",
            )
        )


class MonthlyRevenue(LiveReport):
    """Revenue and units by sale month, combining the warehouse's batch-loaded facts with the topic's sales."""

    columns = {
        "year": "int",
        "month": "int",
        "total_revenue": "double",
        "total_quantity": "bigint",
        "streamed_sales": "bigint",
    }
    fields = MEASURES

    def __init__(self, topic: Topic, path: str, warehouse_root: str):
        super().__init__(topic, path)
        self.warehouse_root = warehouse_root

    def run(self, every: str | None = None) -> None:
        # Exclude streamed facts to avoid double counting, since the report reads the topic from the beginning.
        batch_loaded_facts = (
            Warehouse(self.spark, self.warehouse_root)
            .traced_facts()
            .where("seq IS NULL")
        )
        self.table.start_from(
            batch_loaded_facts.groupBy(*sale_month()).agg(
                *sale_totals(), *named_columns(streamed_sales="0L")
            )
        )
        super().run(every)

    def totals(self, classified: DataFrame) -> DataFrame:
        monthly_totals = (
            messages.sales(classified).groupBy(*sale_month()).agg(*sale_totals())
        )
        return monthly_totals.withColumnRenamed("sale_count", "streamed_sales")

    def combine(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("year", "month").agg(
            *named_columns(
                total_revenue=money_sum("total_revenue"),
                total_quantity="sum(total_quantity)",
                streamed_sales="sum(streamed_sales)",
            )
        )


class StoreDailyRevenue(LiveReport):
    """Sales and revenue by UTC send date and store. Stores missing from the dimension are grouped under a null ID."""

    columns = {
        "sent_day": "date",
        "store_id": "bigint",
        "store_name": "string",
        "sale_count": "bigint",
        "total_revenue": "double",
        "last_seq": "bigint",
    }
    fields = (*STORE.key, *MEASURES)
    snapshot_every = None

    def __init__(self, topic: Topic, path: str, warehouse_root: str):
        super().__init__(topic, path)
        self.warehouse_root = warehouse_root

    def totals(self, classified: DataFrame) -> DataFrame:
        stores = Warehouse(self.spark, self.warehouse_root).dimension(STORE)
        stores = first_per_key(
            stores.select("store_id", "store_name", *STORE.key), STORE.key, "store_id"
        )
        # Aggregate before the dimension join so that a high-volume store contributes only one row per day.
        grouped_sales = messages.sales(classified).groupBy(
            *named_columns(sent_day=to_utc_date("sent_at")), *STORE.key
        )
        return grouped_sales.agg(
            *sale_totals(), *named_columns(last_seq="max(seq)")
        ).join(stores, list(STORE.key), "left")

    def combine(self, partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("sent_day", "store_id").agg(
            *named_columns(
                store_name="max_by(store_name, last_seq)",
                sale_count="sum(sale_count)",
                total_revenue=money_sum("total_revenue"),
                last_seq="max(last_seq)",
            )
        )

    def read(self) -> DataFrame:
        return super().read().drop("last_seq")


class RejectLog(TopicConsumer):
    """Writes a topic's rejected messages to a dead-letter table under `path`, without loading the accepted ones."""

    def __init__(self, topic: Topic, path: str):
        super().__init__(topic, StreamFolder(topic.spark, path))
        self.table = rejects_table(self.folder)

    def tables(self) -> list[AppendOnlyTable]:
        return [self.table]

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(
            messages.rejected(messages.classify_messages(batch, fields=())), batch_id
        )
