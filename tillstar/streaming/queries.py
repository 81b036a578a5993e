"""Streaming jobs exposed as queries over a data folder.

Each query runs its job over the folder's topic, from the earliest message to the latest. Checkpoints and tables are
written to scratch space, so the data folder is not modified.
"""

from pyspark.sql import DataFrame, SparkSession
from tillstar.plans.staging import STAGING_SCHEMA
from tillstar.runtime.scratch import materialize, create_scratch_folder
from tillstar.schema import (
    CUSTOMER,
    DIMENSIONS,
    KEY_MAPS,
    PRODUCT,
    SELLER,
    STORE,
    SUPPLIER,
    Dimension,
)
from tillstar.sources import feeds
from tillstar.sources.landing import unpack_files
from tillstar.sources.tables import read_or_empty
from tillstar.sources.topic import FolderTopic
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import (
    csv_intake,
    messages,
    publisher,
    repair,
    reports,
    stream_run,
)
from tillstar.streaming.job import TopicConsumer
from tillstar.streaming.redeliveries import RedeliveryFilter


def messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into fifty string fields and flag whether its payload is a JSON object."""
    return messages.decode(feeds.sale_messages(spark, data_dir)).drop(
        "sent_at", "payload"
    )


def messages_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the well-formed messages as a trimmed, typed table and return it."""
    return materialize(
        messages.typed_messages(feeds.sale_messages(spark, data_dir)), "typed-messages"
    )


def csv_publish_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV files and return each message with its null field count and selected decoded fields."""
    topic = _create_scratch_topic(spark)
    publisher.publish_files(feeds.restore_landing_folder(spark, data_dir), topic)
    output_fields = ("customer_email", "product_description", "sale_date")
    decoded = messages.decode(
        topic.read(publisher.PUBLISHED_MESSAGES_SCHEMA), output_fields
    )
    return decoded.selectExpr(
        "file_name", "record_no", "seq", "payload", "null_fields", "id", *output_fields
    )


def stream_csv_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files in two groups, restarting the stream in between, and return a per-file staging summary."""
    root = create_scratch_folder(spark, "intake")
    files = feeds.csv_files(spark, data_dir)
    for file_filter in ("hash(file_name) < 0", "hash(file_name) >= 0"):
        landing = unpack_files(files.where(file_filter), f"{root}/landing")
        csv_intake.watch_landing(landing, f"{root}/staging", f"{root}/checkpoint")
    return csv_intake.summarize_staged_files(
        read_or_empty(spark, STAGING_SCHEMA, f"{root}/staging")
    )


def csv_to_star_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV files, stream them into an empty star schema and return a monthly summary of the facts."""
    root = create_scratch_folder(spark, "warehouse")
    stream_run.run_streaming_pipeline(
        feeds.restore_landing_folder(spark, data_dir),
        _create_scratch_topic(spark),
        root,
    )
    return stream_run.summarize_months(Warehouse(spark, root, absent_is_empty=True))


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that cannot be loaded, with their rejection reasons."""
    job = reports.RejectLog(
        feeds.message_topic(spark, data_dir), create_scratch_folder(spark, "rejects")
    )
    job.run()
    return job.table.read()


def stream_reject_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return the rejects whose missing release date can be filled from the product dimension."""
    return repair.repair_rejects(
        stream_rejects(spark, data_dir), Warehouse(spark, data_dir).dimension(PRODUCT)
    )


def stream_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts by day and outcome."""
    report = reports.DailyOutcomes(
        feeds.message_topic(spark, data_dir), create_scratch_folder(spark, "report")
    )
    report.run()
    return report.read()


def stream_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and units sold across stored facts and streamed sales."""
    report = reports.MonthlyRevenue(
        feeds.message_topic(spark, data_dir),
        create_scratch_folder(spark, "report"),
        data_dir,
    )
    report.run()
    return report.read()


def stream_store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed revenue by day and store, using the existing store dimension."""
    report = reports.StoreDailyRevenue(
        feeds.message_topic(spark, data_dir),
        create_scratch_folder(spark, "report"),
        data_dir,
    )
    report.run()
    return report.read()


def stream_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic by payload and return each duplicate with its original's `seq` and its delay."""
    job = RedeliveryFilter(
        feeds.message_topic(spark, data_dir), create_scratch_folder(spark, "deliveries")
    )
    job.run()
    return job.redeliveries()


def _create_scratch_topic(spark: SparkSession) -> FolderTopic:
    return FolderTopic(spark, create_scratch_folder(spark, "topic"))
