"""Load, maintain and report on the sales warehouse. Every load is safe to rerun after a failure."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.dates import Month
from tillstar.marts import export, reconcile, refresh
from tillstar.marts.catalog import MARTS
from tillstar.plans import (
    backfill,
    batch_run,
    compaction,
    database_sync,
    dimensions,
    facts,
    flatten,
    key_map,
    reloads,
    strict_star,
)
from tillstar.plans import staging as staging_table
from tillstar.quality import chains, integrity, quarantine
from tillstar.query_index import all_queries
from tillstar.schema import FACTS_SCHEMA
from tillstar.sources.database import Database
from tillstar.sources.database_star import DatabaseStar
from tillstar.sources.landing import LandingFolder
from tillstar.sources.tables import TableFolder, TableStore, read_table, write_table
from tillstar.sources.topic import FolderTopic, KafkaTopic, Topic
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import (
    csv_intake,
    drill,
    metrics,
    publisher,
    repair,
    reports,
    stream_run,
)
from tillstar.streaming.attribute_changes import AuditedDimensionStream
from tillstar.streaming.database_upsert import DatabaseStream
from tillstar.streaming.redeliveries import RedeliveryFilter
from tillstar.streaming.star import StarStream

MAX_DISPLAY_ROWS = 50


def _month(text: str) -> Month:
    if text == "undated":
        return None
    year, month = text.split("-")
    return int(year), int(month)


# Shared option definitions. A command's parameters select its options; those without a default are required.
OPTIONS = {
    "landing": {"help": "folder of the tills' CSV files"},
    "staging": {"help": "path of the staging table"},
    "warehouse": {"help": "root folder of the star"},
    "streamed": {"help": "root folder of the star that the stream has loaded"},
    "marts": {"help": "folder or JDBC URL of the published marts"},
    "target": {"help": "where the result is written"},
    "topic": {
        "help": "folder of messages, or kafka://<servers>/<topic>[?kafka.group.id=<group>&...]"
    },
    "outbox": {"help": "folder of published messages"},
    "kafka": {
        "help": "kafka://<servers>/<topic>; further options are the settings spark.tillstar.topic.*"
    },
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "every": {
        "help": "keep running and look for new data this often, such as '30 seconds'"
    },
    "overwrite": {
        "action": "store_true",
        "help": "replace the table instead of adding to it",
    },
    "mode": {
        "choices": ("append", "overwrite"),
        "help": "add to the tables or replace them",
    },
    "measure_backlog": {
        "action": "store_true",
        "help": "record with each batch how many messages are waiting",
    },
    "url": {
        "help": "JDBC URL; user and password come from the settings spark.tillstar.database.*"
    },
    "table": {"help": "name of the table in the database"},
    "prefix": {"help": "put before each table name in the database, such as 'sales.'"},
    "sales": {"help": "path of a table of sales: the facts, or one staged load"},
    "load_id": {"help": "name of the load; a load that is applied again counts once"},
    "months": {
        "nargs": "+",
        "type": _month,
        "help": "only these months, as YYYY-MM or 'undated'",
    },
    "mart": {"choices": tuple(MARTS), "metavar": "MART", "help": "one of: %(choices)s"},
    "name": {"help": "name of the query; see list-queries"},
    "data_dir": {"help": "folder that holds the star and the feeds as <table>.parquet"},
}

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function taking (spark, options...) as a CLI command, using its docstring as the help text."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def load_staging(spark, landing, staging, overwrite=False):
    """Load new sales files into the typed staging table."""
    return {
        "staging": staging_table.load_staging(
            LandingFolder(spark, landing), staging, overwrite
        )
    }


@command
def load_dimensions(spark, staging, warehouse):
    """Insert new members from pending staging loads into the five dimensions."""
    table = staging_table.StagingTable(spark, staging)
    audits = batch_run.process_pending_loads(
        "dimensions", dimensions.load_dimensions_audited, table, warehouse
    )
    return {name: asdict(audit) for name, audit in audits.items()}


@command
def load_facts(spark, staging, warehouse):
    """Append staged sales that are not yet in the fact table."""
    table = staging_table.StagingTable(spark, staging)
    return {
        "fact_sales": batch_run.process_pending_loads(
            "facts", facts.load_facts, table, warehouse
        )
    }


@command
def export_marts(spark, warehouse, marts, mode="append"):
    """Publish the twenty marts."""
    return export.export_marts(
        Warehouse(spark, warehouse), _open_table_store(spark, marts), mode
    )


@command
def run_batch(spark, staging, warehouse, marts, landing=None):
    """Load staging, dimensions and facts, then overwrite the marts."""
    return batch_run.run_batch(
        landing and LandingFolder(spark, landing),
        staging,
        warehouse,
        _open_table_store(spark, marts),
    )


@command
def build_strict_star(spark, staging, warehouse):
    """Build and validate a new star schema from the staging table, without default key values."""
    return strict_star.build_strict_star(
        staging_table.read_staging(spark, staging), warehouse
    )


@command
def watch_landing(spark, landing, staging, checkpoint, every=None):
    """Load sales files into staging as they arrive."""
    csv_intake.watch_landing(LandingFolder(spark, landing), staging, checkpoint, every)


@command
def publish(spark, landing, outbox):
    """Publish new CSV records as JSON messages."""
    return publisher.publish_files(
        LandingFolder(spark, landing), FolderTopic(spark, outbox)
    )


@command
def relay(spark, outbox, kafka, checkpoint, every=None):
    """Forward published messages to Kafka."""
    publisher.relay_to_kafka(
        FolderTopic(spark, outbox), KafkaTopic.at(spark, kafka), checkpoint, every
    )


@command
def stream_star(spark, topic, warehouse, every=None, measure_backlog=False):
    """Upsert the dimensions and append the facts from a topic."""
    StarStream(
        _open_topic(spark, topic), warehouse, measure_backlog=measure_backlog
    ).run(every)


@command
def stream_dimensions(spark, topic, warehouse, every=None):
    """Upsert only the dimensions from a topic, and list every attribute change."""
    job = AuditedDimensionStream(_open_topic(spark, topic), warehouse)
    job.run(every)
    return job.changes.read()


@command
def stream_database(spark, topic, url, checkpoint, prefix="", every=None):
    """Upsert dimensions and insert facts from a topic into a database star schema."""
    DatabaseStream(
        _open_topic(spark, topic), _open_database_star(spark, url, prefix), checkpoint
    ).run(every)


@command
def run_stream(spark, landing, outbox, warehouse):
    """Publish new CSV records, then stream them into the star schema."""
    stream_run.run_streaming_pipeline(
        LandingFolder(spark, landing), FolderTopic(spark, outbox), warehouse
    )


@command
def repair_rejects(spark, outbox, warehouse):
    """Republish rejected messages whose release date can be filled from the product dimension."""
    return {
        "messages": repair.resend_repairs(
            FolderTopic(spark, outbox), Warehouse(spark, warehouse)
        )
    }


@command
def show_batches(spark, warehouse):
    """Show the outcomes, throughput and lag of the latest streaming micro-batches."""
    return (
        metrics.metrics_table(Warehouse(spark, warehouse).stream)
        .read()
        .orderBy("batch_id", ascending=False)
    )


@command
def rehearse_crash(spark, outbox, target):
    """Test crash recovery by loading published messages into a new star schema; fail on key violations."""
    drill.rehearse_crash(FolderTopic(spark, outbox).read(), f"{target}/topic", target)
    integrity.verify_star(Warehouse(spark, target))


@command
def stream_outcomes(spark, topic, target, every=None):
    """Maintain message counts by day and outcome."""
    return _run_report(reports.DailyOutcomes(_open_topic(spark, topic), target), every)


@command
def stream_monthly(spark, topic, warehouse, target, every=None):
    """Maintain monthly revenue across stored facts and streamed sales."""
    return _run_report(
        reports.MonthlyRevenue(_open_topic(spark, topic), target, warehouse), every
    )


@command
def stream_store_days(spark, topic, warehouse, target, every=None):
    """Maintain daily revenue per store from streamed sales."""
    return _run_report(
        reports.StoreDailyRevenue(_open_topic(spark, topic), target, warehouse), every
    )


@command
def filter_redeliveries(spark, topic, target, every=None):
    """Split a topic's messages into first deliveries and redeliveries."""
    job = RedeliveryFilter(_open_topic(spark, topic), target)
    job.run(every)
    return job.redeliveries()


@command
def show_mart(spark, warehouse, mart, months=None):
    """Compute one mart and show its first rows."""
    return MARTS[mart].in_reading_order(Warehouse(spark, warehouse, months=months))


@command
def reconcile_marts(spark, warehouse, marts):
    """Reconcile the published product marts with the star schema."""
    return reconcile.reconcile(
        Warehouse(spark, warehouse), _open_table_store(spark, marts)
    )


@command
def reconcile_chains(spark, warehouse, streamed, outbox, target):
    """Write the sales that differ between the batch and streaming warehouses."""
    mismatches = chains.reconcile_batch_and_stream(
        Warehouse(spark, warehouse),
        Warehouse(spark, streamed),
        FolderTopic(spark, outbox),
    )
    return {"findings": write_table(mismatches, target, "errorifexists")}


@command
def refresh_marts(spark, sales, load_id, target):
    """Incrementally refresh the monthly marts with one load of sales."""
    folder = TableFolder(spark, target)
    refresh.refresh_monthly_marts(
        folder, read_table(spark, FACTS_SCHEMA, sales), load_id
    )
    return refresh.read_refreshed_months(folder, load_id).where("added_rows > 0")


@command
def verify_star(spark, warehouse):
    """Validate the star schema's primary, unique and foreign keys; fail on any violation."""
    integrity.verify_star(Warehouse(spark, warehouse))


@command
def quarantine_staging(spark, staging, target):
    """Split staging into a clean table and a quarantine table."""
    return quarantine.split_staging(
        staging_table.read_staging(spark, staging), TableFolder(spark, target)
    )


@command
def map_keys(spark, staging, target):
    """Extend the mapping from natural keys to surrogate keys."""
    return key_map.extend_key_map(
        staging_table.read_staging(spark, staging), TableFolder(spark, target)
    )


@command
def compact_facts(spark, warehouse, target, months=None):
    """Compact the facts into a separate table partitioned by sale month."""
    return {
        "rows": compaction.compact_facts(
            Warehouse(spark, warehouse).traced_facts(), target, months
        )
    }


@command
def compact_star(spark, warehouse):
    """Compact the facts by month within the warehouse; all subsequent reports read the compacted table."""
    path = compaction.compact_warehouse(Warehouse(spark, warehouse))
    return compaction.summarize_partitions(compaction.read_compacted(spark, path))


@command
def backfill_facts(spark, staging, warehouse, target):
    """Write the facts to a new table, backfilling foreign keys for late-arriving dimension members."""
    return backfill.backfill_ids(
        Warehouse(spark, warehouse), staging_table.read_staging(spark, staging), target
    )


@command
def remove_reloads(spark, warehouse, target):
    """Write the facts to a new table, removing duplicates caused by reloads."""
    return {
        "rows": reloads.remove_reloads(
            Warehouse(spark, warehouse).traced_facts(), target
        )
    }


@command
def flatten_star(spark, warehouse, target, mode="overwrite"):
    """Write a denormalized table with one row per sale."""
    return {
        "rows": write_table(
            flatten.wide_sales(Warehouse(spark, warehouse)), target, mode
        )
    }


@command
def import_staging(spark, url, table, staging):
    """Copy a flat sales table from a database into a new staging table."""
    return {
        "staging": database_sync.import_staging(
            Database.from_settings(spark, url), table, staging
        )
    }


@command
def import_star(spark, url, warehouse, prefix=""):
    """Copy a star schema from a database into a new warehouse."""
    return database_sync.import_star(
        Database.from_settings(spark, url), warehouse, prefix
    )


@command
def export_star(spark, warehouse, target, overwrite=False):
    """Export the current star schema tables, including streamed changes, to a folder or a JDBC URL."""
    return Warehouse(spark, warehouse).copy_to(
        _open_table_store(spark, target), "overwrite" if overwrite else "errorifexists"
    )


@command
def create_database_star(spark, warehouse, url, prefix=""):
    """Copy the star schema into new database tables with primary and unique keys, for batch and streaming loads."""
    return _open_database_star(spark, url, prefix).fill_from(
        Warehouse(spark, warehouse)
    )


@command
def load_database_star(spark, url, table, prefix=""):
    """Load a database staging table into the star schema in the same database."""
    return database_sync.load_database_star(
        _open_database_star(spark, url, prefix), table
    )


@command
def list_queries(spark):
    """List the queries that can be run against a data folder."""
    return {name: inspect.getdoc(function) for name, function in all_queries().items()}


@command
def query(spark, name, data_dir, target=None):
    """Run a query against a data folder; show its first rows, or write the full result to a new table."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(f"unknown query {name!r}; see list-queries")
    result = queries[name](spark, data_dir)
    return (
        result
        if target is None
        else {"rows": write_table(result, target, "errorifexists")}
    )


def _open_table_store(spark: SparkSession, location: str) -> TableStore:
    return (
        Database.from_settings(spark, location)
        if location.startswith("jdbc:")
        else TableFolder(spark, location)
    )


def _open_database_star(spark: SparkSession, url: str, prefix: str) -> DatabaseStar:
    return DatabaseStar(Database.from_settings(spark, url), prefix)


def _open_topic(spark: SparkSession, location: str) -> Topic:
    return (
        KafkaTopic.at(spark, location)
        if location.startswith("kafka://")
        else FolderTopic(spark, location)
    )


def _run_report(report: reports.LiveReport, every: str | None) -> DataFrame:
    report.run(every)
    return report.read()


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result. The Spark master and configuration come from `spark-submit`."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tillstar {name}").getOrCreate()

    result = COMMANDS[name](spark, **options)
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif result is not None:
        print(json.dumps(result, indent=2))
