"""End-to-end streaming pipeline from CSV files to the star schema, with run summaries."""

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.functions.dates import sale_month
from tillstar.functions.measures import sale_totals
from tillstar.operators.frames import labelled, union_all
from tillstar.schema import DIMENSIONS, FACT_TABLE
from tillstar.sources.landing import LandingFolder
from tillstar.sources.topic import FolderTopic
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.publisher import publish_files
from tillstar.streaming.star import StarStream


def run_streaming_pipeline(
    landing: LandingFolder, topic: FolderTopic, warehouse_root: str
) -> None:
    """Publish the new CSV records, then load the topic's new messages. Safe to rerun after a failure."""
    publish_files(landing, topic)
    StarStream(topic, warehouse_root).run()


def summarize_months(warehouse: Warehouse) -> DataFrame:
    """Return the fact table's totals and distinct customer and store counts by sale month."""
    distinct_counts = named_columns(
        customers="count(DISTINCT customer_id)", stores="count(DISTINCT store_id)"
    )
    return (
        warehouse.facts().groupBy(*sale_month()).agg(*sale_totals(), *distinct_counts)
    )


def count_table_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Count inserts and updates per table by comparing `before` with `after`, a copy updated by the stream.

    The stream never deletes, so the row count increase equals the inserts, and all other written rows are updates.
    """
    tables = {
        dimension.table: (
            before.dimension(dimension),
            after.traced_dimension(dimension),
            "last_seq",
        )
        for dimension in DIMENSIONS
    }
    tables[FACT_TABLE] = (before.facts(), after.traced_facts(), "seq")
    counts = []
    for table, (before_df, after_df, seq_column) in tables.items():
        combined = after_df.selectExpr("true AS new", f"{seq_column} AS message").union(
            before_df.selectExpr("false", "NULL")
        )
        count_exprs = (
            "count_if(NOT new) AS rows_before",
            "count_if(new) AS rows_after",
            "count(message) AS written",
        )
        counts.append(labelled(combined.selectExpr(*count_exprs), table_name=table))
    return union_all(counts).selectExpr(
        "table_name",
        "rows_before",
        "rows_after - rows_before AS rows_inserted",
        "written - (rows_after - rows_before) AS rows_updated",
        "rows_after",
    )
