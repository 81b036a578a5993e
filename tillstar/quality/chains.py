"""Reconcile the star schemas built by the batch and streaming pipelines, record by record.

The pipelines use different rules to trim text, parse dates and reject records, so the same files can produce
different results.
"""

from pyspark.sql import DataFrame

from tillstar.plans.flatten import with_attributes
from tillstar.schema import KEY_FIELDS
from tillstar.sources.topic import FolderTopic
from tillstar.sources.warehouse import Warehouse

COMPARED_COLUMNS = ("sale_date", *KEY_FIELDS)

_RECORD_KEY_SCHEMA = {"file_name": "string", "record_no": "bigint"}


def reconcile_batch_and_stream(
    batch_warehouse: Warehouse, stream_warehouse: Warehouse, topic: FolderTopic
) -> DataFrame:
    """Return the mismatches between the warehouses for each source record; `topic` is the stream's input topic.

    `finding` is "only_batch" or "only_stream" if only one warehouse has a fact for the record. Otherwise it names
    the date or natural key column that differs, with its `batch_value` and `stream_value`. Comparisons are null-safe.
    """
    values_expr = "array({})".format(
        ", ".join(f"string({name})" for name in COMPARED_COLUMNS)
    )
    batch_facts = with_attributes(batch_warehouse, KEY_FIELDS).where(
        "file_name IS NOT NULL"
    )
    lineage = topic.read({"seq": "bigint", **_RECORD_KEY_SCHEMA}).where(
        "file_name IS NOT NULL"
    )
    stream_facts = (
        with_attributes(stream_warehouse, KEY_FIELDS)
        .drop(*_RECORD_KEY_SCHEMA)
        .join(lineage, "seq")
    )
    diff_exprs = ", ".join(
        f"IF(batch[{i}] <=> stream[{i}], NULL, ('{name}', batch[{i}], stream[{i}]))"
        for i, name in enumerate(COMPARED_COLUMNS)
    )
    unmatched_expr = (
        "array((IF(stream IS NULL, 'only_batch', 'only_stream'), NULL, NULL))"
    )
    findings_expr = (
        f"IF(batch IS NULL OR stream IS NULL, {unmatched_expr}, array({diff_exprs}))"
    )
    return (
        batch_facts.selectExpr(*_RECORD_KEY_SCHEMA, f"{values_expr} AS batch")
        .join(
            stream_facts.selectExpr(*_RECORD_KEY_SCHEMA, f"{values_expr} AS stream"),
            list(_RECORD_KEY_SCHEMA),
            "full",
        )
        .selectExpr(
            *_RECORD_KEY_SCHEMA,
            f"inline({findings_expr}) AS (finding, batch_value, stream_value)",
        )
        .where("finding IS NOT NULL")
    )
