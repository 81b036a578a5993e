"""Backfill null foreign keys in facts with late-arriving dimension members."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tillstar.operators.frames import create_metrics_df
from tillstar.plans.dimensions import with_key_defaults
from tillstar.plans.facts import resolve_ids, with_origin
from tillstar.runtime.scratch import materialize
from tillstar.schema import DIMENSIONS, KEY_FIELDS, FACTS_WITH_LINEAGE_SCHEMA
from tillstar.sources.tables import read_table, write_table
from tillstar.sources.warehouse import Warehouse

BACKFILL_METRICS_SCHEMA = {
    "dimension": "string",
    "null_before": "bigint",
    "filled": "bigint",
    "null_after": "bigint",
}

_DIMENSION_ID_COLUMNS = [dimension.id for dimension in DIMENSIONS]
_IS_REPAIRABLE = "row_key IS NOT NULL AND ({})".format(
    " OR ".join(f"{name} IS NULL" for name in _DIMENSION_ID_COLUMNS)
)
# A fact references its staged row by lineage columns, or by row key alone if it was loaded without lineage.
_SOURCE_ROW_REF = "struct(file_name, coalesce(record_no, row_key) AS record_no, digest)"
_CANDIDATE_ROW_REFS = f"array({_SOURCE_ROW_REF}, struct(NULL AS file_name, row_key AS record_no, NULL AS digest))"


def backfill_ids(
    warehouse: Warehouse, staged: DataFrame, target_path: str
) -> DataFrame:
    """Retry the lookup of null dimension ids and write all facts to a new table.

    Natural keys come from the staged row that each fact references. Non-null ids never change, and only facts
    with a null id are joined. Returns per-dimension metrics matching `BACKFILL_METRICS_SCHEMA`.
    """
    facts = warehouse.traced_facts()
    natural_keys = with_key_defaults(with_origin(staged)).selectExpr(
        f"explode({_CANDIDATE_ROW_REFS}) AS staged_row", *KEY_FIELDS
    )
    incomplete = facts.where(_IS_REPAIRABLE).withColumnsRenamed(
        {name: f"stored_{name}" for name in _DIMENSION_ID_COLUMNS}
    )
    facts_with_keys = materialize(
        incomplete.join(natural_keys, expr(f"staged_row = {_SOURCE_ROW_REF}"), "left"),
        "incomplete-facts",
    )
    backfilled = resolve_ids(facts_with_keys, warehouse).withColumns(
        {name: coalesce(f"stored_{name}", name) for name in _DIMENSION_ID_COLUMNS}
    )

    unchanged = facts.where(f"NOT ({_IS_REPAIRABLE})")
    write_table(
        unchanged.unionByName(backfilled.select(*FACTS_WITH_LINEAGE_SCHEMA)),
        target_path,
        "errorifexists",
    )
    before = _count_null_ids(facts)
    after = _count_null_ids(
        read_table(warehouse.spark, FACTS_WITH_LINEAGE_SCHEMA, target_path)
    )
    metrics = [
        (name, before[name], before[name] - after[name], after[name]) for name in before
    ]
    return create_metrics_df(warehouse.spark, BACKFILL_METRICS_SCHEMA, metrics)


def _count_null_ids(facts: DataFrame) -> dict[str, int]:
    count_exprs = (
        f"count_if({dimension.id} IS NULL) AS {dimension.name}"
        for dimension in DIMENSIONS
    )
    return facts.selectExpr(*count_exprs).first().asDict()
