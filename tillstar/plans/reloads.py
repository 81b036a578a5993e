"""Deduplicate facts that were loaded more than once.

Facts are duplicates if they have a `source_id` and match on every fact column except `sale_id`. Without a
`source_id`, identical rows may be distinct sales, so they are always kept.
"""

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.runtime.scratch import materialize
from tillstar.schema import FACT_LINEAGE_SCHEMA, FACTS_SCHEMA, FACTS_WITH_LINEAGE_SCHEMA
from tillstar.sources.tables import read_table, write_table

# `copies` is the size of the fact's duplicate group, including the retained row.
DEDUPLICATED_FACTS_SCHEMA = {**FACTS_WITH_LINEAGE_SCHEMA, "copies": "bigint"}

_DEDUP_COLUMNS = [name for name in FACTS_SCHEMA if name != "sale_id"]
# Using a struct as the join key makes the comparison null-safe.
_SALE_STRUCT = f"struct({', '.join(_DEDUP_COLUMNS)}) AS sale"


def remove_reloads(facts_with_lineage: DataFrame, target_path: str) -> int:
    """Write deduplicated facts to a new table, keeping the lowest `sale_id` per group; return the row count."""
    grouped = facts_with_lineage.groupBy(
        *_DEDUP_COLUMNS,
        *named_columns(unmatchable="IF(source_id IS NULL, sale_id, NULL)"),
    )
    first_row_aggs = named_columns(
        sale_id="min(sale_id)",
        **{name: f"min_by({name}, sale_id)" for name in FACT_LINEAGE_SCHEMA},
    )
    deduplicated = grouped.agg(*first_row_aggs, *named_columns(copies="count(*)"))
    return write_table(
        deduplicated.select(*DEDUPLICATED_FACTS_SCHEMA), target_path, "errorifexists"
    )


def find_removed_duplicates(facts: DataFrame, target_path: str) -> DataFrame:
    """Return the facts that `remove_reloads` omitted from `target_path`, each with its group's `kept_sale_id`."""
    deduplicated = read_table(
        facts.sparkSession, DEDUPLICATED_FACTS_SCHEMA, target_path
    )
    duplicate_groups = materialize(
        deduplicated.where("copies > 1").selectExpr(
            "sale_id AS kept_sale_id", _SALE_STRUCT
        ),
        "reloads",
    )
    candidates = facts.where("source_id IS NOT NULL").selectExpr(
        "sale_id", _SALE_STRUCT
    )
    return (
        join_lookups(
            candidates, Lookup(duplicate_groups, ["sale"]), spread_by="sale_id"
        )
        .where("sale_id > kept_sale_id")
        .select("sale_id", "kept_sale_id", "sale.sale_date", "sale.sale_total_price")
    )
