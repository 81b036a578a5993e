"""Split a CSV file into records in parallel, even when quoted fields contain line breaks.

The file is read as blocks of plain text lines. Each block counts its records for both possible initial quote states:
outside a quoted field (0) or inside one (1). The actual state is then resolved from one summary row per block.
"""

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.operators.ordered import with_running_totals
from tillstar.runtime.scratch import materialize
from tillstar.sources.csv_records import (
    ends_in_quotes,
    is_empty_line,
    is_standard_header,
    parse_header_layout,
)


def split_records_by_block(
    lines_df: DataFrame, assume_default_order: bool
) -> tuple[DataFrame, int]:
    """Assemble lines into CSV records and return the records and their count.

    `lines_df` must come directly from a text scan and have `file_name`, `block` and `line` columns. The result
    has the same columns as `split_files`, plus a zero-based `position` across all files.
    """
    lines_df = materialize(_count_record_starts(lines_df), "csv-lines")
    blocks_df = materialize(
        _resolve_block_states(lines_df, assume_default_order), "csv-blocks"
    )
    numbered_df = (
        join_lookups(
            lines_df, Lookup(blocks_df, ["file_name", "block"]), spread_by="line_no"
        )
        .selectExpr(
            "*",
            "inside[start_case] = 0 AS outside",
            "records_before + starts[start_case] AS record_no",
        )
        .selectExpr("*", "all_so_far - records + starts[start_case] - 1 AS position")
    )
    metadata_columns = ["file_name", "layout", "file_records", "record_no", "position"]
    single_line_df = numbered_df.where("outside AND is_data AND opens = 0").select(
        *metadata_columns, "line"
    )
    multiline_df = (
        numbered_df.where("record_no > 0 AND (NOT outside OR (is_data AND opens = 1))")
        .groupBy(*metadata_columns)
        .agg(
            *named_columns(
                line=r"array_join(sort_array(collect_list(struct(block, line_no, line))).line, '\n')"
            )
        )
    )
    return (
        single_line_df.union(multiline_df),
        blocks_df.selectExpr("max(all_so_far)").first()[0],
    )


def _with_quote_state(segments_df: DataFrame, order: str) -> DataFrame:
    """Add `inside`: whether each segment (line or block) starts inside quotes, for both initial quote states.

    A segment that starts outside quotes ends inside them if `opens` is set. Starting inside gives the opposite
    end state, unless a stray quote `resets` the state, making it independent of all preceding segments.
    """
    lookback_window = f"OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    state_exprs = ", ".join(
        f"int((flips + coalesce(max(IF(resets, flips, NULL)) {lookback_window}, {state})) % 2)"
        for state in (0, 1)
    )
    flip_counts_df = segments_df.selectExpr(
        "*", f"coalesce(sum(opens) {lookback_window}, 0) AS flips"
    )
    return flip_counts_df.selectExpr(
        "* EXCEPT (flips)", f"array({state_exprs}) AS inside"
    )


def _count_record_starts(lines_df: DataFrame) -> DataFrame:
    """Add `starts`: the running count of record starts within each block, for both initial quote states."""
    order = "PARTITION BY file_name, block ORDER BY line_no"
    running_window = f"OVER ({order} ROWS UNBOUNDED PRECEDING)"
    is_non_empty = f"NOT {is_empty_line('line')}"
    start_count_exprs = ", ".join(
        f"count_if(is_data AND inside[{state}] = 0) {running_window}"
        for state in (0, 1)
    )
    stays_in_quotes = ends_in_quotes("""'"' || line""")
    lines_df = lines_df.selectExpr(
        "*",
        "monotonically_increasing_id() AS line_no",
        f"int{ends_in_quotes('line')} AS opens",
    )
    return (
        _with_quote_state(
            lines_df.selectExpr("*", f"opens = int{stays_in_quotes} AS resets"), order
        )
        .selectExpr(
            "*",
            f"block = 0 AND {is_non_empty} AND count_if({is_non_empty}) {running_window} = 1 AS is_header",
        )
        .selectExpr(
            "*",
            f"{is_non_empty} AND NOT is_header AND NOT {is_standard_header('line')} AS is_data",
        )
        .selectExpr("*", f"array({start_count_exprs}) AS starts")
    )


def _resolve_block_states(lines_df: DataFrame, assume_default_order: bool) -> DataFrame:
    """Return each block's initial quote state, record count and record offset, and its file's column layout."""
    order = "PARTITION BY file_name ORDER BY block"
    file_window = "OVER (PARTITION BY file_name)"
    summaries_df = lines_df.groupBy("file_name", "block").agg(
        *named_columns(
            opens="max_by(IF(resets, opens, opens ^ inside[0]), line_no)",
            resets="any(resets)",
        ),
        *named_columns(
            starts="max(starts)", header="max(line) FILTER (WHERE is_header)"
        ),
    )
    blocks_df = (
        _with_quote_state(summaries_df, order)
        .selectExpr(
            "*",
            "starts[inside[0]] AS records",
            f"max(header) {file_window} AS file_header",
        )
        .selectExpr(
            "file_name",
            "block",
            "inside[0] AS start_case",
            "records",
            f"sum(records) OVER ({order}) - records AS records_before",
            f"sum(records) {file_window} AS file_records",
            f"{parse_header_layout('file_header', assume_default_order)} AS layout",
        )
    )
    return with_running_totals(
        materialize(blocks_df, "csv-blocks"),
        ["file_name", "block"],
        {"all_so_far": "records"},
    )
