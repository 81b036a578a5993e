"""Data quality profiles that show what would be lost during a load, and why."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tillstar.functions.columns import named_columns
from tillstar.functions.parsing import FILE_DATE_FORMATS, to_type
from tillstar.functions.text import normalize_text, is_blank
from tillstar.operators.frames import create_metrics_df, union_all
from tillstar.schema import (
    LENGTH_LIMITED_COLUMNS,
    MAX_TEXT_LENGTH,
    SALE_FIELDS,
    Dimension,
)

HOT_KEY_COLUMNS = (
    "customer_email",
    "seller_email",
    "product_name",
    "store_email",
    "supplier_email",
)

# Whole-stage codegen only covers aggregations of up to 100 fields; wider ones are several times slower.
_COLUMNS_PER_SCAN = 12


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null and blank string counts for each sale field in `columns`."""
    return _aggregate_per_column(
        df,
        {
            name: {
                "row_count": "count(*)",
                "null_count": f"count_if({name} IS NULL)",
                "blank_count": (
                    f"count_if({is_blank(name)})"
                    if SALE_FIELDS[name] == "string"
                    else "0L"
                ),
            }
            for name in columns
        },
    )


def profile_overlong_values(staged_df: DataFrame) -> DataFrame:
    """Return the violation count, maximum length and first violating row key for each length-limited column."""
    return _aggregate_per_column(
        staged_df.selectExpr(
            "row_key",
            *(f"char_length({name}) AS {name}" for name in LENGTH_LIMITED_COLUMNS),
        ),
        {
            length_col: {
                "too_long": f"count_if({length_col} > {MAX_TEXT_LENGTH})",
                "max_length": f"max({length_col})",
                "first_row_key": f"min(IF({length_col} > {MAX_TEXT_LENGTH}, row_key, NULL))",
            }
            for length_col in LENGTH_LIMITED_COLUMNS
        },
    )


def profile_cast_failures(raw_df: DataFrame) -> DataFrame:
    """Return null, parsed and failed counts and the most common invalid value per numeric or date CSV field."""
    target_types = {"id": "bigint"} | {
        name: sql_type for name, sql_type in SALE_FIELDS.items() if sql_type != "string"
    }
    # Only invalid values get their own groups; the rest collapse into two groups per field before the shuffle.
    stack_args = ", ".join(
        f"'{name}', {name} IS NULL, IF({to_type(name, sql_type, FILE_DATE_FORMATS)} IS NULL, {name}, NULL)"
        for name, sql_type in target_types.items()
    )
    counts_df = (
        raw_df.selectExpr(
            f"stack({len(target_types)}, {stack_args}) AS (column_name, absent, failure)"
        )
        .groupBy("column_name", "absent", "failure")
        .count()
    )
    zero_counts_df = create_metrics_df(
        raw_df.sparkSession,
        dict(counts_df.dtypes),
        [(name, True, None, 0) for name in target_types],
    )
    return (
        counts_df.union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            *named_columns(
                null_count="sum(IF(absent, count, 0))",
                parsed_count="sum(IF(NOT absent AND failure IS NULL, count, 0))",
                failed_count="sum(IF(failure IS NOT NULL, count, 0))",
                commonest_failure="min_by(failure, struct(-count, failure)) FILTER (WHERE failure IS NOT NULL)",
            )
        )
    )


def profile_lookup_misses(
    records_df: DataFrame, dimension_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return a one-row summary of record counts by dimension lookup outcome.

    A key is incomplete, matched, a near miss (differs only in case or padding) or unknown. Records and dimension
    rows are unioned and grouped by exact key, then by normalized key, to avoid a skewed join on hot keys.
    """
    combined_df = records_df.selectExpr(
        *dimension.key, "1 AS records", "false AS stored"
    ).union(dimension_df.selectExpr(*dimension.key, "0", "true"))
    normalized_key = [
        expr(normalize_text(name) if dimension.fields[name] == "string" else name)
        for name in dimension.key
    ]
    return (
        combined_df.groupBy(*dimension.key)
        .agg(*named_columns(records="sum(records)", stored="max(stored)"))
        .groupBy(*named_columns(complete=dimension.has_key), *normalized_key)
        .agg(
            *named_columns(
                hits="sum(IF(stored, records, 0))",
                misses="sum(IF(stored, 0, records))",
                similar="max(stored)",
            )
        )
        .selectExpr(
            "sum(IF(complete, 0, hits + misses)) AS missing_key",
            "sum(IF(complete, hits, 0)) AS matched",
            "sum(IF(complete AND similar, misses, 0)) AS near_miss",
            "sum(IF(complete AND NOT similar, misses, 0)) AS unknown_key",
        )
        .fillna(0)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] = HOT_KEY_COLUMNS, inverse_support: int = 100
) -> DataFrame:
    """Return exact counts for values of the string `columns` that occur in at least `1 / inverse_support` of rows.

    A frequent-items sketch yields at most `2 * inverse_support` candidates per column, with no false negatives.
    Only the candidates are counted, which avoids shuffling all distinct values.
    """
    frequent_items_df = df.freqItems(
        list(columns), support=1 / (2 * inverse_support)
    ).toDF(*columns)
    unpivot_expr = (
        f"stack({len(columns)}, "
        + ", ".join(f"'{name}', {name}" for name in columns)
        + ")"
    )
    candidates_df = frequent_items_df.selectExpr(
        f"{unpivot_expr} AS (column_name, suspects)"
    ).selectExpr("column_name", "explode(suspects) AS key_value")
    return (
        df.selectExpr(f"{unpivot_expr} AS (column_name, key_value)")
        .join(broadcast(candidates_df), ["column_name", "key_value"], "semi")
        .groupBy("column_name", "key_value")
        .agg(*named_columns(estimated_rows="count(*)"))
        .where(
            col("estimated_rows") * inverse_support
            >= df.selectExpr("count(*)").scalar()
        )
    )


def _aggregate_per_column(
    df: DataFrame, metrics_by_column: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row of named aggregates per `column_name`, scanning each column once."""
    structs = []
    for column, aggregates in metrics_by_column.items():
        struct_fields = ", ".join(
            f"{aggregate} AS {name}" for name, aggregate in aggregates.items()
        )
        structs.append(f"struct('{column}' AS column_name, {struct_fields})")
    batches = [
        structs[start : start + _COLUMNS_PER_SCAN]
        for start in range(0, len(structs), _COLUMNS_PER_SCAN)
    ]
    metrics_df = union_all(
        df.selectExpr(f"array({', '.join(batch)}) AS figures") for batch in batches
    )
    return metrics_df.selectExpr("inline(figures)")
