"""Detect point-of-sale (POS) feed errors that loads do not report because each individual record is valid."""

from pyspark.sql import DataFrame

from tillstar.functions.columns import named_columns
from tillstar.functions.json_text import is_object
from tillstar.operators.lookup import Lookup, join_lookups
from tillstar.runtime.scratch import materialize
from tillstar.schema import RAW_RECORD_SCHEMA


def find_duplicate_files(records_df: DataFrame) -> DataFrame:
    """Return files that duplicate an `original_file` under another name, with their `records` count.

    Loads identify files by name, so these sales would be double-counted. Files are fingerprinted by two sums of
    record hashes, so line endings, quoting and record order do not matter. Among duplicates, the file whose
    name sorts first is treated as the original.
    """
    # xxhash64 skips nulls. Fields are never empty, so the empty string is a safe null sentinel.
    hash_inputs = ", ".join(f"coalesce({name}, '')" for name in RAW_RECORD_SCHEMA)
    fingerprint_exprs = {
        f"hash_{seed}": f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS decimal(19, 0)))"
        for seed in (1, 2)
    }
    fingerprint_exprs["records"] = "count(*)"
    files_df = materialize(
        records_df.groupBy("file_name").agg(*named_columns(**fingerprint_exprs)),
        "file-contents",
    )
    originals_df = files_df.groupBy(*fingerprint_exprs).agg(
        *named_columns(original_file="min(file_name)")
    )
    return (
        join_lookups(
            files_df,
            Lookup(originals_df, list(fingerprint_exprs)),
            spread_by="file_name",
        )
        .where("file_name <> original_file")
        .select("file_name", "original_file", "records")
    )


def detect_schema_drift(messages_df: DataFrame) -> DataFrame:
    """Return the message count and `seq` range for each "missing" or "unknown" JSON field (`member`).

    Decoding treats missing fields as null and ignores unknown ones, so a field renamed by a POS system is
    silently lost. A field explicitly set to null does not count as missing.
    """
    expected_fields = "array({})".format(
        ", ".join(f"'{name}'" for name in RAW_RECORD_SCHEMA)
    )
    observed_schemas_df = (
        messages_df.where(is_object("payload"))
        .groupBy(*named_columns(names="sort_array(json_object_keys(payload))"))
        .agg(
            *named_columns(
                message_count="count(*)", first_seq="min(seq)", last_seq="max(seq)"
            )
        )
    )
    drift_expr = f"map('missing', array_except({expected_fields}, names), 'unknown', array_except(names, {expected_fields}))"
    return (
        observed_schemas_df.selectExpr(
            "*", f"explode({drift_expr}) AS (deviation, members)"
        )
        .selectExpr("*", "explode(members) AS member")
        .groupBy("member", "deviation")
        .agg(
            *named_columns(
                message_count="sum(message_count)",
                first_seq="min(first_seq)",
                last_seq="max(last_seq)",
            )
        )
    )
