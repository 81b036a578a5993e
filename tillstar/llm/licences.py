"""Licence detection by digest lookup, using only built-in Spark functions.

Texts are normalized to ignore case, punctuation, layout, copyright lines and spelling variants. The digest of each
full text is hash-joined to the digests of known licences. Each line is matched the same way, to detect licence
notices embedded in other text.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    broadcast,
    col,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    trim,
)

from tillstar.functions.columns import named_columns
from tillstar.llm.columns import document_id, whole_text
from tillstar.llm.known_licences import EQUIVALENT_SPELLINGS, iter_licence_texts

# Matches a copyright notice with a year or holder, but not a wrapped line that just starts with "copyright".
_COPYRIGHT_LINE = r"(?m)^[ \t#*/;!<%-]*+(?:copyright[ \t:]*+(?:\(c\)|©|[\[<{]|\d{4})|©|\(c\)[ \t]*+\d{4}).*+"
_PUNCTUATION = r"[^a-z\n\p{L}\p{N}]"


def scan_licences(
    docs: DataFrame, known_licences: DataFrame | None = None
) -> DataFrame:
    """Return `text_licence` (the full-text match) and `licences` (all full-text and line matches) per `doc_id`.

    `known_licences` has `licence` and `text` columns and defaults to `standard_licences`. Matching is exact after
    normalization, so one different word prevents a match. If a text matches several names, `text_licence` is the
    first in sort order and the sorted `licences` array contains them all. Null, empty and copyright-only texts match
    nothing. Rows with the same `doc_id`, including null, are aggregated into one row. Other columns are ignored, and
    empty input produces empty output. Text is never shuffled.
    """
    digests = _licence_digests(
        standard_licences(docs.sparkSession)
        if known_licences is None
        else known_licences
    )
    normalized = docs.select(
        document_id(), normalize_lines(whole_text()).alias("lines")
    )
    segments = normalized.select(
        "doc_id", posexplode(array_prepend(split("lines", "\n"), _as_one_line("lines")))
    )
    return (
        segments.select(
            "doc_id",
            (col("pos") == 0).alias("entire"),
            _digest(col("col")).alias("digest"),
        )
        .join(
            broadcast(digests) if known_licences is None else digests, "digest", "left"
        )
        .groupBy("doc_id")
        .agg(
            *named_columns(
                text_licence="min(licence) FILTER (WHERE entire)",
                licences="sort_array(collect_set(licence))",
            )
        )
    )


def standard_licences(spark: SparkSession) -> DataFrame:
    """Return `licence` and `text` for common licences and notices, a static table of a few thousand rows."""
    licences, texts = zip(*iter_licence_texts())
    return spark.createDataFrame(pa.table({"licence": licences, "text": texts}))


def normalize_lines(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and collapse non-alphanumeric runs within a line to one space."""
    without_copyright = regexp_replace(lower(text), _COPYRIGHT_LINE, "")
    expanded = replace(without_copyright, lit("&"), lit(" and "))
    # Skip single spaces, which need no replacement and would otherwise dominate the runtime.
    return regexp_replace(expanded, f"(?! [a-z]){_PUNCTUATION}++", " ")


def _as_one_line(lines: Column | str) -> Column:
    return regexp_replace(lines, r" ?\n[ \n]*+", " ")


def _digest(line: Column) -> Column:
    normalized = line
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return sha2(trim(normalized), 256)


def _licence_digests(known_licences: DataFrame) -> DataFrame:
    lines = known_licences.select(
        "licence", _as_one_line(normalize_lines(whole_text())).alias("line")
    )
    valid_lines = lines.where("licence IS NOT NULL AND trim(line) <> ''")
    return valid_lines.select(
        _digest(col("line")).alias("digest"), "licence"
    ).distinct()
