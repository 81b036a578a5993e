"""Split CSV text into records and parse their fields according to each file's header.

Quotes are escaped by doubling, backslashes are literal, and lines end in LF or CRLF. Fields are parsed with `from_csv`.
Records and headers are detected here because Spark's CSV reader applies a single column order to all files and does
not provide record numbers.
"""

from pyspark.sql import DataFrame

from tillstar.schema import RAW_RECORD_SCHEMA

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
# A quote only opens a quoted value at the start of a field.
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?=[^\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
# Maximum number of fields per `from_csv` call.
_MAX_PARSER_COLUMNS = 20480
# Setting `lineSep` explicitly preserves CR characters inside fields.
_CSV_OPTIONS = (
    rf"""map('escape', '"', 'lineSep', '\n', 'maxColumns', '{_MAX_PARSER_COLUMNS}')"""
)
# Concatenated files repeat the standard header; detect it by its second to fourth column names.
_STANDARD_HEADER_PATTERN = (
    r"\A[^,]*+"
    + "".join(f',"?{name}"?' for name in list(RAW_RECORD_SCHEMA)[1:4])
    + r"(?:,|\r?\z)"
)


def is_empty_line(line: str) -> str:
    return rf"({line} IN ('', '\r'))"


def is_standard_header(line: str) -> str:
    return f"({line} RLIKE r'{_STANDARD_HEADER_PATTERN}')"


def ends_in_quotes(line: str) -> str:
    """Return a SQL predicate that is true when a record starting on this line continues on the next."""
    return rf"""({line} RLIKE r'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z')"""


def split_files(files_df: DataFrame, assume_default_order: bool) -> DataFrame:
    """Split each file's full `text` into records with `file_name`, `layout`, `file_records`, `record_no` and `line`."""
    records_expr = rf"regexp_extract_all(trim(LEADING '\ufeff' FROM text), r'{_RECORD_PATTERN}', 0)"
    data_expr = f"filter(lines, (line, place) -> place > 0 AND NOT {is_standard_header('line')})"
    return (
        files_df.selectExpr(
            "file_name",
            f"filter({records_expr}, line -> NOT {is_empty_line('line')}) AS lines",
        )
        .selectExpr(
            "file_name",
            f"{parse_header_layout('get(lines, 0)', assume_default_order)} AS layout",
            f"{data_expr} AS data",
        )
        # Use posexplode_outer: with posexplode, Spark would split each file again just to check that it has records.
        .selectExpr(
            "file_name",
            "layout",
            "size(data) AS records",
            "posexplode_outer(data) AS (place, line)",
        )
        .where("place IS NOT NULL")
        .selectExpr(
            "file_name",
            "layout",
            "bigint(records) AS file_records",
            "place + 1L AS record_no",
            "line",
        )
    )


def parse_header_layout(header: str, assume_default_order: bool) -> str:
    """Return a SQL array expression with each raw record field's last index in the header, or null if absent.

    With `assume_default_order`, a header with no recognized fields falls back to `RAW_RECORD_SCHEMA` order.
    """
    expected_fields = "array({})".format(
        ", ".join(f"'{name}'" for name in RAW_RECORD_SCHEMA)
    )
    indices_expr = f"transform({expected_fields}, name -> int(size(names) - nullif(array_position(names, name), 0)))"
    if assume_default_order:
        indices_expr = f"IF(arrays_overlap(names, {expected_fields}), {indices_expr}, sequence(0, {len(RAW_RECORD_SCHEMA) - 1}))"
    return f"transform(array(reverse({_parse_all_fields(header)})), names -> {indices_expr})[0]"


def with_parsed_fields(records_df: DataFrame) -> DataFrame:
    """Replace `line` and `layout` with the parsed raw record columns. Empty and missing fields become null."""
    comma_count = "octet_length(line) - octet_length(replace(line, ',', ''))"
    needs_fallback = f"array_max(layout) >= {len(RAW_RECORD_SCHEMA)} OR {comma_count} >= {_MAX_PARSER_COLUMNS} OR contains(line, chr(0))"
    fields_expr = f"IF({needs_fallback}, {_parse_all_fields('line')}, {_parse_leading_fields('line')})"
    reordered_expr = f"transform(array({fields_expr}), fields -> transform(layout, place -> get(fields, place)))[0]"
    return records_df.selectExpr(
        "* EXCEPT (line, layout)", f"{reordered_expr} AS arranged"
    ).selectExpr(
        "* EXCEPT (arranged)",
        *(
            f"arranged[{index}] AS {name}"
            for index, name in enumerate(RAW_RECORD_SCHEMA)
        ),
    )


def _parse_leading_fields(line: str) -> str:
    """Return a SQL expression that parses the first `len(RAW_RECORD_SCHEMA)` fields in one `from_csv` call."""
    names = [f"field_{index}" for index in range(len(RAW_RECORD_SCHEMA))]
    schema = ", ".join(f"{name} string" for name in names)
    values = ", ".join(f"parsed.{name}" for name in names)
    parsed_expr = f"from_csv({_strip_trailing_cr(line)}, '{schema}', {_CSV_OPTIONS})"
    return f"transform(array({parsed_expr}), parsed -> array({values}))[0]"


def _parse_all_fields(line: str) -> str:
    """Return a SQL expression that parses any number of fields, one at a time because `from_csv` needs a fixed schema."""
    raw_fields_expr = (
        f"regexp_extract_all(',' || {_strip_trailing_cr(line)}, r',({_FIELD_PATTERN})')"
    )
    # The parser drops NUL characters next to a quote, so escape them before parsing and restore them afterwards.
    value_expr = f"from_csv(replace(replace(piece, '~', '~1'), chr(0), '~0'), 'value string', {_CSV_OPTIONS}).value"
    return f"transform({raw_fields_expr}, piece -> replace(replace({value_expr}, '~0', chr(0)), '~1', '~'))"


def _strip_trailing_cr(line: str) -> str:
    return rf"IF(endswith({line}, '\r'), left({line}, char_length({line}) - 1), {line})"
