"""Lenient parsing of strings into numbers and dates. Invalid values become null."""

from collections.abc import Callable, Iterable, Sequence

from tillstar.functions.text import strip_whitespace
from tillstar.schema import SALE_FIELDS

# Date formats used by the tills, each with a strict regex: four-digit years from 0001, no surrounding whitespace.
DATE_PATTERNS = {
    "yyyy-M-d": r"(?!0000)\d{4}-\d\d?-\d\d?",
    "M/d/yyyy": r"\d\d?/\d\d?/(?!0000)\d{4}",
    "d.M.yyyy": r"\d\d?\.\d\d?\.(?!0000)\d{4}",
}
FILE_DATE_FORMATS = ("M/d/yyyy",)
DATABASE_DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy")
MESSAGE_DATE_FORMATS = tuple(DATE_PATTERNS)

# Matches decimal strings. Spark's cast alone would also accept 'NaN', 'Infinity', '1.5d' and hexadecimal floats.
_DECIMAL_PATTERN = r"\A\p{IsWhite_Space}*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\p{IsWhite_Space}*+\z"


def _parse_decimal(text: str) -> str:
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({strip_whitespace(text)} AS double), NULL)"


def to_double(text: str) -> str:
    """Parse a decimal string as a finite double, allowing surrounding whitespace, a sign and an exponent."""
    return f"nullif(nullif({_parse_decimal(text)}, double('inf')), double('-inf'))"


def to_integer(text: str, sql_type: str = "int") -> str:
    """Parse a decimal string as an integer, truncating toward zero; return null outside the range of `sql_type`.

    The value is cast via decimal because a double would lose the last digits of a 64-bit ID. The magnitude
    is checked first so that extreme exponents never reach that cast.
    """
    magnitude = f"abs({_parse_decimal(text)})"
    exact_cast = (
        f"try_cast(try_cast({strip_whitespace(text)} AS decimal(38, 19)) AS {sql_type})"
    )
    return (
        f"CASE WHEN {text} RLIKE r'\\A\\d{{1,9}}\\z' THEN CAST({text} AS {sql_type}) "
        f"WHEN {magnitude} < 1 THEN 0 WHEN {magnitude} < 1e19 THEN {exact_cast} END"
    )


def to_date(text: str, formats: Sequence[str]) -> str:
    """Parse a date string in any of the given `formats`; return null for invalid dates."""
    branches = " ".join(
        f"WHEN {text} RLIKE r'\\A{DATE_PATTERNS[date_format]}\\z' THEN try_to_date({text}, '{date_format}')"
        for date_format in formats
    )
    return f"CASE {branches} END"


def to_type(text: str, sql_type: str, date_formats: Sequence[str]) -> str:
    """Parse a string as `sql_type`, which must be one of the record's numeric or date types."""
    if sql_type == "date":
        return to_date(text, date_formats)
    if sql_type == "double":
        return to_double(text)
    if sql_type in ("int", "bigint"):
        return to_integer(text, sql_type)
    raise ValueError(f"no parser for type {sql_type!r}")


def typed_record(
    date_formats: Sequence[str],
    string_transform: Callable[[str], str] = str,
    fields: Iterable[str] = SALE_FIELDS,
) -> list[str]:
    """Build the projection from a raw record to `source_id` and the typed sale `fields`.

    `string_transform` maps a string field's name to its expression; by default strings are left unchanged.
    """
    expressions = {"source_id": to_integer("id", "bigint")}
    for name in fields:
        sql_type = SALE_FIELDS[name]
        expressions[name] = (
            string_transform(name)
            if sql_type == "string"
            else to_type(name, sql_type, date_formats)
        )
    return [f"{expression} AS {name}" for name, expression in expressions.items()]
