"""Parse JSON payloads into typed sales. All transformations are row-wise and support streaming and batch input."""

from collections.abc import Callable, Collection, Iterable
from enum import StrEnum

from pyspark.sql import DataFrame

from tillstar.functions.json_text import parse_json_object
from tillstar.functions.parsing import MESSAGE_DATE_FORMATS, typed_record
from tillstar.functions.text import cleaned, strip_whitespace
from tillstar.schema import KEY_DEFAULTS, MEASURES, SALE_FIELDS


class Outcome(StrEnum):
    """The load outcome of a message."""

    OK = "ok"
    NO_DATE = "no_date"
    """The message updates the dimensions but produces no fact row."""
    MALFORMED = "malformed_json"
    """Rejected: the payload is not a single JSON object."""
    NO_RELEASE_DATE = "product_release_date"
    """Rejected: the message references a product but lacks the release date required for its key."""


IS_REJECTED = f"outcome IN ('{Outcome.MALFORMED}', '{Outcome.NO_RELEASE_DATE}')"

_OUTCOME_FIELDS = (
    "product_name",
    "product_category",
    "product_release_date",
    "sale_date",
)
_OUTCOME_EXPR = f"""
    CASE WHEN NOT is_object THEN '{Outcome.MALFORMED}'
         WHEN product_name IS NOT NULL AND product_category IS NOT NULL AND product_release_date IS NULL
              THEN '{Outcome.NO_RELEASE_DATE}'
         WHEN sale_date IS NULL THEN '{Outcome.NO_DATE}'
         ELSE '{Outcome.OK}' END"""


def decode(messages: DataFrame, fields: Iterable[str] = SALE_FIELDS) -> DataFrame:
    """Add `is_object`, plus `id` and `fields` as strings, which are null unless the payload is a single JSON object."""
    field_names = ["id", *fields]
    return _parse_json_fields(messages, field_names, verbatim=field_names)


def typed_messages(messages: DataFrame) -> DataFrame:
    """Return `seq` and the typed record for each JSON object payload. Strings are trimmed; no defaults are applied."""
    return (
        _decode_and_cast(messages, SALE_FIELDS, cleaned)
        .where("is_object")
        .selectExpr("seq", "source_id", *SALE_FIELDS)
    )


def classify_messages(
    messages: DataFrame, fields: Iterable[str] = SALE_FIELDS
) -> DataFrame:
    """Add each message's `outcome` and its typed record, normalized for the star schema with key defaults applied.

    Only `fields` and the fields that determine the outcome are decoded.
    """
    typed = _decode_and_cast(
        messages, dict.fromkeys((*fields, *_OUTCOME_FIELDS)), _normalize_text_expr
    )
    return typed.selectExpr("* EXCEPT (is_object)", f"{_OUTCOME_EXPR} AS outcome")


def filter_accepted(classified: DataFrame) -> DataFrame:
    """Return the accepted messages, which update the dimensions."""
    return classified.where(f"NOT {IS_REJECTED}")


def rejected(classified: DataFrame) -> DataFrame:
    """Return `seq`, `reason` and the raw `payload` of rejected messages, which update no star schema table."""
    return classified.where(IS_REJECTED).selectExpr(
        "seq", "outcome AS reason", "payload"
    )


def sales(classified: DataFrame) -> DataFrame:
    """Return the messages that produce a fact row, filling null quantities and totals with 0."""
    return classified.where(f"outcome = '{Outcome.OK}'").fillna(0, MEASURES)


def _parse_json_fields(
    messages: DataFrame, field_names: Collection[str], verbatim: Collection[str]
) -> DataFrame:
    # Wrap the parse in explode() so it runs once; Spark would inline a plain projection into every downstream filter.
    records = messages.selectExpr(
        "*",
        f"explode(array({parse_json_object('payload', field_names, verbatim)})) AS record",
    )
    return records.selectExpr(
        *messages.columns, "record IS NOT NULL AS is_object", "record.*"
    )


def _decode_and_cast(
    messages: DataFrame, fields: Collection[str], normalize_text: Callable[[str], str]
) -> DataFrame:
    # Doubles need not be read verbatim, since their formatting does not affect their value.
    verbatim = ["id", *(name for name in fields if SALE_FIELDS[name] != "double")]
    decoded = _parse_json_fields(messages, ["id", *fields], verbatim)
    return decoded.selectExpr(
        *messages.columns,
        "is_object",
        *typed_record(MESSAGE_DATE_FORMATS, normalize_text, fields),
    )


def _normalize_text_expr(name: str) -> str:
    """Build SQL to clean a field. Null or empty key fields are defaulted before trimming, so whitespace-only becomes ''."""
    if name in KEY_DEFAULTS:
        return strip_whitespace(f"coalesce(nullif({name}, ''), '{KEY_DEFAULTS[name]}')")
    return cleaned(name)
