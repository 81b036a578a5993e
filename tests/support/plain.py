"""Row-by-row pure Python reference implementations of the loads, used to verify the Spark jobs."""

import csv
import io
import json
import re
from datetime import datetime
from decimal import Decimal
from fnmatch import fnmatchcase

from tests.support.compare import stored_rows
from tillstar.schema import RAW_RECORD_SCHEMA, SALE_FIELDS

FILE_DATE_FORMATS = ["%m/%d/%Y"]
MESSAGE_DATE_FORMATS = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"]
DEFAULTS = {
    "product_brand": "Unknown",
    "product_color": "Unknown",
    "product_size": "Standard",
}
INTEGER_BITS = {"int": 31, "bigint": 63}


def parse(text, sql_type, date_formats):
    if text is None or sql_type == "string":
        return text
    if sql_type == "date":
        parsed_dates = [
            _parse_date(text, date_format)
            for date_format in date_formats
            if " " not in text
        ]
        return next(filter(None, parsed_dates), None)
    if not re.fullmatch(
        r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    ):
        return None
    if sql_type == "double":
        return float(text)
    int_value = int(Decimal(text.strip()))
    return (
        int_value
        if -(2 ** INTEGER_BITS[sql_type]) <= int_value < 2 ** INTEGER_BITS[sql_type]
        else None
    )


def _parse_date(text, date_format):
    try:
        return datetime.strptime(text, date_format).date()
    except ValueError:
        return None


def parse_record(record, date_formats) -> dict:
    fields = {
        name: parse(record[name], sql_type, date_formats)
        for name, sql_type in SALE_FIELDS.items()
    }
    return {"source_id": parse(record["id"], "bigint", date_formats), **fields}


def read_csv_records(data_dir, pattern):
    """Yield (file name, record number, fields) from matching files, ordered by file name and record number."""
    for file in sorted(
        stored_rows(data_dir, "csv_files"), key=lambda file: file["file_name"]
    ):
        if fnmatchcase(file["file_name"], pattern):
            rows = [
                row
                for row in csv.reader(io.StringIO(file["csv_text"], newline=""))
                if row
            ]
            for record_no, row in enumerate(rows[1:], start=1):
                fields = {
                    name: text or None for name, text in zip(RAW_RECORD_SCHEMA, row)
                }
                yield file["file_name"], record_no, dict.fromkeys(
                    RAW_RECORD_SCHEMA
                ) | fields


def get_natural_key(row, dimension):
    """Return the natural key, or None if any key column is null."""
    key = tuple(row[name] for name in dimension.key)
    return None if None in key else key


def with_defaults(row) -> dict:
    return row | {
        name: default for name, default in DEFAULTS.items() if row[name] is None
    }


def first_members_by_key(staged_rows, dimension) -> dict:
    """Map each natural key to the dimension fields of the staged row with the lowest `row_key`."""
    members = {}
    for row in map(with_defaults, sorted(staged_rows, key=lambda row: row["row_key"])):
        if key := get_natural_key(row, dimension):
            members.setdefault(key, {name: row[name] for name in dimension.fields})
    return members


def decode_payload(payload):
    """Decode a payload into a raw record, or return None if it is not a JSON object."""
    try:
        decoded = json.loads(payload or "", parse_int=str, parse_float=str)
    except json.JSONDecodeError:
        return None
    return (
        {name: decoded.get(name) for name in RAW_RECORD_SCHEMA}
        if isinstance(decoded, dict)
        else None
    )


def trim_record(record) -> dict:
    row = parse_record(record, MESSAGE_DATE_FORMATS)
    return {
        name: (value.strip() or None) if isinstance(value, str) else value
        for name, value in row.items()
    }


def accepted_messages(data_dir) -> list[dict]:
    """Return the parsed messages accepted by the star schema load, ordered by `seq`."""
    accepted_rows = []
    for message in sorted(
        stored_rows(data_dir, "sale_messages"), key=lambda message: message["seq"]
    ):
        if record := decode_payload(message["payload"]):
            row = trim_record(record) | {
                name: (record[name] or default).strip()
                for name, default in DEFAULTS.items()
            }
            if row["product_release_date"] or not (
                row["product_name"] and row["product_category"]
            ):
                accepted_rows.append({"seq": message["seq"], **row})
    return accepted_rows


def latest_members_by_key(accepted_rows, dimension) -> dict:
    """Map each natural key to the dimension fields of its latest message, with `seq` as `last_seq`."""
    return {
        get_natural_key(row, dimension): {
            "last_seq": row["seq"],
            **{name: row[name] for name in dimension.fields},
        }
        for row in accepted_rows
        if get_natural_key(row, dimension)
    }
