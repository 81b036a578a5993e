from itertools import product

import pytest

from tillstar.schema import RAW_RECORD_SCHEMA
from tillstar.sources.csv_records import split_files, with_parsed_fields

FIELD_NAMES = list(RAW_RECORD_SCHEMA)[:3]


def parsed(spark, *lines):
    files_df = spark.createDataFrame(
        [("sales.csv", "\r\n".join(lines))], "file_name string, text string"
    )
    return [
        tuple(row)
        for row in with_parsed_fields(split_files(files_df, False))
        .orderBy("record_no")
        .select(*FIELD_NAMES)
        .collect()
    ]


@pytest.mark.parametrize("before, after", [(0, 0), (60, 0), (0, 25_000)])
def test_preserves_fields_with_unescaped_quotes_at_any_record_width(
    spark, before, after
):
    # The malformed fields are synthetic test data.
    records = [("1", '"Rex" junior', "a"), ("2", 'size 5""', "b"), ("3", '"x"y', "c")]
    lines = (
        "," * before + ",".join(fields) + "," * after
        for fields in (FIELD_NAMES, *records)
    )
    assert parsed(spark, *lines) == records


@pytest.mark.parametrize("before", [0, 60])
def test_preserves_all_characters_in_quoted_fields(spark, before):
    values = [
        "".join(chars)
        for length in range(4)
        for chars in product('a",\r\n\\ #~01\0', repeat=length)
    ]
    records = [['"{}"'.format(value.replace('"', '""'))] * 3 for value in values]
    lines = ("," * before + ",".join(fields) for fields in (FIELD_NAMES, *records))
    assert parsed(spark, *lines) == [(value or None,) * 3 for value in values]
