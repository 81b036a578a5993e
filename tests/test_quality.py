from tests.support.compare import assert_same_rows, sql_rows, stored_rows, without
from tests.support.made_up import CSV_HEADER, create_df, make_message
from tillstar.quality import profiles, quarantine, queries, senders
from tillstar.schema import MESSAGES_SCHEMA, RAW_RECORD_SCHEMA
from tillstar.sources import feeds
from tillstar.sources.landing import ALL_CSV_GLOB, LandingFolder
from tillstar.sources.tables import TableFolder
from tillstar.sql_text import load_sql


def test_staged_rows_are_routed_unchanged_to_clean_or_quarantine(
    spark, data_dir, tmp_path
):
    invalid_keys = {
        row["row_key"]
        for row in sql_rows(data_dir, load_sql("quality/staging_quarantine"))
    }
    staged = stored_rows(data_dir, "staged_sales")

    quarantine.split_staging(
        feeds.staged_sales(spark, data_dir), TableFolder(spark, str(tmp_path))
    )
    assert_same_rows(
        stored_rows(tmp_path, "clean_sales"),
        [row for row in staged if row["row_key"] not in invalid_keys],
    )
    quarantined = without(stored_rows(tmp_path, "quarantined_sales"), "reasons")
    assert_same_rows(
        quarantined, [row for row in staged if row["row_key"] in invalid_keys]
    )


def test_hot_keys_use_one_percent_threshold(spark, data_dir):
    assert_same_rows(
        queries.staging_hot_keys(spark, data_dir),
        sql_rows(data_dir, load_sql("quality/dominant_values")),
    )


def test_heavy_hitters_include_value_exactly_at_threshold(spark):
    email_expr = "CASE WHEN id % 100 = 0 THEN 'at' WHEN id % 100 = 1 AND id > 1 THEN 'below' ELSE string(id) END AS email"
    actual = profiles.find_heavy_hitters(
        spark.range(0, 200_000, 1, 16).selectExpr(email_expr), ["email"]
    )
    assert_same_rows(
        actual, [{"column_name": "email", "key_value": "at", "estimated_rows": 2000}]
    )


def test_files_with_same_records_are_duplicates(spark, tmp_path):
    file_contents = {
        "a.csv": "1,x\n2,,y\n",
        "restyled.csv": '"2","","y"\r\n1,x\r\n',
        "shifted.csv": "1,x\n2,y\n",
        "repeated.csv": "1,x\n1,x\n2,,y\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(f"{CSV_HEADER}\n{text}".encode())
    duplicates = senders.find_duplicate_files(
        LandingFolder(spark, str(tmp_path)).read(ALL_CSV_GLOB)
    )
    assert duplicates.collect() == [("restyled.csv", "a.csv", 2)]


def test_schema_drift_reports_renamed_field_as_missing_and_unknown(spark):
    declared = dict.fromkeys(RAW_RECORD_SCHEMA)
    renamed = {name.replace("sale_date", "sold_on"): None for name in declared}
    messages = [
        make_message(1, **declared),
        make_message(2, **renamed),
        make_message(5, **renamed),
        {"seq": 6, "payload": "{} {}"},
    ]
    assert sorted(
        senders.detect_schema_drift(
            create_df(spark, MESSAGES_SCHEMA, messages)
        ).collect()
    ) == [
        ("sale_date", "missing", 2, 2, 5),
        ("sold_on", "unknown", 2, 2, 5),
    ]
