"""Test data generators. All people, addresses and corrupted text are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tillstar.schema import (
    DIMENSIONS,
    FACTS_SCHEMA,
    KEY_DEFAULTS,
    MESSAGES_SCHEMA,
    RAW_RECORD_SCHEMA,
    SALE_FIELDS,
    STAGED_SALES_SCHEMA,
    to_ddl,
)

TABLE_SCHEMAS = {
    "csv_files": {"file_name": "string", "csv_text": "string"},
    "staged_sales": STAGED_SALES_SCHEMA,
    "sale_messages": MESSAGES_SCHEMA,
    "fact_sales": FACTS_SCHEMA,
    **{dimension.table: dimension.columns for dimension in DIMENSIONS},
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
CSV_HEADER = ",".join(RAW_RECORD_SCHEMA)
NOON = datetime(2024, 4, 1, 12, tzinfo=UTC)

TEXTS = [
    *(
        "a",
        "A",
        " a",
        "a\t",
        "\xa0a\u3000",
        "ab",
        "b",
        "bc",
        "c",
        "",
        " ",
        "\u3000",
        "Unknown",
        "Standard",
        "null",
    ),
    *(
        "é",
        "e\u0301",
        "É",
        "Кот",
        "猫",
        "🐈" * 50,
        "🐈" * 51,
        "x" * 49 + "  ",
        "#note",
        "a,b",
        'say "hi"',
        '"',
    ),
    *("back\\", '\\"', "two\nlines", "two\r\nlines", "\n", '{"id": 1.50}', "it's"),
]
NUMBERS = [
    *(
        "1",
        "2",
        "17",
        "-3",
        "+4",
        "007",
        " 5 ",
        "\xa06\t",
        "12.7",
        "-2.9",
        ".5",
        "-.5",
        "5.",
        "1e3",
        "1.5E2",
        "25e-1",
    ),
    *(
        "19.99",
        "0.125",
        "3e9",
        "2147483647",
        "2147483648",
        "-2147483648.9",
        "nan",
        "inf",
        "12,50",
        "n/a",
        "1.5d",
    ),
    *("0x10", "1_000", "1 2", "-", ".", "e3", " ", ""),
]
DATES = [
    *(
        "3/4/2024",
        "03/04/2024",
        "12/31/2023",
        "2/29/2024",
        "1/1/2024",
        "2024-1-5",
        "2024-02-29",
        "5.1.2024",
    )
    * 3,
    *(
        "2/29/2023",
        "02/30/2024",
        "13/1/2024",
        "1/2/24",
        " 3/4/2024",
        "3/4/2024\n",
        "2024-01-05 10:00:00",
        "soon",
        "",
    ),
]
MALFORMED_PAYLOADS = [
    *(None, "", " ", "null", "5", '"text"', "[1, 2]", "[{}]"),
    *("{bad", '{"id": "1"', "{} {}", "{},{}", "{}]"),
]


def arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[sql_type] for name, sql_type in schema.items()}),
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), to_ddl(schema))


def write_data_dir(data_dir, **rows_per_table) -> str:
    """Write all tables to `data_dir` as Parquet and return its path. Unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, rows_per_table.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def csv_text(*records: dict) -> str:
    """Serialize records as CSV with a header, leaving missing fields empty."""
    lines = [
        ",".join(_format_csv_field(record.get(name)) for name in RAW_RECORD_SCHEMA)
        for record in records
    ]
    return "\n".join([CSV_HEADER, *lines, ""])


def make_message(seq: int, sent_at: datetime = NOON, **fields) -> dict:
    return {"seq": seq, "sent_at": sent_at, "payload": json.dumps(fields)}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small versions of all tables with nulls, blanks, near-duplicate keys, ties, malformed input and a hot key."""
    rng = random.Random(seed)
    staged_rows = [
        {
            "row_key": key,
            "source_id": rng.choice([None, 1, 2]),
            **_random_typed_fields(rng, SALE_FIELDS),
        }
        for key in rng.sample(range(-50, 5000), 400)
    ]
    for row in staged_rows[::3]:
        row.update(
            customer_email="walk.in",
            customer_country=rng.choice(["a", "a", None]),
            customer_postal_code=None,
        )
    staged_rows += [
        {**row, "row_key": row["row_key"] + 10_000} for row in staged_rows[:40]
    ]
    tables = {
        "csv_files": _random_csv_files(rng),
        "staged_sales": staged_rows,
        "sale_messages": _random_messages(rng),
        "fact_sales": _random_facts(rng),
        **{
            dimension.table: _random_dimension_rows(rng, dimension, staged_rows)
            for dimension in DIMENSIONS
        },
    }
    _add_undated_products(tables)
    return tables


def _add_undated_products(tables) -> None:
    """Add a product with one release date, another with two, and messages for both without a valid release date."""
    releases = [
        ("Ball", date(2020, 1, 1)),
        ("Rope", date(2020, 1, 1)),
        ("Rope", date(2021, 1, 1)),
    ]
    for index, (name, release_date) in enumerate(releases):
        product = {"product_name": name, "product_category": "Toys"}
        dimension_fields = {
            "product_id": 1000 + index,
            "product_release_date": release_date,
        }
        tables["dim_product"].append(product | KEY_DEFAULTS | dimension_fields)
        for seq, invalid_date in ((5000 + index, "soon"), (5010 + index, " ")):
            tables["sale_messages"].append(
                make_message(
                    seq, **product, product_release_date=invalid_date, product_size=""
                )
            )


def _random_typed_fields(rng, schema) -> dict:
    generators = {
        "string": lambda: rng.choice(TEXTS),
        "int": lambda: rng.choice([0, 1, 2, 3, -1, 2**31 - 1]),
        "bigint": lambda: rng.randrange(3000),
        "double": lambda: rng.choice([0.0, 0.1, 0.2, -0.3, 4.5, 19.99]),
        "date": lambda: date(2023, 11, 30)
        + timedelta(rng.choice([0, 1, 1, 31, 32, 95, 400])),
    }
    return {
        name: None if rng.random() < 0.1 else generators[sql_type]()
        for name, sql_type in schema.items()
    }


def _random_dimension_rows(rng, dimension, staged_rows) -> list[dict]:
    keys = {
        tuple(
            KEY_DEFAULTS.get(name) if row[name] is None else row[name]
            for name in dimension.key
        ): None
        for row in staged_rows[:40]
    }
    complete_keys = [key for key in keys if None not in key]
    return [
        {
            **_random_typed_fields(rng, dimension.fields),
            **dict(zip(dimension.key, key)),
            dimension.id: surrogate_id,
        }
        for surrogate_id, key in enumerate(complete_keys, start=-1)
    ]


def _random_facts(rng) -> list[dict]:
    sale_dates = [date(2022, 6, 1) + timedelta(rng.randrange(600)) for _ in range(25)]
    facts = []
    for _ in range(1500):
        fact = _random_typed_fields(
            rng, {"sale_quantity": "int", "sale_total_price": "double"}
        )
        fact |= {
            dimension.id: rng.choice([None, 1, 1, *rng.sample(range(-2, 30), 3)])
            for dimension in DIMENSIONS
        }
        facts.append(
            {
                **fact,
                "sale_date": rng.choice([None, *sale_dates]),
                "source_id": rng.choice([None, 1, 2]),
            }
        )
    facts += facts[:100] + [{**facts[0], "source_id": 1}] * 200
    return [
        {**fact, "sale_id": 2**40 + offset}
        for fact, offset in zip(facts, rng.sample(range(9999), len(facts)))
    ]


def _random_raw_record(rng) -> dict:
    values_by_type = {"string": TEXTS, "date": DATES}
    record = {
        name: rng.choice(values_by_type.get(SALE_FIELDS.get(name), NUMBERS))
        for name in RAW_RECORD_SCHEMA
    }
    if rng.random() < 1 / 3:
        record["customer_email"] = " walk.in"
    return {name: None if rng.random() < 0.1 else text for name, text in record.items()}


def _random_messages(rng) -> list[dict]:
    payloads = [
        *MALFORMED_PAYLOADS,
        "{}",
        ' {"sale_date": "1/1/2024", "sale_quantity": 2.90, "product_size": 1e2}\n',
    ]
    for _ in range(300):
        fields = rng.sample(
            list(_random_raw_record(rng).items()), rng.choice([50, 50, 45])
        )
        payloads.append(
            json.dumps(
                {**dict(fields), "till": {"id": "9"}}, ensure_ascii=rng.random() < 0.5
            )
        )
    payloads += rng.choices(payloads, k=40) + [payloads[20]] * 100
    return [
        {
            "seq": seq,
            "sent_at": NOON + timedelta(microseconds=rng.randrange(3 * 86_400 * 10**6)),
            "payload": payload,
        }
        for seq, payload in zip(rng.sample(range(-20, 5000), len(payloads)), payloads)
    ]


def _format_csv_field(text: str | None, always_quote: bool = False) -> str:
    text = text or ""
    return (
        '"' + text.replace('"', '""') + '"'
        if always_quote or set(text) & set(',"\r\n')
        else text
    )


def _random_csv_files(rng) -> list[dict]:
    file_names = [
        f"MOCK_DATA{suffix}.csv"
        for suffix in ("", " (1)", "_10", "_2", "_é", "_a+b%41", "_[x]:y", "/../up")
    ]
    file_names += [
        "MOCK_DATA_3.csv.bak",
        "MOCK_DATA_4.CSV",
        "mock_data_5.csv",
        "branch.csv",
        "_draft.csv",
        ".hidden.csv",
    ]
    files = {"MOCK_DATA_empty.csv": "", "MOCK_DATA_header.csv": CSV_HEADER}
    for index, name in enumerate(file_names):
        rows = [list(RAW_RECORD_SCHEMA)]
        for _ in range(rng.randrange(10, 40)):
            rows.append(
                [*_random_raw_record(rng).values(), "surplus", ""][
                    : rng.choice([50, 50, 50, 50, 52, 46, 5, 0])
                ]
            )
        line_end = "\r\n" if index % 2 else "\n"
        text = line_end.join(
            ",".join(_format_csv_field(field, index % 3 == 0) for field in row)
            for row in rows
        )
        files[name] = rng.choice(["", "\ufeff"]) + text + line_end * rng.randrange(3)
    files["MOCK_DATA_copy.csv"] = files["MOCK_DATA_2.csv"]
    return [{"file_name": name, "csv_text": text} for name, text in files.items()]
