import json

import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows, stored_rows
from tests.support.made_up import MALFORMED_PAYLOADS, NOON, csv_text, create_df
from tests.support.session import get_physical_plan
from tillstar.runtime.session import settings
from tillstar.schema import MESSAGES_SCHEMA, RAW_RECORD_SCHEMA
from tillstar.sources.landing import LandingFolder
from tillstar.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from tillstar.streaming import messages, publisher, queries


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        MESSAGES_SCHEMA,
        [
            {"seq": n, "sent_at": NOON, "payload": text}
            for n, text in enumerate(payloads)
        ],
    )


def test_decoding_matches_reference_json_parser(spark, data_dir):
    expected = []
    for message in stored_rows(data_dir, "sale_messages"):
        record = plain.decode_payload(message["payload"])
        expected.append(
            {
                "seq": message["seq"],
                "is_object": bool(record),
                **(record or dict.fromkeys(RAW_RECORD_SCHEMA)),
            }
        )
    assert_same_rows(queries.messages_decode(spark, data_dir), expected)


def test_type_casting_matches_reference_parser(spark, data_dir):
    records = {
        message["seq"]: plain.decode_payload(message["payload"])
        for message in stored_rows(data_dir, "sale_messages")
    }
    expected = [
        {"seq": seq, **plain.trim_record(record)}
        for seq, record in records.items()
        if record
    ]
    assert_same_rows(queries.messages_typed(spark, data_dir), expected)


def test_decode_requires_a_single_strict_json_object(spark):
    # Malformed JSON that lenient parsers accept.
    nonstandard = [
        "{'id': '1'}",
        '{"id": NaN}',
        '{"id": 01.5}',
        '{"id": "1",}',
        '{"id": "1"} x',
        '{"id": "a\tb"}',
        "{}}",
    ]
    injections = [
        '{},{"id":"0"}]',
        '{"id": "1"},null',
        '{"id": "1", "more": [',
        '{"id": "',
    ]
    rows = messages.decode(
        create_messages_df(spark, MALFORMED_PAYLOADS + nonstandard + injections)
    ).collect()
    assert [
        row.payload for row in rows if row.is_object is not False or row.id is not None
    ] == []


def test_decode_preserves_json_text_of_field_values(spark):
    expected = {
        '{"id": 12.50}': "12.50",
        '{"id" :\n1E+3 }': "1E+3",
        '{"id": -0, "x": 1}': "-0",
        '{"id": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"id": -1e999}': "-1e999",
        '{"id": "0", "x": 1.50}': "0",
        '{"id": true}': "true",
        '{"id": {"a": [1, 2.5]}}': '{"a":[1,2.5]}',
        r'{"\u0069d": 5.10}': "5.10",
        '{"id": [1.50, 1e2, 0.12345678901234567890123]}': "[1.50,1e2,0.12345678901234567890123]",
        r'{"id": {"1.0": ["a\"-1.0\\", "", -0, null]}}': r'{"1.0":["a\"-1.0\\","",-0,null]}',
        '{"id": "1", "id": "2"}': "2",
        '{"id": "1", "id": null}': None,
        '{"ID": "1", "till": {"id": "2"}}': None,
        r'{"\u0069d": "\"id\": 1.0, \u00e9"}': '"id": 1.0, é',
    }
    rows = (
        messages.decode(create_messages_df(spark, expected))
        .where("is_object")
        .collect()
    )
    assert {row.payload: row.id for row in rows} == expected


def test_nested_numbers_stay_unquoted(spark):
    row = messages.decode(
        create_messages_df(
            spark, ['{"id": 1.50, "product_description": {"sale_quantity": 2}}']
        )
    ).first()
    assert (row.id, row.product_description, row.sale_quantity) == (
        "1.50",
        '{"sale_quantity":2}',
        None,
    )


def test_unquoted_numbers_are_cast_from_raw_text(spark):
    payloads = [
        '{"id": 9007199254740993.5}',
        '{"store_phone": 5.10, "sale_total_price": 1.50E1}',
    ]
    typed_df = messages.typed_messages(create_messages_df(spark, payloads)).orderBy(
        "seq"
    )
    assert typed_df.select(
        "source_id", "store_phone", "sale_total_price"
    ).collect() == [
        (2**53 + 1, None, None),
        (None, "5.10", 15.0),
    ]


def test_payload_is_parsed_once(spark, sample_dir):
    sales_df = messages.sales(
        messages.classify_messages(
            spark.read.parquet(f"{sample_dir}/sale_messages.parquet")
        )
    )
    assert get_physical_plan(sales_df).count("from_json") == 1


def test_every_csv_record_becomes_one_message_in_order(spark, data_dir):
    published = sorted(
        collect_rows(queries.csv_publish_messages(spark, data_dir)),
        key=lambda message: message["seq"],
    )
    records = list(plain.read_csv_records(data_dir, "*.csv"))

    assert [message["seq"] for message in published] == list(range(1, len(records) + 1))
    for message, (file_name, record_no, record) in zip(published, records):
        fields = {
            name: text if text and text.strip() else None
            for name, text in record.items()
        }
        assert (message["file_name"], message["record_no"]) == (file_name, record_no)
        assert json.loads(message["payload"]) == fields
        assert message["null_fields"] == list(fields.values()).count(None)
        assert all(
            message[name] == fields[name] for name in fields.keys() & message.keys()
        )


def test_restarted_publisher_sends_only_unpublished_records(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name in "abc":
        (tmp_path / "landing" / f"{name}.csv").write_text(
            csv_text(*({"id": f"{name}{n}"} for n in range(3)))
        )
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    full_topic = FolderTopic(spark, str(tmp_path / "whole"))
    partial_topic = FolderTopic(spark, str(tmp_path / "interrupted"))
    assert dict(publisher.publish_files(landing, full_topic).collect()) == {
        "a.csv": 3,
        "b.csv": 3,
        "c.csv": 3,
    }
    partial_topic.send(
        full_topic.read(publisher.PUBLISHED_MESSAGES_SCHEMA).where(
            "seq IN (1, 2, 3, 5)"
        )
    )

    assert dict(publisher.publish_files(landing, partial_topic).collect()) == {
        "b.csv": 2,
        "c.csv": 3,
    }
    assert publisher.publish_files(landing, partial_topic).isEmpty()
    assert_same_rows(
        partial_topic.read().select("payload"), full_topic.read().select("payload")
    )
    assert partial_topic.read().select("seq").distinct().count() == 9


def test_restarted_publisher_preserves_sequence_numbers(spark, tmp_path, monkeypatch):
    def write_csv_files(*names):
        for name in names:
            (tmp_path / f"{name}.csv").write_text(
                csv_text(*({"id": f"{name}{n}"} for n in range(3)))
            )

    def fail_after_partial_send(self, df):
        original_send(self, df.where("file_name = 'c.csv' AND record_no > 1"))
        raise OSError("storage is away")

    write_csv_files("b", "c", "d")
    landing = LandingFolder(spark, str(tmp_path))
    topic = FolderTopic(spark, f"{tmp_path}-t")
    original_send = FolderTopic.send
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FolderTopic, "send", fail_after_partial_send)
        publisher.publish_files(landing, topic)
    write_csv_files("a")
    publisher.publish_files(landing, topic)
    published = messages.decode(topic.read(), fields=()).select("seq", "id").collect()
    assert sorted(published) == list(
        enumerate([f"{name}{n}" for name in "bcda" for n in range(3)], 1)
    )


def test_relayed_messages_preserve_order_across_partitions(spark):
    relayed_df = to_kafka_records(
        create_messages_df(spark, ["first", "second", "third"])
    )
    assert relayed_df.select("key").distinct().count() == 3
    reverse_order_exprs = [
        "int(key) AS partition",
        "9L - int(key) AS offset",
        "timestamp_seconds(-int(key)) AS timestamp",
    ]
    received_df = from_kafka_records(
        relayed_df.selectExpr("binary(value) AS value", "headers", *reverse_order_exprs)
    )
    assert [row.payload for row in received_df.orderBy("precedence").collect()] == [
        "first",
        "second",
        "third",
    ]


def test_kafka_options_merge_url_and_session_config(spark):
    with settings(spark, {"spark.tillstar.topic.kafka.security.protocol": "SASL_SSL"}):
        topic = KafkaTopic.at(
            spark,
            "kafka://a.example:9092/sales?kafka.group.id=tills&startingOffsets=latest",
        )
    common_options = {
        "kafka.bootstrap.servers": "a.example:9092",
        "kafka.security.protocol": "SASL_SSL",
    }
    read_options = {
        "subscribe": "sales",
        "kafka.group.id": "tills",
        "startingOffsets": "latest",
        "includeHeaders": True,
    }
    assert topic.reader_options().items() >= (common_options | read_options).items()
    assert (
        topic.writer_options().items()
        >= (common_options | {"topic": "sales", "kafka.acks": "all"}).items()
    )


def test_kafka_sequence_numbers_are_unique_and_preserve_partition_order(spark):
    partition_offsets = [(0, 0), (1, 0), (0, 1), (7, 2**40)]
    records_df = spark.createDataFrame(
        [
            (partition, offset, NOON, "{é}".encode())
            for partition, offset in partition_offsets
        ],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    received_df = from_kafka_records(records_df)
    seqs = [row.seq for row in received_df.collect()]
    assert seqs == sorted(set(seqs))
    assert (
        dict(received_df.dtypes) == {**MESSAGES_SCHEMA, "precedence": "bigint"}
        and received_df.first().payload == "{é}"
    )


def test_kafka_url_is_parsed_into_servers_and_topic(spark):
    topic = KafkaTopic.at(spark, "kafka://a.example:9092,b.example:9092/sales")
    assert (topic.servers, topic.name) == ("a.example:9092,b.example:9092", "sales")
    with pytest.raises(ValueError):
        KafkaTopic.at(spark, "kafka://a.example:9092")
