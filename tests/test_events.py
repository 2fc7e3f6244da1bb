"""Tests for building, publishing and decoding order events."""

import json
from datetime import UTC, datetime

import pytest

from bazaarlens.operators import carts
from bazaarlens.plans import streams
from bazaarlens.schemas import ORDER_EVENT
from bazaarlens.streaming import events, metrics, transport
from tests.support import rows, sorted_rows, table


def decode(spark, *payloads):
    return events.decode_messages(
        table(spark, "order_messages", "payload", *zip(payloads))
    )


def test_payload_must_be_exactly_one_valid_json_object(spark):
    # Synthetic, intentionally malformed payloads.
    malformed = [
        None,
        b"",
        b"null",
        b"7",
        b'"text"',
        b'[{"order_id": "a"}]',
        b'{"order_id": "a", "price": 1',
        b'{"order_id": "a"} trailing',
        b'{"order_id": "a"}]',
        b'{"order_id": "a"},null] junk',
        b'{"order_id": "a"},{"order_id": "0"}] junk',
        b'{"order_id": "a"}{"order_id": "b"}',
        b'{"order_id": "a"},{"order_id": "b"}',
        b"{'order_id': 'a'}",
        b'{"order_id": "a", "price": NaN}',
        b'{"order_id": "\xff"}',
    ]
    decoded_df = decode(spark, *malformed, b" {}\n")
    assert rows(decoded_df, "readable") == [(False,)] * len(malformed) + [(True,)]
    assert set(rows(decoded_df, *ORDER_EVENT)) == {(None,) * 10}


@pytest.mark.parametrize(
    "amount", ['"12.5"', '"NaN"', '""', "true", "[1]", '{"price": 1}', "null"]
)
def test_invalid_amount_does_not_affect_other_fields(spark, amount):
    payload = (
        f'{{"order_id": "", "price": {amount}, "freight_value": 7, "ORDER_ID": "x"}}'
    )
    decoded_df = decode(spark, payload.encode())
    assert rows(decoded_df, "order_id", "price", "freight_value") == [("", None, 7.0)]


def test_validation_outcome_reports_first_failed_check(spark):
    valid = {"order_id": "a", "order_purchase_timestamp": "2024-01-01 00:00:00"}
    valid |= {"price": 0.1, "freight_value": 0.2, "payment_value": 0.3}
    cases = {
        "ok": valid,
        "wrong_total": valid | {"payment_value": 0.31},
        "bad_amount": valid | {"payment_value": 0.31, "price": "0.1"},
        "bad_time": valid
        | {"price": None, "order_purchase_timestamp": "2024-02-30 00:00:00"},
        "no_order_id": {},
        "unreadable": [],
    }
    decoded_df = decode(spark, *[json.dumps(case).encode() for case in cases.values()])
    assert rows(events.with_validation_outcome(decoded_df), "outcome") == list(
        zip(cases)
    )


def test_windows_are_start_inclusive_and_keep_duplicate_and_malformed_messages(spark):
    payload = b'{"order_id": "a", "payment_value": 0.1, "payment_type": "boleto"}'
    start = datetime(2024, 1, 1)
    end = datetime(2024, 1, 1, 0, 0, 10)
    records = [
        (start, payload),
        (start.replace(second=9, microsecond=999_999), payload),
        (end, b"{"),
    ]
    messages_df = table(spark, "order_messages", "received_at payload", *records)
    windows_df = metrics.windowed_order_metrics(
        events.decode_messages(messages_df), "received_at"
    )
    report_df = metrics.order_metrics_report(
        windows_df, names={"total_orders": "orders"}
    )
    assert sorted_rows(
        report_df, "window_end", "order_ids", "orders", "total_revenue"
    ) == [
        (end, ["a", "a"], 2, 0.2),
        (end.replace(second=20), [], 0, None),
    ]


@pytest.fixture
def cart(spark):
    checked_out_at = datetime(2024, 1, 1, 10, 0, 0, 900_000)
    return table(
        spark,
        "cart_lines",
        "cart_id line_no product_id product_category_name price qty customer_city checked_out_at",
        (7, 5, "lamp", "a", 520.0, 1, "são paulo", checked_out_at),
        (7, 2, "desk", "a", 389.0, 2, "curitiba", checked_out_at),
        (7, 9, "sofa", "b", 999.0, 0, "recife", checked_out_at),
    )


def test_cart_totals_exclude_zero_quantity_lines(cart):
    assert rows(carts.cart_totals(cart)) == [(7, 3, 1298.0, 37.5, 1335.5)]
    assert rows(carts.cart_totals(cart.filter("qty = 0"))) == [(7, 0, 0.0, 0.0, 0.0)]


def test_published_message_has_all_fields_in_order(cart, tmp_path):
    transport.publish(
        carts.build_order_events(carts.checkout_carts(cart)), str(tmp_path)
    )
    [line] = [
        line
        for file in tmp_path.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert list(json.loads(line.decode("utf-8")).items()) == [
        ("order_id", "order_rt_7"),
        ("customer_id", None),
        ("order_purchase_timestamp", "2024-01-01 10:00:00"),
        ("product_id", "desk, lamp"),
        ("product_category_name", "a, a"),
        ("price", 1298.0),
        ("freight_value", None),
        ("payment_type", None),
        ("payment_value", None),
        ("customer_city", "são paulo"),
    ]


def test_publish_returns_only_messages_from_current_run(cart, tmp_path):
    order_df = carts.build_order_events(carts.checkout_carts(cart))
    published = [
        transport.publish(order_df.limit(count), str(tmp_path)) for count in (1, 1, 0)
    ]
    assert [messages_df.count() for messages_df in published] == [1, 1, 0]
    assert transport.read_messages(cart.sparkSession, str(tmp_path)).count() == 2
    records_df = transport.to_kafka_records(order_df, "first").union(
        transport.to_kafka_records(order_df, "next")
    )
    assert transport.filter_by_run_id(records_df, "next").count() == 1


def test_replaying_orders_to_kafka_requires_resend_history(spark):
    with pytest.raises(ValueError, match="resend_history"):
        streams.broker_order_transport(spark, "tables", "kafka://made-up:9092/orders")


def test_topic_url_is_parsed_into_connector_options():
    # The broker hostnames are placeholders; no connection is made.
    topic = transport.Topic.parse(
        "kafka://one:9092,two:9092/orders?kafka.security.protocol=SSL"
    )
    common = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    source_options = {**common, "subscribe": "orders", "startingOffsets": "latest"}
    assert topic.source_options(streaming=True) == source_options
    assert topic.source_options(streaming=False)["startingOffsets"] == "earliest"
    assert topic.sink_options() == {**common, "topic": "orders"}
    assert transport.Topic.parse("kafka://one:9092").name == transport.DEFAULT_TOPIC
    assert transport.Topic.parse("hdfs://one:9000/orders") is None
    with pytest.raises(ValueError, match="names no broker"):
        transport.Topic.parse("kafka:///orders")


def test_kafka_message_ids_are_unique_across_partitions(spark):
    timestamp = datetime(2024, 1, 1, 12, tzinfo=UTC)
    records_df = spark.createDataFrame(
        [(b"a", 0, 5, timestamp), (b"b", 1, 5, timestamp)],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    first, second = transport.from_kafka_records(records_df).collect()
    assert first == (5, datetime(2024, 1, 1, 12), b"a")
    assert second.message_id != first.message_id
