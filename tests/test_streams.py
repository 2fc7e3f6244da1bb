"""Streaming integration tests covering multiple micro-batches, restarts, replays and failures."""

from datetime import UTC, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bazaarlens.plans import checkout, streams
from bazaarlens.streaming import events, metrics, runner, transport
from bazaarlens.streaming.job import StreamSettings
from bazaarlens.streaming.sinks import WindowMetricsSink
from tests.support import (
    assert_same_rows,
    append_messages,
    message,
    rows,
    sample_dir,
    sorted_rows,
    write_tables,
)

REPEATABLE_JOBS = [
    "order_stream_job",
    "parse_order_events",
    "stream_archive_orders",
    "stream_dedup_orders",
    "stream_event_time_metrics",
    "stream_daily_totals_upsert",
    "stream_category_demand",
    "stream_message_quality",
]


def delete_last_commits(output_dir):
    """Simulate each query crashing after writing its last batch but before committing it."""
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", [*REPEATABLE_JOBS, "stream_processing_time_metrics"])
def test_empty_stream_returns_no_rows(spark, tmp_path, name):
    (tmp_path / "inbox").mkdir()
    options = (
        {"tables_dir": write_tables(tmp_path)}
        if name == "stream_category_demand"
        else {}
    )
    assert rows(getattr(streams, name)(spark, str(tmp_path / "inbox"), **options)) == []


def test_out_of_order_messages_are_counted_or_quarantined_without_state(
    spark, tmp_path
):
    batches = [
        [(1, "13:00:00", "13:00:00")],
        [
            (2, "12:00:00", "12:10:00"),
            (3, "12:00:00", "23:00:00"),
            (4, "12:00:00", "noon"),
        ],
        [(5, "12:00:00", "11:50:00"), (6, "12:00:00", "11:49:59")],
        [(7, "11:45:00", "11:50:09"), (8, "09:00:00", "09:00:00")],
    ]
    for batch in batches:
        times = [
            (n, f"2024-01-01 {received}", f"2024-01-01 {purchased}")
            for n, received, purchased in batch
        ]
        append_messages(
            tmp_path,
            [
                message(n, received, order_id="a", order_purchase_timestamp=purchased)
                for n, received, purchased in times
            ],
        )
    settings = StreamSettings(output_dir=str(tmp_path / "output"), batch_limit=1)
    windows_df = streams.stream_event_time_metrics(spark, str(tmp_path), settings)
    counts = {
        str(row.window_end.time()): row.total_orders for row in windows_df.collect()
    }
    assert counts == {"09:00:10": 1, "11:50:10": 2, "12:10:10": 1, "13:00:10": 1}
    quarantined_df = spark.read.parquet(str(tmp_path / "output/set_aside"))
    assert sorted_rows(quarantined_df, "message_id") == [(3,), (4,), (6,)]
    assert not (tmp_path / "output/checkpoints/windows/state").exists()


def test_batch_overwrites_only_affected_hour_partitions(spark, tmp_path):
    settings = StreamSettings(output_dir=str(tmp_path / "output"))
    first_batch = [
        message(n, f"2024-01-01 0{n}:30:00", order_id="b", payment_value=0.1)
        for n in (1, 2)
    ]
    streams.order_stream_job(spark, append_messages(tmp_path, first_batch), settings)
    unaffected_partition = tmp_path / "output/metrics/window_hour=2024-01-01T01"
    files_before = set(unaffected_partition.iterdir())
    second_batch = [message(3, "2024-01-01 02:30:09", order_id="a", payment_value=0.2)]
    metrics_df = streams.order_stream_job(
        spark, append_messages(tmp_path, second_batch), settings
    )
    assert sorted_rows(metrics_df, "order_ids", "total_revenue") == [
        (["a", "b"], 0.3),
        (["b"], 0.1),
    ]
    assert set(unaffected_partition.iterdir()) == files_before


def test_live_board_uses_display_names_and_resumes_without_double_counting(
    spark, tmp_path
):
    data_dir = sample_dir("sf0.001")
    output_dir = tmp_path / "output"
    names = "until,orders,goods,city,paid_by,count,takings"
    options = {
        "destination": str(tmp_path / "topic"),
        "settings": StreamSettings(str(output_dir)),
    }
    run_job = partial(
        checkout.checkout_live_board, spark, data_dir, **options, display_names=names
    )
    board_rows = sorted_rows(run_job())
    delete_last_commits(output_dir)
    resumed_df = run_job(send=False)
    assert (
        resumed_df.columns == names.split(",") and sorted_rows(resumed_df) == board_rows
    )
    assert set(resumed_df.columns) < set(
        spark.read.parquet(str(output_dir / "board")).columns
    )
    sent_ids = sorted(
        row.order_id for row in checkout.build_order_events(spark, data_dir).collect()
    )
    assert sorted(order_id for row in board_rows for order_id in row[1]) == sent_ids
    assert spark.read.text(str(output_dir / "archive")).count() == len(sent_ids)


def test_dedup_drops_duplicate_after_a_year_but_keeps_id_collision(spark, tmp_path):
    settings = StreamSettings(output_dir=str(tmp_path / "output"))
    first_batch = [
        message(n, "2023-01-01", order_id="a", price=0, customer_city="")
        for n in range(500)
    ]
    streams.stream_dedup_orders(spark, append_messages(tmp_path, first_batch), settings)
    second_batch = [
        message(501, "2024-01-01", customer_city="", extra=1, price=-0.0, order_id="a"),
        message(502, "2024-01-01", order_id="a", price=0),
        message(503, "2024-01-01", price=1),
    ]
    deduped_df = streams.stream_dedup_orders(
        spark, append_messages(tmp_path, second_batch), settings
    )
    assert sorted_rows(deduped_df, "order_id", "customer_city") == [
        ("a", None),
        ("a", ""),
    ]


def test_processing_time_windows_match_batch_totals(spark, data_dir):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    result_df = streams.stream_processing_time_metrics(spark, data_dir)
    orders_df = events.order_events(transport.read_messages(spark, data_dir))
    totals_df = orders_df.groupBy(*metrics.DIMENSIONS).agg(
        {"order_id": "count", "payment_value": "sum"}
    )
    assert_same_rows(
        rows(result_df, *metrics.DIMENSIONS, "total_orders", "total_revenue"),
        rows(totals_df, *metrics.DIMENSIONS, "count(order_id)", "sum(payment_value)"),
    )
    [(window_count, end)] = set(rows(result_df, "window_count", "last_window_end"))
    assert (
        window_count == 1
        and end.second % 10 == 0
        and 0 < (end - started_at).total_seconds() < 300
    )


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    for message_id, name in enumerate(["first", "second"]):
        input_dir = append_messages(
            tmp_path / name, [message(message_id, "2024-01-01")]
        )
        settings = StreamSettings(
            str(tmp_path / "output"), str(tmp_path / f"{name}-checkpoint")
        )
        counts_df = streams.stream_message_quality(spark, input_dir, settings)
    assert rows(counts_df, "outcome", "message_count") == [("no_order_id", 2)]
    assert spark.read.parquet(str(tmp_path / "output" / "quarantine")).count() == 2


def test_stream_handles_extreme_amounts_and_dates(spark, tmp_path):
    settings = StreamSettings(output_dir=str(tmp_path / "output"))
    amounts_by_date = {
        "0000-01-01": 1e300,
        "0001-01-01": 9e16,
        "1582-10-10": 1,
        "9999-12-31": 1,
    }
    messages = [
        message(
            0,
            "2024-01-01",
            order_purchase_timestamp=f"{day} 00:00:00",
            payment_value=amount,
        )
        for day, amount in amounts_by_date.items()
    ]
    for _ in range(2):
        totals_df = streams.stream_daily_totals_upsert(
            spark, append_messages(tmp_path, messages), settings
        )
    assert sorted_rows(
        totals_df.selectExpr("string(purchase_date)", "total_revenue")
    ) == [
        (None, None),
        ("0001-01-01", 1.8e17),
        ("1582-10-10", 2),
        ("9999-12-31", 2),
    ]


def test_resuming_archive_requires_original_checkpoint(spark, tmp_path):
    input_dir = append_messages(tmp_path, [message(1, "2024-01-01")])
    streams.order_stream_job(spark, input_dir, archive_dir=str(tmp_path / "archive"))
    with pytest.raises(ValueError, match="another checkpoint"):
        streams.order_stream_job(
            spark, input_dir, archive_dir=str(tmp_path / "archive")
        )


@pytest.mark.parametrize("options", [{"follow": True}, {"checkpoint_dir": "progress"}])
def test_follow_and_checkpoint_options_require_output_dir(options):
    with pytest.raises(ValueError, match="output_dir"):
        StreamSettings(**options)


def test_processing_time_trigger_prints_full_table_per_batch(spark, tmp_path, capsys):
    long_id = "order-" + "x" * 60
    input_dir = append_messages(
        tmp_path / "inbox", [message(1, "2024-01-01 00:00:00", order_id=long_id)]
    )
    decoded_df = events.decode_messages(transport.subscribe(spark, input_dir))
    aggregate = partial(metrics.windowed_order_metrics, time="received_at")
    sink = WindowMetricsSink(
        aggregate(decoded_df), str(tmp_path / "metrics"), {}, console_rows=10
    )
    writer = decoded_df.writeStream.foreachBatch(
        lambda df, batch_id: sink.add(aggregate(df), batch_id)
    )
    with runner.running(spark, {"m": writer}, str(tmp_path), "200 milliseconds") as [
        query
    ]:
        query.processAllAvailable()
        append_messages(
            tmp_path / "inbox", [message(2, "2024-01-01 00:01:00", order_id="b")]
        )
        query.processAllAvailable()
    assert not query.isActive
    assert sorted_rows(sink.read(), "order_ids") == [(["b"],), ([long_id],)]
    assert capsys.readouterr().out.count(long_id) == 2


@pytest.mark.parametrize("partitions", [None, 3])
def test_state_store_defaults_apply_only_to_unset_session_config(
    spark, tmp_path, partitions
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    if partitions:
        session.conf.set("spark.sql.shuffle.partitions", partitions)
    counts_df = (
        transport.subscribe(session, sample_dir("sf0.001"))
        .groupBy("received_at")
        .count()
    )
    writers = {"counts": counts_df.writeStream.outputMode("complete").format("noop")}
    with runner.running(session, writers, str(tmp_path), interval=None) as queries:
        runner.await_all(queries)
    [state] = queries[0].lastProgress.stateOperators
    assert state.numShufflePartitions == (
        partitions or spark.sparkContext.defaultParallelism
    )
    assert any(name.startswith("rocksdb") for name in state.customMetrics)


def test_query_failure_stops_all_queries_and_propagates(spark, tmp_path):
    def raise_sink_error(batch_df, batch_id):
        raise RuntimeError("the sink is gone")

    messages_df = transport.subscribe(spark, sample_dir("sf0.001"))
    writers = {
        "healthy": messages_df.writeStream.format("noop"),
        "broken": messages_df.writeStream.foreachBatch(raise_sink_error),
    }
    conf_before = spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="the sink is gone"):
        runner.run_streams(spark, writers, str(tmp_path))
    assert spark.streams.active == []
    assert spark.conf.getAll == conf_before
