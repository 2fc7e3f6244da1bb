"""Streaming jobs over order messages.

``source`` is a Kafka topic or a directory (see ``bazaarlens.streaming.transport``). By default a
job processes all available messages, stops and returns its output read from the sink; ``settings``
can keep it running on a processing-time trigger. Given the same output and checkpoint directories,
a job resumes where it stopped, without data loss or double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from bazaarlens.functions.delivery import PURCHASE_TIME_COL
from bazaarlens.functions.money import CENTS_DECIMAL_TYPE
from bazaarlens.functions.parsing import parse_timestamp
from bazaarlens.ml import training
from bazaarlens.ml.effects import fit_effect_model
from bazaarlens.ml.split import in_train
from bazaarlens.plans.features import training_table
from bazaarlens.runtime.scratch import cached, create_scratch_dir
from bazaarlens.schemas import ORDER_EVENT
from bazaarlens.sources.tables import Tables
from bazaarlens.streaming import events, metrics, transport
from bazaarlens.streaming.job import StreamJob, StreamSettings
from bazaarlens.streaming.scoring import EVENT_FEATURES, SCORE_COLUMNS, event_features
from bazaarlens.streaming.sinks import RunningTotalsSink, read_batches, write_batch

_ARRIVAL_HOUR_SCHEMA = {"received_date": "date", "hour_start": "timestamp_ntz"}


def order_stream_job(
    spark: SparkSession,
    source: str,
    settings: StreamSettings | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Archive every order message as JSON and compute metrics over 10-second arrival-time windows.

    The two queries run concurrently. The metrics table retains every window with its order ids,
    grouped by category, city and payment type. A micro-batch rewrites only the hours it affects.
    """
    job = StreamJob(spark, source, settings)
    decoded = events.decode_messages(job.messages)
    job.append("archive", decoded.select(*ORDER_EVENT), "json", archive_dir)
    sink = job.board("metrics", decoded, "received_at")
    job.run()
    return sink.read()


def parse_order_events(
    spark: SparkSession, source: str, settings: StreamSettings | None = None
) -> DataFrame:
    """Decode the stream into a Parquet table of ten typed fields, null for malformed messages."""
    job = StreamJob(spark, source, settings)
    decoded = events.decode_messages(job.messages)
    sink = job.append("events", decoded.select("message_id", *ORDER_EVENT))
    job.run()
    return sink.read()


def stream_archive_orders(
    spark: SparkSession,
    source: str,
    settings: StreamSettings | None = None,
    file_format: str = "json",
) -> DataFrame:
    """Append every decoded message to an archive exactly once, across stops and restarts."""
    job = StreamJob(spark, source, settings)
    archive_sink = job.append("archive", events.order_events(job.messages), file_format)
    job.run()
    return archive_sink.read()


def stream_dedup_orders(
    spark: SparkSession, source: str, settings: StreamSettings | None = None
) -> DataFrame:
    """Append deduplicated orders to a table, regardless of how often or late duplicates arrive."""
    job = StreamJob(spark, source, settings)
    orders = events.deduplicate_order_events(events.order_events(job.messages))
    sink = job.append("unique_orders", orders)
    job.run()
    return sink.read()


def stream_processing_time_metrics(
    spark: SparkSession,
    source: str,
    settings: StreamSettings | None = None,
    list_orders: bool = False,
) -> DataFrame:
    """Compute metrics over 10-second processing-time windows and return totals across windows.

    ``list_orders`` adds the order ids to the emitted windows. Leave it disabled when processing a
    backlog, because the entire backlog falls into one window.
    """
    job = StreamJob(spark, source, settings)
    timestamped_orders = metrics.with_processing_time(events.order_events(job.messages))
    sink = job.board(
        "clock_metrics", timestamped_orders, "processing_time", list_orders
    )
    job.run()
    return metrics.aggregate_windows(sink.read())


def stream_event_time_metrics(
    spark: SparkSession,
    source: str,
    settings: StreamSettings | None = None,
    tolerance_minutes: int = 10,
) -> DataFrame:
    """Compute metrics over 10-second purchase-time windows, with bounded state for any run length.

    Each micro-batch writes to the ``windows`` table and keeps no state in memory, so out-of-order
    messages are still counted. Messages whose purchase time is invalid or differs from their
    arrival time by more than the tolerance are routed to ``set_aside``.
    """
    job = StreamJob(spark, source, settings)
    decoded = events.decode_messages(job.messages)
    within_tolerance = metrics.is_within_arrival_tolerance(tolerance_minutes)
    sink = job.board(
        "windows",
        decoded.filter(within_tolerance),
        parse_timestamp(PURCHASE_TIME_COL),
        list_orders=False,
    )
    job.append(
        "set_aside", decoded.filter(~within_tolerance).select(job.messages.columns)
    )
    job.run()
    return sink.read()


def stream_daily_totals_upsert(
    spark: SparkSession, source: str, settings: StreamSettings | None = None
) -> DataFrame:
    """Upsert daily order counts and revenue by city and payment type, including late messages."""
    job = StreamJob(spark, source, settings)
    orders = events.order_events(job.messages)
    totals_sink = RunningTotalsSink(
        spark,
        job.folder("daily_totals"),
        keys={
            "purchase_date": "date",
            "customer_city": "string",
            "payment_type": "string",
        },
        measures={"total_orders": "bigint", "revenue_cents": CENTS_DECIMAL_TYPE},
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_sink.add(metrics.daily_totals(batch_df), batch_id)

    job.for_each_batch("daily_totals", orders, upsert_batch)
    job.run()
    return metrics.with_revenue(totals_sink.read())


def stream_category_demand(
    spark: SparkSession,
    source: str,
    settings: StreamSettings | None = None,
    tables_dir: str | None = None,
) -> DataFrame:
    """Aggregate hourly demand per English category, splitting multi-product orders by category.

    Each micro-batch reloads the category translation from ``tables_dir`` (default: ``source``).
    """
    job = StreamJob(spark, source, settings)
    demand_sink = RunningTotalsSink(
        spark,
        job.folder("category_demand"),
        keys={**_ARRIVAL_HOUR_SCHEMA, "product_category_name_english": "string"},
        measures={"total_orders": "bigint", "product_lines": "bigint"},
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        translation = Tables(batch_df.sparkSession, tables_dir or source).translation
        demand_sink.add(
            metrics.category_demand(events.decode_messages(batch_df), translation),
            batch_id,
        )

    job.for_each_batch("category_demand", job.messages, upsert_batch)
    job.run()
    return demand_sink.read().drop("received_date")


def stream_message_quality(
    spark: SparkSession, source: str, settings: StreamSettings | None = None
) -> DataFrame:
    """Validate messages as they arrive and count the outcomes per hour.

    Messages that are not ``ok`` go to ``quarantine`` with their id, raw payload and outcome.
    """
    job = StreamJob(spark, source, settings)
    is_invalid = col("outcome") != "ok"
    validated = events.with_validation_outcome(
        events.decode_messages(job.messages)
    ).select(
        "message_id",
        "received_at",
        when(is_invalid, col("payload")).alias("payload"),
        "outcome",
    )
    counts_sink = RunningTotalsSink(
        spark,
        job.folder("message_quality"),
        keys={**_ARRIVAL_HOUR_SCHEMA, "outcome": "string"},
        measures={"message_count": "bigint"},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_batch(batch_df.filter(is_invalid), job.folder("quarantine"), batch_id)
            counts_sink.add(metrics.outcome_counts(batch_df), batch_id)

    job.for_each_batch("message_quality", validated, process_batch)
    job.run()
    return counts_sink.read().drop("received_date")


def stream_score_orders(
    spark: SparkSession,
    source: str,
    settings: StreamSettings | None = None,
    tables_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict satisfaction for each streamed order from its event fields and write to ``scores``.

    If ``model_dir`` (default: ``model`` in the output directory) has no model yet, one is fitted on
    the training split in ``tables_dir`` (default: ``source``) and saved, so a resumed job reuses
    the same model. Nothing is scored unless the training split contains both labels.
    """
    job, tables_dir = StreamJob(spark, source, settings), tables_dir or source
    model_dir = model_dir or job.folder("model")
    scores_dir = job.folder("scores")
    if not training.has_model(spark, model_dir):
        train_df = training_table(spark, tables_dir).filter(in_train())
        fitted_model = fit_effect_model(train_df, EVENT_FEATURES)
        if fitted_model is None:
            return read_batches(spark, scores_dir, SCORE_COLUMNS)
        training.save_model(spark, fitted_model.pipeline, model_dir)
    model = training.load_model(model_dir)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            features = event_features(
                batch_df, Tables(batch_df.sparkSession, tables_dir).translation
            )
            scores = training.score_orders(model, features).select(*SCORE_COLUMNS)
            write_batch(scores, scores_dir, batch_id)

    job.for_each_batch(
        "scores", events.decode_messages(job.messages).drop("payload"), score_batch
    )
    job.run()
    return read_batches(spark, scores_dir, SCORE_COLUMNS)


def broker_order_transport(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = None,
    resend_history: bool = False,
) -> DataFrame:
    """Test a topic end to end: subscribe at the latest offset, publish and return consumed events.

    The events come from the readable messages in ``data_dir``. ``topic`` is a ``kafka://`` URI; if
    omitted, a scratch directory is used instead. Consumers of a live topic would double count the
    replayed orders, so passing a topic requires ``resend_history`` as confirmation.
    """
    if topic and not resend_history:
        raise ValueError(
            f"this sends every past order to {topic}; confirm with resend_history"
        )
    topic = topic or create_scratch_dir(spark, "topic")
    outgoing = events.decode_messages(transport.read_messages(spark, data_dir)).filter(
        "readable"
    )
    job = StreamJob(spark, topic, StreamSettings())
    received_sink = job.append("received", events.order_events(job.messages))
    # The first run checkpoints the topic's end offsets; the second resumes from them.
    job.run()
    transport.publish(outgoing, topic)
    job.run()
    return received_sink.read()
