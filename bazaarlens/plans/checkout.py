"""Storefront jobs for carts, checkouts and the resulting order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.functions.delivery import PURCHASE_TIME_COL
from bazaarlens.functions.parsing import parse_timestamp
from bazaarlens.operators import carts
from bazaarlens.runtime import filesystem
from bazaarlens.runtime.scratch import create_scratch_dir
from bazaarlens.sources.tables import Tables
from bazaarlens.streaming.events import order_events
from bazaarlens.streaming.job import StreamJob, StreamSettings
from bazaarlens.streaming.metrics import DASHBOARD_COLUMNS
from bazaarlens.streaming.transport import Topic, publish

# Vietnamese column headers for the storefront's order dashboard.
DASHBOARD_DISPLAY_NAMES = (
    "Thoi_Gian_Dat_Hang,Ma_Don_Hang,San_Pham,Thanh_Pho,Phuong_Thuc_Thanh_Toan,So_Luong,"
    "Tong_Doanh_Thu"
)


def cart_totals(
    spark: SparkSession, data_dir: str, unit_freight: float = 12.5
) -> DataFrame:
    """Return units, subtotal, estimated freight and total for every cart, checked out or not."""
    return carts.cart_totals(Tables(spark, data_dir).cart_lines, unit_freight)


def checkout_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one order request per checked-out cart, with its products, categories and subtotal."""
    checkouts = carts.checkout_carts(Tables(spark, data_dir).cart_lines)
    return checkouts.drop("customer_id", "freight_value", "checked_out_at")


def build_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten-field event for each checked-out cart, for inspection before publishing."""
    return carts.build_order_events(
        carts.checkout_carts(Tables(spark, data_dir).cart_lines)
    )


def publish_checkout_orders(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish one JSON order event per checked-out cart to a Kafka topic or a directory.

    Returns the events from this run as a consumer would decode them.
    """
    destination = destination or create_scratch_dir(spark, "published-orders")
    return order_events(publish(build_order_events(spark, data_dir), destination))


def checkout_live_board(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    settings: StreamSettings | None = None,
    archive_dir: str | None = None,
    display_names: str = DASHBOARD_DISPLAY_NAMES,
    send: bool = True,
) -> DataFrame:
    """Publish, consume and archive checkout events, and update the order dashboard.

    The dashboard uses 10-second windows on purchase time. ``display_names`` is a comma-separated
    list of headers for the window end, order ids, category, city, payment type, order count and
    revenue. To resume a stopped consumer, pass the same ``destination`` and ``settings`` with
    ``send=False`` so that the orders are not republished.
    """
    headers = display_names.split(",")
    if len(set(headers)) != len(DASHBOARD_COLUMNS):
        raise ValueError(
            f"display_names needs one distinct name for each of {DASHBOARD_COLUMNS}"
        )
    destination = destination or create_scratch_dir(spark, "published-orders")
    is_topic = Topic.parse(destination) is not None
    if not is_topic:
        filesystem.make_dirs(spark, destination)

    job = StreamJob(spark, destination, settings)
    orders = order_events(job.messages)
    job.append("archive", orders, "json", archive_dir)
    dashboard = job.board(
        "board",
        orders,
        parse_timestamp(PURCHASE_TIME_COL),
        names=dict(zip(DASHBOARD_COLUMNS, headers)),
    )
    if send:
        if is_topic:
            # A new subscription starts at the latest offset, so record it before publishing.
            job.catch_up()
        publish(build_order_events(spark, data_dir), destination)
    job.run()
    return dashboard.read()
