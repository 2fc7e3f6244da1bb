"""Aggregate order counts and revenue from decoded messages, without deduplicating them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    current_timestamp,
    explode,
    lit,
    make_dt_interval,
    sha2,
    sort_array,
    split,
    unhex,
    window,
)

from bazaarlens.functions.delivery import PURCHASE_TIME_COL
from bazaarlens.functions.money import CENTS_DECIMAL_TYPE, to_amount, to_cents
from bazaarlens.functions.parsing import parse_timestamp
from bazaarlens.functions.text import fill_blank
from bazaarlens.functions.times import hour_start, to_utc_timestamp_ntz
from bazaarlens.operators.catalog import CATEGORY_COL, ENGLISH_CATEGORY_COL
from bazaarlens.operators.joins import join_dimension
from bazaarlens.schemas import LIST_SEPARATOR

DIMENSIONS = (CATEGORY_COL, "customer_city", "payment_type")
DASHBOARD_COLUMNS = (
    "window_end",
    "order_ids",
    *DIMENSIONS,
    "total_orders",
    "total_revenue",
)
WINDOW_DURATION = "10 seconds"


def _totals() -> list[Column]:
    # Sum as a wide decimal so extreme amounts cannot overflow and permanently fail the stream.
    cents = F.sum(to_cents("payment_value").cast(CENTS_DECIMAL_TYPE))
    return [count("order_id").alias("total_orders"), cents.alias("revenue_cents")]


def with_revenue(totals: DataFrame) -> DataFrame:
    """Replace the exact ``revenue_cents`` with ``total_revenue``."""
    return totals.withColumn("total_revenue", to_amount("revenue_cents")).drop(
        "revenue_cents"
    )


def with_processing_time(events: DataFrame) -> DataFrame:
    """Add ``processing_time``, the micro-batch's UTC timestamp, which is stable across replays."""
    return events.withColumn(
        "processing_time", to_utc_timestamp_ntz(current_timestamp())
    )


def windowed_order_metrics(
    events: DataFrame,
    time: Column | str,
    width: str = WINDOW_DURATION,
    list_orders: bool = True,
) -> DataFrame:
    """Aggregate orders and exact revenue by tumbling window, category list, city and payment type.

    Windows are based on ``time``, a timestamp without time zone. With ``list_orders``, each row
    also collects its order ids, so row size grows with the number of orders in the window.
    """
    id_aggs = (
        [sort_array(collect_list("order_id")).alias("order_ids")] if list_orders else []
    )
    metrics_df = events.groupBy(window(time, width), *DIMENSIONS).agg(
        *_totals(), *id_aggs
    )
    return metrics_df.selectExpr(
        "window.end AS window_end",
        *["order_ids"] * list_orders,
        *DIMENSIONS,
        "total_orders",
        "cast(revenue_cents * 0.01 AS decimal(38,2)) AS total_revenue",
    )


def order_metrics_report(
    metrics_df: DataFrame, names: Mapping[str, str] | None = None
) -> DataFrame:
    """Format windowed metrics for display, renaming columns according to ``names``."""
    report = metrics_df.withColumn("total_revenue", col("total_revenue").cast("double"))
    return report.toDF(
        *[(names or {}).get(column, column) for column in report.columns]
    )


def aggregate_windows(report: DataFrame) -> DataFrame:
    """Sum a metrics report across windows, adding the window count and latest window end."""
    return report.groupBy(*DIMENSIONS).agg(
        F.sum("total_orders").alias("total_orders"),
        F.sum(col("total_revenue").cast("decimal(38,2)"))
        .cast("double")
        .alias("total_revenue"),
        count("*").alias("window_count"),
        F.max("window_end").alias("last_window_end"),
    )


def is_within_arrival_tolerance(tolerance_minutes: int) -> Column:
    """Check that the purchase time is valid and within the tolerance before or after arrival."""
    time_diff = F.abs(parse_timestamp(PURCHASE_TIME_COL) - col("received_at"))
    return coalesce(
        time_diff <= make_dt_interval(mins=lit(tolerance_minutes)), lit(False)
    )


def daily_totals(events: DataFrame) -> DataFrame:
    """Total orders and revenue by purchase date (null if invalid), city and payment type."""
    purchase_date = (
        parse_timestamp(PURCHASE_TIME_COL).cast("date").alias("purchase_date")
    )
    return events.groupBy(purchase_date, "customer_city", "payment_type").agg(
        *_totals()
    )


def _arrival_hour() -> list[Column]:
    return [
        col("received_at").cast("date").alias("received_date"),
        hour_start("received_at").alias("hour_start"),
    ]


def outcome_counts(validated_df: DataFrame) -> DataFrame:
    """Count messages by arrival hour and validation outcome."""
    return validated_df.groupBy(*_arrival_hour(), "outcome").agg(
        count("*").alias("message_count")
    )


def category_demand(decoded_df: DataFrame, translation: DataFrame) -> DataFrame:
    """Count a batch's orders and product lines by arrival hour and English category.

    An order counts once per distinct English category; each category list entry counts as a line.
    """
    basket_keys = ["received_date", "hour_start", "basket"]
    exploded_df = (
        decoded_df.dropna(subset=["order_id", CATEGORY_COL])
        .groupBy(*_arrival_hour(), col(CATEGORY_COL).alias("basket"))
        .agg(count("*").alias("orders"))
        .withColumn(CATEGORY_COL, explode(split("basket", LIST_SEPARATOR)))
        .withColumn("basket", unhex(sha2("basket", 256)))
    )
    return (
        join_dimension(exploded_df, translation, CATEGORY_COL)
        .groupBy(
            *basket_keys, fill_blank(ENGLISH_CATEGORY_COL).alias(ENGLISH_CATEGORY_COL)
        )
        .agg(F.max("orders").alias("orders"), F.sum("orders").alias("lines"))
        .groupBy("received_date", "hour_start", ENGLISH_CATEGORY_COL)
        .agg(
            F.sum("orders").alias("total_orders"), F.sum("lines").alias("product_lines")
        )
    )
