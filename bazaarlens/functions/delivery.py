"""Canonical definitions of delivery time, lateness and speed for orders with parsed timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from bazaarlens.functions import as_column
from bazaarlens.functions.text import UNKNOWN
from bazaarlens.functions.times import calendar_days

PURCHASE_TIME_COL = "order_purchase_timestamp"
APPROVAL_TIME_COL = "order_approved_at"
DELIVERY_TIME_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

DELIVERY_SPEEDS = ("Fast", "Normal", "Slow")


def is_delivered() -> Column:
    """Return whether the order status is exactly ``delivered``."""
    return col("order_status") == "delivered"


def is_late() -> Column:
    """Return whether delivery was strictly after the estimate, or null if either is missing.

    Estimates are at midnight, so a delivery in the morning of the estimated day is late.
    """
    return col(DELIVERY_TIME_COL) > col(ESTIMATED_DELIVERY_COL)


def delivery_days() -> Column:
    """Return the calendar days from purchase to delivery."""
    return calendar_days(PURCHASE_TIME_COL, DELIVERY_TIME_COL)


def delay_days() -> Column:
    """Return the calendar days from estimated to actual delivery, negative when early."""
    return calendar_days(ESTIMATED_DELIVERY_COL, DELIVERY_TIME_COL)


def delivery_speed(
    days: Column | str, max_fast_days: int = 5, max_normal_days: int = 10
) -> Column:
    """Bucket ``days`` as ``Fast``, ``Normal`` or ``Slow``, or ``Unknown`` if null.

    Both thresholds are inclusive.
    """
    days = as_column(days)
    return (
        when(days.isNull(), UNKNOWN)
        .when(days <= max_fast_days, DELIVERY_SPEEDS[0])
        .when(days <= max_normal_days, DELIVERY_SPEEDS[1])
        .otherwise(DELIVERY_SPEEDS[2])
    )
