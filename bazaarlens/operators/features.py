"""Order-level features for the satisfaction models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, month, year, zeroifnull

from bazaarlens.functions.delivery import (
    APPROVAL_TIME_COL,
    DELIVERY_TIME_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TIME_COL,
    delay_days,
    delivery_days,
    is_late,
)
from bazaarlens.functions.text import fill_blank
from bazaarlens.functions.times import calendar_days, seconds_between
from bazaarlens.operators.joins import join_dimension
from bazaarlens.operators.summaries import order_review_summary

# The model's input columns, in feature vector order.
NUMERIC_FEATURES = (
    "payment_value_total",
    "payment_value_avg",
    "payment_installments_max",
    "payment_count",
    "item_count",
    "distinct_product_count",
    "distinct_seller_count",
    "price_total",
    "price_avg",
    "freight_value_total",
    "freight_value_avg",
    "freight_ratio",
    "product_name_lenght_avg",
    "product_description_lenght_avg",
    "product_photos_qty_avg",
    "product_weight_g_avg",
    "product_volume_cm3_avg",
    "delivery_days",
    "estimated_delivery_days",
    "delivery_delay_days",
    "approval_hours",
    "is_late_delivery",
    "has_delivery_info",
    "same_customer_seller_state",
    "purchase_year",
    "purchase_month",
    "purchase_dayofweek",
)
CATEGORICAL_FEATURES = (
    "order_status",
    "payment_type",
    "customer_state",
    "seller_state",
    "product_category_name_english",
)


def _with_double_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.withColumns({name: expr.cast("double") for name, expr in columns.items()})


def with_delivery_features(orders: DataFrame) -> DataFrame:
    """Add order lifecycle durations and lateness, which are null when a timestamp is missing."""
    features = {
        "delivery_days": delivery_days(),
        "estimated_delivery_days": calendar_days(
            PURCHASE_TIME_COL, ESTIMATED_DELIVERY_COL
        ),
        "delivery_delay_days": delay_days(),
        "approval_hours": seconds_between(PURCHASE_TIME_COL, APPROVAL_TIME_COL) / 3600,
        "is_late_delivery": is_late(),
        "has_delivery_info": col(DELIVERY_TIME_COL).isNotNull(),
    }
    return _with_double_columns(orders, features)


def with_calendar_features(orders: DataFrame) -> DataFrame:
    """Add the purchase year, month and day of week (Sunday = 1)."""
    features = {
        "purchase_year": year(PURCHASE_TIME_COL),
        "purchase_month": month(PURCHASE_TIME_COL),
        "purchase_dayofweek": dayofweek(PURCHASE_TIME_COL),
    }
    return _with_double_columns(orders, features)


def with_same_state_flag(facts: DataFrame) -> DataFrame:
    """Add a flag that is 1 if the customer and seller states are non-null and equal, else 0."""
    is_same_state = col("customer_state") == col("seller_state")
    return facts.withColumn(
        "same_customer_seller_state", zeroifnull(is_same_state.cast("double"))
    )


def with_summaries(orders: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Left join summaries with one row per order. The joins share the ``order_id`` partitioning."""
    for summary in summaries:
        orders = orders.join(summary, "order_id", "left")
    return orders


def reviewed_orders(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return reviewed orders, with mean ``review_score`` and ``label`` before the order fields."""
    return order_review_summary(reviews).join(orders, "order_id")


def order_facts(
    orders: DataFrame,
    customers: DataFrame,
    payment_summary: DataFrame,
    item_summary: DataFrame,
) -> DataFrame:
    """Build a wide fact table with one row per order of any status. Unmatched columns are null."""
    customer_dim = customers.select(
        "customer_id", "customer_unique_id", "customer_state"
    )
    facts = with_summaries(
        join_dimension(orders, customer_dim, "customer_id"),
        payment_summary,
        item_summary,
    )
    return with_same_state_flag(facts)


def order_features(facts: DataFrame) -> DataFrame:
    """Return ``order_id``, 27 numeric features as doubles and 5 non-blank categorical features."""
    return with_calendar_features(with_delivery_features(facts)).select(
        "order_id",
        *[col(name).cast("double") for name in NUMERIC_FEATURES],
        *[fill_blank(name).alias(name) for name in CATEGORICAL_FEATURES],
    )
