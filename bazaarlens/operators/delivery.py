"""Delivery performance metrics for orders with status ``delivered``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    percentile_approx,
)

from bazaarlens.functions.aggregates import percentage, rounded_ratio
from bazaarlens.functions.delivery import (
    DELIVERY_TIME_COL,
    PURCHASE_TIME_COL,
    DELIVERY_SPEEDS,
    delivery_days,
    delivery_speed,
    is_delivered,
    is_late,
)
from bazaarlens.functions.times import seconds_between
from bazaarlens.operators.cleaning import fill_unknown
from bazaarlens.operators.joins import join_dimension
from bazaarlens.operators.summaries import order_seller_state

SECONDS_PER_DAY = 86_400


def late_delivery_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the count and percentage of late deliveries by customer state, highest rate first.

    Only orders with both an actual and an estimated delivery time are included.
    """
    return (
        orders.filter(is_delivered())
        .select("customer_id", is_late().alias("is_late"))
        .groupBy("customer_id")
        .agg(count("is_late").alias("delivered"), count_if("is_late").alias("late"))
        .filter(col("delivered") > 0)
        .join(customers, "customer_id")
        .groupBy("customer_state")
        .agg(
            F.sum("delivered").alias("total_delivered_orders"),
            F.sum("late").alias("late_orders"),
        )
        .withColumn("late_rate", percentage("late_orders", "total_delivered_orders"))
        .orderBy(desc("late_rate"), "customer_state")
    )


def review_by_delivery_speed(
    orders: DataFrame, reviews: DataFrame, fast: int = 5, normal: int = 10
) -> DataFrame:
    """Return the mean review score for fast, normal and slow deliveries, in that order.

    ``total_orders`` counts review rows, so an order that was reviewed twice counts twice.
    """
    durations = (
        orders.filter(is_delivered())
        .select("order_id", delivery_days().alias("days"))
        .filter(col("days").isNotNull())
    )
    order_reviews = reviews.groupBy("order_id").agg(
        count("*").alias("review_rows"),
        F.sum("review_score").alias("score_total"),
        count("review_score").alias("score_count"),
    )
    return (
        durations.join(order_reviews, "order_id")
        .groupBy(delivery_speed("days", fast, normal).alias("delivery_group"))
        .agg(
            rounded_ratio(F.sum("score_total"), F.sum("score_count")).alias(
                "avg_review"
            ),
            F.sum("review_rows").alias("total_orders"),
        )
        .orderBy(array_position(lit(list(DELIVERY_SPEEDS)), col("delivery_group")))
    )


def route_delivery_quality(
    orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute the late delivery rate and mean delivery days by seller state and customer state.

    Each order is counted once, attributed to its first item with a known seller state.
    """
    deliveries = (
        orders.filter(is_delivered())
        .select(
            "order_id",
            "customer_id",
            is_late().alias("late"),
            delivery_days().alias("days"),
        )
        .dropna(subset=["late", "days"])
    )
    customer_states = customers.select("customer_id", "customer_state")
    routes = join_dimension(
        deliveries, customer_states, "customer_id", keys_from=orders
    ).join(order_seller_state(items, sellers), "order_id", "left")
    route_cols = ["seller_state", "customer_state"]
    return (
        fill_unknown(routes, route_cols)
        .groupBy(*route_cols)
        .agg(
            count("*").alias("total_orders"),
            count_if("late").alias("late_orders"),
            percentage(count_if("late"), count("*")).alias("late_rate"),
            avg("days").alias("avg_delivery_days"),
        )
    )


def delivery_time_quantiles(
    orders: DataFrame, customers: DataFrame, accuracy: int = 2_500
) -> DataFrame:
    """Compute approximate p50, p90 and p99 delivery times in fractional days by customer state.

    Each is an observed duration with a rank error of at most ``1 / accuracy``. Mergeable quantile
    sketches avoid sorting the largest state's rows in a single task.
    """
    percentiles = (50, 90, 99)
    days = seconds_between(PURCHASE_TIME_COL, DELIVERY_TIME_COL) / SECONDS_PER_DAY
    durations = orders.filter(is_delivered()).select("customer_id", days.alias("days"))
    customer_states = customers.select("customer_id", "customer_state")
    quantiles = percentile_approx(
        "days", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        join_dimension(durations, customer_states, "customer_id", "inner")
        .groupBy("customer_state")
        .agg(
            count("days").alias("order_count"),
            *[
                quantiles[i].alias(f"p{percentile}_days")
                for i, percentile in enumerate(percentiles)
            ],
        )
        .filter(col("order_count") > 0)
    )
