"""Diagnostic tables of business metrics for scored orders. Averages ignore nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from bazaarlens.functions.aggregates import rounded_mean
from bazaarlens.functions.delivery import delivery_speed
from bazaarlens.functions.money import mean_amount

EXPLANATORY_FEATURES = (
    "payment_value_total",
    "price_total",
    "freight_value_total",
    "delivery_days",
    "delivery_delay_days",
    "is_late_delivery",
    "payment_type",
    "customer_state",
    "seller_state",
    "product_category_name_english",
)


def _mean_aggregates() -> dict[str, Column]:
    return {
        "avg_review_score": rounded_mean("review_score"),
        "avg_payment_value": F.round(mean_amount("payment_value_total"), 2),
        "avg_price_total": F.round(mean_amount("price_total"), 2),
        "avg_freight_value": F.round(mean_amount("freight_value_total"), 2),
        "avg_delivery_days": rounded_mean("delivery_days"),
        "avg_delivery_delay_days": rounded_mean("delivery_delay_days"),
        "late_delivery_ratio": rounded_mean("is_late_delivery", places=4),
    }


def _summarize_groups(
    orders: DataFrame, group_cols: list[Column | str], metrics: list[str]
) -> DataFrame:
    aggregates = _mean_aggregates()
    return orders.groupBy(*group_cols).agg(
        count("*").alias("total_orders"),
        *[aggregates[name].alias(name) for name in metrics],
    )


def diagnostics_by_prediction(predictions: DataFrame) -> DataFrame:
    """Summarize review score, order value and delivery metrics per confusion matrix cell."""
    group_cols = ["label", "prediction"]
    return _summarize_groups(predictions, group_cols, list(_mean_aggregates())).orderBy(
        *group_cols
    )


def diagnostics_by_lateness(orders: DataFrame) -> DataFrame:
    """Summarize review score, value and delivery days for undelivered, on-time and late orders."""
    metrics = ["avg_review_score", "avg_payment_value", "avg_delivery_days"]
    return _summarize_groups(orders, ["is_late_delivery"], metrics).orderBy(
        "is_late_delivery"
    )


def diagnostics_by_delivery_speed(orders: DataFrame) -> DataFrame:
    """Summarize review score, order value and freight by delivery speed, highest score first."""
    speed = delivery_speed("delivery_days").alias("delivery_group")
    metrics = ["avg_review_score", "avg_payment_value", "avg_freight_value"]
    return _summarize_groups(orders, [speed], metrics).orderBy(
        desc("avg_review_score"), "delivery_group"
    )


def sample_predictions(predictions: DataFrame, n: int = 200) -> DataFrame:
    """Return the first ``n`` predictions by order id, with their explanatory features."""
    outcome_cols = ("order_id", "review_score", "label", "prediction")
    return (
        predictions.select(*outcome_cols, *EXPLANATORY_FEATURES)
        .orderBy("order_id")
        .limit(n)
    )


def samples_per_model(predictions: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` rows per ``model`` by order id, limiting before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("model").orderBy("order_id"))
    samples = predictions.withColumn("place", row_number).filter(col("place") <= n)
    return samples.drop("place").orderBy("model", "order_id")
