"""Customer value metrics. A customer (``customer_unique_id``) can have many ``customer_id`` values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, when

from bazaarlens.functions.aggregates import percentage
from bazaarlens.functions.delivery import PURCHASE_TIME_COL
from bazaarlens.functions.money import sum_cents, to_amount
from bazaarlens.functions.times import month_label, month_start
from bazaarlens.operators.joins import join_dimension
from bazaarlens.operators.windows import filter_above_mean, percent_of_total

UNIQUE_CUSTOMER_COL = "customer_unique_id"


def customer_spending(paid_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum ``cents`` for each unique customer with a paid order, regardless of order status.

    Orders are pre-aggregated by ``customer_id`` so that each join key appears only once.
    """
    return (
        paid_orders.groupBy("customer_id")
        .agg(F.sum("cents").alias("cents"))
        .join(customers, "customer_id")
        .groupBy(UNIQUE_CUSTOMER_COL)
        .agg(F.sum("cents").alias("cents"))
    )


def above_average_customers(spending: DataFrame) -> DataFrame:
    """Return customers whose total spending is strictly above the mean across all customers."""
    return filter_above_mean(spending, "cents").select(
        UNIQUE_CUSTOMER_COL, to_amount("cents").alias("total_spending")
    )


def top_customers(spending: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` customers with above-average spending, breaking ties by lowest ID."""
    return (
        above_average_customers(spending)
        .orderBy(desc("total_spending"), UNIQUE_CUSTOMER_COL)
        .limit(n)
    )


def customer_segments(
    spending: DataFrame, vip: float = 1000, regular: float = 500
) -> DataFrame:
    """Segment customers as ``VIP``, ``Regular`` or ``Normal`` by inclusive spending thresholds."""
    total = to_amount("cents")
    segment = (
        when(total >= vip, "VIP").when(total >= regular, "Regular").otherwise("Normal")
    )
    return spending.select(
        UNIQUE_CUSTOMER_COL, total.alias("spending"), segment.alias("customer_group")
    )


def segment_mix(segments: DataFrame) -> DataFrame:
    """Return the count and percentage of customers in each segment."""
    return (
        segments.groupBy("customer_group")
        .agg(count("*").alias("customer_count"))
        .withColumn("percentage", percent_of_total("customer_count", places=1))
    )


def customer_cohort_retention(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Includes orders of any status, paid or unpaid. Pre-aggregating to one row per customer and
    month bounds each window partition by the number of months, even for high-volume resellers.
    """
    payment_totals = payments.groupBy("order_id").agg(
        sum_cents("payment_value").alias("cents")
    )
    order_months = orders.select(
        "order_id", "customer_id", month_start(PURCHASE_TIME_COL).alias("month")
    ).dropna()
    customer_ids = customers.select("customer_id", UNIQUE_CUSTOMER_COL).dropna()
    purchases = join_dimension(
        order_months.join(payment_totals, "order_id", "left"),
        customer_ids,
        "customer_id",
        "inner",
        orders,
    )
    months_since = expr(
        "12 * (year(month) - year(first)) + month(month) - month(first)"
    )
    return (
        purchases.groupBy(UNIQUE_CUSTOMER_COL, "month")
        .agg(count("*").alias("orders"), F.sum("cents").alias("cents"))
        .withColumn(
            "first", F.min("month").over(Window.partitionBy(UNIQUE_CUSTOMER_COL))
        )
        .groupBy(
            month_label("first").alias("cohort_month"),
            months_since.alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            to_amount(F.sum("cents")).alias("revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            F.max("active_customers")
            .over(Window.partitionBy("cohort_month"))
            .alias("cohort_size"),
            "active_customers",
            "order_count",
            "revenue",
        )
        .withColumn("retention_rate", percentage("active_customers", "cohort_size"))
        .orderBy("cohort_month", "months_since")
    )
