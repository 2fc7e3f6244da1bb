"""Revenue reports that aggregate ``payment_value`` by purchase time.

Payments are pre-aggregated per order before the join to orders, which reduces shuffle volume and
leaves one row per join key. Duplicate payment rows are included in the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    quarter,
    trunc,
    when,
    year,
    zeroifnull,
)

from bazaarlens.functions.aggregates import percentage, sum_or_zero
from bazaarlens.functions.delivery import PURCHASE_TIME_COL, is_delivered
from bazaarlens.functions.money import multiply_cents, sum_cents, to_amount, to_cents
from bazaarlens.functions.parsing import parse_timestamp
from bazaarlens.functions.times import month_label, month_start
from bazaarlens.operators.windows import lag_by_period


def get_paid_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders that have at least one payment, with the total paid in ``cents``."""
    payment_totals = payments.groupBy("order_id").agg(
        sum_cents("payment_value").alias("cents")
    )
    return orders.join(payment_totals, "order_id")


def get_paid_order_records(raw_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return purchase times and ``cents`` for raw exports, counting payments once per order record.

    An export can contain any number of records per order, so they are counted before the join.
    """
    record_counts = raw_orders.groupBy("order_id", PURCHASE_TIME_COL).count()
    return get_paid_orders(record_counts, payments).select(
        PURCHASE_TIME_COL, multiply_cents("cents", "count").alias("cents")
    )


def aggregate_paid_orders_by_month(paid: DataFrame) -> DataFrame:
    """Aggregate paid orders into at most two rows per month: delivered and all other orders."""
    status = when(is_delivered(), col("order_status")).alias("order_status")
    monthly_groups = paid.groupBy(
        month_start(PURCHASE_TIME_COL).alias(PURCHASE_TIME_COL), status
    )
    return monthly_groups.agg(F.sum("cents").alias("cents"))


def monthly_revenue_growth(paid: DataFrame) -> DataFrame:
    """Return revenue by purchase month and its change from the previous observed month.

    All order statuses are included. Orders with no purchase time form a null month, sorted first.
    """
    return (
        paid.groupBy(month_start(PURCHASE_TIME_COL).alias("period"))
        .agg(F.sum("cents").alias("cents"))
        .select(
            month_label("period").alias("month"),
            to_amount("cents").alias("revenue"),
            to_amount(col("cents") - lag_by_period("cents", "period")).alias(
                "revenue_growth"
            ),
        )
        .orderBy("month")
    )


def quarterly_revenue_growth(paid: DataFrame, status: str = "delivered") -> DataFrame:
    """Return quarterly revenue for ``status`` and its growth from the previous observed quarter."""
    growth = col("cents") - col("previous_cents")
    return (
        paid.filter(col("order_status") == status)
        .groupBy(trunc(col(PURCHASE_TIME_COL).cast("date"), "quarter").alias("period"))
        .agg(F.sum("cents").alias("cents"))
        .withColumn("previous_cents", lag_by_period("cents", "period"))
        .select(
            year("period").alias("year"),
            quarter("period").alias("quarter"),
            to_amount("cents").alias("revenue"),
            to_amount("previous_cents").alias("previous_revenue"),
            to_amount(growth).alias("growth"),
            percentage(growth, "previous_cents").alias("growth_rate_percent"),
        )
        .orderBy("year", "quarter")
    )


def quarterly_revenue_series(quarterly_revenue: DataFrame) -> DataFrame:
    """Format the quarterly report for charts: labels such as ``2022-Q3``, revenue in millions."""
    return quarterly_revenue.select(
        "year",
        "quarter",
        concat("year", lit("-Q"), "quarter").alias("period"),
        "revenue",
        (col("revenue") / 1e6).alias("revenue_millions"),
    )


def duplicate_revenue_impact(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Report how much revenue comes from duplicate payment rows in each purchase month."""
    duplicate_count = col("count") - 1
    order_totals = (
        payments.groupBy(*payments.columns)
        .count()
        .groupBy("order_id")
        .agg(
            F.sum(to_cents("payment_value") * col("count")).alias("cents"),
            F.sum(to_cents("payment_value") * duplicate_count).alias("repeated_cents"),
            F.sum(duplicate_count).alias("repeated_rows"),
        )
    )
    total_cents = F.sum("cents")
    duplicate_cents = F.sum("repeated_cents")
    return (
        orders.join(order_totals, "order_id")
        .groupBy(month_label(PURCHASE_TIME_COL).alias("month"))
        .agg(
            to_amount(total_cents).alias("revenue"),
            to_amount(total_cents - duplicate_cents).alias("deduplicated_revenue"),
            F.sum("repeated_rows").alias("repeated_rows"),
            percentage(duplicate_cents, total_cents).alias("repeated_percentage"),
        )
        .orderBy("month")
    )


def revenue_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders whose payments differ from their item prices plus freight.

    Null amounts count as 0, but the paid or billed total is null if that side has no rows. Both
    inputs are unioned and aggregated together, which takes a single shuffle and no join.
    """
    price, freight, payment = (
        zeroifnull(to_cents(name))
        for name in ("price", "freight_value", "payment_value")
    )
    entries = payments.select("order_id", payment.alias("paid")).unionByName(
        items.select("order_id", (price + freight).alias("billed")),
        allowMissingColumns=True,
    )
    paid, billed = col("paid"), col("billed")
    mismatch_type = (
        when(paid.isNull(), "no_payments")
        .when(billed.isNull(), "no_items")
        .when(paid > billed, "overpaid")
        .otherwise("underpaid")
    )
    return (
        entries.groupBy("order_id")
        .agg(F.sum(paid).alias("paid"), F.sum(billed).alias("billed"))
        .filter(~paid.eqNullSafe(billed))
        .select(
            "order_id",
            to_amount(paid).alias("paid"),
            to_amount(billed).alias("billed"),
            to_amount(zeroifnull(paid) - zeroifnull(billed)).alias("difference"),
            mismatch_type.alias("finding"),
        )
    )


def revenue_with_live_orders(
    orders: DataFrame, payments: DataFrame, events: DataFrame
) -> DataFrame:
    """Return daily revenue from batch orders plus live events for orders not yet in the batch."""
    batch_orders = get_paid_orders(
        orders.select(
            "order_id", col(PURCHASE_TIME_COL).cast("date").alias("purchase_date")
        ),
        payments,
    )
    live_orders = (
        events.filter(col("order_id").isNotNull())
        .groupBy(
            "order_id",
            parse_timestamp(PURCHASE_TIME_COL).cast("date").alias("purchase_date"),
        )
        .agg(sum_cents("payment_value").alias("live_cents"))
        .join(orders, "order_id", "left_anti")
    )
    batch_cents = sum_or_zero("cents")
    live_cents = sum_or_zero("live_cents")
    return (
        batch_orders.unionByName(live_orders, allowMissingColumns=True)
        .filter(col("purchase_date").isNotNull())
        .groupBy("purchase_date")
        .agg(
            to_amount(batch_cents).alias("batch_revenue"),
            to_amount(live_cents).alias("live_revenue"),
            to_amount(batch_cents + live_cents).alias("total_revenue"),
        )
    )
