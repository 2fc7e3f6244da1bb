"""Product and category revenue: item ``price`` excluding freight, across all order statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, substring

from bazaarlens.functions.aggregates import sum_or_zero
from bazaarlens.functions.delivery import PURCHASE_TIME_COL
from bazaarlens.functions.money import sum_amount, sum_cents, to_amount
from bazaarlens.functions.times import month_label, month_start
from bazaarlens.operators.joins import HotKeys, join_dimension
from bazaarlens.operators.windows import lag_by_period, percent_of_total
from bazaarlens.runtime.scratch import materialize

CATEGORY_COL = "product_category_name"
ENGLISH_CATEGORY_COL = "product_category_name_english"


def _roll_up_to_categories(
    product_cents: DataFrame, products: DataFrame, translation: DataFrame, *keys: str
) -> DataFrame:
    """Sum product ``cents`` by English category name, pre-aggregating on each join key."""
    return (
        product_cents.join(products, "product_id")
        .groupBy(CATEGORY_COL, *keys)
        .agg(F.sum("cents").alias("cents"))
        .join(translation, CATEGORY_COL)
        .groupBy(ENGLISH_CATEGORY_COL, *keys)
        .agg(F.sum("cents").alias("cents"))
    )


def _monthly_product_revenue(
    orders: DataFrame, items: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    order_months = orders.select(
        "order_id", month_start(PURCHASE_TIME_COL).alias("period")
    )
    return (
        join_dimension(items, order_months, "order_id", "inner", hot=hot)
        .groupBy("product_id", "period")
        .agg(sum_cents("price").alias("cents"))
    )


def _monthly_growth(partition_col: str) -> list[Column]:
    return [
        month_label("period").alias("month"),
        to_amount("cents").alias("revenue"),
        to_amount(col("cents") - lag_by_period("cents", "period", partition_col)).alias(
            "growth"
        ),
    ]


def product_and_seller_totals(items: DataFrame) -> DataFrame:
    """Sum revenue in ``cents`` per product and per seller in one pass. The ungrouped ID is null."""
    keys = ("product_id", "seller_id")
    grouped = items.groupingSets([[key] for key in keys], *keys)
    return grouped.agg(sum_cents("price").alias("cents"))


def category_revenue_share(
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    cents: str | None = None,
) -> DataFrame:
    """Return revenue and percentage of total by English category name, highest first.

    Unknown products and untranslated categories are excluded from both the rows and the total.
    If ``items`` is pre-aggregated, ``cents`` names the column holding its revenue in cents.
    """
    total_cents = F.sum(cents) if cents else sum_cents("price")
    product_cents = items.groupBy("product_id").agg(total_cents.alias("cents"))
    return (
        _roll_up_to_categories(product_cents, products, translation)
        .select(
            ENGLISH_CATEGORY_COL,
            to_amount("cents").alias("revenue"),
            percent_of_total("cents").alias("revenue_percentage"),
        )
        .orderBy(desc("revenue"), ENGLISH_CATEGORY_COL)
    )


def top_categories(category_shares: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by revenue. Percentages remain relative to all categories."""
    return category_shares.orderBy(desc("revenue"), ENGLISH_CATEGORY_COL).limit(n)


def category_monthly_growth(
    orders: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Compute each category's monthly revenue, growth and share of the month's total."""
    monthly_revenue = _roll_up_to_categories(
        _monthly_product_revenue(orders, items), products, translation, "period"
    )
    return monthly_revenue.select(
        ENGLISH_CATEGORY_COL,
        *_monthly_growth(ENGLISH_CATEGORY_COL),
        percent_of_total("cents", "period").alias("revenue_percentage"),
    )


def product_monthly_growth(
    orders: DataFrame, items: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Compute each product's monthly revenue and the change from its previous month with sales."""
    return _monthly_product_revenue(orders, items, hot).select(
        "product_id", *_monthly_growth("product_id")
    )


def top_product_trends(orders: DataFrame, items: DataFrame, n: int = 5) -> DataFrame:
    """Return the monthly time series of the top ``n`` products by revenue, with short labels."""
    valid_items = items.filter(col("product_id").isNotNull())
    monthly_revenue = materialize(
        _monthly_product_revenue(orders, valid_items), "product-months"
    )
    top_products = (
        monthly_revenue.groupBy("product_id")
        .agg(sum_or_zero("cents").alias("total_cents"))
        .orderBy(desc("total_cents"), "product_id")
        .limit(n)
    )
    return monthly_revenue.join(
        broadcast(top_products), "product_id", "left_semi"
    ).select(
        "product_id",
        substring("product_id", 1, 8).alias("product_label"),
        *_monthly_growth("product_id"),
    )


def product_revenue(
    products: DataFrame, translation: DataFrame, items: DataFrame
) -> DataFrame:
    """Return every product with its category names and revenue (null if it has no sales)."""
    revenue = items.groupBy("product_id").agg(sum_amount("price").alias("revenue"))
    return (
        join_dimension(products, translation, CATEGORY_COL)
        .join(revenue, "product_id", "left")
        .select("product_id", CATEGORY_COL, ENGLISH_CATEGORY_COL, "revenue")
    )
