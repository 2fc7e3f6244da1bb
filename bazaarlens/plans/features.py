"""Order-level feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.operators import features, profiling, summaries
from bazaarlens.sources.tables import Tables


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments to one row per order."""
    return summaries.order_payment_summary(Tables(spark, data_dir).payments)


def enrich_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich order items with product attributes, volume, category and seller state."""
    tables = Tables(spark, data_dir)
    return summaries.enrich_order_items(
        tables.items, tables.products, tables.translation, tables.sellers
    ).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "product_category_name",
        "product_category_name_english",
        "product_photos_qty",
        "product_weight_g",
        "product_volume_cm3",
        "seller_state",
    )


def order_item_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate item, product and seller data into fifteen features per order."""
    tables = Tables(spark, data_dir)
    return summaries.order_item_summary(
        tables.items, tables.products, tables.translation, tables.sellers
    )


def order_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean review score and satisfaction label for each order."""
    return summaries.order_review_summary(Tables(spark, data_dir).reviews)


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by mean review score."""
    return summaries.review_score_distribution(Tables(spark, data_dir).reviews)


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reviewed order with its customer, payment, item and review facts."""
    tables = Tables(spark, data_dir)
    facts = features.order_facts(
        tables.orders,
        tables.customers,
        summaries.order_payment_summary(tables.payments),
        summaries.order_item_totals(tables.items, tables.sellers),
    )
    return features.reviewed_orders(facts, tables.reviews).select(
        "order_id",
        "order_status",
        "customer_unique_id",
        "customer_state",
        "seller_state",
        "same_customer_seller_state",
        "payment_count",
        "payment_value_total",
        "item_count",
        "price_total",
        "freight_value_total",
        "review_score",
    )


def delivery_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive delivery duration, lateness and purchase calendar features for each order."""
    orders = Tables(spark, data_dir).orders
    enriched = features.with_calendar_features(features.with_delivery_features(orders))
    return enriched.select(
        "order_id", *[c for c in enriched.columns if c not in orders.columns]
    )


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 32 model features used for scoring, for both reviewed and unreviewed orders."""
    tables = Tables(spark, data_dir)
    facts = features.order_facts(
        tables.orders,
        tables.customers,
        order_payment_summary(spark, data_dir),
        order_item_summary(spark, data_dir),
    )
    return features.order_features(facts)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, mean review score, label and 32 model features for each reviewed order."""
    reviews = Tables(spark, data_dir).reviews
    return features.reviewed_orders(order_features(spark, data_dir), reviews)


def training_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the training table before imputation."""
    profile = profiling.null_profile(
        {"training_table": training_table(spark, data_dir)}
    )
    return profile.select("column_name", "row_count", "null_count")
