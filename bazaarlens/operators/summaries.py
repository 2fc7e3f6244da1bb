"""Aggregate payments, items and reviews to one row per order to prevent join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    dense_rank,
    lit,
    when,
)

from bazaarlens.functions.aggregates import decimal_mean, first_non_null
from bazaarlens.functions.money import mean_amount, sum_amount
from bazaarlens.operators.catalog import CATEGORY_COL, ENGLISH_CATEGORY_COL
from bazaarlens.operators.cleaning import normalize_numerics
from bazaarlens.operators.joins import (
    HotKeys,
    detect_hot_keys,
    join_dimension,
    join_dimensions,
)
from bazaarlens.runtime.sizing import (
    MIN_BYTES_PER_TASK,
    estimate_size_bytes,
    fits_broadcast,
)

_PRODUCT_MEASURE_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
)
_PRODUCT_DIMENSION_COLUMNS = (
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
_VOLUME_COLUMN = "product_volume_cm3"
_DISTINCT_COUNT_COLUMNS = {
    "distinct_product_count": "product_id",
    "distinct_seller_count": "seller_id",
}


def order_payment_summary(payments: DataFrame) -> DataFrame:
    """Return each order's payment total, mean, max installments, count and first non-null type."""
    return payments.groupBy("order_id").agg(
        sum_amount("payment_value").alias("payment_value_total"),
        mean_amount("payment_value").alias("payment_value_avg"),
        F.max("payment_installments").alias("payment_installments_max"),
        count("*").alias("payment_count"),
        first_non_null("payment_type", "payment_sequential").alias("payment_type"),
    )


def order_review_summary(reviews: DataFrame, label_threshold: float = 4) -> DataFrame:
    """Return each order's mean review score and a binary satisfaction ``label``.

    The label is 1 if the score is at least ``label_threshold``, and 0 if it is lower or null.
    """
    return (
        reviews.groupBy("order_id")
        .agg(decimal_mean("review_score").alias("review_score"))
        .withColumn(
            "label", when(col("review_score") >= label_threshold, 1.0).otherwise(0.0)
        )
    )


def review_score_distribution(reviews: DataFrame) -> DataFrame:
    """Count orders by mean review score, in ascending score order."""
    return (
        order_review_summary(reviews)
        .groupBy("review_score")
        .agg(count("*").alias("order_count"))
        .orderBy("review_score")
    )


def _select_seller_states(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_state")


def enrich_order_items(
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    sellers: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Enrich each item with its product's measures, volume and category, and its seller's state.

    Measures are cast to double because dimensions in the wrong unit can overflow an integer volume.
    """
    length, height, width = map(col, _PRODUCT_DIMENSION_COLUMNS)
    product_features = normalize_numerics(
        products,
        dict.fromkeys(_PRODUCT_MEASURE_COLUMNS + _PRODUCT_DIMENSION_COLUMNS, "double"),
    )
    product_features = product_features.select(
        "product_id",
        CATEGORY_COL,
        *_PRODUCT_MEASURE_COLUMNS,
        (length * height * width).alias(_VOLUME_COLUMN),
    )
    enriched_items = join_dimensions(
        items,
        {"seller_id": _select_seller_states(sellers), "product_id": product_features},
        hot=hot,
    )
    return join_dimension(
        enriched_items,
        translation.select(CATEGORY_COL, ENGLISH_CATEGORY_COL),
        CATEGORY_COL,
    )


def _first_seller_state() -> Column:
    return first_non_null("seller_state", "order_item_id").alias("seller_state")


def order_item_totals(items: DataFrame, sellers: DataFrame | None = None) -> DataFrame:
    """Return the item count, total price and total freight per order.

    If ``sellers`` is provided, also include each order's first non-null seller state.
    """
    aggregations = [
        count("*").alias("item_count"),
        sum_amount("price").alias("price_total"),
        sum_amount("freight_value").alias("freight_value_total"),
    ]
    if sellers is not None:
        items = join_dimension(items, _select_seller_states(sellers), "seller_id")
        aggregations.append(_first_seller_state())
    return items.groupBy("order_id").agg(*aggregations)


def order_seller_state(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return each order's first non-null seller state by ``order_item_id``."""
    return order_item_totals(items, sellers).select("order_id", "seller_state")


def _dense_rank_within_order(column: str) -> Column:
    """Return the 1-based dense rank of ``column`` within each order, or 0 for nulls."""
    window = Window.partitionBy("order_id").orderBy(asc_nulls_last(column))
    return (
        when(col(column).isNull(), 0).otherwise(dense_rank().over(window)).cast("long")
    )


def _count_distinct_per_order(
    items: DataFrame, hot_order_ids: list[str], shuffle_partitions: int
) -> DataFrame:
    """Count distinct products and sellers per order, omitting orders with exactly one of each.

    Ranking within an order shuffles each item once, whereas two ``count_distinct`` aggregates
    shuffle it up to four times. Hot orders still use ``count_distinct``, which distributes them
    across all tasks.
    """
    is_hot = col("order_id").isin(hot_order_ids)
    # Each task sorts its rows twice, so target half the usual partition size.
    num_partitions = min(
        2 * shuffle_partitions, 1 + estimate_size_bytes(items) // MIN_BYTES_PER_TASK
    )
    counts = (
        items.filter(~is_hot)
        .repartition(num_partitions, "order_id")
        .withColumns(
            {
                name: _dense_rank_within_order(column)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            }
        )
        .groupBy("order_id")
        .agg(*[F.max(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS])
    )
    if hot_order_ids:
        aggregations = [
            count_distinct(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ]
        counts = counts.unionByName(
            items.filter(is_hot).groupBy("order_id").agg(*aggregations)
        )
    non_default_counts = counts.filter(
        "distinct_product_count != 1 OR distinct_seller_count != 1"
    )
    return non_default_counts.repartition("order_id")


def order_item_summary(
    items: DataFrame, products: DataFrame, translation: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute 15 features per order from its items, products and sellers.

    Distinct counts are computed separately from a three-column projection. Combining them with the
    other aggregates would triple the number of wide rows, and ``collect_set`` cannot spill to disk.
    """
    shuffle_partitions = int(
        items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot, hot_order_ids = None, []
    if not fits_broadcast(items):
        # Hot orders need an extra scan, which is not worthwhile below 10% of a partition.
        min_shares = {"order_id": 0.1 / shuffle_partitions}
        hot = detect_hot_keys(
            items, "order_id", "product_id", "seller_id", min_shares=min_shares
        )
        hot_order_ids = [
            order_id for order_id in hot["order_id"] if order_id is not None
        ]
    has_order_id = col("order_id").isNotNull()
    distinct_counts = [
        when(has_order_id, coalesce(name, lit(1))).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    price_total = sum_amount("price")
    freight_total = sum_amount("freight_value")
    aggregations = {
        "price_total": price_total,
        "price_avg": mean_amount("price"),
        "freight_value_total": freight_total,
        "freight_value_avg": mean_amount("freight_value"),
        **{
            f"{name}_avg": avg(name)
            for name in (*_PRODUCT_MEASURE_COLUMNS, _VOLUME_COLUMN)
        },
        ENGLISH_CATEGORY_COL: first_non_null(ENGLISH_CATEGORY_COL, "order_item_id"),
        "seller_state": _first_seller_state(),
        "freight_ratio": freight_total / when(price_total > 0, price_total),
    }
    return (
        enrich_order_items(items, products, translation, sellers, hot)
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            *[expr.alias(name) for name, expr in aggregations.items()],
        )
        .join(
            _count_distinct_per_order(items, hot_order_ids, shuffle_partitions),
            "order_id",
            "left",
        )
        .select("order_id", "item_count", *distinct_counts, *aggregations)
    )
