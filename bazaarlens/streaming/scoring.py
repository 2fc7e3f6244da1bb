"""Extract model features from order events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_size, col, posexplode, split

from bazaarlens.functions.aggregates import first_non_null
from bazaarlens.functions.text import fill_blank
from bazaarlens.ml.vectors import FeatureSet
from bazaarlens.operators.catalog import CATEGORY_COL, ENGLISH_CATEGORY_COL
from bazaarlens.operators.joins import join_dimension
from bazaarlens.schemas import LIST_SEPARATOR

EVENT_FEATURES = FeatureSet(
    numeric=("price_total", "freight_value_total", "distinct_product_count"),
    categorical=("payment_type", ENGLISH_CATEGORY_COL),
)

SCORE_COLUMNS = {
    "message_id": "bigint",
    "order_id": "string",
    "distinct_product_count": "double",
    ENGLISH_CATEGORY_COL: "string",
    "probability": "double",
    "prediction": "double",
}


def event_features(decoded_df: DataFrame, translation: DataFrame) -> DataFrame:
    """Compute ``EVENT_FEATURES`` for a batch of decoded messages, skipping null order ids.

    An order's category is the first entry in its category list that has an English translation.
    """
    orders = decoded_df.filter(col("order_id").isNotNull()).withColumnRenamed(
        CATEGORY_COL, "basket"
    )
    entries = posexplode(split("basket", LIST_SEPARATOR)).alias(
        "position", CATEGORY_COL
    )
    basket_categories = (
        join_dimension(
            orders.select("basket").distinct().select("basket", entries),
            translation,
            CATEGORY_COL,
        )
        .groupBy("basket")
        .agg(
            first_non_null(ENGLISH_CATEGORY_COL, "position").alias(ENGLISH_CATEGORY_COL)
        )
    )
    product_ids = array_distinct(split("product_id", LIST_SEPARATOR))
    return join_dimension(orders, basket_categories, "basket").select(
        "message_id",
        "order_id",
        col("price").alias("price_total"),
        col("freight_value").alias("freight_value_total"),
        array_size(product_ids).cast("double").alias("distinct_product_count"),
        *[fill_blank(name).alias(name) for name in EVENT_FEATURES.categorical],
    )
