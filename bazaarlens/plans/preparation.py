"""Expose each preprocessing step, from training table to model input, as an inspectable table."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from bazaarlens.ml import preparation, split
from bazaarlens.ml.vectors import fit_preparation
from bazaarlens.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    reviewed_orders,
    with_delivery_features,
    with_summaries,
)
from bazaarlens.operators.summaries import order_item_totals, order_payment_summary
from bazaarlens.plans.features import training_table
from bazaarlens.runtime.scratch import materialize
from bazaarlens.sources.tables import Tables


def train_test_split(
    spark: SparkSession, data_dir: str, train_percent: int = 80, seed: int = split.SEED
) -> DataFrame:
    """Return each reviewed order's label and train/test split, assigned deterministically by ID."""
    tables = Tables(spark, data_dir)
    labels = reviewed_orders(tables.orders, tables.reviews).select("order_id", "label")
    return split.with_split(labels, train_percent=train_percent, seed=seed)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution (satisfied vs. unsatisfied) of reviewed orders."""
    return split.label_distribution(train_test_split(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label counts per split and the class weights that balance the training set."""
    return split.class_weights(train_test_split(spark, data_dir))


def attach_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add class weights computed from the training set to the orders in both splits."""
    orders = train_test_split(spark, data_dir).select("order_id", "split", "label")
    return split.attach_class_weights(orders, split.class_weights(orders))


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training set median and missing value count for all 27 numeric features."""
    train, _ = split.train_test_split(training_table(spark, data_dir))
    return preparation.feature_medians(train, NUMERIC_FEATURES)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute delivery days, approval hours and payment total with training set medians.

    Returns both the original and the imputed values.
    """
    columns = ["delivery_days", "approval_hours", "payment_value_total"]
    tables = Tables(spark, data_dir)
    orders = reviewed_orders(with_delivery_features(tables.orders), tables.reviews)
    orders = with_summaries(orders, order_payment_summary(tables.payments))
    orders = materialize(orders.select("order_id", *columns), "features")
    return preparation.impute_median(orders.filter(split.in_train()), orders, columns)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale item count and monetary totals by their training set standard deviations."""
    columns = [
        "item_count",
        "price_total",
        "freight_value_total",
        "payment_value_total",
    ]
    tables = Tables(spark, data_dir)
    orders = with_summaries(
        reviewed_orders(tables.orders, tables.reviews),
        order_item_totals(tables.items),
        order_payment_summary(tables.payments),
    )
    orders = materialize(orders.select("order_id", *columns), "features")
    scaled = preparation.scale_features(
        orders.filter(split.in_train()), orders, columns
    )
    return scaled.drop(*columns)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the five categorical features by training set frequency."""
    orders = training_table(spark, data_dir)
    return preparation.index_categories(orders, CATEGORICAL_FEATURES, split.in_train())


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five active indices and the size of each reviewed order's one-hot vector."""
    orders = training_table(spark, data_dir).select("order_id", *CATEGORICAL_FEATURES)
    orders = materialize(orders, "features")
    category_indices = preparation.index_categories(
        orders, CATEGORICAL_FEATURES, split.in_train()
    )
    encoded = preparation.one_hot_encode(orders, category_indices, CATEGORICAL_FEATURES)
    return encoded.drop(*CATEGORICAL_FEATURES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and scaled feature vectors of each reviewed order as arrays."""
    orders = materialize(training_table(spark, data_dir), "features")
    vectors = fit_preparation(orders.filter(split.in_train())).transform(orders)
    array_columns = {
        name: vector_to_array(name) for name in ("raw_features", "features")
    }
    return vectors.withColumns(array_columns).select(
        "order_id", "label", size("features").alias("width"), *array_columns
    )
