"""Deterministic train/test splitting, label distribution and class weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    conv,
    count,
    count_if,
    lit,
    md5,
    nullifzero,
    substring,
    when,
)

from bazaarlens.operators.windows import percent_of_total

SEED = 42


def _hash_digits(key: str, seed: int, start_pos: int) -> Column:
    digest = md5(concat(lit(f"{seed}:"), key))
    return conv(substring(digest, start_pos, 8), 16, 10).cast("bigint")


def in_train(
    key: str = "order_id", train_percent: int = 80, seed: int = SEED
) -> Column:
    """Return a predicate that selects training rows by hashing ``key``.

    Unlike ``randomSplit``, the assignment is stable across data growth, repartitioning and
    task retries.
    """
    return _hash_digits(key, seed, 1) % 100 < train_percent


def fold_number(num_folds: int, key: str = "order_id", seed: int = SEED) -> Column:
    """Assign a cross-validation fold, using different hash digits from ``in_train``."""
    return _hash_digits(key, seed, 9) % num_folds


def train_test_split(df: DataFrame, **options) -> tuple[DataFrame, DataFrame]:
    """Return unstratified training and test sets. ``options`` are passed to ``in_train``."""
    return df.filter(in_train(**options)), df.filter(~in_train(**options))


def with_split(df: DataFrame, **options) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``). ``options`` are passed to ``in_train``."""
    return df.withColumn("split", when(in_train(**options), "train").otherwise("test"))


def label_distribution(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the count and percentage of orders per label, overall or within ``group_cols``."""
    label_name = when(col("label") == 1, "satisfied").otherwise("not satisfied")
    return (
        df.groupBy(*group_cols, "label")
        .agg(label_name.alias("label_name"), count("*").alias("order_count"))
        .withColumn("percentage", percent_of_total("order_count", *group_cols))
        .orderBy(*group_cols, "label")
    )


def class_weights(df: DataFrame) -> DataFrame:
    """Compute each label's train and test row counts and its balanced class weight.

    The weight is n_samples / (n_classes * class_count) over the training set, so every class
    has the same total weight. Labels absent from the training set get a null weight.
    """
    is_train = col("split") == "train"
    class_count = nullifzero("train_count")
    global_window = Window.partitionBy()
    weight = F.sum(class_count).over(global_window) / (
        count(class_count).over(global_window) * class_count
    )
    return (
        df.groupBy("label")
        .agg(
            count_if(is_train).alias("train_count"),
            count_if(~is_train).alias("test_count"),
        )
        .withColumn("class_weight", weight)
    )


def attach_class_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``class_weight`` by broadcast join. ``weights`` has one row per label, two at most."""
    joined = df.join(
        broadcast(weights.select("label", "class_weight")), "label", "left"
    )
    return joined.select(*df.columns, "class_weight")
