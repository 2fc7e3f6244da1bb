"""DataFrame-based feature preprocessing, fitted on the training set and applied to any dataset."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    percentile_approx,
    stddev_samp,
    when,
)

from bazaarlens.operators.joins import join_dimensions
from bazaarlens.operators.windows import with_preceding_sum
from bazaarlens.runtime.scratch import materialize

MEDIAN_ACCURACY = 2_500


def _nan_to_null(name: str) -> Column:
    return expr(f"nanvl(double(`{name}`), NULL)")


def feature_medians(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each feature's value count, missing count and approximate median in one pass.

    The median is an observed value with a rank error of at most 0.04%. Grouping by feature
    parallelizes the quantile sketch merges across features.
    """
    values = (
        train.select([_nan_to_null(name) for name in columns])
        .toDF(*columns)
        .unpivot([], None, "feature", "value")
        .withColumn("is_missing", col("value").isNull())
    )
    # Add a placeholder row per feature so it appears in the result even if train is empty.
    placeholders = train.sparkSession.tvf.explode(lit(list(columns))).toDF("feature")
    return (
        values.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            count("value").alias("value_count"),
            count_if("is_missing").alias("missing_count"),
            percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("median"),
        )
    )


def learn_medians(train: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return each feature's training median, or None if all its values are missing."""
    return dict(feature_medians(train, columns).select("feature", "median").collect())


def impute_median(train: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_imputed``, replacing null and NaN with the training median."""
    medians = learn_medians(train, columns)
    return df.withColumns(
        {
            f"{name}_imputed": coalesce(_nan_to_null(name), lit(medians[name]))
            for name in columns
        }
    )


def scale_features(
    train: DataFrame, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_scaled``, dividing by the sample standard deviation of the training set.

    Values are not centred and nulls are preserved. Features with zero training variance become 0.
    """
    # Detect constant features with min/max: floating-point error can make their stddev nonzero.
    stddevs = train.agg(
        *[when(F.min(name) < F.max(name), stddev_samp(name)) for name in columns]
    ).first()

    def scale(value: Column, stddev: float | None) -> Column:
        return value / stddev if stddev else when(value.isNotNull(), 0.0)

    return df.withColumns(
        {
            f"{name}_scaled": scale(col(name), stddev)
            for name, stddev in zip(columns, stddevs, strict=True)
        }
    )


def category_counts(
    df: DataFrame, columns: Sequence[str], is_train: Column
) -> DataFrame:
    """Count the training rows for every ``feature`` and ``category`` pair in ``df``."""
    return (
        df.select(is_train.alias("is_train"), *columns)
        .unpivot("is_train", list(columns), "feature", "category")
        .groupBy("feature", "category")
        .agg(count_if("is_train").alias("train_count"))
    )


def index_categories(
    df: DataFrame, columns: Sequence[str], is_train: Column
) -> DataFrame:
    """Index each feature's categories from 0 by descending training frequency, then code point.

    Categories unseen in training share the next index. The mapping stays distributed to support
    high-cardinality features.
    """
    category_mapping = with_preceding_sum(
        category_counts(df, columns, is_train),
        into="category_index",
        value=(col("train_count") > 0).cast("int"),
        order_by=[desc("train_count"), "category"],
        groups=["feature"],
    )
    return category_mapping.withColumn(
        "category_index", col("category_index").cast("int")
    )


def seen_categories(
    category_mapping: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the materialized mapping of training categories and each feature's cardinality."""
    vocabulary = materialize(
        category_mapping.filter(col("train_count") > 0).drop("train_count"),
        "category-codes",
    )
    return vocabulary, dict.fromkeys(columns, 0) | dict(
        vocabulary.groupBy("feature").count().collect()
    )


def with_category_indexes(
    df: DataFrame, vocabulary: DataFrame, cardinalities: Mapping[str, int]
) -> DataFrame:
    """Add ``<feature>_index`` from ``vocabulary``, defaulting to the feature's cardinality."""
    lookups = {
        name: vocabulary.filter(col("feature") == name).select(
            col("category").alias(name), col("category_index").alias(f"{name}_index")
        )
        for name in cardinalities
    }
    unseen_indexes = {f"{name}_index": size for name, size in cardinalities.items()}
    return (
        join_dimensions(df, lookups)
        .fillna(unseen_indexes)
        .select(*df.columns, *unseen_indexes)
    )


def one_hot_encode(
    df: DataFrame, category_mapping: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add the one-hot vector's size (``width``) and nonzero indexes (``hot_slots``).

    Each feature gets one position per training category, plus one for unseen categories.
    """
    vocabulary, cardinalities = seen_categories(category_mapping, columns)
    *offsets, width = accumulate(
        (size + 1 for size in cardinalities.values()), initial=0
    )
    active_indexes = [
        offset + col(f"{name}_index")
        for name, offset in zip(cardinalities, offsets, strict=True)
    ]
    return with_category_indexes(df, vocabulary, cardinalities).select(
        *df.columns,
        lit(width).alias("width"),
        array(*active_indexes).alias("hot_slots"),
    )
