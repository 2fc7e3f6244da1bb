"""Tests that optimizations for training on large tables do not change the models."""

import time

import pytest
from bazaarlens.ml.vectors import FeatureSet
from bazaarlens.plans import models
from bazaarlens.runtime.concurrency import ResourceLimiter
from tests.support import rows, sample_dir

FEATURES = FeatureSet(("x",), ("kind", "side"))


def orders(spark, num_rows, num_kinds=11, num_sides=3):
    return spark.range(num_rows, numPartitions=2).selectExpr(
        "string(id) AS order_id",
        "double(pmod(hash(id), 50)) AS x",
        f"string(id % {num_kinds}) AS kind",
        f"string(id % {num_sides}) AS side",
        "double(pmod(hash(id), 50) + id % 11 % 3 * 20 + id % 3 * 9 > pmod(xxhash64(id), 99)) label",
    )


def collect_scores(predictions_df):
    return {
        row[:2]: row[2]
        for row in rows(predictions_df, "model", "order_id", "probability")
    }


def test_resource_limiter_shares_capacity_up_to_limit_and_releases_on_failure():
    limiter = ResourceLimiter()
    for _ in range(2):
        with pytest.raises(KeyError), limiter.take(6, 10), limiter.take(4, 10):
            raise KeyError


def stored_order_columns(df):
    return df.sparkSession.read.parquet(*df.inputFiles()).select("row.*").columns


def test_confusion_pivot_stores_only_label_with_scores(spark):
    assert stored_order_columns(
        models.confusion_pivot(spark, sample_dir("sf0.001"))
    ) == ["label"]


def test_sample_predictions_stores_only_output_columns(spark):
    sample_df = models.sample_predictions(spark, sample_dir("sf0.001"))
    assert stored_order_columns(sample_df) == sample_df.drop("prediction").columns
