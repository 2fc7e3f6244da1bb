"""Evaluate the punctuality rule on the test set as a baseline for all trained models.

The rule scores an order by how early it arrived and needs no training. The model job applies the
same metrics and diagnostics to its classifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.ml import diagnostics, evaluation
from bazaarlens.ml.baseline import score_by_punctuality
from bazaarlens.ml.split import in_train
from bazaarlens.operators.features import (
    reviewed_orders,
    with_delivery_features,
    with_summaries,
)
from bazaarlens.operators.summaries import order_item_totals, order_payment_summary
from bazaarlens.sources.reports import write_report
from bazaarlens.sources.tables import Tables

CUTOFF_DAYS = (-2, 0, 2)


def _get_test_orders(tables: Tables) -> DataFrame:
    return reviewed_orders(
        with_delivery_features(tables.orders), tables.reviews
    ).filter(~in_train())


def _get_test_orders_with_totals(tables: Tables) -> DataFrame:
    totals = order_payment_summary(tables.payments), order_item_totals(tables.items)
    return with_summaries(_get_test_orders(tables), *totals)


def _write_summary(summary: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a summary of at most four rows as a single file to preserve row order on read."""
    return write_report(summary.coalesce(1), output_dir, name)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baseline accuracy, precision, recall and F1 at three cutoffs, flagging the best F1."""
    predictions = score_by_punctuality(
        _get_test_orders(Tables(spark, data_dir)), CUTOFF_DAYS
    )
    metrics = evaluation.classification_metrics(predictions, "cutoff")
    return evaluation.mark_best(metrics, "cutoff", "f1_score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC using ``days_early`` as the score."""
    predictions = score_by_punctuality(_get_test_orders(Tables(spark, data_dir)))
    return evaluation.roc_auc(predictions, "days_early")


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate ROC AUC using ``seconds_early`` as the score."""
    predictions = score_by_punctuality(_get_test_orders(Tables(spark, data_dir)))
    return evaluation.roc_auc_approx(predictions, "seconds_early")


def confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return test order counts by true label and baseline prediction."""
    predictions = score_by_punctuality(_get_test_orders(Tables(spark, data_dir)))
    return _write_summary(
        evaluation.confusion_matrix(predictions), output_dir, "confusion_matrix"
    )


def diagnostics_by_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return score, value and delivery metrics for correct and incorrect predictions."""
    predictions = score_by_punctuality(
        _get_test_orders_with_totals(Tables(spark, data_dir))
    )
    report = diagnostics.diagnostics_by_prediction(predictions)
    return _write_summary(report, output_dir, "diagnostics_by_prediction")


def diagnostics_by_lateness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return score, value and delivery days for late, on-time and undelivered orders."""
    tables = Tables(spark, data_dir)
    orders = with_summaries(
        _get_test_orders(tables), order_payment_summary(tables.payments)
    )
    report = diagnostics.diagnostics_by_lateness(orders)
    return _write_summary(report, output_dir, "diagnostics_by_lateness")


def diagnostics_by_delivery_speed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return score, order value and freight of the test orders by delivery speed."""
    orders = _get_test_orders_with_totals(Tables(spark, data_dir))
    report = diagnostics.diagnostics_by_delivery_speed(orders)
    return _write_summary(report, output_dir, "diagnostics_by_delivery_speed")
