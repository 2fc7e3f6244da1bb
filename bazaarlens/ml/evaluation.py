"""Evaluation metrics. Use the ``by`` columns to evaluate several prediction sets in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from bazaarlens.functions.aggregates import sum_or_zero
from bazaarlens.operators.windows import with_preceding_sum

LABELS = (0, 1)


def confusion_matrix(predictions: DataFrame, *by: str) -> DataFrame:
    """Count orders, grouped and sorted by ``label`` and ``prediction``; empty cells are omitted."""
    return (
        predictions.groupBy(*by, "label", "prediction")
        .agg(count("*").alias("order_count"))
        .orderBy(*by, "label", "prediction")
    )


def confusion_pivot(predictions: DataFrame, *by: str) -> DataFrame:
    """Return one row per label with a count column per predicted class; empty cells are 0."""
    return predictions.groupBy(*by, "label").agg(
        *[
            count_if(col("prediction") == value).alias(f"predicted_{value}")
            for value in LABELS
        ],
        count("*").alias("total_orders"),
    )


def classification_metrics(predictions: DataFrame, *by: str) -> DataFrame:
    """Compute accuracy and support-weighted F1, precision and recall.

    Weighted recall always equals accuracy. A ratio with a zero denominator counts as 0.
    """
    f1, precision = lit(0.0), lit(0.0)
    for label in LABELS:
        is_actual = col("label") == label
        is_predicted = col("prediction") == label
        support = count_if(is_actual)
        predicted_count = count_if(is_predicted)
        true_positives = count_if(is_actual & is_predicted)
        f1 += support * zeroifnull(
            try_divide(2 * true_positives, support + predicted_count)
        )
        precision += support * zeroifnull(try_divide(true_positives, predicted_count))
    correct_count = count_if(col("label") == col("prediction"))
    totals = {
        "accuracy": correct_count,
        "f1_score": f1,
        "weighted_precision": precision,
        "weighted_recall": correct_count,
    }
    return predictions.groupBy(*by).agg(
        *[try_divide(total, count("*")).alias(name) for name, total in totals.items()]
    )


def mark_best(metrics: DataFrame, name_col: str, *metric_cols: str) -> DataFrame:
    """Add ``is_best``, flagging the top row by ``metric_cols`` descending, then ``name_col``."""
    ranking_window = Window.orderBy(*map(desc, metric_cols), name_col)
    return metrics.withColumn("is_best", row_number().over(ranking_window) == 1)


def _label_counts() -> list[Column]:
    is_positive = col("label") == 1
    return [
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    ]


def _roc_auc() -> Column:
    """Aggregate per-score counts into the fraction of concordant positive-negative pairs."""
    concordant_pairs = F.sum(
        col("positives") * (col("negatives_below") + col("negatives") / 2)
    )
    return try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def roc_auc(predictions: DataFrame, score: str, *by: str) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half; null if either label is missing.

    Avoids a pairwise join by counting orders per score. Each score only needs the cumulative
    count of negatives below it, which is computed with a parallel prefix sum.
    """
    score_counts = predictions.groupBy(*by, score).agg(*_label_counts())
    return (
        with_preceding_sum(
            score_counts, "negatives_below", col("negatives"), [score], by
        )
        .groupBy(*by)
        .agg(
            sum_or_zero("positives").alias("positives"),
            sum_or_zero("negatives").alias("negatives"),
            _roc_auc().alias("roc_auc"),
        )
    )


def roc_auc_approx(predictions: DataFrame, score: str, points: int = 2000) -> DataFrame:
    """Approximate the ROC AUC to within ``1.4 / points`` without shuffling individual scores.

    One sketch per label reduces its scores to ``points`` evenly spaced quantiles, from which the
    AUC is computed. Each label adds half a quantile step and its sketch's rank error to the bound.
    """
    midpoints = ", ".join(f"{(step + 0.5) / points}D" for step in range(points))
    sketches = predictions.groupBy("label").agg(
        count("*").alias("orders"),
        percentile_approx(score, expr(f"array({midpoints})"), 5 * points).alias(
            "quantiles"
        ),
    )
    class_sizes = [
        F.max(when(col("label") == label, col("orders"))).alias(f"orders_{label}")
        for label in LABELS
    ]
    preceding_window = Window.orderBy("quantile").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        sketches.select("label", "orders", explode("quantiles").alias("quantile"))
        .groupBy("quantile")
        .agg(*_label_counts(), *class_sizes)
        .withColumn(
            "negatives_below", zeroifnull(F.sum("negatives").over(preceding_window))
        )
        .agg(
            zeroifnull(F.max("orders_1")).alias("positives"),
            zeroifnull(F.max("orders_0")).alias("negatives"),
            _roc_auc().alias("roc_auc"),
        )
    )
