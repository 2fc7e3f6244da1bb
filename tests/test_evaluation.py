import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from bazaarlens.ml import diagnostics, evaluation
from bazaarlens.ml.baseline import score_by_punctuality
from bazaarlens.ml.split import in_train
from bazaarlens.operators.features import reviewed_orders
from bazaarlens.plans import baseline
from bazaarlens.sources.tables import Tables
from tests.support import brute_force_auc, rows, sorted_rows, write_tables


def make_scores_df(spark, labels, scores):
    values = list(zip(map(float, labels), map(float, scores), strict=True))
    return spark.createDataFrame(values, "label double, score double").repartition(5)


@pytest.mark.parametrize("share_predicted", [0.0, 0.4, 1.0])
def test_metrics_match_mllib(spark, share_predicted):
    rng = np.random.default_rng(0)
    predictions_df = make_scores_df(
        spark, rng.random(200) < 0.7, rng.random(200) < share_predicted
    )
    predictions_df = predictions_df.withColumnRenamed("score", "prediction")
    expected = [
        MulticlassClassificationEvaluator(metricName=name).evaluate(predictions_df)
        for name in ("accuracy", "f1", "weightedPrecision", "weightedRecall")
    ]
    assert list(
        evaluation.classification_metrics(predictions_df).first()
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("size", "positive_share", "decimals"),
    [(7, 0.5, 0), (20_000, 0.7, 9), (20_000, 0.002, 0)],
)
def test_exact_and_approximate_auc_match_brute_force(
    spark, size, positive_share, decimals
):
    rng = np.random.default_rng(1)
    labels = rng.random(size) < positive_share
    scores = np.where(rng.random(size) < 0.3, 0, rng.normal(labels).round(decimals))
    predictions_df = make_scores_df(spark, labels, scores)
    counts = (labels.sum(), (~labels).sum())
    auc = brute_force_auc(labels, scores)
    assert rows(evaluation.roc_auc(predictions_df, "score")) == [
        (*counts, pytest.approx(auc, 1e-12))
    ]
    approx_auc_df = evaluation.roc_auc_approx(predictions_df, "score")
    assert rows(approx_auc_df) == [(*counts, pytest.approx(auc, abs=0.001))]


@pytest.mark.parametrize("area", [evaluation.roc_auc, evaluation.roc_auc_approx])
def test_auc_is_null_unless_both_classes_are_present(spark, area):
    assert rows(area(make_scores_df(spark, [1, 1], [0.2, 0.7]), "score")) == [
        (2, 0, None)
    ]
    assert rows(area(make_scores_df(spark, [], []), "score")) == [(0, 0, None)]


@pytest.mark.parametrize("data_dir", ["sf0.1", "awkward"], indirect=True)
def test_punctuality_baseline_approximate_auc_matches_brute_force(spark, data_dir):
    tables = Tables(spark, data_dir)
    test_df = score_by_punctuality(
        reviewed_orders(tables.orders, tables.reviews).filter(~in_train())
    )
    labels, scores = np.array(rows(test_df, "label", "seconds_early")).T
    auc = pytest.approx(brute_force_auc(labels, scores), abs=0.001)
    expected = [(labels.sum(), len(labels) - labels.sum(), auc)]
    assert rows(baseline.roc_auc_approx(spark, data_dir)) == expected


def test_empty_test_set_returns_no_metrics(spark, tmp_path):
    assert rows(baseline.classification_metrics(spark, write_tables(tmp_path))) == []


def test_confusion_matrix_includes_unpredicted_class(spark):
    predictions_df = make_scores_df(spark, [0, 1, 1], [1, 1, 1]).withColumnRenamed(
        "score", "prediction"
    )
    assert sorted_rows(evaluation.confusion_pivot(predictions_df)) == [
        (0, 0, 1, 1),
        (1, 0, 2, 2),
    ]


def test_best_model_ties_are_broken_by_next_metric_then_name(spark):
    values = [
        ("a", 0.7, 0.9),
        ("b", 0.8, 0.6),
        ("d", 0.8, 0.7),
        ("c", 0.8, 0.7),
        ("e", 0.8, None),
    ]
    metrics_df = spark.createDataFrame(values, "model string, f1 double, auc double")
    flagged_df = evaluation.mark_best(metrics_df, "model", "f1", "auc")
    assert rows(flagged_df.filter("is_best"), "model") == [("c",)]


def test_diagnostics_round_half_away_from_zero(spark):
    values = [(0.0, 10 / 3, 1.0, -1.0), (0.0, 11 / 3, 1.01, 0.0), (0.0, 1.0, None, 0.0)]
    values += [(0.0, 5.0, None, 0.0)] * 5 + [(None, None, None, None)]
    columns = [
        "is_late_delivery",
        "review_score",
        "payment_value_total",
        "delivery_days",
    ]
    report_df = diagnostics.diagnostics_by_lateness(
        spark.createDataFrame(values, columns)
    )
    assert rows(report_df) == [(None, 1, None, None, None), (0.0, 8, 4.13, 1.01, -0.13)]
