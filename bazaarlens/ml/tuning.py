"""Model selection and hyperparameter tuning by cross-validation, with the test set held out."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from statistics import fmean

import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from bazaarlens.ml import split, training
from bazaarlens.ml.comparison import compare_models
from bazaarlens.ml.evaluation import roc_auc
from bazaarlens.runtime.concurrency import run_concurrently

Candidates = Mapping[tuple[str, float], Estimator]

_REPORT_SCHEMA = pa.schema(
    {
        "model": pa.string(),
        "setting": pa.float64(),
        "fold": pa.int32(),
        "fit_rows": pa.int64(),
        "validation_rows": pa.int64(),
        "roc_auc": pa.float64(),
        "mean_roc_auc": pa.float64(),
        "is_best": pa.bool_(),
        "test_roc_auc": pa.float64(),
    }
)


@dataclass(frozen=True)
class TuningResult:
    """A ``report`` by candidate and fold, and the best model (``winner``) refit on all folds."""

    report: DataFrame
    winner: PipelineModel | None


def default_candidates() -> Candidates:
    """Return the default grid: three logistic regression L2 strengths and three tree depths."""
    regressions = {
        ("Logistic Regression", reg_param): training.logistic_regression(
            regParam=reg_param
        )
        for reg_param in (0.005, 0.05, 0.5)
    }
    trees = {
        ("Decision Tree Classifier", float(depth)): training.decision_tree(
            maxDepth=depth
        )
        for depth in (4, 8, 12)
    }
    return regressions | trees


def _evaluate_fold(
    train: DataFrame, candidates: Candidates, fold: int, folds: int
) -> dict:
    """Return each candidate's ROC AUC on one fold. Preprocessing is also fitted without it."""
    in_fold = split.fold_number(folds) == fold
    classifiers = {str(key): classifier for key, classifier in candidates.items()}
    fold_train = train.filter(~in_fold)
    validation = train.filter(in_fold)
    comparison = compare_models(fold_train, validation, classifiers, keep=["label"])
    auc_scores = roc_auc(comparison.predictions, "probability", "model")
    auc_by_model = dict(auc_scores.select("model", "roc_auc").collect())
    return {key: auc_by_model[str(key)] for key in candidates}


def cross_validate(
    train: DataFrame,
    test: DataFrame,
    candidates: Candidates | None = None,
    folds: int = 3,
) -> TuningResult:
    """Select the candidate with the highest mean ROC AUC across folds.

    Ties are broken by model name, then hyperparameter value, both ascending. Only the best model
    is evaluated on ``test``. If any fold lacks a class, ``winner`` is None and the report is empty.
    """
    spark, candidates = train.sparkSession, candidates or default_candidates()
    fold_sizes = dict(
        train.groupBy(split.fold_number(folds))
        .agg(when(F.min("label") < F.max("label"), count("*")))
        .dropna()
        .collect()
    )
    if len(fold_sizes) < folds:
        return TuningResult(spark.createDataFrame(_REPORT_SCHEMA.empty_table()), None)

    fold_jobs = {
        str(fold): partial(_evaluate_fold, train, candidates, fold, folds)
        for fold in range(folds)
    }
    fold_aucs = list(run_concurrently(spark, fold_jobs).values())
    mean_aucs = {key: fmean(aucs[key] for aucs in fold_aucs) for key in candidates}
    best_key = min(candidates, key=lambda key: (-mean_aucs[key], key))
    best_model = training.fit_pipeline(train, candidates[best_key])
    test_aucs = {
        best_key: roc_auc(training.score_orders(best_model, test), "probability")
        .first()
        .roc_auc
    }

    def build_row(key: tuple[str, float], fold: int) -> dict:
        row_counts = [sum(fold_sizes.values()) - fold_sizes[fold], fold_sizes[fold]]
        values = [
            *key,
            fold,
            *row_counts,
            fold_aucs[fold][key],
            mean_aucs[key],
            key == best_key,
            test_aucs.get(key),
        ]
        return dict(zip(_REPORT_SCHEMA.names, values, strict=True))

    report = [build_row(key, fold) for key in candidates for fold in range(folds)]
    return TuningResult(
        spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_SCHEMA)), best_model
    )
