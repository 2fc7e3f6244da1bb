"""Train and apply the satisfaction models.

Unless noted otherwise, features include delivery outcomes, so the models explain and predict
satisfaction after delivery, not at checkout. Jobs that receive ``model_dir`` save the fitted
pipeline there, including its preprocessing stages.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bazaarlens.ml import diagnostics, evaluation, split, training
from bazaarlens.ml.comparison import compare_models
from bazaarlens.ml.effects import effect_coefficients
from bazaarlens.ml.importance import feature_importances, ranked_importances
from bazaarlens.ml.tuning import cross_validate
from bazaarlens.ml.vectors import ALL_FEATURES, CHECKOUT_FEATURES, FeatureSet
from bazaarlens.operators.features import (
    reviewed_orders,
    with_delivery_features,
    with_summaries,
)
from bazaarlens.operators.profiling import null_profile
from bazaarlens.plans.features import (
    order_features,
    order_review_summary,
    training_table,
)
from bazaarlens.runtime import filesystem
from bazaarlens.runtime.concurrency import run_concurrently
from bazaarlens.runtime.scratch import materialize, create_scratch_dir, temporary_tables
from bazaarlens.sources.reports import write_report, write_reports
from bazaarlens.sources.tables import Tables, register_views, write_table


@contextmanager
def _materialize_train_test(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Materialize the training table until the context exits and yield its train/test splits."""
    with temporary_tables(spark, "training-table") as write_temp_table:
        yield split.train_test_split(write_temp_table(training_table(spark, data_dir)))


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    classifier: Estimator,
    features: FeatureSet = ALL_FEATURES,
) -> DataFrame:
    with _materialize_train_test(spark, data_dir) as (train, test):
        model = training.fit_pipeline(train, classifier, features)
        if model_dir:
            training.save_model(spark, model, model_dir)
        scored = training.score_orders(model, test)
        predictions = scored.select("order_id", "label", "probability", "prediction")
        return materialize(predictions, "predictions")


def train_logistic_regression(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression on balanced classes and score the test set."""
    return _train_and_score(spark, data_dir, model_dir, training.logistic_regression())


def train_decision_tree(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a decision tree on balanced classes and score the test set."""
    return _train_and_score(spark, data_dir, model_dir, training.decision_tree())


def train_random_forest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a random forest on balanced classes and score the test set."""
    return _train_and_score(spark, data_dir, model_dir, training.random_forest())


def train_gradient_boosted_trees(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train gradient-boosted trees on balanced classes and score the test set."""
    return _train_and_score(
        spark, data_dir, model_dir, training.gradient_boosted_trees()
    )


def checkout_satisfaction_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train on checkout-time features only, to allow early intervention, and score the test set."""
    classifier = training.logistic_regression()
    return _train_and_score(spark, data_dir, model_dir, classifier, CHECKOUT_FEATURES)


def delivery_effect_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how delivery days, delay days and late or missing delivery affect satisfaction."""
    tables = Tables(spark, data_dir)
    orders = reviewed_orders(with_delivery_features(tables.orders), tables.reviews)
    return effect_coefficients(
        orders.filter(split.in_train()),
        [
            "delivery_days",
            "delivery_delay_days",
            "is_late_delivery",
            "has_delivery_info",
        ],
    )


def score_orders_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, train: bool = True
) -> DataFrame:
    """Score all orders, including unreviewed ones, with a model loaded from ``model_dir``.

    If ``train`` is true, a logistic regression is first fitted on the training set and saved there.
    Otherwise the job uses an existing model, such as the best one from ``satisfaction_model_job``.
    """
    if not train and model_dir is None:
        raise ValueError(
            "scoring without training needs the model_dir of a saved model"
        )
    model_dir = model_dir or create_scratch_dir(spark, "model")
    orders = with_summaries(
        order_features(spark, data_dir), order_review_summary(spark, data_dir)
    )
    orders = orders.withColumn("reviewed", col("label").isNotNull())
    if train:
        orders = materialize(orders, "features")
        train_orders = orders.filter(col("reviewed") & split.in_train())
        model = training.fit_pipeline(train_orders, training.logistic_regression())
        training.save_model(spark, model, model_dir)
    scored = training.score_orders(training.load_model(model_dir), orders)
    return scored.select("order_id", "reviewed", "probability", "prediction")


def confusion_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pivoted test set confusion matrix for each of the four classifiers."""
    with _materialize_train_test(spark, data_dir) as (train, test):
        comparison = compare_models(train, test, keep=["label"])
    return evaluation.confusion_pivot(comparison.predictions, "model")


def _empty_predictions(orders: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the schema of scored orders."""
    defaults = {"model": "", "is_best": False, "probability": 0.0, "prediction": 0.0}
    return orders.limit(0).withColumns(
        {name: lit(value) for name, value in defaults.items()}
    )


def _score_test_orders(
    spark: SparkSession, data_dir: str, max_train_rows: int
) -> DataFrame:
    """Return test predictions for each ``model``, skipping training if the test set is empty."""
    with _materialize_train_test(spark, data_dir) as (train, test):
        if test.isEmpty():
            return materialize(_empty_predictions(test), "predictions")
        output_columns = [
            "order_id",
            "review_score",
            "label",
            *diagnostics.EXPLANATORY_FEATURES,
        ]
        comparison = compare_models(
            train, test, max_train_rows=max_train_rows, keep=output_columns
        )
    return comparison.predictions.withColumn(
        "is_best", col("model") == comparison.best_name
    )


def sample_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = 200
) -> DataFrame:
    """Write and return a sample of the best model's test predictions with explanatory features."""
    best_predictions = _score_test_orders(
        spark, data_dir, training.MAX_TRAIN_ROWS
    ).filter("is_best")
    sample = diagnostics.sample_predictions(best_predictions, n)
    write_report(sample, output_dir, "sample_predictions")
    return sample


def model_predictions_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = training.MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train the four classifiers in a single run, then write and return their test predictions.

    Writes the ``predictions`` table to ``output_dir``, along with CSV reports of each model's
    confusion matrix and ten sample predictions. The best model's rows are registered as the
    ``best_predictions`` view. Training is capped at approximately ``max_train_rows`` rows.
    """
    output_dir = output_dir or create_scratch_dir(spark, "predictions-job")
    columns = [
        "model",
        "order_id",
        "is_best",
        "probability",
        "prediction",
        "review_score",
        "label",
    ]
    predictions = _score_test_orders(spark, data_dir, max_train_rows)
    saved_predictions = write_table(
        predictions.select(*columns, *diagnostics.EXPLANATORY_FEATURES),
        filesystem.join(output_dir, "predictions"),
    )
    reports = {
        "confusion_matrices": evaluation.confusion_matrix(saved_predictions, "model"),
        "model_samples": diagnostics.samples_per_model(saved_predictions),
    }
    write_reports(reports, output_dir)
    register_views({"best_predictions": saved_predictions.filter("is_best")})
    return saved_predictions


def tune_satisfaction_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, folds: int = 3
) -> DataFrame:
    """Select the best of six classifiers by cross-validation to keep the test score unbiased.

    Returns each candidate's ROC AUC per fold and the best model's test ROC AUC, and writes them to
    ``output_dir`` as CSV. The best model is refitted on the full training set and saved in the
    ``best_model`` subdirectory.
    """
    output_dir = output_dir or create_scratch_dir(spark, "tuning")
    with _materialize_train_test(spark, data_dir) as (train, test):
        cv_result = cross_validate(train, test, folds=folds)
    write_report(cv_result.report, output_dir, "cross_validation")
    if cv_result.winner:
        training.save_model(
            spark, cv_result.winner, filesystem.join(output_dir, "best_model")
        )
    return cv_result.report


def satisfaction_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 32 features by random forest importance.

    Returns an empty DataFrame if the training set does not contain both classes.
    """
    with _materialize_train_test(spark, data_dir) as (train, _):
        if train.select("label").distinct().count() < 2:
            return ranked_importances(spark, {})
        model = training.fit_pipeline(train, training.random_forest())
    return ranked_importances(spark, feature_importances(model))


def _write_training_data_reports(orders: DataFrame, output_dir: str) -> dict[str, int]:
    """Write the null and label distribution reports, and return the row count per split."""
    orders_with_split = split.with_split(orders)
    reports = {
        "missing_values": null_profile({"training_table": orders}),
        "label_balance": split.label_distribution(orders),
        "label_balance_by_split": split.label_distribution(orders_with_split, "split"),
    }
    write_reports(reports, output_dir)
    return dict(orders_with_split.groupBy("split").count().collect())


def satisfaction_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_train_rows: int = training.MAX_TRAIN_ROWS,
) -> DataFrame:
    """Train and compare the four classifiers, then save the best model and its diagnostics.

    Writes CSV reports to ``output_dir`` covering the training data, metrics for all models, and the
    best model's sample predictions, confusion matrix and diagnostics. The model is saved in the
    ``best_model`` subdirectory. Returns the metrics. Training is capped at approximately
    ``max_train_rows`` rows.
    """
    output_dir = output_dir or create_scratch_dir(spark, "model-job")
    with _materialize_train_test(spark, data_dir) as (train, test):
        tasks = {
            "models": partial(
                compare_models, train, test, max_train_rows=max_train_rows
            ),
            "data": partial(
                _write_training_data_reports, train.union(test), output_dir
            ),
        }
        comparison, split_counts = run_concurrently(spark, tasks).values()

    best_predictions = comparison.best_predictions
    metrics = comparison.metrics.select(
        "model",
        lit(split_counts["train"]).cast("bigint").alias("train_rows"),
        lit(split_counts["test"]).cast("bigint").alias("test_rows"),
        *comparison.metrics.drop("model").columns,
    )
    reports = {
        "model_metrics": metrics,
        "sample_predictions": diagnostics.sample_predictions(best_predictions),
        "confusion_matrix": evaluation.confusion_matrix(best_predictions),
        "diagnostics_by_prediction": diagnostics.diagnostics_by_prediction(
            best_predictions
        ),
        "diagnostics_by_lateness": diagnostics.diagnostics_by_lateness(
            best_predictions
        ),
        "diagnostics_by_delivery_speed": diagnostics.diagnostics_by_delivery_speed(
            best_predictions
        ),
    }
    model_dir = filesystem.join(output_dir, "best_model")
    run_concurrently(
        spark,
        {
            "reports": partial(write_reports, reports, output_dir),
            "model": partial(
                training.save_model, spark, comparison.best_model, model_dir
            ),
        },
    )
    return metrics
