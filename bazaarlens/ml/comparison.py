"""Train several classifiers on the same train/test split and select the best."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, lit, struct

from bazaarlens.ml.evaluation import classification_metrics, mark_best, roc_auc
from bazaarlens.ml.training import (
    MAX_TRAIN_ROWS,
    candidate_classifiers,
    fit_pipelines,
    with_prediction,
    with_probability,
)
from bazaarlens.ml.vectors import ALL_FEATURES, FeatureSet
from bazaarlens.runtime.scratch import materialize


@dataclass(frozen=True)
class ModelComparison:
    """Fitted models by name, and the test set predictions of each ``model``.

    The best model is selected and evaluated on the same test set, so its metrics are slightly
    optimistic.
    """

    models: Mapping[str, PipelineModel]
    predictions: DataFrame

    @cached_property
    def metrics(self) -> DataFrame:
        """One row of metrics per model. The best is selected by F1, then ROC AUC, then name."""
        auc_by_model = roc_auc(self.predictions, "probability", "model").select(
            "model", "roc_auc"
        )
        metrics = classification_metrics(self.predictions, "model").join(
            auc_by_model, "model"
        )
        return materialize(
            mark_best(metrics, "model", "f1_score", "roc_auc"), "model-metrics"
        )

    @cached_property
    def best_name(self) -> str:
        best = self.metrics.filter("is_best").first()
        if best is None:
            raise ValueError("there are no test rows to choose a model on")
        return best.model

    @property
    def best_model(self) -> PipelineModel:
        return self.models[self.best_name]

    @property
    def best_predictions(self) -> DataFrame:
        return self.predictions.filter(col("model") == self.best_name)


def _score_with_each(
    models: Mapping[str, PipelineModel], df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Score with models that share preprocessing, transforming and materializing each row once."""
    preprocessor = PipelineModel(
        max((model.stages[:-1] for model in models.values()), key=len)
    )
    vector_cols = sorted(
        {model.stages[-1].getFeaturesCol() for model in models.values()}
    )
    scored = preprocessor.transform(df).select(struct(*keep).alias("row"), *vector_cols)
    map_entries = []
    for index, (name, model) in enumerate(models.items()):
        scored = with_probability(model.stages[-1], scored, f"probability_{index}")
        map_entries += [lit(name), f"probability_{index}"]
    materialized = materialize(scored.drop(*vector_cols), "predictions")
    model_probabilities = explode(create_map(*map_entries)).alias(
        "model", "probability"
    )
    return with_prediction(materialized.select("row.*", model_probabilities))


def compare_models(
    train: DataFrame,
    test: DataFrame,
    classifiers: Mapping[str, Estimator] | None = None,
    features: FeatureSet = ALL_FEATURES,
    max_train_rows: int = MAX_TRAIN_ROWS,
    keep: Sequence[str] | None = None,
) -> ModelComparison:
    """Fit ``classifiers``, by default the four candidates, on ``train`` and score ``test``.

    Predictions are materialized with the ``test`` columns listed in ``keep`` (all by default).
    """
    models = fit_pipelines(
        train, classifiers or candidate_classifiers(), features, max_train_rows
    )
    return ModelComparison(models, _score_with_each(models, test, keep or test.columns))
