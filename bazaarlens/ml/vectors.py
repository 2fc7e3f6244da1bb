"""Feature preprocessing as ML pipeline stages that are saved with the model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bazaarlens.ml.category_indexer import CategoryIndexer
from bazaarlens.ml.preparation import learn_medians
from bazaarlens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns, in feature vector order."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    def without(self, *names: str) -> FeatureSet:
        """Return a copy that excludes the features in ``names``."""
        return FeatureSet(
            tuple(name for name in self.numeric if name not in names),
            tuple(name for name in self.categorical if name not in names),
        )


ALL_FEATURES = FeatureSet(NUMERIC_FEATURES, CATEGORICAL_FEATURES)
CHECKOUT_FEATURES = ALL_FEATURES.without(
    "order_status",
    "approval_hours",
    "delivery_days",
    "delivery_delay_days",
    "is_late_delivery",
    "has_delivery_info",
)


def _fit_median_imputer(train: DataFrame, columns: Sequence[str]) -> SQLTransformer:
    """Fit a median imputer that fills all-missing features with 0, where ``Imputer`` would fail."""
    impute_exprs = [
        f"coalesce(nanvl(`{name}`, NULL), double('{median or 0.0!r}')) AS `{name}_imputed`"
        for name, median in learn_medians(train, columns).items()
    ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(impute_exprs)} FROM __THIS__"
    )


def fit_vectors(
    indexed_train: DataFrame, features: FeatureSet, indexer: CategoryIndexer
) -> PipelineModel:
    """Fit the stages downstream of ``indexer`` on already indexed training data."""
    encoder = indexer.one_hot_encoder()
    input_cols = [
        f"{name}_imputed" for name in features.numeric
    ] + encoder.getOutputCols()
    stages = [
        _fit_median_imputer(indexed_train, features.numeric),
        encoder,
        VectorAssembler(inputCols=input_cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
    ]
    if indexed_train.isEmpty():
        # StandardScaler cannot fit on empty input. One dummy row gives every feature zero variance.
        zeros = dict.fromkeys([*features.numeric, *encoder.getInputCols()], lit(0.0))
        indexed_train = indexed_train.sparkSession.range(1).withColumns(zeros)
    return Pipeline(stages=stages).fit(indexed_train)


def fit_preparation(
    train: DataFrame, features: FeatureSet = ALL_FEATURES
) -> PipelineModel:
    """Fit the preprocessing pipeline that produces ``raw_features`` and scaled ``features``.

    The vector holds the median-imputed numeric features, then the one-hot encoded categoricals.
    Each encoding has one position per training category (uncapped) and a last one for unseen
    values. Scaling divides by the sample standard deviation without centring to preserve sparsity.
    """
    indexer = CategoryIndexer.learn(train, features.categorical)
    vectorizer = fit_vectors(indexer.transform(train), features, indexer)
    return PipelineModel([indexer, *vectorizer.stages])
