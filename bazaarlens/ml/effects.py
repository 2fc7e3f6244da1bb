"""A small logistic regression, fitted to convergence to give interpretable coefficients."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from bazaarlens.ml.category_indexer import CategoryIndexer
from bazaarlens.ml.vectors import FeatureSet
from bazaarlens.operators.windows import lower_medians
from bazaarlens.runtime.scratch import materialize


@dataclass(frozen=True)
class EffectModel:
    """A fitted pipeline and the ``medians`` used to centre its numeric features."""

    pipeline: PipelineModel
    medians: Mapping[str, float]


def _medians(frequencies: DataFrame, features: Sequence[str]) -> dict[str, float]:
    values = frequencies.unpivot("count", list(features), "feature", "value").dropna()
    median_rows = lower_medians(values, ["feature"], "value", col("count")).collect()
    return dict.fromkeys(features, 0.0) | dict(median_rows)


def fit_effect_model(
    train: DataFrame, features: FeatureSet, reg_param: float = 0.05
) -> EffectModel | None:
    """Fit a class-balanced logistic regression, or return None if either label is missing.

    Nulls are imputed with the exact lower median, training categories are one-hot encoded, and the
    L2 penalty ``reg_param`` applies to standardised features. Constant features have no effect.
    Identical rows are first aggregated into one weighted row, so day counts and flags reduce to a
    few thousand rows regardless of the number of orders.
    """
    columns = [*features.numeric, *features.categorical]
    frequencies = materialize(train.groupBy("label", *columns).count(), "effect-cells")
    class_stats = (
        frequencies.groupBy("label")
        .agg(F.sum("count"), F.sum(F.pow("count", 2)))
        .collect()
    )
    if len(class_stats) < 2:
        return None

    medians = _medians(frequencies, features.numeric)
    # Median centring makes a constant feature exactly 0, so scaling cannot amplify rounding error.
    centred = [
        f"zeroifnull(`{name}` - {medians[name]!r}D) AS `{name}_centred`"
        for name in medians
    ]
    stages = [SQLTransformer(statement=f"SELECT *, {', '.join(centred)} FROM __THIS__")]
    input_cols = [f"{name}_centred" for name in features.numeric]
    if features.categorical:
        indexer = CategoryIndexer.learn(frequencies, features.categorical)
        stages += [indexer, indexer.one_hot_encoder()]
        input_cols += stages[-1].getOutputCols()

    # MLlib standardises by the sample variance. This factor converts it to the population variance.
    variance_correction = 1 - sum(
        sum_squares / (2 * size) ** 2 for _, size, sum_squares in class_stats
    )
    stages += [
        VectorAssembler(inputCols=input_cols, outputCol="features"),
        LogisticRegression(
            weightCol="weight",
            regParam=reg_param * variance_correction,
            maxIter=500,
            tol=1e-12,
        ),
    ]
    class_size = coalesce(
        *[when(col("label") == label, size) for label, size, _ in class_stats]
    )
    weighted = frequencies.withColumn("weight", col("count") / class_size / 2)
    return EffectModel(Pipeline(stages=stages).fit(weighted), medians)


def effect_coefficients(
    train: DataFrame, features: Sequence[str], reg_param: float = 0.05
) -> DataFrame:
    """Return the intercept and the log-odds coefficients for label 1, in original feature units.

    The model is fitted with ``fit_effect_model``. The result is empty if either label is missing.
    """
    terms = {}
    if model := fit_effect_model(train, FeatureSet(tuple(features), ()), reg_param):
        regression = model.pipeline.stages[-1]
        terms = dict(
            zip(features, regression.coefficients.toArray().tolist(), strict=True)
        )
        centring_offset = sum(terms[name] * model.medians[name] for name in features)
        terms["intercept"] = regression.intercept - centring_offset
    schema = pa.schema({"term": pa.string(), "coefficient": pa.float64()})
    table = pa.table([list(terms), list(terms.values())], schema=schema)
    return train.sparkSession.createDataFrame(table)
