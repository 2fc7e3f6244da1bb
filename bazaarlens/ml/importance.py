"""Feature importances for tree models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from bazaarlens.ml.paired_slots import PAIRED_FEATURES, paired_width
from bazaarlens.ml.vectors import ALL_FEATURES, FeatureSet


def feature_importances(
    model: PipelineModel, features: FeatureSet = ALL_FEATURES
) -> dict:
    """Return each feature's impurity-based importance, summed over its vector slots."""
    indexer, *_, tree_model = model.stages
    widths = dict.fromkeys(features.numeric, 1)
    widths |= {name: indexer.sizes[name] + 1 for name in features.categorical}
    if tree_model.getFeaturesCol() == PAIRED_FEATURES:
        widths |= {
            name: paired_width(indexer.sizes[name]) for name in features.categorical
        }
    offsets = np.cumsum([0, *widths.values()])[:-1]
    importances = np.add.reduceat(tree_model.featureImportances.toArray(), offsets)
    return dict(zip(widths, importances.tolist(), strict=True))


def ranked_importances(spark: SparkSession, importances: dict[str, float]) -> DataFrame:
    """Return ``feature``, ``importance`` and a 1-based ``ranking``, breaking ties by name."""
    names = sorted(importances, key=lambda name: (-importances[name], name))
    columns = {
        "feature": pa.array(names, pa.string()),
        "importance": pa.array([importances[name] for name in names], pa.float64()),
        "ranking": pa.array(range(1, len(names) + 1), pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))
