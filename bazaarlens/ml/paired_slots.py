"""A compact feature encoding that gives trees the same candidate splits as one-hot encoding.

Tree training stores every slot of every row and scans it at each level, zeros included. Categories
of a feature are mutually exclusive, so two can share a slot as -1 and 1, with 0 for all others.
Each of that slot's two thresholds gives the same one-vs-rest split as a one-hot slot. Only
tie-breaking between splits of equal gain, which depends on rounding, can differ.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, concat, lit

PAIRED_FEATURES = "paired_features"


def supports_slot_pairing(classifier: Estimator) -> bool:
    """Return whether ``classifier`` is a GBT that evaluates all splits at every node.

    A random forest samples slots, so pairing would change the model. A single decision tree makes
    too few passes to justify the cost of building a second vector.
    """
    return (
        isinstance(classifier, GBTClassifier)
        and classifier.getFeatureSubsetStrategy() == "all"
        and classifier.getMaxBins() > 2
    )


def paired_width(categories: int) -> int:
    """Return the slot count for ``categories`` known categories plus the unseen category.

    The most frequent category is left unpaired so that every shared slot also contains zeros.
    """
    return (categories + 1) // 2 + 1


def _encode_paired_slots(name: str, categories: int) -> Column:
    index, zero = col(f"{name}_index"), lit(0.0)
    slot = ((index + 1) / 2).cast("int")
    sign = 1.0 - index % 2 * 2
    trailing_slots = paired_width(categories) - 1 - slot
    return concat(
        array_repeat(zero, slot), array(sign), array_repeat(zero, trailing_slots)
    )


class SlotPairer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``paired_features`` from the numeric slots of ``features`` and the category indexes."""

    numbers = Param(Params._dummy(), "numbers", "how many leading slots are numeric")
    sizes = Param(Params._dummy(), "sizes", "each feature's number of known categories")

    def __init__(
        self, numbers: int = 0, sizes: Mapping[str, int] | None = None
    ) -> None:
        super().__init__()
        self._set(numbers=numbers, sizes=dict(sizes or {}))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_count = self.getOrDefault(self.numbers)
        sizes = self.getOrDefault(self.sizes)
        encoded = array_to_vector(
            concat(*[_encode_paired_slots(name, size) for name, size in sizes.items()])
        )
        metadata = {"ml_attr": {"num_attrs": sum(map(paired_width, sizes.values()))}}
        df = dataset.select("*", encoded.alias("_blocks", metadata=metadata))
        input_cols = ["_blocks"]
        if numeric_count:
            slicer = VectorSlicer(
                inputCol="features", outputCol="_numbers", indices=range(numeric_count)
            )
            df = slicer.transform(df)
            input_cols = ["_numbers", *input_cols]
        assembler = VectorAssembler(inputCols=input_cols, outputCol=PAIRED_FEATURES)
        return assembler.transform(df).drop(*input_cols)
