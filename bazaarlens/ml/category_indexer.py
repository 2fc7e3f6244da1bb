"""A pipeline stage that indexes categories through a lookup table to support any cardinality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bazaarlens.ml.preparation import (
    index_categories,
    seen_categories,
    with_category_indexes,
)
from bazaarlens.runtime import filesystem


class CategoryIndexer(Transformer, MLReadable, MLWritable):
    """Adds ``<feature>_index`` by joining with ``codes``, which is saved with the model as Parquet.

    ``sizes`` maps each feature to its cardinality, which is also the index for unseen categories.
    """

    def __init__(self, codes: DataFrame, sizes: Mapping[str, int]) -> None:
        super().__init__()
        self.codes = codes
        self.sizes = dict(sizes)

    @classmethod
    def learn(cls, train: DataFrame, columns: Sequence[str]) -> CategoryIndexer:
        """Fit on ``train``, ordering categories by descending frequency, then by code point."""
        return cls(
            *seen_categories(index_categories(train, columns, lit(True)), columns)
        )

    def one_hot_encoder(self) -> OneHotEncoderModel:
        """Return an encoder from indexes to ``<feature>_encoded``, with a slot for unseen values."""
        max_indexes = {f"{name}_index": lit(size) for name, size in self.sizes.items()}
        output_cols = [f"{name}_encoded" for name in self.sizes]
        encoder = OneHotEncoder(
            inputCols=list(max_indexes), outputCols=output_cols, dropLast=False
        )
        return encoder.fit(
            self.codes.sparkSession.range(1, numPartitions=1).withColumns(max_indexes)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_category_indexes(dataset, self.codes, self.sizes)

    def write(self) -> MLWriter:
        return _CategoryIndexerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _CategoryIndexerReader(cls)


class _CategoryIndexerWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.saveMetadata(
            self.instance, path, self.sparkSession, {"sizes": self.instance.sizes}
        )
        self.instance.codes.write.parquet(filesystem.join(path, "codes"))


class _CategoryIndexerReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryIndexer:
        codes = self.sparkSession.read.parquet(filesystem.join(path, "codes"))
        return CategoryIndexer(
            codes, self.loadMetadata(path, self.sparkSession)["sizes"]
        )
