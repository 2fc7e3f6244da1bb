"""Run NumPy and Arrow code over texts, a bounded number of bytes at a time."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from bazaarlens.llm.columns import text_or_empty

SLICE_BYTES = 1 << 21

# Task code travels with its job, so executors need the third-party packages but not this one.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that ``column`` holds ``SLICE_BYTES`` plus at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        _, starts, lengths = np.unique(
            (sizes.cumsum() - sizes) // SLICE_BYTES,
            return_index=True,
            return_counts=True,
        )
        yield from map(batch.slice, starts, lengths)


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    columns: dict[str, str],
    key: str = "doc_id",
) -> DataFrame:
    """``key`` and the ``columns``, by name and type, that ``compute`` makes from the texts."""
    names = [key, *columns]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield pa.record_batch([batch[key], *compute(batch["text"])], names)

    texts = docs.select(key, make_valid_utf8(text_or_empty()).alias("text"))
    fields = [texts.dtypes[0], *columns.items()]
    return texts.mapInArrow(apply, ", ".join(f"{name} {kind}" for name, kind in fields))
