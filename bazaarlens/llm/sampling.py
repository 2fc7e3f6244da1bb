"""Bounded, deterministic sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, row_number, shiftrightunsigned, xxhash64

from bazaarlens.operators.joins import join_dimension
from bazaarlens.runtime.scratch import Materializer

_DRAW_BITS = 52
_OVERSAMPLE_ROWS = 50


def uniform_draw(*key_cols: Column | str) -> Column:
    """Hash ``key_cols`` to a uniform value strictly between 0 and 1, stable across retries."""
    return (
        shiftrightunsigned(xxhash64(*key_cols), 64 - _DRAW_BITS) + 0.5
    ) / 2.0**_DRAW_BITS


def sample_per_label(df: DataFrame, max_rows: int, store: Materializer) -> DataFrame:
    """Sample up to ``max_rows`` rows per ``label``, based on a hash of ``doc_id``.

    Adds ``place``, the 1-based rank within the label, and ``label_rows``, the label's row count in
    ``df``. Duplicate rows are sampled once. Each label is pre-filtered map-side to about twice the
    sample size, so a frequent label is never shuffled in full to a single task.
    """
    label_counts = store(df.groupBy("label").agg(count("*").alias("label_rows")))
    draw = uniform_draw("doc_id")
    window = Window.partitionBy("label").orderBy(draw, *df.columns)
    return (
        join_dimension(df, label_counts, "label", "inner")
        .filter(draw * col("label_rows") < 2 * max_rows + _OVERSAMPLE_ROWS)
        .distinct()
        .withColumn("place", row_number().over(window))
        .filter(col("place") <= max_rows)
    )
