"""Corpus table reader and summary columns for tokenized documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size

from bazaarlens.runtime import filesystem
from bazaarlens.runtime.sizing import (
    MAX_BYTES_PER_TASK,
    estimate_size_bytes,
    repartition_for_parsing,
)

ID_COLUMNS = {"documents": "doc_id", "labels": "doc_id", "pages": "page_id"}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, repartitioning across all cores if it is a few small files."""
    df = spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))
    if estimate_size_bytes(df) > MAX_BYTES_PER_TASK:
        return df
    return repartition_for_parsing(df, df, ID_COLUMNS[name])


def token_digests() -> list[Column]:
    """Return the token count and SHA-256 digests of the space-joined ``ids`` and of ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
