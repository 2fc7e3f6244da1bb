"""Zstandard dictionaries, trained on a bounded number of bytes."""

from __future__ import annotations

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

DICTIONARY_BYTES = 110 * 1024
CHUNK_BYTES = 4096
MAX_CHUNKS = 2000
_MIN_CHUNKS = 16


def train_dictionary(
    samples: DataFrame, dict_size: int = DICTIONARY_BYTES, max_chunks: int = MAX_CHUNKS
) -> bytes:
    """Train a dictionary on the single binary column of ``samples``.

    Samples are split into consecutive 4 KB chunks, and up to ``max_chunks`` are selected by hash,
    so neither row length nor row order determines what is collected to the driver. Returns empty
    bytes if there is not enough training data.
    """
    starts_expr = f"explode(sequence(1, length(sample), {CHUNK_BYTES})) AS start"
    sampled_rows = (
        samples.toDF("sample")
        .filter("length(sample) > 0")
        .selectExpr("sample", starts_expr)
        .selectExpr(f"substring(sample, start, {CHUNK_BYTES}) AS piece")
        .distinct()
        .orderBy(xxhash64("piece"))
        .take(max_chunks)
    )
    chunks = [bytes(row.piece) for row in sampled_rows]
    if len(chunks) < _MIN_CHUNKS:
        chunks *= _MIN_CHUNKS
    try:
        return zstandard.train_dictionary(
            dict_size, chunks, k=256, d=8, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def make_compressor(
    dictionary: bytes, level: int, **options: bool
) -> zstandard.ZstdCompressor:
    """Create a compressor that uses ``dictionary`` for every frame, unless it is empty."""
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=level, dict_data=dict_data, **options)
