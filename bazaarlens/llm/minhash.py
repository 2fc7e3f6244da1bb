"""Compute shingle sets, b-bit MinHash signatures and multi-index hashing keys.

A signature is a sequence of b-bit symbols, one per hash function (Li and König, 2010). Signatures
are compared by Hamming distance, the number of differing symbols, and are split into m chunks.
If the distance is below 2m, then by the pigeonhole principle some chunk has at most one mismatch
(Norouzi, Punjani and Fleet, 2012). Each chunk is therefore indexed once per symbol position, with
that position masked out, so any two signatures within the radius share a key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from bazaarlens.llm.batches import map_texts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SignatureLayout:
    """Layout of ``chunks`` chunks, each packing ``width`` ``bits``-bit symbols into a ``long``."""

    chunks: int
    width: int
    bits: int

    @property
    def radius(self) -> int:
        """The maximum Hamming distance that guarantees a shared index key."""
        return 2 * self.chunks - 1

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair at this Jaccard similarity is outside the radius."""
        n_symbols = self.chunks * self.width
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            math.comb(n_symbols, k)
            * p_mismatch**k
            * (1 - p_mismatch) ** (n_symbols - k)
            for k in range(self.radius + 1, n_symbols + 1)
        )

    @classmethod
    def for_similarity(cls, similarity: float, miss_rate: float) -> SignatureLayout:
        """Choose the fewest chunks meeting ``miss_rate``, with at most one expected mismatch each."""
        if not 0.5 <= similarity <= 1 or not 1e-12 <= miss_rate < 1:
            raise ValueError(
                "similarity must be in [0.5, 1] and miss_rate in [1e-12, 1)"
            )
        width = int(1 / max(1 - similarity, 1 / 8) + 1e-9)
        layouts = (cls(n_chunks, width, 63 // width) for n_chunks in count(1))
        return next(
            layout for layout in layouts if layout.miss_rate(similarity) <= miss_rate
        )

    def sign(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash signatures, returning one row of packed chunks per shingle set."""
        seeds = range(self.chunks * self.width)
        factors = np.array(
            [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in seeds], np.uint64
        )
        min_hashes = np.full(
            (len(shingle_sets), len(factors)), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    factors[:, None] * shingles[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(row, permuted.min(axis=1), out=row)
        symbols = (min_hashes * _HASH_MULTIPLIER >> 64 - self.bits).astype(np.int64)
        return (symbols.reshape(-1, self.chunks, self.width) << self._shifts()).sum(
            axis=2
        )

    def symbols(self, chunks: np.ndarray) -> np.ndarray:
        """Unpack a flat array of chunks into one row of symbols per signature."""
        unpacked = chunks[:, None] >> self._shifts() & (1 << self.bits) - 1
        return unpacked.astype(np.int32).reshape(-1, self.chunks * self.width)

    def _shifts(self) -> np.ndarray:
        return self.bits * np.arange(self.width)

    def index_keys(self, signatures: DataFrame) -> DataFrame:
        """Explode ``signature`` into one ``key`` row per chunk and masked symbol position."""
        masks = ", ".join(
            f"{mask}L" for mask in ~(((1 << self.bits) - 1) << self._shifts())
        )
        return (
            signatures.select("*", posexplode("signature").alias("_number", "_chunk"))
            .selectExpr("*", f"explode(array({masks})) AS _mask")
            .withColumn("key", expr("xxhash64(_number, _mask, _chunk & _mask)"))
            .drop("signature", "_number", "_chunk", "_mask")
        )


def shingle_set(content: bytes, shingle_words: int) -> np.ndarray:
    """Return sorted, distinct 64-bit shingle hashes; a text shorter than a shingle counts as one.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    words = content.lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    length = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - length + 1, np.uint64)
    for offset in range(length):
        shingles += hashes[offset : offset + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _to_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def sketch_documents(
    docs: DataFrame,
    layout: SignatureLayout,
    shingle_words: int,
    with_sets: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit shingle set ``digest`` and the MinHash
    ``signature`` for each row. If ``with_sets`` is true, also include ``shingles``."""

    def sketch_batch(texts: pa.Array) -> list[pa.Array]:
        sets = [
            shingle_set(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        columns = [
            pa.array(map(len, sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_hexdigest, sets), pa.string()),
            _to_list_array(list(layout.sign(sets))),
        ]
        return [*columns, _to_list_array(sets)] if with_sets else columns

    schema = {"n_shingles": "long", "digest": "string", "signature": "array<long>"}
    return map_texts(
        docs, sketch_batch, schema | ({"shingles": "array<long>"} if with_sets else {})
    )
