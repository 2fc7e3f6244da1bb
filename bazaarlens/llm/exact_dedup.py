"""Exact deduplication by progressive refinement: length, then a prefix hash, then SHA-256.

Texts are duplicates if they are byte-identical; null and empty texts form one group. The row with
the largest id is kept. A null id sorts before all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    octet_length,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from bazaarlens.llm.columns import text_or_empty
from bazaarlens.llm.screening import mark_bitmap_candidates
from bazaarlens.operators.joins import join_dimension
from bazaarlens.runtime.scratch import materialize, temporary_tables

PREFIX_CHARS = 256


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter("count > 1").select(key)


def _hash_duplicate_candidates(
    docs: DataFrame, row: Column, prefix_chars: int
) -> DataFrame:
    """Flag duplicate candidates by length and prefix hash, and compute SHA-256 only for those.

    Returns ``row``, the ``suspect`` candidate flag and the ``digest``.
    """
    length = octet_length(text_or_empty())
    fingerprint = xxhash64(length, substring(text_or_empty(), 1, prefix_chars)).alias(
        "outline"
    )
    with temporary_tables(docs.sparkSession, "outlines") as materializer:
        fingerprints_df = materializer(docs.select(length.alias("length"), fingerprint))
        same_length_df = join_dimension(
            fingerprints_df,
            materializer(_find_duplicate_keys(fingerprints_df, "length")),
            "length",
            "inner",
        )
        same_prefix_df = materialize(
            _find_duplicate_keys(same_length_df, "outline"), "shared-outlines"
        )

    texts_df = docs.select(row.alias("row"), fingerprint, text_or_empty().alias("text"))
    digest = when(col("suspect"), sha2("text", 256))
    return mark_bitmap_candidates(texts_df, same_prefix_df, "outline").select(
        "row", "suspect", digest.alias("digest")
    )


def mark_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[Column | str] = (),
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    No text is shuffled. Duplicate rows each count toward ``group_size`` and get the same result.
    Empty input produces no rows, and columns not listed in ``carry`` are ignored.
    """
    hashed_df = materialize(
        _hash_duplicate_candidates(docs, struct("doc_id", *carry), prefix_chars),
        "digests",
    )
    doc_id = col("row.doc_id")
    candidates_df = hashed_df.filter("suspect")
    groups_df = candidates_df.groupBy("digest").agg(
        F.max(doc_id).alias("keep_id"), count("*").alias("group_size")
    )
    marked_df = join_dimension(candidates_df, groups_df, "digest", "inner").select(
        "row", "keep_id", "group_size"
    )
    unique_df = hashed_df.filter("NOT suspect").select("row", doc_id, lit(1))
    passthrough_cols = [
        col("row")[name].alias(name) for name in hashed_df.select("row.*").columns[1:]
    ]
    return marked_df.union(unique_df).select(
        doc_id,
        "keep_id",
        "group_size",
        doc_id.eqNullSafe(col("keep_id")).alias("kept"),
        *passthrough_cols,
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return one row per distinct text with all its columns, also deduplicating identical rows.

    Only duplicate candidates are shuffled, and partial aggregation limits each task to one row per
    group, regardless of group size.
    """
    hashed_df = _hash_duplicate_candidates(docs, struct("*"), prefix_chars)
    precedence = struct("row.doc_id", xxhash64(col("row").cast("string")))
    groups = hashed_df.filter("suspect").groupBy("digest")
    deduplicated_df = groups.agg(max_by("row", precedence).alias("row")).select("row")
    return (
        hashed_df.filter("NOT suspect")
        .select("row")
        .union(deduplicated_df)
        .select("row.*")
    )
