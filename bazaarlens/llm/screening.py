"""Bitmap pre-filters that avoid shuffling every text in selective joins.

A table of duplicate or rejected keys grows with the corpus, so it cannot be broadcast, and a plain
join with it would shuffle every text. A fixed-size bitmap of its keys is broadcast instead. Rows
that miss the bitmap cannot match and skip the shuffle. A fuller bitmap passes more false positives
to the exact check that follows, which costs time but never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

BITMAP_PAGES_KEY = "spark.bazaarlens.screen.pages"
DEFAULT_BITMAP_PAGES = 1 << 16
_WORDS_PER_PAGE = 16


def mark_bitmap_candidates(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Add ``suspect``: true for every row whose ``key`` is in ``keys_df``, plus false positives.

    The bitmap has at most ``spark.bazaarlens.screen.pages`` rows of 1,024 bits, 8 MB by default.
    """
    n_pages = int(df.sparkSession.conf.get(BITMAP_PAGES_KEY, str(DEFAULT_BITMAP_PAGES)))
    page = expr(f"pmod(shiftright(xxhash64({key}), 16), {n_pages})")
    word = f"int(pmod(shiftright(xxhash64({key}), 6), {_WORDS_PER_PAGE}))"
    bit = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    words = ", ".join(
        f"bit_or(if({word} = {n}, {bit}, 0L))" for n in range(_WORDS_PER_PAGE)
    )
    bitmap = keys_df.groupBy(page.alias("_page")).agg(
        expr(f"array({words})").alias("_words")
    )
    is_candidate = expr(f"coalesce((_words[{word}] & {bit}) != 0, false)")
    return (
        df.withColumn("_page", page)
        .join(broadcast(bitmap), "_page", "left")
        .select(*df.columns, is_candidate.alias("suspect"))
    )


def filter_bitmap_candidates(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows that ``mark_bitmap_candidates`` flags as possible matches."""
    return mark_bitmap_candidates(df, keys_df, key).filter("suspect").drop("suspect")


def anti_join_keys(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Drop the rows of ``df`` whose ``key`` appears in the single column of ``keys_df``."""
    keys_df = keys_df.toDF("key")
    marked = mark_bitmap_candidates(
        df.select(struct("*").alias("row"), key.alias("key")), keys_df, "key"
    )
    false_positives = marked.filter("suspect").join(keys_df, "key", "left_anti")
    return marked.filter("NOT suspect").unionByName(false_positives).select("row.*")
