"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def all_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all non-overlapping matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the non-overlapping matches of ``pattern``."""
    return regexp_count(text, lit(pattern)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Otherwise a lambda inside ``func`` would recompute ``value`` for each array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def group_key(*columns: str) -> Column:
    """Build a non-null join key that distinguishes a null value from any string."""
    return to_json(array(*[col(column).cast("string") for column in columns]))


def document_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which must be excluded from training."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)
