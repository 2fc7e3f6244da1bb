"""Strict string parsers. Malformed input becomes null, regardless of the session's ANSI mode.

Spark's casts alone are too permissive for dirty exports: they accept ``2023`` as a timestamp and
``NaN`` or ``1d`` as numbers. Each parser therefore validates the format first and lets the cast
check the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from bazaarlens.functions import as_column

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A *[+-]?\d+(\.\d+)? *\z"
_FLOAT_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"

_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _FLOAT_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
}


def _cast_if_matches(text: Column | str, pattern: str, type_name: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(type_name))


def parse_as(text: Column | str, type_name: str) -> Column:
    """Parse text as ``string``, ``int``, ``bigint``, ``double`` or ``timestamp_ntz``."""
    if type_name == "string":
        return as_column(text)
    if type_name not in _PATTERNS_BY_TYPE:
        raise ValueError(
            f"cannot parse text as {type_name}; use string or one of {list(_PATTERNS_BY_TYPE)}"
        )
    return _cast_if_matches(text, _PATTERNS_BY_TYPE[type_name], type_name)


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; invalid dates (30 February) are null."""
    return parse_as(text, "timestamp_ntz")


def parse_score(text: Column | str) -> Column:
    """Parse a review score: ``4.0`` and `` 3 `` are valid; ``4,5``, ``1e1`` and ``NaN`` are not."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "double")
