"""Row-level cleaning. Invalid values become null or ``Unknown`` instead of failing the job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from bazaarlens.functions.parsing import parse_as, parse_score, parse_timestamp
from bazaarlens.functions.text import UNKNOWN, fill_blank
from bazaarlens.schemas import TIME_COLUMNS


def text_parsers(table_name: str) -> dict[str, Column]:
    """Return parsing expressions for a marketplace table's timestamp and review score columns."""
    parsers = {name: parse_timestamp(name) for name in TIME_COLUMNS.get(table_name, ())}
    if table_name == "order_reviews":
        parsers["review_score"] = parse_score("review_score")
    return parsers


def parse_text_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Parse the timestamp and review score columns of the given marketplace table."""
    parsers = text_parsers(table_name)
    return df.withColumns(parsers) if parsers else df


def normalize_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as timestamps without a time zone."""
    return df.withColumns({name: parse_timestamp(name) for name in columns})


def normalize_numerics(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast string or numeric columns to ``int``, ``bigint`` or ``double``."""
    source_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: (
                parse_as(name, dtype)
                if source_types[name] == "string"
                else col(name).try_cast(dtype)
            )
            for name, dtype in target_types.items()
        }
    )


def fill_unknown(
    df: DataFrame, columns: Sequence[str], value: str = UNKNOWN
) -> DataFrame:
    """Replace null, empty and space-only strings with ``value``."""
    return df.withColumns({name: fill_blank(name, value) for name in columns})


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows on all columns, treating nulls as equal."""
    return df.distinct()


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with null or NaN in any of ``columns``. Empty strings and zeros are not missing."""
    return df.dropna(subset=list(columns))
