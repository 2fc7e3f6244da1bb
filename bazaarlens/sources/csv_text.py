"""Column expressions for parsing CSV files, records and lines.

A quote opens a field only at the field's start, and only if a later quote closes it. Any other
quote is treated as a literal. LF and CRLF line endings are supported and may be mixed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

FILE_METADATA_COLUMNS = ("table_name", "file_id", "landed_at")

# Possessive quantifiers keep matching linear and non-recursive, regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_RECORD_PATTERN = (
    rf"(?:\A\uFEFF)?+(?:\r?\n)*+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\r?(?:\n|\z)"
)
_UNCLOSED_QUOTE_PATTERN = (
    rf'(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def _matches(line: Column, pattern: str) -> Column:
    return line.contains('"') & line.rlike(rf"\A{pattern}")


def closes_quote(line: Column) -> Column:
    """Return whether the line closes a quoted field, assuming it starts inside one."""
    return _matches(line, f'{_QUOTED_CONTENT_PATTERN}"')


def ends_in_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field."""
    if starts_in_quotes:
        return ~closes_quote(line) | _matches(
            line, f'{_QUOTED_CONTENT_PATTERN}"[^,]*+,{_UNCLOSED_QUOTE_PATTERN}'
        )
    return _matches(line, _UNCLOSED_QUOTE_PATTERN)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A(?:"({_QUOTED_CONTENT_PATTERN})")?+(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(field, pattern, 2))
    return when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _with_header(files: DataFrame) -> DataFrame:
    raw_headers = files.withColumn(
        "header", regexp_extract("csv_text", _RECORD_PATTERN, 1)
    )
    return raw_headers.withColumn("header", split_fields(col("header")))


def split_headers(files: DataFrame) -> DataFrame:
    """Extract ``header``, an array of column names, from the file in each row's ``csv_text``."""
    return _with_header(files).select(*FILE_METADATA_COLUMNS, "header")


def split_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per record with ``header`` and ``fields``, without a shuffle."""
    records = array_remove(regexp_extract_all("csv_text", lit(_RECORD_PATTERN)), "")
    return (
        _with_header(files)
        .select(
            *FILE_METADATA_COLUMNS,
            "header",
            posexplode(records).alias("record_no", "record"),
        )
        .filter(col("record_no") > 0)
        .select(
            *FILE_METADATA_COLUMNS,
            "header",
            "record_no",
            split_fields(col("record")).alias("fields"),
        )
    )
