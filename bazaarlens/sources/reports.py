"""Export reports as spreadsheet-compatible CSV that round-trips through Spark."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, when

from bazaarlens.runtime import filesystem
from bazaarlens.runtime.concurrency import run_concurrently
from bazaarlens.runtime.scratch import create_scratch_dir

BYTE_ORDER_MARK = "\ufeff"

_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}


def _format_plain_decimal(number: Column) -> Column:
    """Format a double as a string, avoiding Spark's scientific notation from 1e7 to 1e27."""
    digits = regexp_replace(
        number.cast("decimal(38,10)").cast("string"), r"(?<!\.)0+$", ""
    )
    return when(F.abs(number).between(1e7, 1e27), digits).otherwise(
        number.cast("string")
    )


def write_report(report: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write ``report`` as CSV to the directory ``<output_dir>/<name>`` and read it back.

    Overwrites any previous export. Tasks write part files in parallel, each with a header and a
    byte-order mark so that spreadsheets detect UTF-8. Nulls and empty strings are both read back
    as null. If ``output_dir`` is not set, the report is written to a scratch directory.
    """
    spark = report.sparkSession
    path = filesystem.join(output_dir or create_scratch_dir(spark, "reports"), name)
    filesystem.check_safe_to_overwrite(spark, path)
    first_col, *other_cols = report.columns
    positional_df = report.toDF(
        *[f"c{position}" for position in range(len(report.columns))]
    )
    double_cols = [
        column for column, dtype in positional_df.dtypes if dtype == "double"
    ]
    formatted_df = positional_df.withColumns(
        {column: _format_plain_decimal(col(column)) for column in double_cols}
    )
    formatted_df.toDF(BYTE_ORDER_MARK + first_col, *other_cols).write.csv(
        path,
        mode="overwrite",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_DIALECT,
    )
    return spark.read.csv(path, schema=report.schema, multiLine=True, **_DIALECT)


def write_reports(
    reports: Mapping[str, DataFrame], output_dir: str | None
) -> dict[str, DataFrame]:
    """Write reports concurrently, each to its own directory, and propagate any failure."""
    spark = next(iter(reports.values())).sparkSession
    output_dir = output_dir or create_scratch_dir(spark, "reports")
    return run_concurrently(
        spark,
        {
            name: partial(write_report, df, output_dir, name)
            for name, df in reports.items()
        },
    )
