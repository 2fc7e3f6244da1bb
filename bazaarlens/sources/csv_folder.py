"""Read CSV files with differing headers and multiline fields.

Spark's CSV reader applies one schema by position, and its multiline mode reads each file in a
single task. Instead, every file is read as lines in Spark's input splits (blocks), regardless of
size. A window over the blocks determines which ones start inside a quoted field, and lines are
then grouped into records. Blocks without quoted line breaks are not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from bazaarlens.functions.times import to_utc_timestamp_ntz
from bazaarlens.operators.joins import join_dimension
from bazaarlens.runtime import filesystem
from bazaarlens.runtime.scratch import materialize
from bazaarlens.sources.csv_text import (
    FILE_METADATA_COLUMNS,
    closes_quote,
    ends_in_quotes,
    split_fields,
)

# File name patterns for the standard one-file-per-table marketplace export.
_EXPORT_FILE_NAMES = {
    "shop_orders": "*orders_dataset.csv",
    "shop_customers": "*customers_dataset.csv",
    "order_items": "*order_items_dataset.csv",
    "order_payments": "*order_payments_dataset.csv",
    "order_reviews": "*order_reviews_dataset.csv",
    "products": "*products_dataset.csv",
    "sellers": "*sellers_dataset.csv",
    "category_translation": "product_category_name_translation.csv",
    "geolocation": "*geolocation_dataset.csv",
}


def find_table_paths(spark: SparkSession, base_path: str, table: str) -> list[str]:
    """Find a table's CSV paths, trying ``<table>``, ``<table>.csv``, then its export file name."""
    for name in (table, f"{table}.csv", _EXPORT_FILE_NAMES[table]):
        pattern = filesystem.join(filesystem.escape_glob(base_path), name)
        if paths := filesystem.glob(spark, pattern):
            return [filesystem.escape_glob(path) for path in paths]
    return []


def _read_lines(spark: SparkSession, table: str, locations: list[str]) -> DataFrame:
    """Read lines with their position (``place``) and quote state transition.

    A line either sets the quote state regardless of its prior value (``settles``), toggles it
    (``flips``) or leaves it unchanged. ``landed_at`` is the file's modification time.
    """
    lines = spark.read.text(locations, lineSep="\n", recursiveFileLookup=True)
    line = col("value")
    block_start = col("_metadata.file_block_start")
    return lines.select(
        lit(table).alias("table_name"),
        xxhash64("_metadata.file_path").alias("file_id"),
        to_utc_timestamp_ntz("_metadata.file_modification_time").alias("landed_at"),
        xxhash64("_metadata.file_path", block_start).alias("block"),
        struct(block_start, monotonically_increasing_id().alias("line")).alias("place"),
        line.alias("text"),
        closes_quote(line).alias("closes"),
        ends_in_quotes(line, starts_in_quotes=False).alias("opens"),
        ends_in_quotes(line, starts_in_quotes=True).alias("stays_open"),
    ).selectExpr(
        "* EXCEPT (stays_open)",
        "if(opens = stays_open, opens, NULL) AS settles",
        "opens AND NOT stays_open AS flips",
    )


def _with_quote_state(
    df: DataFrame, partition_col: str, initial_state: Column
) -> DataFrame:
    """Add ``in_quotes``, indicating whether each line or block starts inside a quoted field."""
    running_window = Window.partitionBy(partition_col).orderBy("place")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    parity = count_if("flips").over(running_window) % 2 == 1
    base_state = last(col("settles") != col("parity"), ignorenulls=True).over(
        preceding_window
    )
    in_quotes = coalesce(base_state, initial_state) != (col("parity") != col("flips"))
    return df.withColumn("parity", parity).withColumn("in_quotes", in_quotes)


def _compute_block_metadata(lines: DataFrame) -> DataFrame:
    """Compute each block's quote state and locate its file's header and last closing quote."""
    agg_exprs = [
        "min(place) AS place",
        "min(place) FILTER (WHERE text NOT IN ('', '\\r')) AS first_text",
        "max(place) FILTER (WHERE closes) AS last_close",
        "bool_or(opens) AS opens",
        "max(struct(place.line, settles)) FILTER (WHERE settles IS NOT NULL) AS settled",
        "collect_list(place.line) FILTER (WHERE flips) AS flipping",
    ]
    has_odd_toggles = expr(
        "size(filter(flipping, line -> line > coalesce(settled.line, -1))) % 2 = 1"
    )
    transition_columns = {
        "settles": col("settled.settles") != has_odd_toggles,
        "flips": col("settled").isNull() & has_odd_toggles,
    }
    blocks = lines.groupBy("file_id", "block").agg(*map(expr, agg_exprs))
    file_window = Window.partitionBy("file_id")
    return _with_quote_state(
        blocks.withColumns(transition_columns), "file_id", lit(False)
    ).select(
        "block",
        col("in_quotes").alias("block_in_quotes"),
        (col("in_quotes") | col("opens")).alias("has_breaks"),
        F.min("first_text").over(file_window).alias("header_place"),
        F.max("last_close").over(file_window).alias("last_close"),
    )


def _merge_quoted_fragments(fragments: DataFrame, partition_col: str) -> DataFrame:
    """Append each fragment that starts inside a quoted field to the preceding fragment."""
    record_id = count_if(~col("in_quotes")).over(
        Window.partitionBy(partition_col).orderBy("place")
    )
    parts = collect_list(struct("place", "text", "is_header", "in_quotes", "goes_on"))
    return (
        fragments.withColumn("record", record_id)
        .groupBy(*dict.fromkeys([*FILE_METADATA_COLUMNS, partition_col]), "record")
        .agg(sort_array(parts).alias("parts"))
        .selectExpr(
            *FILE_METADATA_COLUMNS,
            *[
                f"parts[0].{name} AS {name}"
                for name in ("place", "is_header", "in_quotes")
            ],
            "element_at(parts, -1).goes_on AS goes_on",
            "array_join(parts.text, '\\n') AS text",
        )
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines within each block, then merge the few fragments split across block boundaries."""
    ends_quoted = coalesce("settles", col("in_quotes") != col("flips"))
    quote_state_columns = {
        "in_quotes": col("in_quotes") & expr("(place <= last_close) IS TRUE"),
        "goes_on": ends_quoted & expr("(place < last_close) IS TRUE"),
    }
    lines = _with_quote_state(lines, "block", col("block_in_quotes")).withColumns(
        quote_state_columns
    )
    fragments = materialize(_merge_quoted_fragments(lines, "block"), "csv-pieces")
    is_partial = col("in_quotes") | col("goes_on")
    return fragments.filter(~is_partial).union(
        _merge_quoted_fragments(fragments.filter(is_partial), "file_id")
    )


def read_files(
    spark: SparkSession, locations: Mapping[str, list[str]]
) -> tuple[DataFrame, DataFrame]:
    """Return the headers and records of each table's files, scanning the files only once."""
    line_dfs = [_read_lines(spark, table, paths) for table, paths in locations.items()]
    lines = materialize(reduce(DataFrame.union, line_dfs), "csv-lines")
    blocks = materialize(_compute_block_metadata(lines), "csv-blocks")
    lines = join_dimension(lines, blocks, "block").withColumn(
        "is_header", expr("place <=> header_place")
    )

    columns = [*FILE_METADATA_COLUMNS, "place", "is_header", "text"]
    records = lines.filter("NOT has_breaks").select(*columns)
    if not blocks.filter("has_breaks").isEmpty():
        records = records.union(
            _assemble_multiline_records(lines.filter("has_breaks")).select(*columns)
        )
    text = expr("if(endswith(text, '\\r'), left(text, length(text) - 1), text)")
    records = records.withColumn("text", text).filter("text != ''")

    fields = split_fields(col("text"))
    headers = materialize(
        records.filter("is_header").select(
            *FILE_METADATA_COLUMNS, fields.alias("header")
        ),
        "csv",
    )
    data_records = join_dimension(
        records.filter("NOT is_header"), headers.select("file_id", "header"), "file_id"
    )
    record_no = col("place").alias("record_no")
    return headers, data_records.select(
        *FILE_METADATA_COLUMNS, "header", record_no, fields.alias("fields")
    )
