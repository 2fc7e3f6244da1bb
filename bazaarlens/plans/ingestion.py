"""Ingestion jobs for raw CSV exports under a base path or in its ``csv_files`` landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bazaarlens.operators import profiling, revenue
from bazaarlens.operators.cleaning import parse_text_columns
from bazaarlens.operators.inference import infer_column_types
from bazaarlens.runtime.scratch import create_scratch_dir
from bazaarlens.schemas import BATCH_TABLES
from bazaarlens.sources.csv_exports import CsvExports
from bazaarlens.sources.order_store import get_latest_order_records, upsert_orders
from bazaarlens.sources.reports import write_reports
from bazaarlens.sources.tables import Tables, register_views, write_tables


def load_csv_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the nine tables from CSV with their declared schemas and register them as SQL views.

    Returns the row count and null count of every loaded column, including extra header columns.
    A table with no files is registered as an empty view and omitted from the result. If
    ``output_dir`` is set, the tables are also written there as Parquet so that other jobs can
    skip CSV parsing.
    """
    exports = CsvExports.open(spark, data_dir, list(BATCH_TABLES)).staged()
    tables = {
        name: exports.table(name, columns) for name, columns in BATCH_TABLES.items()
    }
    if output_dir:
        tables = write_tables(tables, output_dir)
    register_views(tables)
    tables_with_header_names = {
        name: df.toDF(*exports.all_columns(name, BATCH_TABLES[name]))
        for name, df in tables.items()
    }
    return (
        profiling.null_profile(tables_with_header_names)
        .filter(col("table_name").isin(list(exports.column_names)))
        .select("table_name", "column_name", "row_count", "null_count")
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all of its values, for schema validation."""
    return infer_column_types(CsvExports.open(spark, data_dir).cells())


def read_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed reviews with their file ID, handling commas, quotes and newlines in comments."""
    table = "order_reviews"
    exports = CsvExports.open(spark, data_dir, [table])
    return parse_text_columns(
        exports.select(table, BATCH_TABLES[table], ["file_id"]), table
    )


def monthly_revenue_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly revenue and growth directly from the order and payment CSV files.

    Duplicate files are double-counted, so the job also writes null and duplicate reports for
    both tables to ``output_dir``.
    """
    table_names = ["shop_orders", "order_payments"]
    exports = CsvExports.open(spark, data_dir, table_names).staged()
    tables = {name: exports.select(name, BATCH_TABLES[name]) for name in table_names}
    write_reports(profiling.quality_reports(tables), output_dir)
    orders = parse_text_columns(tables["shop_orders"], "shop_orders")
    paid_orders = revenue.get_paid_order_records(orders, tables["order_payments"])
    return revenue.monthly_revenue_growth(paid_orders)


def upsert_order_exports(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Upsert order exports into a target orders table and return the updated table.

    The target at ``table_dir`` is initialized from ``data_dir`` on the first run. Exports are read
    from ``exports_dir``, which defaults to ``data_dir``. The job is idempotent and safe to rerun
    after a crash.
    """
    table = "shop_orders"
    orders = Tables(spark, data_dir).declared(table)
    updates = get_latest_order_records(
        CsvExports.open(spark, exports_dir or data_dir, [table])
    )
    merged = upsert_orders(
        table_dir or create_scratch_dir(spark, "orders"), orders, updates
    )
    return merged.select(*orders.columns, "source_file_id")
