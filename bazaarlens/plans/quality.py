"""Profiling and cleaning of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.operators import cleaning, profiling
from bazaarlens.schemas import TIME_COLUMNS
from bazaarlens.sources.reports import write_reports
from bazaarlens.sources.tables import Tables, register_views

_REQUIRED_PRODUCT_COLUMNS = (
    "product_category_name",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def preprocess_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the nine tables, register them as views, and return orders with parsed timestamps.

    The schema, null and duplicate reports in ``output_dir`` describe the tables before parsing.
    Duplicates are counted but not removed from the registered views.
    """
    tables = Tables(spark, data_dir).all_stored()
    write_reports(profiling.quality_reports(tables), output_dir)
    orders = cleaning.normalize_timestamps(
        tables["shop_orders"], TIME_COLUMNS["shop_orders"]
    )
    register_views({**tables, "shop_orders": orders})
    return orders


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the nine tables as a quick load completeness check."""
    return profiling.table_shapes(Tables(spark, data_dir).all_stored())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, type, row count and null count of every column in the nine tables."""
    return profiling.null_profile(Tables(spark, data_dir).all_stored())


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the nine tables before and after removing exact duplicates."""
    return profiling.duplicate_profile(Tables(spark, data_dir).all_stored())


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamps and review scores that would silently become null when cast."""
    tables = Tables(spark, data_dir)
    return profiling.cast_failure_report(
        {name: tables.declared(name) for name in TIME_COLUMNS}
    )


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each report join drops because of null or unmatched join keys."""
    tables = Tables(spark, data_dir)
    table_names = {
        name for fk in profiling.FOREIGN_KEYS for name in (fk.child, fk.parent)
    }
    return profiling.join_coverage_report(
        {name: tables.declared(name) for name in table_names}
    )


def normalize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with numeric scores and parsed timestamps; unparseable values become null."""
    return Tables(spark, data_dir).reviews


def drop_duplicate_rows(
    spark: SparkSession, data_dir: str, table: str = "geolocation"
) -> DataFrame:
    """Drop exact duplicates from a table. Defaults to ``geolocation``, which has the most."""
    return cleaning.drop_duplicate_rows(Tables(spark, data_dir).stored(table))


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null or blank customer city and state values with ``Unknown``."""
    customers = Tables(spark, data_dir).customers
    return cleaning.fill_unknown(customers, ["customer_city", "customer_state"])


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop products with a missing category, weight, length, height or width."""
    return cleaning.drop_null_rows(
        Tables(spark, data_dir).products, _REQUIRED_PRODUCT_COLUMNS
    )
