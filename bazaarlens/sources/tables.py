"""Read and write the marketplace tables under a base path."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.operators.cleaning import parse_text_columns
from bazaarlens.runtime import filesystem
from bazaarlens.runtime.concurrency import run_concurrently
from bazaarlens.schemas import BATCH_TABLES, CART_LINES, to_ddl
from bazaarlens.sources import csv_folder
from bazaarlens.sources.csv_exports import CsvExports


class Tables:
    """Lazily loads each table from ``<name>.parquet``, falling back to its CSV files.

    Properties return tables with timestamps and review scores parsed. Rows are never deduplicated.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.base_path = str(base_path)
        self._typed: dict[str, DataFrame] = {}

    def stored(self, name: str) -> DataFrame:
        """Read a table with its source schema, for profiling and cleaning."""
        return self._read(name, declared_only=False)

    def declared(self, name: str) -> DataFrame:
        """Read a table's declared columns, leaving timestamps and scores as strings."""
        return self._read(name, declared_only=True)

    def typed(self, name: str) -> DataFrame:
        """Read a table's declared columns, parsing timestamps and scores."""
        if name not in self._typed:
            self._typed[name] = parse_text_columns(self.declared(name), name)
        return self._typed[name]

    def all_stored(self) -> dict[str, DataFrame]:
        """Read all nine batch tables with their source schemas, keyed by table name."""
        readers = {name: partial(self.stored, name) for name in BATCH_TABLES}
        return run_concurrently(self.spark, readers)

    @property
    def orders(self) -> DataFrame:
        return self.typed("shop_orders")

    @property
    def customers(self) -> DataFrame:
        return self.typed("shop_customers")

    @property
    def items(self) -> DataFrame:
        return self.typed("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.typed("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.typed("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.typed("products")

    @property
    def sellers(self) -> DataFrame:
        return self.typed("sellers")

    @property
    def translation(self) -> DataFrame:
        return self.typed("category_translation")

    @property
    def cart_lines(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(CART_LINES)).parquet(
            self._parquet_path("cart_lines")
        )

    def _parquet_path(self, name: str) -> str:
        return filesystem.join(self.base_path, f"{name}.parquet")

    def _read(self, name: str, declared_only: bool) -> DataFrame:
        columns = BATCH_TABLES[name]
        path = self._parquet_path(name)
        if filesystem.exists(self.spark, path):
            return self.spark.read.load(
                path, "parquet", to_ddl(columns) if declared_only else None
            )
        csv_paths = csv_folder.find_table_paths(self.spark, self.base_path, name)
        if not csv_paths:
            raise FileNotFoundError(
                f"{self.base_path} has no Parquet or CSV data for {name}"
            )
        exports = CsvExports.from_files(self.spark, {name: csv_paths})
        return (
            exports.select(name, columns)
            if declared_only
            else exports.table(name, columns)
        )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and read it back."""
    filesystem.check_safe_to_overwrite(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    tables: Mapping[str, DataFrame], base_path: str
) -> dict[str, DataFrame]:
    """Write tables under ``base_path`` in the layout that ``Tables`` reads."""
    return {
        name: write_table(df, filesystem.join(base_path, f"{name}.parquet"))
        for name, df in tables.items()
    }


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame under its name as a session-scoped temporary view."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
