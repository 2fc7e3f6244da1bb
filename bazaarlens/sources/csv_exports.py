"""Read CSV exports as tables, matching columns by header name.

Exports arrive either as files under a base path or as rows of a ``csv_files`` landing table.
Both use the same parsing rules: empty lines are skipped, empty and missing fields are null,
extra fields are dropped, whitespace is preserved and a byte-order mark is ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_remove,
    arrays_zip,
    col,
    collect_list,
    get,
    inline,
    lit,
    nullif,
    posexplode_outer,
    sort_array,
    struct,
)

from bazaarlens.functions.parsing import parse_as
from bazaarlens.operators.inference import infer_column_types
from bazaarlens.runtime import filesystem
from bazaarlens.runtime.scratch import materialize
from bazaarlens.runtime.sizing import repartition_for_parsing
from bazaarlens.schemas import BATCH_TABLES, CSV_FILES, Columns, to_ddl
from bazaarlens.sources import csv_folder, csv_text


@dataclass(frozen=True)
class CsvExports:
    """The CSV files of one or more tables, parsed into untyped records.

    ``headers`` has ``table_name``, ``file_id``, ``landed_at`` and ``header``. ``records`` adds
    ``fields`` and ``record_no``, the sort key for records within a file.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, base_path: str, tables: Sequence[str] | None = None
    ) -> CsvExports:
        """Load exports from the landing table under ``base_path``, falling back to CSV files."""
        landing_path = filesystem.join(base_path, "csv_files.parquet")
        if filesystem.exists(spark, landing_path):
            landing_df = spark.read.schema(to_ddl(CSV_FILES)).parquet(landing_path)
            files = (
                landing_df
                if tables is None
                else landing_df.filter(col("table_name").isin(*tables))
            )
            return cls.from_landing_table(
                repartition_for_parsing(files, landing_df, "file_id")
            )
        return cls.from_files(
            spark,
            {
                table: csv_folder.find_table_paths(spark, base_path, table)
                for table in tables or BATCH_TABLES
            },
        )

    @classmethod
    def from_landing_table(cls, files: DataFrame) -> CsvExports:
        """Parse one export per row: ``file_id``, ``table_name``, ``landed_at``, ``csv_text``."""
        return cls(csv_text.split_headers(files), csv_text.split_records(files))

    @classmethod
    def from_files(
        cls, spark: SparkSession, locations: Mapping[str, list[str]]
    ) -> CsvExports:
        """Load exports from the files, directories or glob patterns given for each table."""
        paths_by_table = {table: paths for table, paths in locations.items() if paths}
        if not paths_by_table:
            raise FileNotFoundError(f"no CSV file for {', '.join(locations)}")
        return cls(*csv_folder.read_files(spark, paths_by_table))

    def staged(self) -> CsvExports:
        """Materialize the parsed records, for jobs that read several tables or one repeatedly."""
        return replace(
            self, records=materialize(self.records, "csv-records", "table_name")
        )

    @cached_property
    def column_names(self) -> dict[str, list[str]]:
        """Header names for each table that has a file, ordered by first arrival."""
        first_seen = F.min(struct("landed_at", "file_id", "position")).alias("place")
        ordered_names = sort_array(collect_list(struct("place", "column_name")))[
            "column_name"
        ]
        names = (
            self._header_cells().groupBy("table_name", "column_name").agg(first_seen)
        )
        names_by_table = names.groupBy("table_name").agg(
            array_remove(array_compact(ordered_names), "")
        )
        return dict(sorted(names_by_table.collect()))

    def select(
        self, table: str, columns: Columns, origin: Sequence[str] = ()
    ) -> DataFrame:
        """Select the ``origin`` metadata columns of ``records``, then the table's typed columns."""
        typed_columns = [
            parse_as(_get_field(name), dtype).alias(name)
            for name, dtype in columns.items()
        ]
        return self.records.filter(col("table_name") == table).select(
            *origin, *typed_columns
        )

    def all_columns(self, table: str, schema: Columns | None = None) -> Columns:
        """Return ``schema`` followed by any extra header columns, typed as strings.

        If no schema is given, the types are inferred from all values.
        """
        if schema is None:
            return self._inferred_columns(table)
        extra_columns = [
            name for name in self.column_names.get(table, []) if name not in schema
        ]
        return {**schema, **dict.fromkeys(extra_columns, "string")}

    def table(self, table: str, schema: Columns | None = None) -> DataFrame:
        """Return a table with every column from ``all_columns``.

        SQL and Parquet column resolution is case-insensitive, so names that differ only in case
        get a numeric suffix: ``Seller_ID`` after ``seller_id`` becomes ``Seller_ID_2``.
        """
        columns = self.all_columns(table, schema)
        return self.select(table, columns).toDF(*_deduplicate_names(list(columns)))

    def cells(self) -> DataFrame:
        """Unpivot the records to one row per field: ``table_name``, ``column_name`` and ``text``.

        Each header name also gets a row with null ``text``, so columns without values are included.
        """
        name_value_pairs = inline(arrays_zip("header", "fields")).alias(
            "column_name", "text"
        )
        return (
            self.records.select("table_name", name_value_pairs)
            .withColumn("text", nullif("text", lit("")))
            .unionByName(self._header_cells(), allowMissingColumns=True)
            .select("table_name", "column_name", "text")
            .filter(col("column_name") != "")
        )

    def _header_cells(self) -> DataFrame:
        names = posexplode_outer("header").alias("position", "column_name")
        return self.headers.select(*csv_text.FILE_METADATA_COLUMNS, names)

    def _inferred_columns(self, table: str) -> Columns:
        names = self.column_names.get(table, [])
        inferred = infer_column_types(self.cells().filter(col("table_name") == table))
        types = {row.column_name: row.inferred_type for row in inferred.collect()}
        return {
            name: types[name].replace("timestamp", "timestamp_ntz") for name in names
        }


def _deduplicate_names(names: Sequence[str]) -> list[str]:
    used_names = {name.lower() for name in names}
    unique_names = {}
    for name in names:
        if name.lower() in unique_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used_names
            )
            used_names.add(name.lower())
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _get_field(name: str) -> Column:
    position = array_position("header", name).cast("int")
    return nullif(get("fields", position - 1), lit(""))


def read_csv_table(
    spark: SparkSession, path: str, columns: Columns | None = None
) -> DataFrame:
    """Read a CSV file, directory or glob with headers; infer types unless ``columns`` is given."""
    return CsvExports.from_files(spark, {path: [path]}).table(path, columns)
