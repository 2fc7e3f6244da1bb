"""Idempotent streaming sinks that tolerate micro-batch replays after a failure."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    flatten,
    lit,
    sort_array,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from bazaarlens.runtime import filesystem
from bazaarlens.runtime.scratch import cached
from bazaarlens.schemas import Columns, to_ddl
from bazaarlens.sources.stored_table import StoredTable
from bazaarlens.streaming.metrics import DIMENSIONS, order_metrics_report


def _batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """The same for a replay of the batch, but not for the same id under another checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}-{batch_id}"


def write_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition under ``path``. Call from ``foreachBatch``."""
    partition_path = filesystem.join(path, f"batch={_batch_name(batch_df, batch_id)}")
    batch_df.write.parquet(partition_path, mode="overwrite")


def read_batches(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read all batches written to ``path`` by ``write_batch``. The result may be empty."""
    filesystem.make_dirs(spark, path)
    return spark.read.schema(to_ddl(columns)).parquet(path).select(*columns)


@dataclass(frozen=True)
class ArchiveSink:
    """An append-only file sink. Spark's ``_spark_metadata`` log records each batch only once."""

    rows: DataFrame
    path: str
    file_format: str

    def is_started(self) -> bool:
        """Return whether a stream has already committed a batch to this path."""
        log_pattern = filesystem.join(
            filesystem.escape_glob(self.path), "_spark_metadata", "[0-9]*"
        )
        return bool(filesystem.glob(self.rows.sparkSession, log_pattern))

    def writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format(self.file_format).option("path", self.path)

    def read(self) -> DataFrame:
        filesystem.make_dirs(self.rows.sparkSession, self.path)
        return self.rows.sparkSession.read.load(
            self.path, self.file_format, self.rows.schema
        )


class RunningTotalsSink:
    """Merges each micro-batch exactly once into a table of running sums and sorted arrays.

    The table is the only state, so arbitrarily late messages can still update their rows. A batch
    reads and rewrites only the affected partitions. Replays are detected through ``written_by``,
    which records the batch that last wrote each partition. The first of the ``keys`` is the
    partition column, either a date or an hour.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Columns, measures: Columns
    ) -> None:
        self._keys = list(keys)
        self._measures = measures
        columns = {**keys, **measures, "written_by": "string"}
        schema = StructType.fromDDL(
            ", ".join(f"`{name}` {columns[name]}" for name in columns)
        )
        self._table = StoredTable(spark, path, schema, partition=self._keys[0])

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Merge a batch with one row per key into the totals. Call from ``foreachBatch``."""
        batch_name = lit(_batch_name(increments, batch_id))
        self._table.recover()
        if self._is_first(batch_name):
            self._table.seed(increments.withColumn("written_by", batch_name))
            return
        with cached(increments):
            existing_df = self._table.partitions_of(increments)
            if not existing_df.filter(col("written_by") == batch_name).isEmpty():
                return
            self._table.replace_partitions(
                existing_df.drop("written_by")
                .unionByName(increments)
                .groupBy(*self._keys)
                .agg(*map(self._total, self._measures), batch_name.alias("written_by"))
            )

    def read(self) -> DataFrame:
        return self._table.read().drop("written_by")

    def _is_first(self, batch_name: Column) -> bool:
        if self._table.is_seeded():
            return False
        return self._table.read().filter(col("written_by") != batch_name).isEmpty()

    def _total(self, measure: str) -> Column:
        if self._measures[measure].startswith("array"):
            return sort_array(flatten(collect_list(measure))).alias(measure)
        return F.sum(measure).alias(measure)


class WindowMetricsSink:
    """Accumulates ``windowed_order_metrics`` results in a table partitioned by window end hour.

    The table is complete after every batch, and its columns are renamed according to ``names``.
    If ``console_rows`` is set, that many of the latest rows are also printed, untruncated.
    """

    def __init__(
        self,
        metrics_df: DataFrame,
        path: str,
        names: Mapping[str, str],
        console_rows: int = 0,
    ) -> None:
        self._names = {
            column: names.get(column, column) for column in metrics_df.columns
        }
        self._console_rows = console_rows
        keys, measures = {"window_hour": "string"}, {}
        for column, dtype in metrics_df.dtypes:
            is_key = column in ("window_end", *DIMENSIONS)
            (keys if is_key else measures)[self._names[column]] = dtype
        self._totals = RunningTotalsSink(metrics_df.sparkSession, path, keys, measures)

    def add(self, metrics_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's windowed metrics into the table. Call from ``foreachBatch``."""
        window_hour = expr(
            "replace(left(string(window_end), 13), ' ', 'T') AS window_hour"
        )
        display_cols = [col(column).alias(name) for column, name in self._names.items()]
        self._totals.add(metrics_df.select(window_hour, *display_cols), batch_id)
        if self._console_rows:
            sorted_df = self.read().orderBy(desc(self._names["window_end"]))
            sorted_df.show(self._console_rows, truncate=False)

    def read(self) -> DataFrame:
        metrics_df = (
            self._totals.read().select(*self._names.values()).toDF(*self._names)
        )
        return order_metrics_report(metrics_df, self._names)
