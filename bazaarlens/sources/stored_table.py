"""Update a plain partitioned Parquet table by rewriting only the affected partitions."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from bazaarlens.runtime import filesystem

MAX_NAMED_PARTITIONS = 1000

_STAGING_DIR = "_staging"
_READY_MARKER = "_READY"
_PUBLISHED_MARKER = "_PUBLISHED"
_SEEDED_MARKER = "_SEEDED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class StoredTable:
    """A single-writer Parquet table, partitioned by a date or a path-safe time string.

    Spark overwrites partitions one at a time, so a crash partway through could lose rows. New
    data is therefore fully written to a staging directory first, so the overwrite can be retried.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has not been written yet."""
        filesystem.make_dirs(self.spark, self.path)
        return self._read(self.path)

    def is_seeded(self) -> bool:
        """Return whether a call to ``seed`` has completed."""
        return filesystem.exists(self.spark, filesystem.join(self.path, _SEEDED_MARKER))

    def seed(self, df: DataFrame) -> None:
        """Perform the initial load. Staging is skipped because there is no data to lose yet."""
        filesystem.check_safe_to_overwrite(
            self.spark, self.path, [f"{self.partition}=", _STAGING_DIR]
        )
        writer = df.hint("rebalance", self.partition).write.partitionBy(self.partition)
        writer.option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )
        filesystem.touch(self.spark, filesystem.join(self.path, _SEEDED_MARKER))

    def recover(self) -> None:
        """Complete any interrupted update. Writers must call this before reading the table."""
        pattern = filesystem.join(
            filesystem.escape_glob(self.path), _STAGING_DIR, "*", _READY_MARKER
        )
        for marker in filesystem.glob(self.spark, pattern):
            staging_path = marker.removesuffix(f"/{_READY_MARKER}")
            if not filesystem.exists(
                self.spark, filesystem.join(staging_path, _PUBLISHED_MARKER)
            ):
                self._publish(staging_path)

    def partitions_of(
        self, changes: DataFrame, max_named: int = MAX_NAMED_PARTITIONS
    ) -> DataFrame:
        """Read the existing rows of the partitions affected by ``changes``.

        Up to ``max_named`` partitions are read directly by path, without listing the others. Above
        that limit, a semi join against the full table returns the same rows.
        """
        partition_col = col(self.partition)
        affected_df = changes.select(partition_col.alias("_touched")).distinct()
        # Collect as strings because very old dates do not round-trip through Python.
        value = coalesce(col("_touched").cast("string"), lit(_NULL_PARTITION)).alias(
            "value"
        )
        partition_values = (
            affected_df.select(value).orderBy("value").take(max_named + 1)
        )
        if len(partition_values) > max_named:
            return self.read().join(
                affected_df, partition_col.eqNullSafe(col("_touched")), "left_semi"
            )
        paths = [
            filesystem.join(self.path, f"{self.partition}={row.value}")
            for row in partition_values
        ]
        return self._read(
            self.path, [p for p in paths if filesystem.exists(self.spark, p)]
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        staging_path = filesystem.join(self.path, _STAGING_DIR, uuid.uuid4().hex)
        df.hint("rebalance", self.partition).write.parquet(
            staging_path, partitionBy=self.partition
        )
        filesystem.touch(self.spark, filesystem.join(staging_path, _READY_MARKER))
        self._publish(staging_path)
        # Delete the marker first so a partially deleted staging directory is never republished.
        for cleanup_path in (
            filesystem.join(staging_path, _READY_MARKER),
            staging_path,
        ):
            hadoop_filesystem, hadoop_path = filesystem.resolve(
                self.spark, cleanup_path
            )
            hadoop_filesystem.delete(hadoop_path, True)

    def _read(self, path: str, partition_paths: list[str] | None = None) -> DataFrame:
        paths = [path] if partition_paths is None else partition_paths
        reader = self.spark.read.schema(self.schema).option("basePath", path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _publish(self, staging_path: str) -> None:
        self._overwrite_partitions(self._read(staging_path))
        filesystem.touch(self.spark, filesystem.join(staging_path, _PUBLISHED_MARKER))

    def _overwrite_partitions(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=self.partition)
