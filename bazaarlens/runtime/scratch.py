"""Scratch space on the cluster's shared storage, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.runtime import filesystem
from bazaarlens.runtime.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="bazaarlens-")
    _remove_at_exit(spark, temp_dir)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def _remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = filesystem.resolve(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)


def _remove(spark: SparkSession, scratch_dir: str) -> None:
    fs, hadoop_path = filesystem.resolve(spark, scratch_dir)
    fs.delete(hadoop_path, True)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    scratch_dir = filesystem.join(
        get_checkpoint_dir(spark), f"bazaarlens-{purpose}-{uuid.uuid4().hex}"
    )
    filesystem.make_dirs(spark, scratch_dir)
    _remove_at_exit(spark, scratch_dir)
    return scratch_dir


def _materialize_to_parquet(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back to avoid recomputation.

    Unlike a cache, the result survives executor loss, and downstream queries get column pruning
    and accurate size statistics for join planning.
    """
    path = filesystem.join(create_scratch_dir(rows.sparkSession, purpose), "rows")
    return _materialize_to_parquet(rows, path, partition_by)


@contextmanager
def temporary_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results, and delete its tables on exit."""
    scratch_dir = create_scratch_dir(spark, purpose)
    try:
        yield lambda rows: _materialize_to_parquet(
            rows, filesystem.join(scratch_dir, uuid.uuid4().hex)
        )
    finally:
        _remove(spark, scratch_dir)


@contextmanager
def checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint ``rows`` until the context exits, preserving partitioning and row order."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    checkpointed_df = rows.checkpoint()
    try:
        yield checkpointed_df
    finally:
        _remove(
            spark,
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get(),
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
