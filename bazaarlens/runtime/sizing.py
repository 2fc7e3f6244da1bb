"""Size-based tuning heuristics that use Spark's estimates instead of scanning the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_MEGABYTE = 1024 * 1024
MIN_BYTES_PER_TASK = _MEGABYTE // 2
MAX_BYTES_PER_TASK = 128 * _MEGABYTE


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for a file-based table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def estimate_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return a conservative estimate of the current executors' total storage memory."""
    executor_infos = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = sorted(info.totalOnHeapStorageMemory() for info in executor_infos)
    # Outside local mode, one entry is the driver, which runs no tasks. Assume it is the largest.
    return sum(storage_bytes[:-1] or storage_bytes)


def repartition_for_parsing(
    df: DataFrame, source_df: DataFrame, unique_id_col: str
) -> DataFrame:
    """Repartition ``df`` to increase parallelism if its source, ``source_df``, has too few files.

    One compressed file can take minutes of CSV or JSON parsing in a single task. A table that is
    already large enough to saturate the cluster is not shuffled.
    """
    cores = source_df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(source_df)
    num_partitions = min(cores, size_bytes // MIN_BYTES_PER_TASK)
    if size_bytes > cores * MAX_BYTES_PER_TASK or num_partitions <= 2 * len(
        source_df.inputFiles()
    ):
        return df
    return df.repartition(num_partitions, unique_id_col)
