"""Start, monitor and stop the queries of a streaming job."""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bazaarlens.runtime import filesystem
from bazaarlens.runtime.session import is_local

TRIGGER_INTERVAL = "5 seconds"

_POLL_SECONDS = 0.1
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Keep state off-heap and checkpoint only its changelog, unless the session config overrides this.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}

# A small batch can span many table partitions, so limit AQE coalescing to write them in parallel.
_BATCH_DEFAULTS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. Queries keep the config they start with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def running(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    checkpoint_dir: str,
    interval: str | None = TRIGGER_INTERVAL,
) -> Iterator[list[StreamingQuery]]:
    """Run the queries concurrently and stop them all when the context exits.

    Each query resumes from ``<checkpoint_dir>/<name>`` and triggers every ``interval``. If
    ``interval`` is None, it processes the available messages and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = _STATE_STORE_DEFAULTS | _BATCH_DEFAULTS
    if is_local(spark):
        # One machine cannot commit Spark's default of 200 state stores within a trigger interval.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with ExitStack() as cleanup:
        queries = []
        with _session_defaults(spark, defaults):
            for name, writer in writers.items():
                checkpoint = filesystem.join(checkpoint_dir, name)
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
                cleanup.callback(queries[-1].stop)
        yield queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, raising as soon as any of them fails."""
    pending = list(queries)
    while pending:
        # Sleep in Python rather than blocking in the JVM, so Ctrl-C stops the queries cleanly.
        time.sleep(_POLL_SECONDS)
        for query in [query for query in pending if not query.isActive]:
            query.awaitTermination()
            pending.remove(query)


def run_streams(
    spark: SparkSession,
    writers: Mapping[str, DataStreamWriter],
    checkpoint_dir: str,
    interval: str | None = TRIGGER_INTERVAL,
) -> None:
    """Run the queries until they terminate. If one fails, stop the others and raise its error."""
    with running(spark, writers, checkpoint_dir, interval) as queries:
        await_all(queries)
