"""Configure and run a streaming job with its source, sinks and checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from bazaarlens.runtime import filesystem
from bazaarlens.runtime.scratch import create_scratch_dir
from bazaarlens.streaming.metrics import windowed_order_metrics
from bazaarlens.streaming.runner import TRIGGER_INTERVAL, run_streams
from bazaarlens.streaming.sinks import ArchiveSink, WindowMetricsSink
from bazaarlens.streaming.transport import subscribe


@dataclass(frozen=True)
class StreamSettings:
    """Output, checkpoint and trigger settings for a streaming job.

    Each sink writes to a subdirectory of ``output_dir``. ``checkpoint_dir`` defaults to
    ``<output_dir>/checkpoints``. With ``follow``, the job keeps running and triggers every
    ``interval``; otherwise it processes the available messages and stops. ``batch_limit`` caps
    the files or Kafka records per micro-batch, deferring the rest to later batches.
    ``console_rows`` is the number of metrics rows to print after each batch.
    """

    output_dir: str | None = None
    checkpoint_dir: str | None = None
    follow: bool = False
    interval: str = TRIGGER_INTERVAL
    batch_limit: int | None = None
    console_rows: int = 0

    def __post_init__(self) -> None:
        if (self.follow or self.checkpoint_dir) and not self.output_dir:
            raise ValueError(
                "a job that keeps running or is to be resumed needs an output_dir"
            )


class StreamJob:
    """Registers named sinks for the ``messages`` stream and runs their queries concurrently."""

    def __init__(
        self, spark: SparkSession, source: str, settings: StreamSettings | None
    ) -> None:
        self._spark = spark
        self._settings = settings or StreamSettings()
        self._output_dir = self._settings.output_dir or create_scratch_dir(
            spark, "stream"
        )
        self._checkpoint_dir = self._settings.checkpoint_dir or self.folder(
            "checkpoints"
        )
        self._writers: dict[str, DataStreamWriter] = {}
        self.messages = subscribe(spark, source, self._settings.batch_limit)

    def folder(self, name: str) -> str:
        """Return the output directory for the named sink."""
        return filesystem.join(self._output_dir, name)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named sink."""
        return filesystem.join(self._checkpoint_dir, name)

    def append(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        path: str | None = None,
    ) -> ArchiveSink:
        """Register an append-only file sink for ``df``."""
        sink = ArchiveSink(df, path or self.folder(name), file_format)
        # A new checkpoint restarts batch ids at 0, so Spark would skip them as already committed.
        if sink.is_started() and not filesystem.exists(
            self._spark, self.checkpoint(name)
        ):
            raise ValueError(f"{sink.path} was written under another checkpoint")
        self._writers[name] = sink.writer()
        return sink

    def board(
        self,
        name: str,
        events: DataFrame,
        time: Column | str,
        list_orders: bool = True,
        names: Mapping[str, str] | None = None,
    ) -> WindowMetricsSink:
        """Register a sink that maintains metrics of ``events`` in 10-second windows on ``time``."""
        compute_metrics = partial(
            windowed_order_metrics, time=time, list_orders=list_orders
        )
        console_rows = self._settings.console_rows
        sink = WindowMetricsSink(
            compute_metrics(events), self.folder(name), names or {}, console_rows
        )
        self.for_each_batch(
            name, events, lambda df, batch_id: sink.add(compute_metrics(df), batch_id)
        )
        return sink

    def for_each_batch(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Register a sink that calls ``process_batch`` on each micro-batch, including replays."""
        self._writers[name] = df.writeStream.foreachBatch(process_batch)

    def catch_up(self) -> None:
        """Process the available messages and return, even if ``follow`` is set."""
        run_streams(self._spark, self._writers, self._checkpoint_dir, interval=None)

    def run(self) -> None:
        """Run all queries, resuming from their checkpoints, and propagate any failure."""
        interval = self._settings.interval if self._settings.follow else None
        run_streams(self._spark, self._writers, self._checkpoint_dir, interval)
