"""Jobs return the same results under repeated shuffle file loss, as caused by executor failures."""

import threading
import time
from contextlib import contextmanager

import pytest

import corpus_pipeline
from bazaarlens.llm.jobs import archive_pages
from tests.support import sample_dir, sorted_rows

FAILURE_INTERVAL_SECONDS = 0.5


@contextmanager
def losing_shuffle_files(spark):
    """Simulate shuffle file loss by repeatedly telling the scheduler the only host was removed."""
    context = spark.sparkContext._jsc.sc()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()

    def inject_failures():
        while not stop_event.wait(FAILURE_INTERVAL_SECONDS):
            context.dagScheduler().workerRemoved("worker", host, "lost on purpose")

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_shuffle_file_loss_triggers_recomputation(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    shuffled_df = (
        spark.range(10, numPartitions=1)
        .mapInArrow(count_rows, "id long")
        .repartition(2)
    )
    shuffled_df.collect()
    shuffled_df.collect()
    assert rows_processed.value == 10
    with losing_shuffle_files(spark):
        time.sleep(3 * FAILURE_INTERVAL_SECONDS)
    assert len(shuffled_df.collect()) == 10 and rows_processed.value == 20


@pytest.mark.parametrize("job", [corpus_pipeline.run, archive_pages])
def test_shuffle_file_loss_does_not_change_results(spark, job):
    data_dir = sample_dir("sf0.001")
    expected = sorted_rows(job(spark, data_dir))
    with losing_shuffle_files(spark):
        assert sorted_rows(job(spark, data_dir)) == expected
