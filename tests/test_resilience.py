"""Tests that results are unchanged when shuffle output is lost mid-run, as on executor failure."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event, Thread

import pytest

from shelfproof.registry import get_named_queries
from tests.support import assert_same_rows, collect_rows, run_sql_to_rows

FAILURE_INTERVAL_SECONDS = 1.0


@contextmanager
def losing_shuffle_output(spark) -> Iterator[None]:
    """Periodically unregister all shuffle map output to force Spark to recompute those stages."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_map_outputs() -> None:
        # Spark aborts a stage after four consecutive failures, so inject at most three.
        for _ in range(3):
            if stop_event.wait(FAILURE_INTERVAL_SECONDS):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = Thread(target=drop_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name",
    ["feed_collect", "erp_stream_quarantine"],
)
def test_stage_retries_do_not_change_results(
    spark, like_a_cluster, sample_folder, name
):
    with losing_shuffle_output(spark):
        rows = collect_rows(get_named_queries()[name](spark, sample_folder))
    assert_same_rows(rows, run_sql_to_rows(sample_folder, name))
