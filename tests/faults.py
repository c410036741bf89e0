"""Fault injection that simulates executor loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

# Spark aborts a stage after four consecutive failures, so allow time to recover between faults.
_FAULT_INTERVAL_SECONDS = 1.5
_POLL_INTERVAL_SECONDS = 0.01


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Periodically unregister all shuffle output written so far, at most once per job."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    faulted_job_ids = set()

    def inject_faults() -> None:
        while not stop_event.wait(_POLL_INTERVAL_SECONDS):
            active_job_ids = status_tracker.getActiveJobsIds()
            if active_job_ids and faulted_job_ids.isdisjoint(active_job_ids):
                faulted_job_ids.update(active_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                stop_event.wait(_FAULT_INTERVAL_SECONDS)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert faulted_job_ids, "no job ran, so nothing was lost"
