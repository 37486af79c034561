"""Test that results are unchanged when shuffle output is lost mid-job, as happens when a worker fails."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tapewick.llm import queries
from tapewick.session import overridden
from tests.comparing import assert_same_rows

# Run twice as many tasks as cores, so some read the original shuffle output and the rest read the recomputed output.
WAVES = 2


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate shuffle loss by repeatedly reporting this worker as removed. Exponential backoff lets jobs finish."""
    context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    host = context.env().blockManager().blockManagerId().host()
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(WAVES * context.defaultParallelism()),
    }

    def simulate_worker_loss() -> None:
        delay_seconds = 0.1
        while not stop_event.wait(delay_seconds):
            context.dagScheduler().workerRemoved("worker", host, "made up for the test")
            delay_seconds *= 1.2

    fault_injector = threading.Thread(target=simulate_worker_loss)
    fault_injector.start()
    try:
        with overridden(spark, shuffle_conf):
            yield
    finally:
        stop_event.set()
        fault_injector.join()


def get_retried_stage_ids(spark: SparkSession) -> set[int]:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(
        None, map(tracker.getJobInfo, sorted(tracker.getJobIdsForGroup())[-100:])
    )
    stages = filter(
        None,
        map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        ),
    )
    return {stage.stageId for stage in stages if stage.currentAttemptId > 0}


@pytest.mark.parametrize("query", queries.QUERIES)
def test_query_is_deterministic_under_stage_retries(spark, data_folder, query):
    data_dir = data_folder("sf0.001")
    expected = query(spark, data_dir).collect()
    previously_retried_ids = get_retried_stage_ids(spark)
    # Repeat until a stage is retried: if every failure lands between jobs, recovery is never exercised.
    for _ in range(10):
        with losing_shuffles(spark):
            assert_same_rows(query(spark, data_dir), expected)
        if get_retried_stage_ids(spark) - previously_retried_ids:
            return
    pytest.fail("no stage had to run again")
