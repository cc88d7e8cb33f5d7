"""Tests that operators return the same rows when shuffle files are lost mid-run, as happens on executor loss."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from ringup.llm import queries
from tests.support.compare import assert_rows_equal


@contextmanager
def losing_shuffle_files(spark):
    """Unregister all shuffle output once per job that reads a shuffle, and yield the stage IDs of those jobs."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    seen_job_ids = set()
    affected_stage_ids = set()
    stop_event = Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.002):
            for job_id in set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.add(job_id)
                if len(stage_ids := status_tracker.getJobInfo(job_id).stageIds) > 1:
                    map_output_tracker.removeOutputsOnExecutor(executor_id)
                    affected_stage_ids.update(stage_ids)

    thread = Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield affected_stage_ids
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_dedup,
        queries.jaccard_join,
        queries.source_mix,
        queries.length_batches,
    ],
)
def test_shuffle_file_loss_does_not_change_results(spark, sample_dir, query):
    expected = query(spark, sample_dir).collect()
    with losing_shuffle_files(spark) as affected_stage_ids:
        assert_rows_equal(query(spark, sample_dir), expected)
    stages = map(spark.sparkContext.statusTracker().getStageInfo, affected_stage_ids)
    if not any(stage and stage.currentAttemptId for stage in stages):
        pytest.skip("every loss came too late to make a stage run again")
