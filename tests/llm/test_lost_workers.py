"""The jobs must give the same results when the cluster loses shuffle files while they run."""

import threading

import pytest

from kerbside.llm import queries
from tests.llm import plain
from tests.support import assert_same_rows

WORKER_FAILURE_INTERVAL_SECONDS = 0.5


@pytest.fixture
def lose_workers(spark):
    """Yield a function that starts reporting the only worker as lost to the scheduler, at most once per Spark job."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_worker_failures() -> None:
        while not stop_event.wait(WORKER_FAILURE_INTERVAL_SECONDS):
            active_job_ids = set(tracker.getActiveJobsIds())
            if active_job_ids and not active_job_ids & affected_job_ids:
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")
                affected_job_ids.update(active_job_ids, tracker.getActiveJobsIds())

    thread = threading.Thread(target=inject_worker_failures, daemon=True)
    yield thread.start
    stop_event.set()
    thread.join()
    assert affected_job_ids


def test_near_duplicate_groups_match_reference_after_worker_loss(
    spark, sample_dir, sample_texts, lose_workers
):
    lose_workers()
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        plain.near_duplicates(sample_texts),
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.secret_findings,
        queries.token_file_contents,
        queries.repeated_passages,
        queries.packed_pieces,
    ],
    ids=lambda job: job.__name__,
)
def test_job_output_is_unchanged_after_worker_loss(
    spark, sample_dir, lose_workers, job
):
    baseline = job(spark, sample_dir).toArrow()
    lose_workers()
    assert_same_rows(job(spark, sample_dir), baseline)
