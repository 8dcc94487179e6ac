"""Tests for physical plans (pushdown, column pruning, shuffles and joins) and atomic file writes on task failure."""

import re

import pyarrow as pa
import pytest

from kerbside.plans import archive, cars, classifier, datasets, overlaps, tracking
from kerbside.sources import named_files


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_job(job) -> str:
        job(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job, pushed, unread",
    [
        (cars.car_endpoints, "GreaterThan(car_id,0)", "confidence"),
        (archive.adhoc_top_results, "In(y_class, [2,5,7])", "x_min"),
        (classifier.class_sampling, "EqualTo(model_name,flat_a)", "partner_id"),
        (datasets.numeric_csv_load, "StringEndsWith(file_path,.csv)", "payload"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_predicate_pushdown_and_column_pruning(plan_of, job, pushed, unread):
    plan = plan_of(job)
    assert pushed in plan
    assert unread not in plan


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (archive.track_log_describe, 1),
        (tracking.detection_cleaning, 2),
        (datasets.quoted_csv_fields, 0),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_has_expected_shuffle_count(plan_of, job, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(job), re.MULTILINE)) == shuffles


def test_duplicate_boxes_uses_equi_join_without_python_udfs(plan_of):
    plan = plan_of(overlaps.duplicate_boxes)
    assert re.search(r"Left keys \[3\]: \[frame#\w+, video_id#\w+, tile#\w+\]", plan)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def test_task_failure_during_write_leaves_existing_file_intact(tmp_path):
    def yield_batch_then_fail():
        yield pa.record_batch(
            {"file_path": ["done.log", "out.log"], "text": ["new\n", "new\n"]}
        )
        raise OSError("lost")

    (tmp_path / "out.log").write_text("old\n")
    with pytest.raises(OSError, match="lost"):
        list(named_files._write_files(tmp_path.as_uri(), yield_batch_then_fail()))
    assert {path.name: path.read_text() for path in tmp_path.glob("*.log")} == {
        "done.log": "new\n",
        "out.log": "old\n",
    }
