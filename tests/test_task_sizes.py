"""Tests that task sizes stay bounded as tables grow and that jobs avoid unnecessary shuffles."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside import workspace
from kerbside.operators import joins
from kerbside.operators.overlaps import join_touching
from kerbside.plans import archive, archive_sql, live, live_sql, overlaps, overlaps_sql
from kerbside.sources import named_files
from kerbside.sources.task_files import TaskFolder
from tests.support import (
    assert_same_rows,
    box,
    records,
    run_duckdb_query,
    read_text_lines,
    video,
    write_tables,
)


def test_only_split_boxes_and_isolated_cars_are_shuffled_by_tile(
    spark, tmp_path, monkeypatch
):
    shuffled_row_counts = []

    def join_spy(left, right, *args, **kwargs):
        shuffled_row_counts.extend([left.count(), right.count()])
        return join_touching(left, right, *args, **kwargs)

    # The boxes span the corner where four tiles meet. In video 2, a second car overlaps the matching one.
    rows = [box(2, 1, 2, 540, 520, 194, car_id=8, y_class=0)]
    for video_id in (1, 2):
        rows += [
            box(video_id, 1, 1, 500, 500, 194, car_id=7),
            box(video_id, 2, 1, 500, 500),
        ]
        rows += [
            box(video_id, 2, 2, 594, 500),
            *(box(video_id, frame, 1, 500, 500) for frame in range(3, 50)),
        ]
    input_dir = write_tables(tmp_path, track_log=rows * 2)
    monkeypatch.setattr("kerbside.operators.overlaps.join_touching", join_spy)
    result = overlaps.split_box_candidates(spark, input_dir)
    assert_same_rows(
        result, run_duckdb_query(input_dir, overlaps_sql.SPLIT_BOX_CANDIDATES)
    )
    assert_same_rows(result.select("video_id", "car_id"), [(1, 7), (2, None)])
    assert shuffled_row_counts == [2, 1]


@pytest.fixture
def feed(tmp_path, monkeypatch) -> str:
    """Write input tables for one long video with 3,000 rows, each appearing twice, and limit tasks to 200 rows."""
    monkeypatch.setattr(workspace, "MAX_TASK_ROWS", 200, raising=False)
    rows = [box(1, 500 * step, 1, 0, 0, car_id=step // 10) for step in range(1, 3001)]
    return write_tables(
        tmp_path / "in", track_log=rows * 2, videos=[video(1)], raw_files=[]
    )


def assert_written_by_small_tasks(output_dir: Path, expected_row_count: int) -> None:
    row_counts = [
        pq.read_metadata(path).num_rows for path in output_dir.rglob("part-*.parquet")
    ]
    assert sum(row_counts) == expected_row_count
    assert max(row_counts) <= 200


def test_live_counters_ingest_backlog_in_small_tasks(spark, feed, tmp_path):
    counters = live.frame_counters_stream(spark, feed, str(tmp_path))
    assert_same_rows(counters, run_duckdb_query(feed, live_sql.FRAME_COUNTERS_STREAM))
    assert_written_by_small_tasks(tmp_path / "live_counters/history", 3000)


def test_car_index_ingests_backlog_in_small_tasks(spark, feed, tmp_path):
    index = live.car_index_stream_upsert(spark, feed, str(tmp_path))
    assert_same_rows(index, run_duckdb_query(feed, live_sql.CAR_INDEX_STREAM_UPSERT))
    assert_written_by_small_tasks(tmp_path / "live_car_index/history", 2991)


def test_long_video_export_is_spread_across_partitions(
    spark, feed, monkeypatch, setting
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    partitions = records(
        archive.track_log_export(spark, feed)
        .groupBy(F.spark_partition_id().alias("task"))
        .count()
    )
    assert sum(partition.count for partition in partitions) == 3000
    assert max(partition.count for partition in partitions) < 1000


def make_numbered_lines(spark, count: int):
    columns = (
        "'out.log' AS file_path",
        "id AS position",
        "0 AS offset",
        "concat('é', id) AS line",
    )
    return spark.range(count).selectExpr(*columns)


@pytest.mark.parametrize("mounted", [True, False])
def test_long_log_uses_single_writer_only_on_unmounted_storage(
    spark, tmp_path, monkeypatch, setting, mounted
):
    original_write = named_files.write_named_files
    single_writer_calls = []
    monkeypatch.setattr(
        named_files,
        "write_named_files",
        lambda *args: single_writer_calls.append(original_write(*args)),
    )
    if not mounted:
        monkeypatch.setattr(named_files, "is_mounted", lambda uri: False)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    for count in (50_000, 20_000):
        named_files.write_logs(make_numbered_lines(spark, count), str(tmp_path))
        (log_path,) = tmp_path.iterdir()
        assert read_text_lines(log_path) == [f"é{number}" for number in range(count)]
    assert bool(single_writer_calls) != mounted


def test_shared_staging_file_tolerates_task_retries_and_commits_only_when_complete(
    tmp_path,
):
    task_folder = TaskFolder(tmp_path.as_uri())
    log_path = tmp_path / "out.log"
    log_path.write_text("old\n")
    task_folder.begin_draft("out.log", "run")
    task_folder.write_into_draft("out.log", "run", 0, b"one\n")
    task_folder.begin_draft("out.log", "run")
    with pytest.raises(OSError, match="incomplete"):
        task_folder.finish_draft("out.log", "run", 8)
    for _ in range(2):
        task_folder.write_into_draft("out.log", "run", 4, b"two\n")
    assert log_path.read_text() == "old\n"
    for _ in range(2):
        task_folder.finish_draft("out.log", "run", 8)
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "out.log": "one\ntwo\n"
    }


def test_archive_is_copied_in_small_tasks(spark, feed, tmp_path):
    contents = archive.archive_add_videos(spark, feed, str(tmp_path))
    assert_same_rows(contents, run_duckdb_query(feed, archive_sql.ARCHIVE_ADD_VIDEOS))
    assert_written_by_small_tasks(tmp_path / "track_log.parquet", 3000)
