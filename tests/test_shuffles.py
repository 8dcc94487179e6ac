"""Tests that jobs minimize shuffles and shuffled columns while still handling malformed rows correctly."""

import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import workspace
from kerbside.operators import cars, folds, joins
from kerbside.operators.cleaning import clean_detections
from kerbside.operators.joins import MAX_BROADCAST_BYTES
from kerbside.plans import overlaps, overlaps_sql, tracking
from kerbside.sources import logs
from kerbside.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    box,
    records,
    run_duckdb_query,
    read_text_lines,
    video,
    write_tables,
)


@pytest.fixture(autouse=True)
def as_on_large_tables(monkeypatch, setting):
    """Simulate large tables by forcing many tasks and disabling broadcast joins."""
    monkeypatch.setattr(workspace, "MIN_TASK_ROWS", 1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def shuffles(capsys):
    """Return a function that lists the input columns of each shuffle in a DataFrame's physical plan."""

    def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
        df.explain("formatted")
        inputs = re.findall(
            r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)",
            capsys.readouterr().out,
            re.MULTILINE,
        )
        return [set(re.findall(r"(\w+)#\d+", names)) for names in inputs]

    return get_shuffle_columns


@pytest.fixture
def earlier_shuffles(spark, shuffles, monkeypatch) -> list[set[str]]:
    """Record the input columns of each shuffle in every DataFrame checkpointed so far."""
    recorded_shuffles = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        recorded_shuffles.extend(shuffles(df))
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return recorded_shuffles


def make_split_car_rows(video_id: int | None, frame: int, x: int = 500) -> list[dict]:
    """Build rows for car 7 with one box in the previous frame and two split boxes in `frame`."""
    split_boxes = [
        box(video_id, frame, 1, x, 500),
        box(video_id, frame, 2, x + 94, 500),
    ]
    return [box(video_id, frame - 1, 1, x, 500, 194, car_id=7), *split_boxes]


def test_split_boxes_are_shuffled_once_with_no_tile_shuffle(
    spark, tmp_path, shuffles, earlier_shuffles
):
    final_shuffles = shuffles(
        overlaps.split_box_candidates(
            spark, write_tables(tmp_path, track_log=make_split_car_rows(1, 2))
        )
    )
    all_shuffles = [*earlier_shuffles, *final_shuffles]
    assert sum("obj_a" in columns for columns in all_shuffles) == 1
    assert not any(columns & {"tile", "x", "y"} for columns in all_shuffles)
    assert not any({"car_id", "frame"} <= columns for columns in earlier_shuffles)


@pytest.mark.parametrize(
    "series_bits", [folds.SERIES_BLOCK_BITS, 3], ids=["short cars", "long cars"]
)
def test_split_boxes_match_cars_across_tile_and_partition_boundaries(
    spark, tmp_path, monkeypatch, series_bits
):
    monkeypatch.setattr(folds, "SERIES_BLOCK_BITS", series_bits)
    rows = [
        *make_split_car_rows(1, 64),
        *make_split_car_rows(2, 0, x=-300),
        *make_split_car_rows(3, 65, x=512),
        *make_split_car_rows(4, 128, x=90_000),
    ]
    # This car matches only after extrapolating by its velocity; the centre of the split boxes is in another tile.
    rows += [
        box(5, 52 + step, 1, 50 * step - 80, 500, 120, car_id=3) for step in range(12)
    ]
    rows += [box(5, 64, 1, 520, 500, 70), box(5, 64, 2, 570, 500, 70)]
    # Car 2 moves into the position of car 7 in video 6, and only just reaches its centre in video 7.
    for video_id, start_x in ((6, 1500), (7, 1200)):
        rows += make_split_car_rows(video_id, 9)
        rows += [
            box(video_id, 7, 2, start_x, 500, 194, car_id=2),
            box(video_id, 8, 2, 700, 500, 194, car_id=2),
        ]
    input_dir = write_tables(tmp_path, track_log=rows * 2)
    result = overlaps.split_box_candidates(spark, input_dir).toArrow()
    assert_same_rows(
        result, run_duckdb_query(input_dir, overlaps_sql.SPLIT_BOX_CANDIDATES)
    )
    assert {row.video_id: row.car_id for row in records(result)} == {
        1: 7,
        2: 7,
        3: 7,
        4: 7,
        5: 3,
        6: 2,
        7: 7,
    }


def test_split_boxes_with_null_keys_or_duplicate_ids_are_preserved(spark, tmp_path):
    # Synthetic edge cases: boxes with a null video, frame or coordinate, and three different boxes sharing an `obj_id`.
    rows = [
        *make_split_car_rows(None, 2),
        box(1, None, 1, 500, 500),
        box(1, None, 2, 594, 500),
    ]
    rows += [
        *make_split_car_rows(2, 2),
        box(2, 2, 2, 590, 500, 104),
        box(2, 2, 2, 594, 500, 400),
    ]
    rows += [
        box(2, 2, 3, 500, 500, x_max=None),
        box(2, 2, 4, 500, 500, 0),
        box(2, 2, None, 500, 500),
    ]
    expected = [
        (None, 2, 694, None),
        (1, None, 694, None),
        (2, 2, 694, 7),
        (2, 2, 694, 7),
        (2, 2, 994, 7),
    ]
    result = overlaps.split_box_candidates(
        spark, write_tables(tmp_path, track_log=rows * 2)
    )
    assert_same_rows(result.select("video_id", "frame", "x_max", "car_id"), expected)


def test_long_track_velocities_have_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_TASK_ROWS", 2000)
    rows = [box(1, frame, 1, 0, 0, car_id=1) for frame in range(10_000)]
    track_log = read_table(spark, write_tables(tmp_path, track_log=rows), "track_log")
    partitions = records(
        cars.compute_velocities_at_frames(track_log, track_log)
        .groupBy(F.spark_partition_id().alias("task"))
        .count()
    )
    assert sum(partition.count for partition in partitions) == 10_000
    assert max(partition.count for partition in partitions) <= 2000


def test_occlusion_uses_single_shuffle(spark, tmp_path, shuffles):
    # Cars 2 and 9 overlap car 5 equally, across the corner where four tiles meet.
    x_by_car = {5: 500, 9: 460, 2: 540, 4: 2000}
    rows = [
        box(1, frame, car_id, x, 500, car_id=car_id)
        for frame in range(200)
        for car_id, x in x_by_car.items()
    ]
    input_dir = write_tables(tmp_path, track_log=rows * 2)
    result = overlaps.car_occlusion(spark, input_dir)
    (columns,) = shuffles(result)
    assert not columns & {"tile", "confidence"}
    assert_same_rows(result, run_duckdb_query(input_dir, overlaps_sql.CAR_OCCLUSION))


def test_occlusion_drops_null_keys_and_deduplicates_cars(spark, tmp_path):
    # Synthetic edge cases: cars with a null video, frame, `obj_id` or coordinate, one with two boxes, and empty boxes.
    rows = [
        box(*key, 0, 0, car_id=car_id)
        for car_id in (1, 2)
        for key in ((None, 1, car_id), (1, None, car_id), (1, 1, None))
    ]
    rows += [
        box(1, 1, 3, 0, 0, car_id=3),
        box(1, 1, 4, 900, 0, car_id=4),
        box(1, 1, 5, 0, 0, car_id=4),
    ]
    rows += [box(1, 1, 6, 0, 0, 0, car_id=6), box(1, 1, 7, 0, 0, -50, -50, car_id=7)]
    rows += [box(1, 1, 8, 0, 0, car_id=8, x_max=None), box(1, 1, 9, 0, 0, car_id=None)]
    result = overlaps.car_occlusion(spark, write_tables(tmp_path, track_log=rows * 2))
    assert_same_rows(result, [(1, car_id, 1, 0.0, None) for car_id in (3, 4, 6, 7)])


def make_worker_log_rows(
    worker: int, lines: list[str | None], video_id: int | None = 1
) -> list[dict]:
    return [
        {"video_id": video_id, "worker": worker, "line_no": i, "line_text": text}
        for i, text in enumerate(lines)
    ]


def test_merged_boxes_are_cleaned_and_formatted_without_extra_shuffle(
    spark, tmp_path, monkeypatch, earlier_shuffles
):
    # A single batch of videos is small enough to broadcast regardless of table size.
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", MAX_BROADCAST_BYTES)
    input_dir = write_tables(
        tmp_path,
        worker_logs=make_worker_log_rows(0, ["1 1", "2 10 10 110 70 90"]),
        videos=[video(1)],
    )
    assert_same_rows(
        tracking.logs_to_turn_counts(spark, input_dir), [(1, 1, 1, 0, 0, 0, 0, 0)]
    )
    assert sum("x_min" in columns for columns in earlier_shuffles) == 1
    assert not any(columns & {"source_obj_id", "file"} for columns in earlier_shuffles)


def test_pipeline_writes_valid_records_from_malformed_logs(spark, tmp_path):
    # Synthetic edge cases: a duplicate frame, a null line, a wrong count, an oversized box and lines with a null video.
    car = "2 10 10 110 70 90"
    person = "0 300 10 330 70 90"
    oversized = "2 0 0 999 599 90"
    rows = make_worker_log_rows(
        0, ["2 4", oversized, car, person, car, "3 1", None, "4 2", car, "1 0"]
    )
    rows += (
        make_worker_log_rows(1, ["2 1", person])
        + make_worker_log_rows(0, [None], 2)
        + make_worker_log_rows(0, ["1 1", car], None)
    )
    input_dir = write_tables(
        tmp_path / "in", worker_logs=rows * 2, videos=[video(1), video(2)]
    )
    counts = tracking.logs_to_turn_counts(spark, input_dir, str(tmp_path))
    assert_same_rows(counts, [(1, 4, 2, 0, 0, 0, 0, 0), (2, 0, 0, 0, 0, 0, 0, 0)])
    assert read_text_lines(tmp_path / "videos/1/detector.log") == [
        "    1   0",
        "    2   4",
        oversized,
        car,
        person,
        car,
    ]
    assert read_text_lines(tmp_path / "videos/1/tracks.csv") == [
        "2, 1, 0, 10, 10, 110, 70",
        "2, 3, 0, 10, 10, 110, 70",
    ]
    assert read_text_lines(tmp_path / "videos/2/detector.log") == []


def test_cleaning_by_frame_drops_same_duplicates_as_default(spark, tmp_path):
    rows = [
        box(1, frame, obj_id, 0, 0, is_moving=None)
        for frame in (None, 1, 2)
        for obj_id in (None, 5, 3)
    ]
    input_dir = write_tables(tmp_path, detections=rows * 3, videos=[video(1)] * 2)
    tables = read_tables(spark, input_dir, "detections", "videos")
    expected = clean_detections(*tables).toArrow()
    assert expected.num_rows == 9
    assert_same_rows(clean_detections(*tables, by_frame=True), expected)


def test_large_frame_lines_are_concatenated_in_chunks(spark):
    columns = (
        "1 AS video_id",
        "1 AS position",
        "id AS offset",
        "'out.log' AS file",
        "string(id) AS line",
    )
    files = logs.VideoFiles(["out.log"], spark.range(9999, -1, -1).selectExpr(*columns))
    chunks = [
        row.line.split("\n")
        for row in records(logs.concat_lines_by_frame(files).lines.orderBy("offset"))
    ]
    assert list(map(len, chunks)) == [4096, 4096, 1808]
    assert [line for chunk in chunks for line in chunk] == list(map(str, range(10_000)))


def test_failed_partitioned_checkpoint_leaves_aqe_enabled(spark):
    with pytest.raises(PySparkException, match="stopped"):
        workspace.materialize_partitioned(
            spark.range(1).select(F.raise_error("stopped"))
        )
    assert spark.conf.get(workspace.ADAPTIVE_SETTING) == "true"
