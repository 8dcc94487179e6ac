"""Tests for the vehicle trackers and the offline pipeline."""

import random
from collections import Counter
from pathlib import Path

import pytest

from kerbside.operators.cleaning import clean_detections
from kerbside.operators.staged_tracking import build_track_log
from kerbside.operators.tracking import (
    LINKING_RULE,
    prepare_linking_input,
    track_cars,
    make_video_fold,
)
from kerbside.plans import labelling_sql, tracking, tracking_sql
from kerbside.sources import logs
from kerbside.sources.tables import read_tables
from tests import by_hand
from tests.support import (
    assert_same_rows,
    box,
    grouped,
    records,
    select,
    read_text_lines,
    video,
    write_tables,
)


def expected_tracks(data_dir: str) -> list[tuple]:
    fps = {
        row.video_id: row.fps
        for row in select(data_dir, "SELECT video_id, fps FROM videos")
    }
    return by_hand.track(select(data_dir, tracking_sql.DETECTION_CLEANING), fps)


def read_cleaned_detections(spark, data_dir):
    return clean_detections(*read_tables(spark, data_dir, "detections", "videos"))


def test_tracker_matches_sequential_reference(spark, data_dir):
    expected = expected_tracks(data_dir)
    assert {-1, 0, 1, 2} <= {row[3] for row in expected}
    assert_same_rows(tracking.track_vehicles(spark, data_dir), expected)


@pytest.mark.parametrize("bits, run_up", [(3, 0), (6, 32)])
def test_block_size_does_not_change_the_tracks(spark, data_dir, bits, run_up):
    assert_same_rows(
        track_cars(read_cleaned_detections(spark, data_dir), bits, run_up),
        expected_tracks(data_dir),
    )


def test_block_size_does_not_change_the_full_track_log(spark, data_dir):
    cleaned_df = read_cleaned_detections(spark, data_dir)
    assert_same_rows(
        build_track_log(cleaned_df, bits=5, run_up=8),
        build_track_log(cleaned_df, bits=40, run_up=0),
    )


def test_parked_car_keeps_its_id_across_blocks(spark, tmp_path):
    detections = [
        box(1, frame, 1, 400, 300, is_moving=int(frame < 20))
        for frame in range(1, 9000)
    ]
    input_dir = write_tables(tmp_path, detections=detections, videos=[video(1)])
    assert Counter(
        row.car_id for row in records(tracking.track_vehicles(spark, input_dir))
    ) == {0: 5, 1: 8994}


def test_long_parked_cars_do_not_need_a_repair_pass_per_block(spark, tmp_path):
    def make_parked_car_rows(obj_id: int, x: int, start: int, stop: int) -> list[dict]:
        return [
            box(1, frame, obj_id, x, 450, is_moving=int(frame < start + 9))
            for frame in range(start, stop)
        ]

    moving_rows = [
        box(1, frame, 1, 100 + 8 * (frame % 20), 100)
        for frame in range(1, 20_000)
        if frame % 20 < 10
    ]
    detections = (
        moving_rows
        + make_parked_car_rows(2, 100, 5, 20_000)
        + make_parked_car_rows(3, 400, 7000, 15_000)
    )
    input_dir = write_tables(tmp_path, detections=detections, videos=[video(1)])
    fold = make_video_fold(LINKING_RULE, bits=5, run_up=20)
    repaired_df = speculative_df = fold.guess(
        prepare_linking_input(read_cleaned_detections(spark, input_dir))
    )
    repairs = list(
        fold.repairs(fold.seams(speculative_df), lambda blocks: speculative_df)
    )
    # Three repair passes merge at most 16 of the 625 blocks into one task.
    assert len(repairs) <= 3
    for repair in repairs:
        repaired_df = repair.applied_to(repaired_df)
    single_block_df = make_video_fold(LINKING_RULE, bits=40, run_up=0).run(
        prepare_linking_input(read_cleaned_detections(spark, input_dir))
    )
    assert_same_rows(repaired_df.select(*single_block_df.columns), single_block_df)


def test_rerun_overwrites_only_reprocessed_video_partitions(spark, tmp_path):
    def run_tracker(name: str, frame_counts: dict[int, int]) -> None:
        rows = [
            box(video_id, frame, 1, 50, 50)
            for video_id, count in frame_counts.items()
            for frame in range(count, 0, -1)
        ]
        input_dir = write_tables(
            tmp_path / name, detections=rows, videos=map(video, frame_counts)
        )
        tracking.track_vehicles(spark, input_dir, str(tmp_path / "out"))

    run_tracker("first", {1: 9, 2: 4})
    run_tracker("second", {1: 3})
    for video_id, frames in ((1, [1, 2, 3]), (2, [1, 2, 3, 4])):
        partition_df = spark.read.parquet(f"{tmp_path}/out/tracks/video_id={video_id}")
        assert [row.frame for row in partition_df.collect()] == frames


def make_moving_car_rows(
    video_id: int, frames, obj_id: int = 1, y: int = 300, **overrides
) -> list[dict]:
    return [
        box(video_id, frame, obj_id, 100 + 8 * frame, y, **overrides)
        for frame in frames
    ]


@pytest.fixture(scope="module")
def scenes(spark, tmp_path_factory):
    """Run the full tracker on one synthetic scene per video; return log rows by video and the output directory."""
    split_boxes = [box(3, 15, 1, 220, 300, w=60), box(3, 15, 2, 260, 300, w=60)]
    shrinking_boxes = [
        box(8, frame, 1, 400, 300, h=min(60, 90 - 3 * frame)) for frame in range(1, 23)
    ]
    detections = [
        *make_moving_car_rows(1, range(1, 104)),
        *make_moving_car_rows(
            2, [*range(1, 11), *range(14, 21), *range(25, 33)], w=200
        ),
        *make_moving_car_rows(3, [*range(1, 15), *range(16, 20)]) + split_boxes,
        *make_moving_car_rows(4, range(1, 20), is_moving=0)
        + make_moving_car_rows(4, range(1, 20), obj_id=2, y=100, y_class=0),
        *make_moving_car_rows(5, range(1, 10))
        + make_moving_car_rows(
            5, [10, 12, 14, 16, 18, 20], confidence=30, is_moving=None
        ),
        *make_moving_car_rows(6, range(1, 20))
        + make_moving_car_rows(6, [12], obj_id=2),
        *make_moving_car_rows(7, range(1, 20))
        + make_moving_car_rows(7, range(1, 20), obj_id=2, y=340),
        *shrinking_boxes,
    ]
    scenes_dir = tmp_path_factory.mktemp("scenes")
    write_tables(scenes_dir, detections=detections, videos=map(video, range(1, 9)))
    log_rows = records(
        tracking.track_vehicles_full(
            spark, str(scenes_dir), str(scenes_dir / "out")
        ).orderBy("frame", "obj_id")
    )
    return grouped(log_rows, "video_id"), scenes_dir / "out" / "videos"


def test_track_is_confirmed_traced_and_terminated_at_frame_edge(scenes):
    rows = scenes[0][1]
    assert [row.car_id for row in rows[:98]] == [-1, -1, 0, 0, 0, *[1] * 92, -1]
    assert [row.is_moving for row in rows[:98]] == [-1, -1, *[1] * 96]
    assert [(row.dx, row.dy) for row in rows[6:10]] == [
        (0, 0),
        (0, 0),
        (24, 0),
        (24, 0),
    ]
    assert max(row.car_id for row in rows) == 1


def test_track_tolerates_three_missed_frames_but_not_four(scenes):
    car_id_by_frame = {row.frame: row.car_id for row in scenes[0][2]}
    assert [car_id_by_frame[frame] for frame in (10, 14, 20, 25, 32)] == [1, 1, 1, 0, 2]


def test_vehicle_repeatedly_lost_before_confirmation_is_not_counted(spark, tmp_path):
    detections = [box(1, frame, 1, 200, 200) for frame in range(8, 88) if frame % 8 < 4]
    log_df = tracking.track_vehicles_full(
        spark, write_tables(tmp_path, detections=detections, videos=[video(1)])
    )
    assert [row.car_id for row in records(log_df)] == [0] * 40


def test_split_boxes_are_merged_into_one_tracked_box(scenes):
    merged_boxes = [
        (row.car_id, row.is_moving, row.x_min, row.x_max)
        for row in scenes[0][3]
        if row.frame == 15
    ]
    assert merged_boxes == [(1, 1, 217, 320), (-1, -1, 217, 320)]
    assert scenes[0][3][-1].car_id == 1


def test_stationary_vehicles_and_pedestrians_do_not_start_tracks(scenes):
    assert {(row.car_id, row.is_moving) for row in scenes[0][4]} == {(-1, -1)}


def test_low_confidence_detections_extend_confirmed_track(scenes):
    assert {(row.car_id, row.is_moving) for row in scenes[0][5] if row.frame >= 10} == {
        (1, 0)
    }


def test_duplicate_box_does_not_create_second_track(scenes):
    assert {row.car_id for row in scenes[0][6] if row.frame >= 6} == {1}


def test_overlapping_cars_take_longer_to_confirm(scenes):
    confirmation_frames = {
        car_id: rows[0].frame
        for car_id, rows in grouped(scenes[0][7], "car_id").items()
        if car_id > 0
    }
    assert confirmation_frames == {1: 7, 2: 7}


def test_track_terminates_when_box_becomes_too_small(scenes):
    assert [(row.car_id, row.is_moving) for row in scenes[0][8][18:21]] == [
        (1, 1),
        (-1, 1),
        (-1, -1),
    ]


def test_full_tracker_writes_log_counters_and_turns(scenes):
    files = {path.name: read_text_lines(path) for path in (scenes[1] / "1").iterdir()}
    assert (
        files["out.log"][8]
        == "    9,     1,     1,     1,  2, 90,  172,  300,  272,  360,   24,    0"
    )
    assert files["cars_total.txt"][4:6] == ["     5 0", "     6 1"]
    assert files["cars_matched.txt"][1:3] == ["     2 0", "     3 1"]
    assert files["turns.csv"] == [
        "   1,  1.0000,  0.0000,  1.0000,  0.0000,  1.0000,  0.0000, straight"
    ]
    assert read_text_lines(scenes[1] / "4" / "turns.csv") == []


def test_full_tracker_recovers_tracks_from_noisy_detections(spark, tmp_path):
    rng = random.Random(5)
    ground_truth = {}
    detections = []
    for car in range(60):
        lane, start, speed = car % 4, 40 * car, rng.randint(6, 10)
        for step in range(700 // speed):
            if rng.random() < 0.93:
                bbox = (
                    value + rng.randint(-2, 2)
                    for value in (60 + speed * step, 50 + 130 * lane, 140, 80)
                )
                detections.append(
                    box(
                        1,
                        start + step + 3,
                        lane + 1,
                        *bbox,
                        confidence=rng.randint(50, 99),
                    )
                )
                ground_truth[start + step + 3, lane] = car
    log_rows = records(
        tracking.track_vehicles_full(
            spark, write_tables(tmp_path, detections=detections, videos=[video(1)])
        )
    )
    match_counts = Counter(
        (row.car_id, ground_truth[row.frame, round((row.y_min - 50) / 130)])
        for row in log_rows
        if row.car_id > 0
    )
    assert (
        len(match_counts)
        == len({car_id for car_id, _ in match_counts})
        == len({car for _, car in match_counts})
        == 60
    )
    assert match_counts.total() > 0.88 * len(detections)


def test_full_track_log_has_all_cleaned_detections_and_consecutive_car_ids(
    spark, data_dir
):
    log_df = tracking.track_vehicles_full(spark, data_dir)
    preserved_cols = ["video_id", "frame", "obj_id", "y_class", "confidence"]
    assert_same_rows(
        log_df.select(*preserved_cols),
        tracking.detection_cleaning(spark, data_dir).select(*preserved_cols),
    )
    for rows in grouped(records(log_df), "video_id").values():
        car_ids = {row.car_id for row in rows if row.car_id > 0}
        assert car_ids == set(range(1, len(car_ids) + 1))
        assert all(
            row.y_class in (2, 5, 7) and row.is_moving in (0, 1)
            for row in rows
            if row.car_id >= 0
        )


def expected_pipeline_counts(data_dir: str, staging_dir: Path) -> list[tuple]:
    merged_rows = select(data_dir, labelling_sql.MERGE_WORKER_LOGS)
    videos_with_logs = select(
        data_dir, "FROM videos SEMI JOIN worker_logs USING (video_id)"
    )
    detections = (vars(row) | {"is_moving": 1} for row in merged_rows)
    track_rows = expected_tracks(
        write_tables(
            staging_dir, detections=detections, videos=map(vars, videos_with_logs)
        )
    )
    turn_counts = by_hand.count_turns(track_rows)
    return [
        (
            video_id,
            sum(row.video_id == video_id for row in merged_rows),
            sum(row[0] == video_id for row in track_rows),
            len({row[3] for row in track_rows if row[0] == video_id and row[3] > 0}),
            *(
                turn_counts[video_id, direction]
                for direction in ("straight", "left", "right", "U turn")
            ),
        )
        for video_id in (row.video_id for row in videos_with_logs)
    ]


def test_pipeline_counts_turns(spark, data_dir, tmp_path):
    assert_same_rows(
        tracking.logs_to_turn_counts(spark, data_dir),
        expected_pipeline_counts(data_dir, tmp_path),
    )


def test_restarted_pipeline_skips_completed_videos_and_reprocesses_the_rest(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    original_write = logs.write_video_files
    batch_results = []

    def fail_on_second_batch(*args):
        batch_results.append(original_write(*args))
        if len(batch_results) == 2:
            raise OSError("stopped")

    def get_mtimes(video_id: int) -> dict[str, int]:
        return {
            path.name: path.stat().st_mtime_ns
            for path in (output_dir / "videos" / str(video_id)).iterdir()
        }

    monkeypatch.setattr(logs, "write_video_files", fail_on_second_batch)
    with pytest.raises(OSError, match="stopped"):
        tracking.logs_to_turn_counts(
            spark, awkward_dir, str(output_dir), videos_per_wave=1
        )
    completed_mtimes = get_mtimes(1)
    incomplete_mtimes = get_mtimes(2)

    counts_df = tracking.logs_to_turn_counts(spark, awkward_dir, str(output_dir))
    assert_same_rows(
        counts_df, expected_pipeline_counts(awkward_dir, tmp_path / "tables")
    )
    assert set(completed_mtimes) == {
        "detector.log",
        "tracks.csv",
        "cars_total.txt",
        "cars_matched.txt",
        "turns.csv",
    }
    assert get_mtimes(1) == completed_mtimes
    assert incomplete_mtimes and all(
        get_mtimes(2)[name] > mtime for name, mtime in incomplete_mtimes.items()
    )
    assert (
        spark.read.parquet(f"{output_dir}/quarantine/worker_lines")
        .select("video_id")
        .distinct()
        .count()
        == 3
    )


def test_search_over_published_logs_finds_every_tracked_car(
    spark, sample_dir, tmp_path
):
    detections = (
        vars(row) | {"is_moving": 1}
        for row in select(sample_dir, labelling_sql.LABEL_FRAMES)
    )
    video_rows = select(sample_dir, "FROM videos")
    track_rows = expected_tracks(
        write_tables(
            tmp_path / "tables", detections=detections, videos=map(vars, video_rows)
        )
    )
    fps = {row.video_id: row.fps for row in video_rows}
    frames_by_car = {}
    for video_id, frame, _, car_id, *_ in track_rows:
        if car_id > 0:
            frames_by_car.setdefault((video_id, car_id), []).append(frame)
    expected = [
        (*key, min(frames), max(frames), len(frames), min(frames) / fps[key[0]])
        for key, frames in frames_by_car.items()
    ]

    unrelated_log = tmp_path / "out/videos/-5/out.log"
    unrelated_log.parent.mkdir(parents=True)
    unrelated_log.write_text("1, 1, 1, 1, 2, 90, 0, 0, 9, 9, 0, 0\n")
    assert expected
    assert_same_rows(
        tracking.cells_to_car_search(spark, sample_dir, str(tmp_path / "out")), expected
    )
    assert unrelated_log.stat().st_size
    assert {
        path.name for path in (tmp_path / f"out/videos/{expected[0][0]}").iterdir()
    } == {"detector.log", "out.log"}
