"""Tests for recovering missing cars from frame images, checked against brute-force template matching."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from kerbside.operators.recovery import match_template
from kerbside.plans import cars_sql, stills
from tests.support import (
    assert_same_rows,
    box,
    grouped,
    make_frame_image_row,
    records,
    select,
    video,
    write_tables,
)


def brute_force_template_match(
    template: np.ndarray, window: np.ndarray
) -> tuple[float, int, int]:
    candidates = []
    template_energy = int((template**2).sum())
    for y, row in enumerate(sliding_window_view(window, template.shape)[:, :, 0]):
        errors, energies = (
            np.einsum("xijc,xijc->x", values, values).tolist()
            for values in (row - template, row)
        )
        divisors = [math.sqrt(template_energy * energy) for energy in energies]
        candidates += [
            (errors[x] / divisor if divisor else 1.0, y, x)
            for x, divisor in enumerate(divisors)
        ]
    difference, y, x = min(candidates)
    return difference, x, y


def expected_recovered_cars(data_dir: str) -> list[tuple]:
    images = {
        (row.video_id, row.frame): np.frombuffer(row.pixels, np.uint8)
        .reshape(row.height, row.width, 3)
        .astype(int)
        for row in select(data_dir, "FROM frame_clips")
    }
    boxes_query = (
        "FROM track_log WHERE x_min + y_min + x_max + y_max IS NOT NULL ORDER BY obj_id"
    )
    boxes = grouped(select(data_dir, boxes_query), "video_id", "car_id", "frame")
    fps_by_video = {row.video_id: row.fps for row in select(data_dir, "FROM videos")}
    rows = []
    for point in select(data_dir, cars_sql.CAR_VELOCITY):
        car_key = (point.video_id, point.car_id)
        if (
            point.video_id not in fps_by_video
            or (point.video_id, point.frame) not in images
        ):
            continue
        start_box = boxes[*car_key, point.frame][0]
        start_image = images[point.video_id, point.frame]
        box_min = np.array([start_box.x_min, start_box.y_min])
        box_max = np.array([start_box.x_max, start_box.y_max])
        velocity = np.array([point.vx, point.vy])
        template = start_image[box_min[1] : box_max[1], box_min[0] : box_max[0]]
        is_valid_box = (
            (box_min >= 0).all()
            and (box_min < box_max).all()
            and (box_max <= start_image.shape[1::-1]).all()
        )
        for frame in range(
            point.frame + 1, point.frame + int(0.15 * fps_by_video[point.video_id]) + 2
        ):
            image = images.get((point.video_id, frame))
            if image is None or (*car_key, frame) in boxes:
                break
            margin = np.maximum(48, 3 * abs(velocity) // 2)
            roi_min, roi_max = np.clip(
                [box_min + velocity - margin, box_max + velocity + margin],
                0,
                np.array(image.shape[1::-1]) - 1,
            )
            if not is_valid_box or (roi_max - roi_min < box_max - box_min).any():
                rows.append((*car_key, frame, None, None, None, None, None, False))
                continue
            difference, *offset = brute_force_template_match(
                template, image[roi_min[1] : roi_max[1], roi_min[0] : roi_max[0]]
            )
            shift = roi_min + offset - box_min
            corners = np.concatenate([box_min + shift, box_max + shift]).tolist()
            rows.append((*car_key, frame, *corners, difference, difference < 0.006))
            if difference < 0.006:
                box_min = box_min + shift
                box_max = box_max + shift
                velocity = (0.75 * velocity + 0.25 * shift).astype(int)
                template = image[box_min[1] : box_max[1], box_min[0] : box_max[0]]
    return rows


def test_match_template_breaks_ties_by_position_and_scores_black_template_as_one():
    window = np.zeros((6, 7, 3), np.uint8)
    window[1, 5] = window[1, 2] = window[4, 0] = 200
    assert match_template(window[4:6, 0:2], window) == (0.0, 2, 1)
    assert match_template(window[2:4, 0:2], window) == (1.0, 0, 0)


def test_recovery_stops_on_redetection_expiry_or_missing_frame(spark, tmp_path):
    rng = np.random.default_rng(3)
    background = rng.integers(90, 110, (50, 160, 3), np.uint8)
    car_pixels = rng.integers(0, 256, (8, 12, 3), np.uint8)

    def make_frame(video_id: int, frame: int) -> dict:
        image = background * (frame != 17)
        image[20:28, 5 * frame : 5 * frame + 12] = car_pixels * (frame not in (16, 17))
        return make_frame_image_row(video_id, frame, image)

    track_log = [
        box(video_id, frame, 1, 5 * frame, 20, 12, 8, car_id=1)
        for video_id in (1, 9)
        for frame in (2, 6, 13, 14, 22, 25)
    ]
    track_log += [
        box(1, 14, 2, -3, 0, 9, 9, car_id=2),
        box(1, 14, 3, 5, 5, 0, 4, car_id=3),
    ]
    track_log += [
        box(1, 14, 4, 0, 0, 160, 50, car_id=4),
        box(1, 14, 5, 0, 0, 9, 9, car_id=1),
    ]
    clips = [
        make_frame(video_id, frame)
        for video_id in (1, 9)
        for frame in (*range(13, 27), 15, 28)
    ]
    input_dir = write_tables(
        tmp_path, videos=[video(1)], track_log=track_log * 2, frame_clips=clips
    )

    result = stills.recover_missing_cars(spark, input_dir)
    assert_same_rows(result, expected_recovered_cars(input_dir))
    recovered_x_by_frame = {
        row.frame: row.recovered and row.x_min
        for row in records(result.filter("car_id = 1"))
    }
    assert recovered_x_by_frame == {
        15: 75,
        16: False,
        17: False,
        18: 90,
        23: 115,
        24: 120,
        26: 130,
    }
