"""Check frame image measurements against per-pixel reference implementations."""

import numpy as np
import pytest

from kerbside.operators import pixels
from kerbside.plans import stills
from kerbside.plans.shared_sql import CAR_POINTS_CTE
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


def covered(image, columns: range, rows: range) -> list[int]:
    """Return the flat indices of the image's pixels inside a rectangle, in row-major order."""
    return [
        y * image.width + x
        for y in range(image.height)
        if y in rows
        for x in range(image.width)
        if x in columns
    ]


def decode_colours(rgb_bytes: bytes) -> np.ndarray:
    return np.frombuffer(rgb_bytes, np.uint8).reshape(-1, 3).astype(int)


def find_dominant_colour(candidates: np.ndarray) -> np.ndarray:
    return candidates[
        np.argmax(
            [
                (((candidates - colour) ** 2).sum(axis=1) < 650).sum()
                for colour in candidates
            ]
        )
    ]


def iter_car_pixels(data_dir: str):
    points = grouped(
        select(data_dir, f"WITH {CAR_POINTS_CTE} FROM points"), "video_id", "frame"
    )
    for image in select(data_dir, "FROM frame_images WHERE background IS NOT NULL"):
        is_foreground = (
            (decode_colours(image.pixels) - decode_colours(image.background)) ** 2
        ).sum(axis=1) >= 700
        pixels_by_car = {
            car.car_id: covered(
                image, range(car.x_min, car.x_max + 1), range(car.y_min, car.y_max + 1)
            )
            for car in points[image.video_id, image.frame]
        }
        for car_id, box_pixels in pixels_by_car.items():
            other_pixels = set().union(
                *(
                    indices
                    for other_id, indices in pixels_by_car.items()
                    if other_id != car_id
                )
            )
            foreground = [pixel for pixel in box_pixels if is_foreground[pixel]]
            yield image, car_id, foreground, [
                pixel for pixel in foreground if pixel not in other_pixels
            ]


def test_moving_flags(spark, data_dir):
    detections = grouped(
        select(data_dir, "SELECT DISTINCT * FROM detections"), "video_id", "frame"
    )
    expected = []
    for image in select(data_dir, "FROM frame_images"):
        for row in detections[image.video_id, image.frame]:
            bounds = ((row.x_min, row.x_max), (row.y_min, row.y_max))
            columns, rows = (
                range((4 * low + high) // 5, (low + 4 * high) // 5)
                for low, high in bounds
            )
            area = len(columns) * len(rows)
            ratio = (
                sum(image.motion[pixel] for pixel in covered(image, columns, rows))
                / (255 * area)
                if area
                else None
            )
            expected.append(
                (
                    row.video_id,
                    row.frame,
                    row.obj_id,
                    ratio,
                    int(area > 0 and ratio > 0.18),
                )
            )
    assert_same_rows(stills.moving_flags(spark, data_dir), expected)


@pytest.mark.parametrize("broadcast_limit", [pixels.MAX_BROADCAST_BOXES, 0])
def test_foreground_pixels(spark, data_dir, monkeypatch, broadcast_limit):
    monkeypatch.setattr(pixels, "MAX_BROADCAST_BOXES", broadcast_limit)
    expected = [
        (image.video_id, image.frame, car_id, len(foreground), len(exclusive))
        for image, car_id, foreground, exclusive in iter_car_pixels(data_dir)
    ]
    assert_same_rows(stills.car_foreground_pixels(spark, data_dir), expected)


def test_car_colours(spark, data_dir):
    expected = []
    for image, car_id, _, exclusive in iter_car_pixels(data_dir):
        if len(exclusive) > 2000:
            sampled = [
                pixel
                for pixel in exclusive
                if pixel % image.width % (len(exclusive) // 2000) == 0
            ]
            road_colour = find_dominant_colour(
                decode_colours(image.background)[sampled]
            )
            colours = decode_colours(image.pixels)[sampled]
            car_colours = colours[((colours - road_colour) ** 2).sum(axis=1) >= 650]
            colour = (
                road_colour
                if len(car_colours) < 400
                else find_dominant_colour(car_colours)
            )
            expected.append(
                (
                    image.video_id,
                    image.frame,
                    car_id,
                    *colour.tolist(),
                    len(car_colours) < 400,
                )
            )
    assert expected
    assert_same_rows(stills.car_colours(spark, data_dir), expected)


def test_car_colour_falls_back_to_road_colour_or_null(spark, tmp_path):
    background = np.zeros((100, 100, 3), np.uint8)
    odd_columns = background.copy()
    few_even_pixels = background.copy()
    odd_columns[:, 1::2] = few_even_pixels[:, 1::2] = few_even_pixels[:7] = 200
    images = enumerate((odd_columns, few_even_pixels), 1)
    frames = [
        make_frame_image_row(1, frame, image, background=background.tobytes())
        for frame, image in images
    ]
    points = [box(1, frame, 1, 0, 0, 99, 99, car_id=1) for frame in (1, 2)]
    data_dir = write_tables(tmp_path, frame_images=frames, track_log=points)
    actual = {
        row.frame: (row.red, row.from_road)
        for row in records(stills.car_colours(spark, data_dir))
    }
    assert actual == {1: (None, None), 2: (0, True)}


def expected_background(
    images: dict[int, np.ndarray], vehicle_counts: dict[int, int]
) -> np.ndarray:
    """Compute one video's background from its frame images. Frames missing from `vehicle_counts` have no vehicles."""
    weighted_sum = 0.0
    total_weight = 0.0
    min_vehicles = 1000
    for frame in range(1, max(images) + 1):
        min_vehicles = min(min_vehicles, vehicle_counts.get(frame, 0))
        extra_vehicles = vehicle_counts.get(frame, 0) - min_vehicles
        if frame in images and extra_vehicles < 5:
            rate = 0.05 / (1 + 10 * extra_vehicles**4)
            weighted_sum = (1 - rate) * weighted_sum + rate * images[frame]
            total_weight = (1 - rate) * total_weight + rate
    return weighted_sum / total_weight


def test_learned_background_matches_sequential_blending(spark, tmp_path):
    rng = np.random.default_rng(4)
    frames = {
        1: [1, 2, 3, 5, 8, 4095, 4096, 9000],
        2: [2, 3, 4],
        3: list(range(1, 900)),
        4: [2],
        99: [1],
    }
    images = {
        key: {frame: rng.integers(0, 256, (3, 5, 3), np.uint8) for frame in frames[key]}
        for key in frames
    }
    vehicle_counts = {
        1: {1: 2, 2: 3, 3: 1, 5: 6, 8: 1, 4096: 2},
        2: {3: 1, 4: 4},
        3: {},
        4: {2: 5},
    }

    def make_boxes(video_id: int) -> list[dict]:
        counts = vehicle_counts[video_id].items()
        return [
            box(video_id, frame, obj_id, 0, 0)
            for frame, count in counts
            for obj_id in range(1, count + 1)
        ]

    data_dir = write_tables(
        tmp_path,
        videos=map(video, vehicle_counts),
        frame_images=[
            make_frame_image_row(key, *entry)
            for key in images
            for entry in images[key].items()
        ],
        detections=[
            *make_boxes(1),
            *make_boxes(1),
            *make_boxes(4),
            box(1, 2, 9, 0, 0, y_class=0),
        ],
        track_log=[*make_boxes(2), box(2, 2, 1, 0, 0, x_min=None), box(1, 3, 7, 0, 0)],
    )
    backgrounds = {
        row.video_id: row for row in records(stills.learned_background(spark, data_dir))
    }
    assert sorted(backgrounds) == [1, 2, 3]
    for video_id, row in backgrounds.items():
        actual = np.frombuffer(row.background, np.uint8).reshape(
            row.height, row.width, 3
        )
        assert (
            np.abs(
                actual - expected_background(images[video_id], vehicle_counts[video_id])
            ).max()
            <= 0.5 + 1e-6
        )


def test_learned_background_has_lower_error_than_raw_frames(spark, sample_dir):
    backgrounds = {
        row.video_id: decode_colours(row.background)
        for row in records(stills.learned_background(spark, sample_dir))
    }
    held_out = select(sample_dir, "FROM frame_images WHERE background IS NOT NULL")
    background_errors = [
        (backgrounds[image.video_id] - decode_colours(image.background)) ** 2
        for image in held_out
    ]
    frame_errors = [
        (decode_colours(image.pixels) - decode_colours(image.background)) ** 2
        for image in held_out
    ]
    assert np.mean(background_errors) < 0.6 * np.mean(frame_errors)


@pytest.mark.parametrize("run_length", [4, 32])
def test_motion_masks_flag_pixels_that_differ_from_neighbouring_frames(
    spark, data_dir, run_length
):
    expected = []
    for frames in grouped(
        select(data_dir, "FROM frame_images ORDER BY frame"), "video_id"
    ).values():
        num_frames, num_runs = len(frames), -(-len(frames) // run_length)
        for run in (
            frames[num_frames * i // num_runs : num_frames * (i + 1) // num_runs]
            for i in range(num_runs)
        ):
            colours = np.array(
                [decode_colours(image.pixels) for image in run], np.int16
            )
            match_counts = [
                (abs(colours - frame_colours).max(axis=2) <= 8).sum(axis=0)
                for frame_colours in colours
            ]
            background = np.take_along_axis(
                colours, np.argmax(match_counts, axis=0)[None, :, None], axis=0
            )[0]
            for image in run:
                is_moving = ((decode_colours(image.pixels) - background) ** 2).sum(
                    axis=1
                ) >= 700
                mask = bytes(255 * pixel for pixel in is_moving.tolist())
                expected.append(
                    (
                        image.video_id,
                        image.frame,
                        image.width,
                        image.height,
                        mask,
                        float(is_moving.mean()),
                    )
                )
    assert_same_rows(stills.motion_masks(spark, data_dir, run_length), expected)


def test_motion_masks_agree_with_camera_masks(spark, sample_dir):
    masks = {
        (row.video_id, row.frame): row.motion
        for row in records(stills.motion_masks(spark, sample_dir))
    }
    held_out = select(sample_dir, "FROM frame_images")
    predicted = np.frombuffer(
        b"".join(masks[image.video_id, image.frame] for image in held_out), np.uint8
    )
    reference = np.frombuffer(b"".join(image.motion for image in held_out), np.uint8)
    assert np.mean(predicted[reference == 255] == 255) > 0.75
    assert np.mean(predicted[reference == 0] == 0) > 0.75

    # The camera masks have holes inside cars, so measure precision against the camera background images.
    with_background = [image for image in held_out if image.background]
    is_moving = (
        np.frombuffer(
            b"".join(masks[image.video_id, image.frame] for image in with_background),
            np.uint8,
        )
        == 255
    )
    differences = np.concatenate(
        [
            decode_colours(image.pixels) - decode_colours(image.background)
            for image in with_background
        ]
    )
    assert np.mean((differences[is_moving] ** 2).sum(axis=1) >= 700) > 0.9
