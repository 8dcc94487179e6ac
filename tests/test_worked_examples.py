"""Tests on small inputs with hand-computed results, covering ties and values exactly on thresholds."""

from datetime import datetime
from math import nan, sqrt
from string import ascii_lowercase, digits

import pytest

from kerbside.operators import truth
from kerbside.plans import (
    cars,
    classifier,
    datasets,
    detector,
    hierarchy,
    labelling,
    labels,
    overlaps,
    pairs,
    series,
    tracking,
    traffic,
)
from kerbside.plans.archive import track_log_describe
from tests.support import assert_same_rows, box, read_text_lines, video, write_tables

TREE = ["animal -1", "vehicle -1", "cat 0", "dog 0", "bus 1"]
CLASS_NAMES = ["ant", "bee", "cow", "doe", "elk", "fox", "gnu"]


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes the given tables, plus a `model_lists` table built from `lists`."""

    def write(lists: dict[str, list] | None = None, **table_rows) -> str:
        model_list_rows = [
            {"list_name": name, "line_no": line_no, "line_text": str(line)}
            for name, lines in (lists or {}).items()
            for line_no, line in enumerate(lines)
        ]
        return write_tables(tmp_path, model_lists=model_list_rows, **table_rows)

    return write


def make_image_row(image_id: int, path: str, task: str, **overrides) -> dict:
    return {
        "image_id": image_id,
        "image_path": path,
        "task": task,
        "width": 416,
        "height": 416,
        **overrides,
    }


def cell(
    cell_index: int, objectness: float, class_probs: list[float], **overrides
) -> dict:
    defaults = {
        "image_id": 1,
        "model_name": "anchor",
        "cell": cell_index,
        "tx": 0.5,
        "ty": 0.5,
        "tw": 0.0,
        "th": 0.0,
    }
    return (
        defaults
        | {"objectness": objectness, "class_probs": (class_probs + [0.0] * 32)[:32]}
        | overrides
    )


def scores(
    image_id: int, model: str, values: list[float] | None, pass_no: int = 0
) -> dict:
    return {
        "image_id": image_id,
        "model_name": model,
        "pass_no": pass_no,
        "scores": values,
    }


def test_nms_per_class(spark, tables):
    # The boxes are 29 wide. Cell 1 ties with cell 0 and is suppressed; cell 11 has IoU 18/40 with cell 0 and is kept.
    cells = [
        cell(0, 1.0, [0.75]),
        cell(1, 1.0, [0.75, 0.25]),
        cell(11, 0.5, [1.0, 1 / 128]),
    ]
    input_dir = tables({"anchors": ["29 1"]}, image_cells=cells * 2)
    assert_same_rows(
        detector.nms_per_class(spark, input_dir),
        [(1, 0, 0, 0.75), (1, 0, 11, 0.5), (1, 1, 1, 0.25)],
    )


def test_detector_results_are_averaged_with_horizontal_flip(spark, tables, tmp_path):
    cells = [
        cell(0, 1.0, [1.0], tx=0.25),
        cell(19, 1.0, [1.0], tx=0.25),
        cell(5, 1.0, [1.0], image_id=404),
    ]
    lists = {"anchors": ["1 1"], "objects": ["car", "van/bus"]}
    input_dir = tables(
        lists,
        image_cells=cells * 2,
        images=[make_image_row(1, "/images/road.jpg", "boxes")],
    )
    expected = [
        (0, 0.5, 1.0, 1.0, 25.0, 33.0),
        (12, 0.5, 393.0, 1.0, 416.0, 33.0),
        (19, 1.0, 193.0, 33.0, 225.0, 65.0),
    ]
    result_df = detector.detector_results_mirrored(spark, input_dir, input_dir)
    assert_same_rows(
        result_df,
        [
            (1, 0, cell_index, "car", "road", *values)
            for cell_index, *values in expected
        ],
    )
    files = {
        path.name: read_text_lines(path)
        for path in tmp_path.glob("mirrored_results_by_class/class_name=*")
    }
    assert (
        files["class_name=car"][0]
        == "road 0.500000 1.000000 1.000000 25.000000 33.000000"
    )
    assert files["class_name=van%2Fbus"] == []


def test_detection_with_class_tree(spark, tables):
    # Cell 5 stops at animal, as cat is exactly 0.5. Cell 10 has no confident class but still suppresses cell 179.
    cells = [
        cell(0, 0.75, [0.5, 0.25, 0.0, 0.25]),
        cell(169, 0.75, [0.0, 1.0]),
        cell(5, 0.25, [0.5, 0.5]),
    ]
    cells += [
        cell(10, 1.0, [0.5, 0.0, 0.5]),
        cell(179, 0.5, [1.0]),
        cell(30, 0.125, [1.0]),
    ]
    lists = {"anchors": ["1 1"] * 2, "tree": TREE, "remap": [2, 3, 4]}
    input_dir = tables(
        lists, image_cells=cells * 2, images=[make_image_row(1, "/a.jpg", "boxes")]
    )
    y_and_size = (0.5 / 13, 1 / 13, 1 / 13)
    expected = [
        (1, 0, 2, "cat", 2, 0.75, 0.5 / 13, *y_and_size),
        (1, 5, 0, "animal", 1, 0.25, 5.5 / 13, *y_and_size),
    ]
    assert_same_rows(hierarchy.tree_detections(spark, input_dir), expected)


def test_fit_statistics(spark, tables):
    # Anchors 0 and 2 fit the label exactly and tie. Anchor 1 is twice as wide: IoU 0.5 does not count toward recall.
    cells = [
        cell(84, 0.5, [0.75]),
        cell(422, 0.25, [1.0]),
        cell(253, 1.0, [0.5], image_id=2),
    ]
    bodies = {
        "a": "0 0.5 0.5 0.25 0.25\n0 0.1 0.1 0.1 0.1\n0 1 0.5 0.1 0.1",
        "b": "0 0.5 0.5 0.25 0.25",
    }
    input_dir = tables(
        {"anchors": ["3.25 3.25", "6.5 3.25", "3.25 3.25"]},
        image_cells=cells,
        images=[
            make_image_row(1, "/images/a.jpg", "boxes", image_set="train"),
            make_image_row(2, "/images/b.jpg", "boxes"),
        ],
        raw_files=[
            {"file_path": f"/labels/{name}.txt", "body": body}
            for name, body in bodies.items()
        ],
    )
    expected = [
        ("train", 2, 0.5, 0.5, 0.375, 0.25, 0.75 / 845),
        ("none", 1, 0.5, 0.0, 0.5, 1.0, 1 / 845),
    ]
    assert_same_rows(detector.detector_fit_stats(spark, input_dir), expected)


def test_anchor_encoding_round_trips(spark):
    boxes = [(1, 1, 0.5, 0.25, 0.2, 0.1), (1, 2, 0.99, 0.01, 0.7, 0.9)]
    labels_df = spark.createDataFrame(
        boxes, "image_id bigint, box_no int, x double, y double, w double, h double"
    )
    anchors = [(1.0, 1.0), (8.0, 9.0)]
    assert_same_rows(
        truth.decode_labels(truth.encode_labels(labels_df, anchors), anchors).select(
            *labels_df.columns
        ),
        boxes,
    )


def test_velocity_is_truncated_toward_zero_at_every_step(spark, tables):
    positions = {1: (100, 0), 2: (104, 3), 3: (107, 6), 4: (92, 9), 50: (92, 12)}
    rows = [box(1, frame, 1, x, y, car_id=1) for frame, (x, y) in positions.items()] + [
        box(1, 2, 2, 900, 0, car_id=1)
    ]
    expected = [(1, 1, frame, vx, 0) for frame, vx in zip(positions, (0, 1, 1, -3, -2))]
    assert_same_rows(cars.car_velocity(spark, tables(track_log=rows * 2)), expected)


def test_trace_skips_point_at_squared_distance_of_exactly_500(spark, tables):
    rows = [
        box(1, frame, 1, *point, car_id=1)
        for frame, point in enumerate([(0, 0), (10, 20), (11, 20), (20, 20)], 1)
    ]
    expected = [(1, 1, 1, 1, 50, 30, 0, 0), (1, 1, 2, 3, 61, 50, 11, 20)]
    assert_same_rows(cars.car_traces(spark, tables(track_log=rows)), expected)


def test_exit_reasons(spark, tables):
    rows = [
        box(1, frame, 1, x, 200, car_id=1) for frame, x in enumerate((60, 22, 21, 0), 1)
    ]
    rows += [
        box(1, frame, 2, 300, 100, w, 100, car_id=2)
        for frame, w in enumerate((500, 50, 49), 1)
    ]
    rows += [box(1, frame, 3, 0, 0, car_id=3) for frame in (1, 2)]
    expected = [(1, 1, 3, "left"), (1, 2, 3, "shrunk"), (1, 3, 2, "lost")]
    assert_same_rows(
        cars.car_exit_reasons(spark, tables(track_log=rows, videos=[video(1)])),
        expected,
    )


def test_gallery_selects_earliest_largest_box_of_most_recent_cars(spark, tables):
    rows = [box(1, 5, car, 0, 0, 10, 20, car_id=car) for car in (1, 2, 3)]
    rows += [box(1, 6, 1, 7, 7, 20, 10, car_id=2), box(1, 6, 2, 7, 7, 20, 11, car_id=3)]
    expected = [
        (1, 1, 5, 0, 0, 10, 20, 200, None),
        (1, 2, 5, 0, 0, 10, 20, 200, 1),
        (1, 3, 6, 7, 7, 27, 18, 220, 0),
    ]
    assert_same_rows(
        cars.car_gallery(spark, tables(track_log=rows, videos=[video(1, width=239)])),
        expected,
    )


def test_overlapping_detections(spark, tables):
    # Box 2 has an IoU of exactly 0.6 with box 1 and only touches box 3. Box 4 is luggage too small to count as a car.
    rows = [box(1, 1, obj_id, x, 0) for obj_id, x in enumerate((0, 25, 125), 1)]
    rows += [
        box(1, 1, 4, 0, 0, 40, 41, y_class=28),
        box(1, 2, 1, 0, 0),
        box(1, 2, 2, 0, 0, y_class=28),
    ]
    input_dir = tables(detections=rows * 2)
    expected = [
        (1, 1, 1, 0.6, 1),
        (1, 1, 2, 0.6, 1),
        (1, 1, 3, 0.0, 0),
        (1, 2, 1, 1.0, 1),
        (1, 2, 2, 1.0, 1),
    ]
    assert_same_rows(overlaps.neighbour_overlap(spark, input_dir), expected)
    assert_same_rows(
        overlaps.duplicate_boxes(spark, input_dir), [(1, 2, 1, 2, 1.0, False)]
    )


def test_occlusion_breaks_ties_by_lowest_car_id(spark, tables):
    rows = [
        box(1, 1, 9 - car, x, 0, car_id=car)
        for car, x in enumerate((0, 50, 100, 200), 1)
    ]
    expected = [
        (1, 1, 1, 1 / 3, 2),
        (1, 2, 1, 1 / 3, 1),
        (1, 3, 1, 1 / 3, 2),
        (1, 4, 1, 0.0, None),
    ]
    assert_same_rows(overlaps.car_occlusion(spark, tables(track_log=rows)), expected)


def test_split_box_candidates_require_more_than_five_percent_overlap(spark, tables):
    rows = [box(1, 1, 1, 100, 100, 194, car_id=7)]
    for frame, x in ((2, 194), (3, 195), (9, 194)):
        rows += [box(1, frame, 1, 100, 100), box(1, frame, 2, x, 100)]
    expected = [
        (1, 2, 1, 2, 100, 100, 294, 160, 7),
        (1, 9, 1, 2, 100, 100, 294, 160, None),
    ]
    assert_same_rows(
        overlaps.split_box_candidates(spark, tables(track_log=rows)), expected
    )


def test_nearest_vehicle_tie_break_and_distance_threshold(spark, tables):
    rows = [
        box(1, 1, 1, 50, 0, car_id=1),
        box(1, 2, 4, 40, 0),
        box(1, 2, 3, 60, 0),
        box(1, 2, 1, 50, 0, y_class=0),
    ]
    rows += [box(1, 5, 1, 0, 0, car_id=1), box(1, 6, 1, 300, 100)]
    assert_same_rows(
        overlaps.nearest_vehicle(spark, tables(track_log=rows)),
        [(1, 1, 2, 3, 100), (1, 1, 6, -1, None)],
    )


def test_turning_movement_counts_at_time_window_boundary(spark, tables):
    # The video starts 10 seconds (250 frames) before noon. A vehicle detected as a bus in half its frames is not heavy.
    rows = [box(1, 249, 1, 0, 0, car_id=1, y_class=5), box(1, 250, 1, 90, 0, car_id=1)]
    rows += [
        box(1, 250, 2, 0, 0, car_id=2),
        *(box(1, 251 + i, 2, 90, 90 * i, car_id=2, y_class=7) for i in (0, 1)),
    ]
    expected = [
        ("unknown", datetime(2025, 3, 1, 11, 45), "unknown", 1, 0, 0.08),
        ("unknown", datetime(2025, 3, 1, 12), "right", 1, 1, 0.12),
    ]
    assert_same_rows(
        traffic.turning_movement_counts(
            spark, tables(track_log=rows, videos=[video(1)])
        ),
        expected,
    )


def test_mask_areas(spark, tables):
    # Of the ten pixels, class 3 covers pixels 2 to 5, class 1 covers pixel 4 onward, and class 7 covers only pixel 5.
    mask = {
        "file_path": "/mask/a.txt",
        "body": "3 2,4\n1 4\n7 0,0,5,1\n3 2,4\n32 0\n0 0",
    }
    input_dir = tables(
        images=[make_image_row(1, "/images/a.jpg", "masks", width=5, height=2)],
        raw_files=[mask],
    )
    assert_same_rows(
        labels.mask_areas(spark, input_dir),
        [(1, 1, 1, 6), (1, 3, 2, 4), (1, 7, 1, 1), (1, 32, 0, 2)],
    )
    assert_same_rows(
        labels.exclusive_mask_areas(spark, input_dir),
        [(1, 1, 6, 0), (1, 3, 2, 2), (1, 7, 0, 1)],
    )


def test_perplexity(spark, tables):
    # Only the byte after an "a" is uncertain, and costs one bit.
    documents = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(["ab a", "aa", "x", None])
    ]
    expected = [(0, 3, 2, 2 ** (1 / 3), 2**0.5), (1, 1, 1, 2.0, 2.0)]
    assert_same_rows(
        datasets.text_perplexity(spark, tables(documents=documents)), expected
    )


@pytest.fixture
def tree_dir(tables) -> str:
    return tables(
        {"tree": TREE, "leaves": ["animal", "fish"], "remap": [4, 2, 4]},
        images=[
            make_image_row(1, "/cat_dog.jpg", "kinds"),
            make_image_row(2, "/bus.jpg", "kinds"),
            make_image_row(3, "/Cat.jpg", "kinds"),
        ],
        image_scores=[
            scores(1, "tree", [0.75, 0.75, 0.75, 0.75, 0.0]),
            scores(2, "tree", [0.5, 0.5, 1.0, 0.0, 1.0]),
        ],
    )


def test_class_tree_load(spark, tree_dir):
    expected = [
        (0, "animal", -1, 0, False, True, [], 1),
        (1, "vehicle", -1, 0, False, False, [], 1),
        (2, "cat", 0, 1, True, False, [0], 1),
        (3, "dog", 0, 1, True, False, [0], 1),
        (4, "bus", 1, 2, True, False, [1], 1),
    ]
    assert_same_rows(hierarchy.class_tree_load(spark, tree_dir), expected)


def test_tree_probabilities_descent_and_ground_truth(spark, tree_dir):
    joint_prob = 0.75 * 0.75
    expected = [
        (0.75, 0.0, None),
        (0.75, 0.0, None),
        (joint_prob, joint_prob, 1),
        (joint_prob, joint_prob, None),
        (0.0, 0.0, 0),
    ]
    probabilities_df = hierarchy.tree_probabilities(spark, tree_dir).filter(
        "image_id = 1"
    )
    assert_same_rows(
        probabilities_df, [(1, node, *values) for node, values in enumerate(expected)]
    )
    assert_same_rows(
        hierarchy.tree_descent(spark, tree_dir),
        [(1, 2, "cat", joint_prob, 2), (2, -1, None, 1.0, 0)],
    )
    expected_truth = [
        (1, [1, 0, 1, 1, None], 0.75),
        (2, [0, 1, None, None, 1], 0.5),
        (3, [None] * 5, None),
    ]
    assert_same_rows(hierarchy.tree_truth(spark, tree_dir), expected_truth)


def test_classifier_accuracy_when_all_scores_tie(spark, tables):
    # Tied scores rank by class index: "ant" first, "elk" fifth and "fox" sixth.
    tied_scores = [0.125] * 7
    fox_scores = [0.0] * 5 + [1.0, 0.0]
    score_rows = [
        scores(i, *output)
        for i in (1, 2, 3, 4)
        for output in (("flat_a", tied_scores), ("flat_b", fox_scores))
    ]
    input_dir = tables(
        {"kinds": CLASS_NAMES},
        images=[
            make_image_row(i, f"/{name}.jpg", "kinds")
            for i, name in enumerate(["ant", "gnu_elk", "fox", "FOX"], 1)
        ],
        image_scores=[
            *score_rows,
            *score_rows,
            scores(3, "flat_a", fox_scores, 1),
            scores(3, "flat_a", None, 2),
        ],
    )
    running_accuracy = [
        (1, 0, 0, 1.0, 1.0),
        (2, 4, 0, 0.5, 1.0),
        (3, 5, 0, 1 / 3, 2 / 3),
        (4, -1, 0, 0.25, 0.5),
    ]
    assert_same_rows(classifier.classifier_accuracy(spark, input_dir), running_accuracy)
    per_class_accuracy = [
        (0, 1, 1, 1.0, 1.0),
        (4, 1, 1, 0.0, 1.0),
        (5, 1, 2, 1.0, 1.0),
        (-1, 1, 1, 0.0, 0.0),
    ]
    assert_same_rows(
        classifier.multi_crop_accuracy(spark, input_dir), per_class_accuracy
    )
    assert_same_rows(
        classifier.split_accuracy(spark, input_dir), [(0, 4, 0.25, 0.5, 0.25, 0.5)]
    )
    assert_same_rows(
        classifier.paired_model_test(spark, input_dir), [("none", 2, 1, 1, 0, 0.5)]
    )


def make_text_file_rows(bodies: dict[str, str | None]) -> list[dict]:
    return [{"file_path": path, "body": body} for path, body in bodies.items()]


def multi_hot(length: int, *indices: int) -> list[int]:
    return [int(i in indices) for i in range(length)]


def test_anchor_encoding_selects_first_anchor_on_tie(spark, tables):
    files = make_text_file_rows(
        {"/d/labels/a.txt": "0 0.5 0.5 0.5 0.25\n0 0.5 0.5 0 0.25"}
    )
    anchors = {"anchors": ["13 3.25", "3.25 3.25", "9.75 3.25"]}
    input_dir = tables(
        anchors, images=[make_image_row(1, "/d/images/a.jpg", "boxes")], raw_files=files
    )
    assert_same_rows(
        labels.anchor_encoding(spark, input_dir), [(1, 1, 1, 0.25, 0.0, 0.0, 1.0, 0.0)]
    )


def test_grid_truth_keeps_first_box_per_cell(spark, tables):
    # Boxes in order: at the minimum width; in the same cell; at x = 1; just below the minimum width; at y = 0.
    lines = [
        "1 0.5 0.5 0.005 0.25",
        "2 0.45 0.55 0.2 0.2",
        "3 1 0.5 0.2 0.2",
        "4 0.25 0 0.004 0.2",
        "5 0.25 0 0.2 0.2",
    ]
    files = make_text_file_rows({"/d/labels/a.txt": "\n".join(lines)})
    input_dir = tables(
        images=[make_image_row(1, "/d/images/a.jpg", "boxes")], raw_files=files
    )
    expected = [
        (1, 3, 3, 1, 1, 0.5, 0.5, 0.005, 0.25, 1),
        (1, 0, 1, 5, 5, 0.75, 0.0, 0.2, 0.2, 0),
    ]
    assert_same_rows(labels.grid_truth(spark, input_dir), expected)


def test_background_learning_stops_at_five_vehicles_above_minimum(spark, tables):
    rows = [
        box(1, 1, 1, 0, 0),
        box(1, 1, 2, 0, 0),
        box(1, 2, 1, 0, 0),
        box(1, 2, 2, 0, 0, w=500),
    ]
    rows += [
        box(1, 2, 3, 0, 0, 40, 41, y_class=28),
        box(1, 4, 1, 0, 0, 41, 41, y_class=28),
    ]
    rows += [box(1, 5, obj_id, 0, 0) for obj_id in range(1, 6)]
    expected = [
        (1, 1, 2, 2, 0.05, True),
        (1, 2, 1, 1, 0.05, True),
        (1, 3, 0, 0, 0.05, True),
    ]
    expected += [(1, 4, 1, 0, 0.05 / 11, True), (1, 5, 5, 0, 0.05 / 6251, False)]
    assert_same_rows(
        tracking.background_learning_rate(
            spark, tables(videos=[video(1)], detections=rows * 2)
        ),
        expected,
    )


def test_car_endpoints_use_first_complete_box_per_frame(spark, tables):
    rows = [
        box(1, 3, 2, 500, 500, car_id=7),
        box(1, 3, 1, 0, 0, w=101, car_id=7),
        box(1, 9, 1, 10, 20, car_id=7),
    ]
    rows += [box(1, 10, 1, 0, 0, car_id=7, x_max=None), box(1, 3, 3, 0, 0, car_id=0)]
    assert_same_rows(
        cars.car_endpoints(spark, tables(track_log=rows * 2)),
        [(1, 7, 2, 3, 9, 50.5, 30.0, 60.0, 50.0)],
    )


def test_summary_counts_duplicate_rows_and_skips_nulls(spark, tables):
    duplicate_row = box(1, 1, 1, 0, 0, dx=1, dy=None, confidence=None)
    unique_row = box(1, 2, 1, 0, 0, dx=4, dy=5, confidence=None)
    summary_df = track_log_describe(
        spark, tables(track_log=[duplicate_row, duplicate_row, unique_row])
    )
    expected = [
        (1, "dx", 3, 2.0, sqrt(3), 1, 4),
        (1, "dy", 1, 5.0, None, 5, 5),
        (1, "confidence", 0, *[None] * 4),
    ]
    assert_same_rows(
        summary_df.filter("column_name IN ('dx', 'dy', 'confidence')"), expected
    )


def test_decoding_removes_letterbox_padding_without_clipping(spark, tables):
    # The frame is letterboxed to 416 by 208 pixels, with 104 pixels of padding above it.
    cells = [
        cell(cell_index, 0.5, [0.25, 0.5, 0.5], video_id=1, frame=1)
        for cell_index in (0, 169 + 13 * 6 + 6)
    ]
    input_dir = tables(
        {"anchors": ["1 1", "6.5 3.25"]},
        videos=[video(1, width=832, height=416)],
        frame_cells=cells * 2,
    )
    expected = [
        (1, 1, 0, 16 / 416, -88 / 208, 32 / 416, 32 / 208, 1, 0.25),
        (1, 1, 253, 0.5, 0.5, 0.5, 0.5, 1, 0.25),
    ]
    assert_same_rows(labelling.frame_box_decode(spark, input_dir), expected)


def test_direct_grid_decode_squares_width_and_height(spark, tables):
    active_cell = cell(
        2 * (7 * 3 + 1) + 1,
        0.5,
        [0.5, 1 / 512, 1 / 256],
        model_name="direct",
        tw=0.5,
        th=1.0,
    )
    input_dir = tables(
        images=[make_image_row(1, "/d/images/a.jpg", "boxes", width=700, height=70)],
        image_cells=[active_cell] * 2,
    )
    expected = [
        (1, 45, y_class, score, 150.0, 35.0, 175.0, 70.0)
        for y_class, score in ((0, 0.25), (2, 1 / 512))
    ]
    assert_same_rows(detector.direct_grid_decode(spark, input_dir), expected)


def test_code_accuracy_handles_case_mismatches_and_extra_characters(spark, tables):
    def one_hot_encode(code: str) -> list[float]:
        return [
            float(char == symbol)
            for char in code.ljust(10, ".")
            for symbol in f"{digits}{ascii_lowercase}."
        ]

    images = [
        make_image_row(1, "/c/ab1.x.png", "codes"),
        make_image_row(2, "/c/Ab.png", "codes"),
    ]
    images += [make_image_row(3, "/c/0000000000x.png", "codes", image_set="val")]
    score_rows = [
        scores(1, "reader", one_hot_encode("ab1")),
        scores(2, "reader", one_hot_encode("abc")),
        scores(3, "reader", [0.0] * 370),
    ]
    accuracy_df = classifier.code_reader_accuracy(
        spark, tables(images=images, image_scores=score_rows * 2)
    )
    assert_same_rows(accuracy_df, [("none", 2, 0.5, 4 / 6), ("val", 1, 1.0, 1.0)])


def test_path_labels_use_case_sensitive_substring_matching(spark, tables):
    paths = ["/k/plant.jpg", "/k/Cow.jpg", "/fox/bee_bee.jpg"]
    input_dir = tables(
        {"kinds": CLASS_NAMES},
        images=[make_image_row(i, path, "kinds") for i, path in enumerate(paths)],
    )
    expected = [
        (0, multi_hot(7, 0), 1, 0, True),
        (1, multi_hot(7), 0, -1, False),
        (2, multi_hot(7, 1, 5), 2, 1, False),
    ]
    assert_same_rows(classifier.path_labels(spark, input_dir), expected)


def test_top_labels_break_ties_by_class(spark, tables):
    weights = {"weights": [f"kind{class_no} {class_no}.5" for class_no in range(24)]}
    input_dir = tables(
        weights,
        image_scores=[scores(1, "flat_a", [0.0, 0.5, 0.0, 0.5] + [0.0] * 20)] * 2,
    )
    ranked = enumerate([(1, 0.5), (3, 0.5), (0, 0.0), (2, 0.0), (4, 0.0)], 1)
    expected = [
        (1, rank, class_no, f"kind{class_no}", class_no + 0.5, score)
        for rank, (class_no, score) in ranked
    ]
    assert_same_rows(classifier.top_labels(spark, input_dir), expected)


def test_regression_errors_with_residuals_below_and_above_one(spark, tables):
    images = [
        make_image_row(
            i, f"/r/images/{i}.jpg", "targets", image_set="val" if i == 4 else None
        )
        for i in range(5)
    ]
    files = make_text_file_rows(
        {
            f"/r/targets/{i}.txt": body
            for i, body in enumerate(["1.5 x", "0", " 3", "x 1"])
        }
    )
    input_dir = tables(
        images=images,
        raw_files=files,
        image_scores=[scores(i, "regressor", [1.0]) for i in range(5)],
    )
    expected = [("none", 3, 1, 3.5, 5.25, 4.25), ("val", 0, 1, 0.0, 0.0, 0.0)]
    assert_same_rows(classifier.regression_errors(spark, input_dir), expected)


def test_empty_tag_file_takes_precedence_over_fallback(spark, tables):
    bodies = {
        "/labels/1.txt": "",
        "/labels2/1.txt": "3",
        "/labels/2.txt": None,
        "/labels2/2.txt": "39 40 -1 0 0 x 5",
    }
    images = [make_image_row(i, f"/imgs/{i}_iconl.jpeg", "tags") for i in (1, 2, 3)]
    input_dir = tables(images=images, raw_files=make_text_file_rows(bodies))
    expected = [
        (1, "/labels/1.txt", multi_hot(40)),
        (2, "/labels2/2.txt", multi_hot(40, 0, 39)),
        (3, None, multi_hot(40)),
    ]
    assert_same_rows(labels.tag_vectors(spark, input_dir), expected)


def test_pair_preference_skips_overlap_at_threshold_and_prefers_first_image_on_tie(
    spark, tables
):
    files = make_text_file_rows(
        {
            "/labels/a.txt": "0 0.25\n0 0.75\n1 0.5\nbad\n3 0.9",
            "/labels/b.txt": "1 0.9\n\n2 0.6",
        }
    )
    images = [
        make_image_row(1, "/imgs/a.jpg", "pairs"),
        make_image_row(2, "/imgs/b.jpg", "pairs"),
    ]
    input_dir = tables(
        images=images,
        raw_files=files,
        image_scores=[scores(1, "judge", [0.5] * 40) | {"partner_id": 2}],
    )
    expected_truth = [(1, 0, 0, 2, 0.75, 0.0, True), (1, 0, 2, 2, 0.0, 0.6, False)]
    assert_same_rows(pairs.pair_preference_truth(spark, input_dir), expected_truth)
    assert_same_rows(
        pairs.pair_preference_accuracy(spark, input_dir),
        [(0, 1, 1, 1.0), (2, 1, 0, 0.0), (-1, 2, 1, 0.5)],
    )


def test_pairwise_ranking_orders_by_wins_then_fewest_comparisons(spark, tables):
    def make_comparison(
        image_id: int, partner_id: int, pass_no: int, score: float
    ) -> dict:
        return scores(image_id, "judge", [0.5] * 14 + [score] + [0.5] * 25, pass_no) | {
            "partner_id": partner_id
        }

    input_dir = tables(
        image_scores=[
            make_comparison(1, 2, 0, 0.5),
            make_comparison(3, 1, 1, 0.75),
            make_comparison(3, 4, 0, 0.25),
            make_comparison(5, 5, 0, 1.0),
        ]
        * 2
    )
    assert_same_rows(
        pairs.pairwise_ranking(spark, input_dir),
        [(2, 1, 1, 1), (4, 1, 1, 2), (3, 2, 1, 3), (1, 2, 0, 4)],
    )


def test_moving_average_always_divides_by_three(spark, tables):
    padding = [0.0] * 6
    scores_by_frame = {
        1: [0.75, 0.0, *padding],
        5: [0.0, 0.75, *padding],
        6: None,
        7: [0.0, 0.75, *padding],
        9000: [0.0, 0.0, *padding],
    }
    input_dir = tables(
        frame_scores=[
            {"video_id": 1, "frame": frame, "scores": values}
            for frame, values in scores_by_frame.items()
        ]
        * 2
    )
    expected = [(1, 1, [0.25, 0.0, *padding], 0), (1, 5, [0.25, 0.25, *padding], 0)]
    expected += [(1, 7, [0.25, 0.5, *padding], 1), (1, 9000, [0.0, 0.5, *padding], 1)]
    assert_same_rows(series.score_moving_average(spark, input_dir), expected)


def test_fold_split_leaves_folds_empty_for_small_dataset(spark, tables):
    input_dir = tables(
        images=[
            *(make_image_row(i, "/a.jpg", "kinds") for i in (9, 2, 5)),
            make_image_row(3, "/a.jpg", "tags"),
        ]
    )
    expected = [
        (2, "kinds", 0, 3, "test", 0),
        (5, "kinds", 1, 6, "train", 0),
        (9, "kinds", 2, 9, "train", 0),
    ]
    assert_same_rows(
        datasets.fold_split(spark, input_dir),
        [*expected, (3, "tags", 0, 9, "train", 0)],
    )


def test_numeric_csv_infers_column_count_from_first_line(spark, tables):
    input_dir = tables(
        raw_files=make_text_file_rows({"/m.csv": "2.9, 1,x\r\n\n10,3 \n-0.5,1,2,3"})
    )
    rows = [
        (1, [1.0, nan], 2, multi_hot(10, 2)),
        (2, [nan, 0.0], None, multi_hot(10)),
        (3, [1.0, 2.0], 0, multi_hot(10, 0)),
    ]
    assert_same_rows(
        datasets.numeric_csv_load(spark, input_dir), [("/m.csv", *row) for row in rows]
    )


def test_unclosed_quoted_field_terminates_at_end_of_line(spark, tables):
    input_dir = tables(
        raw_files=make_text_file_rows({"/r.notes": '"e,f\r\n\na b,"c, d",'})
    )
    fields = [
        (1, 1, '"e,f', '"e,f'),
        (2, 1, "a b", "ab"),
        (2, 2, '"c, d"', '"c,d"'),
        (2, 3, "", ""),
    ]
    assert_same_rows(
        datasets.quoted_csv_fields(spark, input_dir),
        [("/r.notes", *field) for field in fields],
    )


def test_next_token_pairs_wrap_around_to_first_token(spark, tables):
    input_dir = tables(
        {"vocab": ["a", "b"]},
        raw_files=make_text_file_rows({"/x.tok": "1 0\n5 x 1", "/y.tok": "0"}),
    )
    expected = [
        ("/x.tok", 1, 1, 0, "b", "a", True),
        ("/x.tok", 2, 0, 5, "a", None, False),
    ]
    expected += [
        ("/x.tok", 3, 5, 1, None, "b", False),
        ("/y.tok", 1, 0, 0, "a", "a", True),
    ]
    assert_same_rows(datasets.next_token_pairs(spark, input_dir), expected)


def test_constant_vector_is_neither_standardised_nor_scaled(spark, tables):
    vectors = [[1.0, 3.0], [2.0, 2.0], [], [1.0, nan], [1.0, None], None]
    input_dir = tables(
        embeddings=[
            {"vec_id": i, "embedding": vector} for i, vector in enumerate(vectors)
        ]
    )
    non_constant_row = (0, 4.0, 2.0, 1.0, sqrt(10), sqrt(5), [-1.0, 1.0], [0.0, 1.0])
    constant_row = (1, 4.0, 2.0, 0.0, sqrt(8), 2.0, None, [2.0, 2.0])
    assert_same_rows(
        datasets.vector_normalise(spark, input_dir), [non_constant_row, constant_row]
    )


def test_distance_to_mean_vector_per_label(spark, tables):
    labelled_vectors = [
        ([0.0] * 64, 0),
        ([2.0] * 64, 0),
        ([5.0] * 64, 1),
        ([9.0] * 63, 0),
        ([9.0] * 64, None),
    ]
    rows = [
        {"vec_id": i, "embedding": vector, "label": label}
        for i, (vector, label) in enumerate(labelled_vectors)
    ]
    expected = [(0, 0, 8.0, sqrt(7)), (1, 0, 8.0, sqrt(7)), (2, 1, 0.0, 0.0)]
    assert_same_rows(
        datasets.mean_vector_distance(spark, tables(embeddings=rows)), expected
    )
