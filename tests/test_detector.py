"""Tests for pairwise non-maximum suppression (NMS), recall, frame scoring and result files."""

import json
import shutil

import numpy as np
import pytest
from pyspark.errors import PythonException

from kerbside import cli
from kerbside.plans import detector, labelling, labels_sql
from tests import by_hand
from tests.support import (
    assert_same_rows,
    grouped,
    read_model_list,
    records,
    select,
    read_text_lines,
    video,
    write_tables,
)


def read_cells_by_image(data_dir: str) -> dict:
    cells = select(
        data_dir,
        "SELECT DISTINCT * FROM image_cells WHERE model_name = 'anchor' ORDER BY cell",
    )
    return grouped(cells, "image_id")


def test_pairwise_nms_matches_python_reference(spark, data_dir):
    anchors = read_model_list(data_dir, "anchors")
    expected = []
    for image_id, cells in read_cells_by_image(data_dir).items():
        boxes = [by_hand.decode_grid_box(cell, anchors) for cell in cells]
        nms_scores = by_hand.suppress_pairwise(
            boxes, [[cell.objectness * p for p in cell.class_probs] for cell in cells]
        )
        for cell, scores in zip(cells, nms_scores):
            expected += [
                (image_id, y_class, cell.cell, score)
                for y_class, score in enumerate(scores)
                if score
            ]
    assert_same_rows(detector.nms_pairwise(spark, data_dir), expected)


def test_cumulative_recall_matches_python_reference(spark, data_dir, tmp_path):
    anchors = read_model_list(data_dir, "anchors")
    cells = read_cells_by_image(data_dir)
    labels = grouped(select(data_dir, labels_sql.LABEL_FILE_LOAD), "image_id")
    expected, best_ious, proposal_count = [], [], 0
    for image in select(data_dir, "FROM images WHERE task = 'boxes' ORDER BY image_id"):
        boxes = [
            by_hand.decode_grid_box(cell, anchors) for cell in cells[image.image_id]
        ]
        nms_scores = by_hand.suppress_pairwise(
            boxes, [[cell.objectness] for cell in cells[image.image_id]]
        )
        proposals = [
            by_hand.grid_to_image_box(box, image.width, image.height)
            for box, (score,) in zip(boxes, nms_scores)
            if score
        ]
        proposal_count += len(proposals)
        for label in labels[image.image_id]:
            best_ious.append(
                max(
                    (
                        by_hand.iou((label.x, label.y, label.w, label.h), box)
                        for box in proposals
                    ),
                    default=0.0,
                )
            )
        label_count = len(best_ious)
        matched_count = sum(iou > 0.5 for iou in best_ious)
        metrics = (
            (sum(best_ious) / label_count, matched_count / label_count)
            if label_count
            else (None, None)
        )
        expected.append(
            (
                image.image_id,
                label_count,
                matched_count,
                proposal_count / (len(expected) + 1),
                *metrics,
            )
        )
    assert_same_rows(detector.detector_recall(spark, data_dir, str(tmp_path)), expected)

    reported = records(spark.read.parquet(f"{tmp_path}/images_without_labels"))
    assert {row.reason for row in reported} <= {"missing", "unreadable"}
    assert reported and not any(labels[row.image_id] for row in reported)


def test_rerun_overwrites_json_results(spark, sample_dir, awkward_dir, tmp_path):
    detector.detector_results_json(spark, sample_dir, str(tmp_path))
    results_df = detector.detector_results_json(spark, awkward_dir, str(tmp_path))
    entries = [json.loads(line) for line in read_text_lines(tmp_path / "results_json")]
    assert list(entries[0]) == ["image_id", "category_id", "bbox", "score"]
    expected = (
        (row.image_no, row.category_id, row.bbox, row.score)
        for row in records(results_df)
    )
    assert sorted(tuple(entry.values()) for entry in entries) == sorted(expected)


def test_writes_result_partition_for_every_class(
    spark, sample_dir, awkward_dir, tmp_path
):
    detector.detector_results_by_class(spark, sample_dir, str(tmp_path))
    rows_by_class = grouped(
        records(detector.detector_results_by_class(spark, awkward_dir, str(tmp_path))),
        "class_name",
    )
    class_names = read_model_list(awkward_dir, "objects")
    assert (
        len(list(tmp_path.glob("results_by_class/class_name=*")))
        == len(class_names)
        > len(rows_by_class)
    )
    for name in class_names:
        expected = (
            f"{r.stem} {r.score:f} {r.x_min:f} {r.y_min:f} {r.x_max:f} {r.y_max:f}"
            for r in rows_by_class[name]
        )
        assert sorted(
            read_text_lines(tmp_path / "results_by_class" / f"class_name={name}")
        ) == sorted(expected)


def test_numbered_results_are_written_in_list_order(spark, sample_dir, tmp_path):
    results_df = detector.detector_results_numbered(spark, sample_dir, str(tmp_path))
    list_numbers = [
        int(line.split()[0]) for line in read_text_lines(tmp_path / "results_numbered")
    ]
    assert list_numbers == sorted(row.list_no for row in records(results_df))


@pytest.fixture
def painted_dir(tmp_path, sample_dir) -> str:
    """Write tables for a three-frame video with one frame image: a red patch on a grey background."""
    image = np.full((208, 416, 3), 100, np.uint8)
    image[58:86, 100:126] = (220, 30, 30)
    frame_row = {
        "video_id": 1,
        "frame": 2,
        "width": 416,
        "height": 208,
        "pixels": image.tobytes(),
    }
    shutil.copyfile(
        f"{sample_dir}/model_lists.parquet", tmp_path / "model_lists.parquet"
    )
    return write_tables(
        tmp_path,
        frame_images=[frame_row],
        videos=[video(1, width=416, height=208, frame_count=3)],
    )


def test_scoring_and_labelling_detect_synthetic_box(spark, painted_dir, tmp_path):
    labelling.score_frames(spark, painted_dir, painted_dir)
    (detection,) = records(labelling.label_frames(spark, painted_dir, painted_dir))
    assert (
        detection.x_min,
        detection.y_min,
        detection.x_max,
        detection.y_max,
    ) == pytest.approx((100, 58, 126, 86), abs=1)
    line = (
        f"2 {detection.x_min} {detection.y_min} {detection.x_max} {detection.y_max} 71"
    )
    assert read_text_lines(tmp_path / "videos/1/detector.log") == [
        "    1   0",
        "    2   1",
        line,
        "    3   0",
    ]


def test_scoring_appends_only_unscored_frames(spark, painted_dir, tmp_path):
    initial_cells = labelling.score_frames(spark, painted_dir, painted_dir).toArrow()
    frame_rows = [
        vars(row) | {"video_id": video_id}
        for row in select(painted_dir, "FROM frame_images")
        for video_id in (1, 2)
    ]
    extended_dir = write_tables(tmp_path / "more", frame_images=frame_rows)
    shutil.copyfile(
        f"{painted_dir}/model_lists.parquet", f"{extended_dir}/model_lists.parquet"
    )
    for _ in range(2):
        cells_df = labelling.score_frames(spark, extended_dir, painted_dir)
    assert_same_rows(cells_df.filter("video_id = 1"), initial_cells)
    assert cells_df.count() == 2 * len(initial_cells)


def load_one_cell_detector():
    return (
        lambda images: np.ones((len(images), 845, 7)) * (np.arange(845) == 9)[:, None]
    )


def test_cli_accepts_custom_detector_loader(spark, painted_dir):
    option = f"--load-detector={__name__}:load_one_cell_detector"
    cli.main(["score_frames", painted_dir, f"--output-dir={painted_dir}", option])
    assert_same_rows(
        spark.read.parquet(f"{painted_dir}/frame_cells.parquet").select(
            "frame", "cell"
        ),
        [(2, 9)],
    )


def test_custom_detector_receives_letterboxed_images(spark, painted_dir):
    def detect(images):
        cells = np.zeros((len(images), 845, 7))
        cells[:, 3, 4] = 1
        cells[:, 3, 5:] = images[:, [0, 104 + 58], 100, 0]
        return cells

    (cell,) = records(
        labelling.score_frames(spark, painted_dir, load_detector=lambda: detect)
    )
    assert (cell.frame, cell.cell, cell.class_probs) == (2, 3, [127, 220])
    with pytest.raises(PythonException, match="845 cells"):
        labelling.score_frames(spark, painted_dir, load_detector=lambda: np.zeros_like)
