"""Tests for annotation parsing and the randomised transforms that turn labels into training targets."""

import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.operators import truth
from kerbside.plans import labels, labels_sql
from kerbside.sources.lists import read_anchors
from tests.support import (
    assert_same_rows,
    grouped,
    read_model_list,
    records,
    select,
    read_text_lines,
    write_tables,
)


def parse_annotation_labels(
    body: str | None, class_names: list[str]
) -> list[tuple] | None:
    """Parse an annotation's labels with an independent XML parser. Return None if the annotation is invalid."""

    def find_children(element, tag):
        return [child for child in element.childNodes if child.nodeName == tag]

    def get_text(element, *tags):
        for tag in tags:
            element = find_children(element, tag)[0]
        return element.childNodes[0].data

    try:
        root = minidom.parseString(body or "").documentElement
        width, height = (
            int(get_text(root, "size", dimension)) for dimension in ("width", "height")
        )
        objects = [
            (
                get_text(item, "name"),
                int(get_text(item, "difficult")),
                *(
                    float(get_text(item, "bndbox", tag))
                    for tag in ("xmin", "ymin", "xmax", "ymax")
                ),
            )
            for item in find_children(root, "object")
        ]
    except (ExpatError, IndexError, ValueError):
        return None
    if min(width, height) <= 0:
        return None
    return [
        (
            class_names.index(name),
            ((x0 + x1) / 2 - 1) / width,
            ((y0 + y1) / 2 - 1) / height,
            (x1 - x0) / width,
            (y1 - y0) / height,
        )
        for name, difficult, x0, y0, x1, y1 in objects
        if name in class_names and difficult != 1
    ]


def test_annotations_are_converted_to_label_files(spark, data_dir, tmp_path):
    labels.xml_to_labels(spark, data_dir, str(tmp_path))
    result_df = labels.xml_to_labels(spark, data_dir, str(tmp_path))
    class_names = read_model_list(data_dir, "objects")
    body_by_path = {
        row.file_path: row.body for row in select(data_dir, "FROM raw_files")
    }
    expected = []
    invalid_ids = set()
    expected_files = set()
    for image in select(data_dir, "FROM images WHERE task = 'xml'"):
        path = image.image_path.replace("JPEGImages", "Annotations", 1).replace(
            ".jpg", ".xml", 1
        )
        parsed_labels = parse_annotation_labels(body_by_path.get(path), class_names)
        if parsed_labels is None:
            invalid_ids.add(image.image_id)
            continue
        expected += [
            (image.image_id, box_no, *label)
            for box_no, label in enumerate(parsed_labels, 1)
        ]
        label_file = (
            tmp_path
            / "label_files"
            / path.replace("Annotations", "labels").replace(".xml", ".txt").lstrip("/")
        )
        assert [
            tuple(map(float, line.split()))
            for line in label_file.read_text().splitlines()
        ] == parsed_labels
        expected_files.add(label_file)
    assert_same_rows(result_df, expected)
    assert {
        path for path in (tmp_path / "label_files").rglob("*") if path.is_file()
    } == expected_files
    assert {
        row.image_id
        for row in records(spark.read.parquet(f"{tmp_path}/quarantine/annotations"))
    } == invalid_ids


def test_path_traversal_is_quarantined(spark, tmp_path):
    body = "<annotation><size><width>9</width><height>9</height></size></annotation>"
    data_dir = write_tables(
        tmp_path,
        images=[{"image_id": 1, "image_path": "/../../away.jpg", "task": "xml"}],
        raw_files=[{"file_path": "/../../away.xml", "body": body}],
        model_lists=[],
    )
    labels.xml_to_labels(spark, data_dir, str(tmp_path / "out"))
    assert not list(tmp_path.rglob("away*"))
    assert (
        spark.read.parquet(f"{tmp_path}/out/quarantine/annotations").first().reason
        == "unsafe_path"
    )


def test_relabelled_paths_are_listed(spark, sample_dir, tmp_path):
    relabelled = records(labels.first_name_relabel(spark, sample_dir, str(tmp_path)))
    assert sorted(read_text_lines(tmp_path / "relabelled_paths")) == sorted(
        row.new_path for row in relabelled
    )


def test_images_without_masks_are_reported(spark, awkward_dir, tmp_path):
    measured_ids = {
        row.image_id
        for row in records(labels.mask_areas(spark, awkward_dir, str(tmp_path)))
    }
    reported = records(spark.read.parquet(f"{tmp_path}/images_without_masks"))
    all_ids = {
        row.image_id for row in select(awkward_dir, "FROM images WHERE task = 'masks'")
    }
    assert {row.image_id for row in reported} == all_ids - measured_ids
    assert all(re.fullmatch(r"/m/mask/\d+\.txt", row.file_path) for row in reported)


def test_augmented_labels_match_crop_and_flip(spark, data_dir):
    result_df = labels.augmented_labels(spark, data_dir)
    crops = {row.image_id: row for row in records(result_df)}
    expected = []
    for label in select(
        data_dir, f"FROM ({labels_sql.LABEL_FILE_LOAD}) JOIN images USING (image_id)"
    ):
        crop = crops[label.image_id]
        assert max(abs(crop.crop_left), abs(crop.crop_right)) <= label.width // 5
        assert max(abs(crop.crop_top), abs(crop.crop_bottom)) <= label.height // 5
        crop_width = label.width - crop.crop_left - crop.crop_right
        crop_height = label.height - crop.crop_top - crop.crop_bottom
        xs = (
            np.array([label.box_left, label.box_right]) * label.width - crop.crop_left
        ) / crop_width
        ys = (
            np.array([label.box_top, label.box_bottom]) * label.height - crop.crop_top
        ) / crop_height
        (left, right), (top, bottom) = np.clip(
            [1 - xs[::-1] if crop.flipped else xs, ys], 0, 1
        ).tolist()
        augmented_box = [
            (left + right) / 2,
            (top + bottom) / 2,
            right - left,
            bottom - top,
        ]
        if label.x == label.y == 0:
            augmented_box = [999999.0] * 4
        crop_params = (
            crop.crop_left,
            crop.crop_right,
            crop.crop_top,
            crop.crop_bottom,
            crop.flipped,
        )
        expected.append(
            (
                label.image_id,
                label.box_no,
                label.y_class,
                *crop_params,
                *augmented_box,
                min(augmented_box[2:]) >= 0.001,
            )
        )
    assert_same_rows(result_df, expected)


def test_crops_are_uniform_and_independent(spark):
    constants = {
        "box_no": 1,
        "y_class": 0,
        "x": 0.5,
        "y": 0.5,
        "w": 0.1,
        "h": 0.1,
        "width": 24,
        "height": 24,
    }
    boxes_df = (
        spark.range(20_000)
        .toDF("image_id")
        .withColumns({name: F.lit(value) for name, value in constants.items()})
    )
    crops_df = truth.augment_labels(boxes_df).select(
        "crop_left", "crop_right", "crop_top", "crop_bottom", "flipped"
    )
    samples = np.array(crops_df.collect())
    assert np.abs(np.corrcoef(samples.T) - np.eye(5)).max() < 0.03
    assert samples[:, 4].mean() == pytest.approx(0.5, abs=0.02)
    assert np.bincount(samples[:, :4].ravel() + 4) / 80_000 == pytest.approx(
        [1 / 9] * 9, abs=0.01
    )


def test_capped_truth_assigns_random_slots_per_image(spark, data_dir):
    result_df = labels.capped_truth(spark, data_dir)
    assert_same_rows(
        result_df.drop("slot", "kept"),
        labels.label_file_load(spark, data_dir).select(*result_df.columns[:7]),
    )
    rank_pairs = []
    for rows in grouped(records(result_df), "image_id").values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert all(
            row.kept == (row.slot < 30 and min(row.w, row.h) >= 0.001) for row in rows
        )
        rank_pairs += [
            ((row.box_no - 0.5) / len(rows), (row.slot + 0.5) / len(rows))
            for row in rows
        ]
    assert abs(np.corrcoef(np.array(rank_pairs).T)[0, 1]) < 0.15
    assert sorted(result_df.collect()) != sorted(
        labels.capped_truth(spark, data_dir, seed=2).collect()
    )


def test_anchor_encoding_round_trip(spark, data_dir):
    boxes_df = labels.label_file_load(spark, data_dir).filter("w > 0 AND h > 0")
    anchors = read_anchors(spark, data_dir)
    columns = ["image_id", "box_no", "x", "y", "w", "h"]
    decoded_df = truth.decode_labels(truth.encode_labels(boxes_df, anchors), anchors)
    assert_same_rows(decoded_df.select(*columns), boxes_df.select(*columns))
