"""Tests for random splits, sampling, shuffling, and the binary and matrix formats."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.operators import classification, splits
from kerbside.plans import classifier, datasets
from kerbside.sources.matrices import parse_numeric_rows
from tests.support import assert_same_rows, grouped, records, select, read_text_lines


@pytest.fixture(scope="module")
def long_lists(spark):
    """Return two image lists, of 4,000 and 3 images, with unevenly spaced ids."""
    row_id = F.col("id")
    task = F.when(row_id < 3, "short").otherwise("long").alias("task")
    path = F.concat(F.lit("/"), row_id).alias("image_path")
    return spark.range(4003).select((row_id * row_id).alias("image_id"), path, task)


def test_holdout_has_exact_size_and_writes_train_and_val_lists(
    spark, data_dir, tmp_path
):
    rows = records(datasets.holdout_split(spark, data_dir, str(tmp_path)))
    path_counts = Counter(row.image_path for row in select(data_dir, "FROM images"))
    assert {row.image_path: row.listings for row in rows} == path_counts
    rows_by_split = grouped(rows, "side")
    assert len(rows_by_split["val"]) == min(1000, len(rows))
    for split in ("train", "val"):
        written_paths = read_text_lines(tmp_path / "holdout" / f"side={split}")
        assert sorted(written_paths) == sorted(
            row.image_path for row in rows_by_split[split]
        )


def test_holdout_is_uniform_and_identical_across_strategies(long_lists, monkeypatch):
    top_k_df = splits.assign_holdout(long_lists)
    val_indices = [
        int(row.image_path[1:]) for row in records(top_k_df.filter("side = 'val'"))
    ]
    assert np.mean(val_indices) == pytest.approx(2000, abs=120)
    monkeypatch.setattr(splits, "MAX_TOP_HOLDOUT", 0)
    assert_same_rows(splits.assign_holdout(long_lists.repartition(5)), top_k_df)


def test_epoch_samples_uniformly_with_replacement(long_lists):
    epoch_df = splits.sample_epoch(long_lists)
    source_images = {
        (row.task, row.image_id, row.image_path) for row in records(long_lists)
    }
    rows_by_task = grouped(records(epoch_df), "task")
    draws = {
        task: sorted(row.draw_no for row in rows) for task, rows in rows_by_task.items()
    }
    assert draws == {"short": [1, 2, 3], "long": list(range(1, 4001))}
    assert all(
        (row.task, row.image_id, row.image_path) in source_images
        for rows in rows_by_task.values()
        for row in rows
    )
    assert 0.61 < len({row.image_id for row in rows_by_task["long"]}) / 4000 < 0.655
    assert np.mean(
        [row.image_id**0.5 for row in rows_by_task["long"]]
    ) == pytest.approx(2000, abs=70)
    assert_same_rows(splits.sample_epoch(long_lists.repartition(5)), epoch_df)


def test_shuffles_are_permutations_and_respect_section_boundaries(long_lists):
    shuffled_df = splits.shuffle(long_lists)
    rows_by_task = grouped(records(shuffled_df.orderBy("image_id")), "task")
    for rows in rows_by_task.values():
        size = len(rows)
        assert (
            [row.list_pos for row in rows]
            == sorted(row.full_pos for row in rows)
            == list(range(size))
        )
        for section, section_rows in grouped(rows, "section_no").items():
            positions = list(range(size * section // 10, size * (section + 1) // 10))
            assert (
                [row.list_pos for row in section_rows]
                == sorted(row.section_pos for row in section_rows)
                == positions
            )
    orderings = np.array(
        [
            (r.list_pos, r.full_pos, r.list_pos % 400, r.section_pos % 400)
            for r in rows_by_task["long"]
        ]
    )
    assert np.abs(np.corrcoef(orderings.T)[[0, 2, 1], [1, 3, 3]]).max() < 0.06
    assert_same_rows(splits.shuffle(long_lists.repartition(5)), shuffled_df)


@pytest.mark.parametrize(
    "job", [datasets.sample_with_replacement, datasets.shuffle_lists]
)
def test_preserves_row_count_per_task(spark, data_dir, job):
    expected_counts = Counter(row.task for row in select(data_dir, "FROM images"))
    assert Counter(row.task for row in records(job(spark, data_dir))) == expected_counts


def test_sampled_class_matches_inverse_cdf(spark, data_dir):
    scores_query = "SELECT DISTINCT * FROM image_scores WHERE model_name = 'flat_a' AND pass_no = 0"
    positive_query = f"{scores_query} AND list_sum(scores) > 0"
    sampled_rows = records(
        classifier.class_sampling(spark, data_dir).orderBy("image_id")
    )
    for row, image in zip(
        sampled_rows,
        select(data_dir, f"{positive_query} ORDER BY image_id"),
        strict=True,
    ):
        cumulative_sums = list(accumulate(image.scores))
        assert (row.image_id, row.score_sum) == (
            image.image_id,
            cumulative_sums[-1],
        ) and 0 < row.draw <= 1
        assert row.sampled_class == next(
            i
            for i, total in enumerate(cumulative_sums)
            if total >= row.draw * row.score_sum
        )


def test_classes_are_sampled_in_proportion_to_scores(spark):
    scores_df = spark.range(20_000).select(
        F.col("id").alias("image_id"), F.lit([0.0, 0.5, 0.0, 1.5]).alias("scores")
    )
    counts = Counter(
        row.sampled_class for row in records(classification.sample_classes(scores_df))
    )
    assert counts == {
        1: pytest.approx(5000, abs=250),
        3: pytest.approx(15_000, abs=250),
    }


def test_training_lists_are_written_in_line_order(spark, awkward_dir, tmp_path):
    lists = grouped(
        records(
            datasets.training_lists(spark, awkward_dir, str(tmp_path)).orderBy(
                "line_no"
            )
        ),
        "list_name",
    )
    for name, rows in lists.items():
        assert read_text_lines(tmp_path / "lists" / f"list_name={name}") == [
            row.full_path for row in rows
        ]


def test_exported_matrix_round_trips_exactly(spark, data_dir, tmp_path):
    exported_df = classifier.flip_average_export(spark, data_dir, str(tmp_path))
    body = "\n".join(read_text_lines(tmp_path / "score_matrix"))
    file_df = spark.createDataFrame([("m.csv", body)], "file_path string, body string")
    parsed_df = parse_numeric_rows(file_df).select("row_no", "values")
    assert sorted(parsed_df.collect()) == sorted(
        exported_df.select("row_no", "scores").collect()
    )


def test_binary_batches_are_split_into_numbered_records(spark, data_dir, tmp_path):
    batches_query = "FROM raw_files WHERE file_path LIKE '%.bin' AND payload NOT NULL"
    files = select(data_dir, f"{batches_query} ORDER BY encode(file_path)")
    expected = []
    for file in files:
        for i in range(len(file.payload) // 3073):
            label, *pixels = file.payload[i * 3073 : (i + 1) * 3073]
            scaled_pixels = [float(np.float32(pixel / 255)) for pixel in pixels]
            smoothed_labels = [
                0.91 if class_no == label else 0.01 for class_no in range(10)
            ]
            expected.append(
                (
                    file.file_path,
                    i + 1,
                    len(expected) + 1,
                    label,
                    scaled_pixels,
                    smoothed_labels,
                )
            )
    assert_same_rows(
        datasets.binary_batch_load(spark, data_dir, str(tmp_path)), expected
    )
    incomplete_paths = {
        row.file_path
        for row in records(spark.read.parquet(f"{tmp_path}/incomplete_batches"))
    }
    assert incomplete_paths == {
        file.file_path for file in files if len(file.payload) % 3073
    }


def test_contrast_stretch_scales_images_to_full_range(spark, data_dir):
    def min_max_scale(pixels: np.ndarray) -> np.ndarray:
        return (pixels - pixels.min()) / np.ptp(pixels) if np.ptp(pixels) else pixels

    images = {
        row.row_no: np.array(row.pixels)
        for row in records(datasets.binary_batch_load(spark, data_dir))
    }
    results = records(datasets.batch_contrast_stretch(spark, data_dir))
    assert sorted(row.row_no for row in results) == sorted(images)
    for row in results:
        channels = [
            min_max_scale(channel) for channel in images[row.row_no].reshape(3, -1)
        ]
        assert np.allclose(
            row.stretched, min_max_scale(images[row.row_no]), rtol=0, atol=1e-7
        )
        assert np.allclose(
            row.stretched_per_channel, np.concatenate(channels), rtol=0, atol=1e-7
        )
