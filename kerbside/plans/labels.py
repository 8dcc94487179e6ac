"""Jobs that convert annotations into ground-truth training labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.boxes import Box
from kerbside.functions.draws import DEFAULT_SEED
from kerbside.functions.paths import LABEL_PATH, MASK_PATH
from kerbside.operators import masks, truth
from kerbside.operators.decoding import DIRECT_GRID_SIDE
from kerbside.sources import annotations
from kerbside.sources.lists import read_anchors, read_list
from kerbside.sources.named_files import is_safe_path, write_named_files
from kerbside.sources.sinks import write_lines, write_table
from kerbside.sources.tables import read_images, read_table
from kerbside.workspace import materialize, resolve_output_folder


def _read_images_and_files(
    spark: SparkSession, data_dir: str, task: str
) -> tuple[DataFrame, DataFrame]:
    return read_images(spark, data_dir, task), read_table(spark, data_dir, "raw_files")


def _read_label_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotations.label_boxes(*_read_images_and_files(spark, data_dir, "boxes"))


def xml_to_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert XML annotations to label files of normalized boxes, and quarantine invalid annotations."""
    folder = resolve_output_folder(spark, output_dir)
    parsed = materialize(
        annotations.parse_xml_annotations(
            *_read_images_and_files(spark, data_dir, "xml")
        )
    )
    labelled = truth.annotations_to_labels(
        parsed, read_list(spark, data_dir, "objects")
    )
    has_safe_path = is_safe_path(F.col("file_path"))
    quarantine_reasons = parsed.select(
        "image_id",
        "file_path",
        F.coalesce("fault", F.when(~has_safe_path, "unsafe_path")).alias("reason"),
    )
    write_table(
        quarantine_reasons.dropna(subset="reason"), f"{folder}/quarantine/annotations"
    )
    write_named_files(
        truth.label_files(labelled.filter(has_safe_path)), f"{folder}/label_files"
    )
    return labelled.select("image_id", F.inline("labels"))


def first_name_relabel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a classification path list, embedding each annotation's first `<name>` value in the file name."""
    relabelled = materialize(
        truth.relabel_by_first_name(*_read_images_and_files(spark, data_dir, "xml"))
    )
    write_lines(
        relabelled,
        F.col("new_path"),
        f"{resolve_output_folder(spark, output_dir)}/relabelled_paths",
    )
    return relabelled


def label_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the ground-truth boxes from each image's label file, and report images without a label file."""
    images, raw_files = _read_images_and_files(spark, data_dir, "boxes")
    images_without_labels = annotations.find_images_without_file(
        images, raw_files, LABEL_PATH
    )
    write_table(
        images_without_labels,
        f"{resolve_output_folder(spark, output_dir)}/images_without_labels",
    )
    edges = Box.of().edges()._asdict()
    edge_columns = (
        edges[side].alias(f"box_{side}") for side in ("left", "right", "top", "bottom")
    )
    boxes = annotations.label_boxes(images, raw_files)
    return boxes.select(
        *truth.LABEL_KEY, "label_path", "y_class", *Box._fields, *edge_columns
    )


def augmented_labels(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    jitter: float = truth.CROP_JITTER,
) -> DataFrame:
    """Sample a random crop and flip per image, and transform its label boxes to match."""
    return truth.augment_labels(_read_label_boxes(spark, data_dir), jitter, seed)


def capped_truth(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    slots: int = truth.MAX_LABELS,
) -> DataFrame:
    """Shuffle each image's label boxes and flag valid ones among the first `slots` (default 30) as ground truth."""
    return truth.cap_labels(_read_label_boxes(spark, data_dir), slots, seed)


def grid_truth(
    spark: SparkSession, data_dir: str, side: int = DIRECT_GRID_SIDE
) -> DataFrame:
    """Assign label boxes to grid cells (7x7 by default), keeping at most one box per cell."""
    return truth.assign_to_grid(_read_label_boxes(spark, data_dir), side)


def anchor_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each label box relative to its nearest anchor box.

    `truth.decode_labels` inverts `truth.encode_labels`, but needs the grid cell columns that this job drops.
    """
    return truth.encode_labels(
        _read_label_boxes(spark, data_dir), read_anchors(spark, data_dir)
    ).drop("grid_row", "grid_col")


def mask_areas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-class and background areas from run-length encoded masks, and report images without a mask."""
    images, raw_files = _read_images_and_files(spark, data_dir, "masks")
    images_without_masks = annotations.find_images_without_file(
        images, raw_files, MASK_PATH
    )
    write_table(
        images_without_masks,
        f"{resolve_output_folder(spark, output_dir)}/images_without_masks",
    )
    return masks.compute_class_areas(annotations.parse_mask_lines(images, raw_files))


def exclusive_mask_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each masked pixel to its lowest class ID, and compute the visible and hidden area per class."""
    return masks.compute_exclusive_areas(
        annotations.parse_mask_lines(*_read_images_and_files(spark, data_dir, "masks"))
    )


def tag_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each image's tags as a multi-hot vector, using the fallback folder if the tag file is unavailable."""
    return annotations.encode_image_tags(
        *_read_images_and_files(spark, data_dir, "tags")
    )
