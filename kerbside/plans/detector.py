"""Jobs that validate the detector on the image sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.arrays import typed_literal
from kerbside.functions.boxes import CORNERS, Edges
from kerbside.functions.paths import LABEL_PATH, file_stem, parse_image_id
from kerbside.operators import detector_quality, suppression
from kerbside.operators.decoding import (
    average_with_mirror,
    decode_direct_cells,
    grid_box,
)
from kerbside.operators.ordered import number_rows
from kerbside.sources.annotations import (
    label_boxes,
    prefilter_files,
    find_images_without_file,
)
from kerbside.sources.lists import (
    parse_anchors,
    parse_numbers,
    read_anchors,
    read_list,
    read_lists,
)
from kerbside.sources.sinks import add_empty_partitions, write_sorted_lines, write_table
from kerbside.sources.tables import read_images, read_table
from kerbside.workspace import materialize, resolve_output_folder


def _read_cells(spark: SparkSession, data_dir: str, model: str = "anchor") -> DataFrame:
    return read_table(spark, data_dir, "image_cells").filter(
        F.col("model_name") == model
    )


def nms_per_class(
    spark: SparkSession,
    data_dir: str,
    min_score: float = suppression.PER_CLASS_MIN_SCORE,
    max_iou: float = suppression.PER_CLASS_MAX_IOU,
) -> DataFrame:
    """Apply non-maximum suppression (NMS) per image and class, keeping each object's highest-scoring box."""
    box = grid_box(read_anchors(spark, data_dir))
    detections = suppression.suppress_per_class(
        _read_cells(spark, data_dir), box, min_score, max_iou
    )
    return detections.select("image_id", "y_class", "cell", "score")


def nms_pairwise(
    spark: SparkSession,
    data_dir: str,
    min_score: float = suppression.PAIRWISE_MIN_SCORE,
    max_iou: float = suppression.PAIRWISE_MAX_IOU,
) -> DataFrame:
    """Apply pairwise NMS without sorting, suppressing the lower score for each class in each overlapping pair."""
    detections = suppression.suppress_pairwise(
        _read_cells(spark, data_dir), read_anchors(spark, data_dir), min_score, max_iou
    )
    return detections.select("image_id", "y_class", "cell", "score")


def direct_grid_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the anchor-free detector's grid into pixel boxes with class scores."""
    return decode_direct_cells(
        _read_cells(spark, data_dir, "direct"), read_table(spark, data_dir, "images")
    )


def detector_results_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the post-NMS detections as JSON Lines for evaluation."""
    anchors, categories = read_lists(spark, data_dir, "anchors", "categories")
    images = read_table(spark, data_dir, "images")
    edges = Edges.of()
    results = materialize(
        detector_quality.build_result_boxes(
            _read_cells(spark, data_dir), images, parse_anchors(anchors)
        ).select(
            "image_id",
            "y_class",
            "cell",
            parse_image_id(F.col("image_path")).alias("image_no"),
            F.get(
                typed_literal(parse_numbers(categories), "array<int>"), "y_class"
            ).alias("category_id"),
            F.array(edges.left, edges.top, edges.box().w, edges.box().h).alias("bbox"),
            "score",
        )
    )
    json_records = results.select(
        F.col("image_no").alias("image_id"), "category_id", "bbox", "score"
    )
    json_records.write.mode("overwrite").json(
        f"{resolve_output_folder(spark, output_dir)}/results_json"
    )
    return results


def _write_by_class(boxes: DataFrame, class_names: list[str], folder: str) -> DataFrame:
    """Write `stem score x_min y_min x_max y_max` lines per class, including empty partitions, and return the rows."""
    class_name = F.get(typed_literal(class_names, "array<string>"), "y_class").alias(
        "class_name"
    )
    stem = file_stem(F.col("image_path")).alias("stem")
    results = materialize(
        boxes.select("image_id", "y_class", "cell", class_name, stem, "score", *CORNERS)
    )
    line = F.format_string("%s %f %f %f %f %f", "stem", "score", *CORNERS)
    write_sorted_lines(
        results, line, folder, order=["image_id", "cell"], per=["class_name"]
    )
    add_empty_partitions(boxes.sparkSession, folder, "class_name", class_names)
    return results


def detector_results_by_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write detections to one result file per class, in 1-based pixel coordinates."""
    anchors, class_names = read_lists(spark, data_dir, "anchors", "objects")
    images = read_table(spark, data_dir, "images")
    boxes = detector_quality.build_result_boxes(
        _read_cells(spark, data_dir), images, parse_anchors(anchors), origin=1
    )
    return _write_by_class(
        boxes,
        class_names,
        f"{resolve_output_folder(spark, output_dir)}/results_by_class",
    )


def detector_results_mirrored(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mirror_model: str = "anchor",
) -> DataFrame:
    """Average the detector's output for each image and its horizontal flip, and write one result file per class.

    Cells for the flipped images come from `mirror_model`; by default the unflipped cells are reused.
    """
    anchors, class_names = read_lists(spark, data_dir, "anchors", "objects")
    cells = average_with_mirror(
        _read_cells(spark, data_dir), _read_cells(spark, data_dir, mirror_model)
    )
    images = read_table(spark, data_dir, "images")
    boxes = detector_quality.build_result_boxes(
        cells, images, parse_anchors(anchors), origin=1
    )
    return _write_by_class(
        boxes,
        class_names,
        f"{resolve_output_folder(spark, output_dir)}/mirrored_results_by_class",
    )


def direct_results_by_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the anchor-free detector's post-NMS detections to one file per class, in 0-based pixel coordinates."""
    images = read_table(spark, data_dir, "images")
    class_names = read_list(spark, data_dir, "objects")
    boxes = detector_quality.build_direct_result_boxes(
        _read_cells(spark, data_dir, "direct"), images
    )
    return _write_by_class(
        boxes,
        class_names,
        f"{resolve_output_folder(spark, output_dir)}/direct_results_by_class",
    )


def detector_results_numbered(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all detections as one list, identifying images by list position and classes by 1-based index."""
    image_sizes = read_images(spark, data_dir, "boxes").select(
        "image_id", "width", "height"
    )
    images = number_rows(image_sizes, [], ["image_id"], "list_no")
    boxes = detector_quality.build_result_boxes(
        _read_cells(spark, data_dir), images, read_anchors(spark, data_dir)
    )
    results = materialize(
        boxes.select(
            "list_no",
            (F.col("y_class") + 1).alias("class_no"),
            "cell",
            "score",
            *CORNERS,
        )
    )
    line = F.format_string(
        "%d %d %f %f %f %f %f", "list_no", "class_no", "score", *CORNERS
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/results_numbered"
    write_sorted_lines(results, line, folder, order=["list_no", "cell", "class_no"])
    return results


def _evaluate_recall(
    proposals: DataFrame, images: DataFrame, raw_files: DataFrame, folder: str
) -> DataFrame:
    label_files = materialize(prefilter_files(images, raw_files, LABEL_PATH))
    write_table(
        find_images_without_file(images, label_files, LABEL_PATH),
        f"{folder}/images_without_labels",
    )
    return detector_quality.compute_running_recall(
        proposals, images, label_boxes(images, label_files)
    )


def detector_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute running recall, mean best IoU and proposals per image, and report images without label files."""
    images = read_images(spark, data_dir, "boxes")
    raw_files = read_table(spark, data_dir, "raw_files")
    proposals = detector_quality.proposals(
        _read_cells(spark, data_dir), images, read_anchors(spark, data_dir)
    )
    return _evaluate_recall(
        proposals, images, raw_files, resolve_output_folder(spark, output_dir)
    )


def direct_detector_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute running recall, mean best IoU and proposals per image for the anchor-free detector."""
    images = read_images(spark, data_dir, "boxes")
    raw_files = read_table(spark, data_dir, "raw_files")
    proposals = detector_quality.build_direct_proposals(
        _read_cells(spark, data_dir, "direct"), images
    )
    return _evaluate_recall(
        proposals, images, raw_files, resolve_output_folder(spark, output_dir)
    )


def detector_fit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fit statistics per image set, comparing ground-truth boxes with their assigned grid cells."""
    images = read_images(spark, data_dir, "boxes")
    labels = label_boxes(images, read_table(spark, data_dir, "raw_files"))
    return detector_quality.compute_fit_statistics(
        _read_cells(spark, data_dir), images, labels, read_anchors(spark, data_dir)
    )
