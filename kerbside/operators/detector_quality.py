"""Evaluate a detector against ground-truth labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.boxes import Box, Edges, intersection_area, iou, iou_from_areas
from kerbside.operators.classification import image_set_name
from kerbside.operators.decoding import (
    CELLS_PER_IMAGE,
    DIRECT_MAX_IOU,
    DIRECT_MIN_SCORE,
    GRID_SIDE,
    direct_box,
    grid_box,
    grid_position,
    to_image_box,
    to_letterboxed_box,
)
from kerbside.operators.ordered import with_running_aggregates
from kerbside.operators.scoring import OBJECT_CLASSES
from kerbside.operators.suppression import suppress_pairwise, suppress_per_class
from kerbside.sources.lists import Anchors
from kerbside.workspace import materialize

RECALL_IOU_THRESHOLD = 0.5


def build_result_boxes(
    cells: DataFrame, images: DataFrame, anchors: Anchors, origin: int = 0
) -> DataFrame:
    """Return the boxes kept by per-class non-maximum suppression, with image columns, in `origin`-based pixels."""
    width, height = F.col("width"), F.col("height")
    pixel_edges = Edges(
        *(
            edge + origin
            for edge in to_image_box(Box.of()).scaled(width, height).edges()
        )
    )
    detections = suppress_per_class(cells, grid_box(anchors)).join(images, "image_id")
    return detections.select(
        *images.columns,
        "y_class",
        "cell",
        "score",
        *pixel_edges.clipped(origin, width, height).columns(),
    )


def build_direct_result_boxes(cells: DataFrame, images: DataFrame) -> DataFrame:
    """Build the anchor-free equivalent of `build_result_boxes`, in 0-based pixel coordinates."""
    width, height = F.col("width"), F.col("height")
    pixel_edges = Box.of().scaled(width, height).edges().clipped(0, width, height)
    detections = suppress_per_class(
        cells, direct_box(), DIRECT_MIN_SCORE, DIRECT_MAX_IOU
    ).join(images, "image_id")
    return detections.select(
        *images.columns, "y_class", "cell", "score", *pixel_edges.columns()
    )


def _box_geometry(box: Box) -> Column:
    """Precompute a box's corners and area for repeated comparisons."""
    return F.struct(*box.edges().columns(), box.area.alias("area"))


def proposals(cells: DataFrame, images: DataFrame, anchors: Anchors) -> DataFrame:
    """Collect each image's normalised `boxes` after pairwise suppression on objectness alone.

    Images with no remaining boxes are omitted.
    """
    class_agnostic = cells.withColumn("class_probs", F.array(F.lit(1.0)))
    detections = suppress_pairwise(class_agnostic, anchors).join(
        images.select("image_id", "width", "height"), "image_id"
    )
    boxes = detections.select(
        "image_id", _box_geometry(to_image_box(Box.of())).alias("box")
    )
    return boxes.groupBy("image_id").agg(F.collect_list("box").alias("boxes"))


def build_direct_proposals(cells: DataFrame, images: DataFrame) -> DataFrame:
    """Build anchor-free `proposals` from all boxes with objectness above `DIRECT_MIN_SCORE`, without suppression."""
    candidates = cells.filter(
        F.col("objectness").cast("double") > DIRECT_MIN_SCORE
    ).join(images, "image_id", "left_semi")
    boxes = candidates.select(
        "image_id",
        _box_geometry(direct_box()).withField("cell", F.col("cell")).alias("box"),
    )
    return boxes.groupBy("image_id").agg(F.collect_set("box").alias("boxes"))


def compute_best_ious(labels: DataFrame, image_proposals: DataFrame) -> DataFrame:
    """Compute each label's `best_iou`, the maximum IoU with its image's `proposals`, or 0 if none overlap.

    An image has at most one proposal per cell of the network.
    """
    label, box = F.col("label"), F.col("box")
    label_boxes = labels.select(
        "image_id", "box_no", _box_geometry(Box.of()).alias("label")
    )
    pairs = label_boxes.join(image_proposals, "image_id", "left").withColumn(
        "box", F.explode_outer("boxes")
    )
    intersection = F.when(
        box.isNotNull(), intersection_area(Edges.of(label), Edges.of(box))
    )
    best_iou = F.max(iou_from_areas(intersection, label["area"], box["area"]))
    return pairs.groupBy("image_id", "box_no").agg(best_iou.alias("best_iou"))


def compute_running_recall(
    image_proposals: DataFrame, images: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute cumulative recall, mean best IoU and proposals per image in `image_id` order."""
    image_proposals = materialize(image_proposals)
    best_iou = F.col("best_iou")
    metric_inputs = (
        images.select("image_id")
        .unionByName(
            image_proposals.select("image_id", F.size("boxes").alias("proposals")),
            allowMissingColumns=True,
        )
        .unionByName(
            compute_best_ious(labels, image_proposals).select("image_id", "best_iou"),
            allowMissingColumns=True,
        )
    )
    metrics = {
        "truths": F.count(best_iou),
        "correct": F.count_if(best_iou > RECALL_IOU_THRESHOLD),
        "overlap": F.sum(best_iou),
        "proposals": F.coalesce(F.sum("proposals"), F.lit(0)),
        "images": F.lit(1),
    }
    per_image = metric_inputs.groupBy("image_id").agg(
        *(metric.alias(f"own_{name}") for name, metric in metrics.items())
    )
    return with_running_aggregates(
        per_image, [], ["image_id"], {name: ("sum", f"own_{name}") for name in metrics}
    ).select(
        "image_id",
        "truths",
        "correct",
        (F.col("proposals") / F.col("images")).alias("proposals_per_image"),
        F.try_divide("overlap", "truths").alias("mean_iou"),
        F.try_divide("correct", "truths").alias("recall"),
    )


def _match_responsible_cells(
    cells: DataFrame, labels: DataFrame, anchors: Anchors
) -> DataFrame:
    """Match each valid label to the cell at its grid position with the highest shape IoU.

    The fields of the resulting `fit` struct are null if there is no such cell.
    """
    is_valid_box = (F.least("x", "y", "w", "h") > 0) & (F.greatest("x", "y") < 1)
    letterboxed = to_letterboxed_box(Box.of())
    ground_truth = labels.filter(
        is_valid_box & F.col("y_class").between(0, OBJECT_CLASSES - 1)
    ).select(
        "image_set",
        "image_id",
        "box_no",
        "y_class",
        F.struct(*letterboxed.columns()).alias("truth"),
        F.floor(GRID_SIDE * letterboxed.x).alias("col"),
        F.floor(GRID_SIDE * letterboxed.y).alias("row"),
    )
    col, row = grid_position()
    prediction = F.struct(
        *Box(*(value / GRID_SIDE for value in grid_box(anchors))).columns()
    )
    predictions = cells.withColumns({"col": col, "row": row, "guess": prediction})

    true_box = Box.of(F.col("truth"))
    predicted_box = Box.of(F.col("guess"))
    origin = {"x": F.lit(0.0), "y": F.lit(0.0)}
    fit = F.struct(
        iou(true_box._replace(**origin), predicted_box._replace(**origin)).alias(
            "shape"
        ),
        (-F.col("cell")).alias("rank"),
        F.when(F.col("cell").isNotNull(), iou(true_box, predicted_box)).alias("iou"),
        F.get("class_probs", "y_class").cast("double").alias("class"),
        F.col("objectness").cast("double").alias("obj"),
    )
    candidates = ground_truth.join(predictions, ["image_id", "col", "row"], "left")
    return candidates.groupBy("image_set", "image_id", "box_no").agg(
        F.max(fit).alias("fit")
    )


def compute_fit_statistics(
    cells: DataFrame, images: DataFrame, labels: DataFrame, anchors: Anchors
) -> DataFrame:
    """Compute fit metrics for the cells matched to labels and the mean objectness of all cells, per image set."""
    cells = cells.dropDuplicates(["image_id", "cell"])
    matched_iou, class_prob, objectness = (
        F.coalesce(f"fit.{name}", F.lit(0.0)) for name in ("iou", "class", "obj")
    )
    metrics = {
        "avg_iou": matched_iou,
        "recall": (matched_iou > RECALL_IOU_THRESHOLD).cast("double"),
        "avg_class": class_prob,
        "avg_obj": objectness,
    }
    fit_stats = (
        _match_responsible_cells(cells, labels, anchors)
        .groupBy(image_set_name())
        .agg(
            F.count("*").alias("truths"),
            *(F.avg(metric).alias(name) for name, metric in metrics.items()),
        )
    )
    per_image = cells.groupBy("image_id").agg(F.sum("objectness").alias("objectness"))
    objectness_stats = (
        images.join(per_image, "image_id", "left")
        .groupBy(image_set_name())
        .agg(
            (
                F.coalesce(F.sum("objectness"), F.lit(0.0))
                / (CELLS_PER_IMAGE * F.count("*"))
            ).alias("avg_any_obj")
        )
    )
    return fit_stats.join(objectness_stats, "image_set", "right").fillna({"truths": 0})
