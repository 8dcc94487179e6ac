"""Non-maximum suppression (NMS): keep one box per object when several grid cells detect it.

Each image's cells are aggregated with `collect_set`. This deduplicates rows before the shuffle and bounds
each group at the network's 845 cells.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.boxes import CORNERS, Box, Edges, intersection_area
from kerbside.operators.decoding import explode_class_scores, grid_box
from kerbside.sources.lists import Anchors

# Thresholds per NMS variant: the score that a class must exceed, and the maximum IoU between retained boxes.
PER_CLASS_MIN_SCORE = 0.005
PER_CLASS_MAX_IOU = 0.45
PAIRWISE_MIN_SCORE, PAIRWISE_MAX_IOU = 0.001, 0.4


def nms_candidate(*extra_columns: str) -> Column:
    """Pack the row's `cell`, `score` and box into a struct for `greedy_nms` that sorts by descending score."""
    box = Box.of()
    sort_keys = [(-F.col("score")).alias("rank"), "cell"]
    return F.struct(
        *sort_keys,
        "score",
        *box.edges().columns(),
        box.area.alias("area"),
        *extra_columns
    )


def greedy_nms(candidates: Column, max_iou: float) -> Column:
    """Select candidates by descending score, skipping any whose IoU with a selected box exceeds `max_iou`."""

    def append_unless_suppressed(acc: Column, box: Column) -> Column:
        def exceeds_max_iou(other: Column) -> Column:
            inter_area = intersection_area(Edges.of(box), Edges.of(other))
            return (inter_area > 0) & (
                F.try_divide(inter_area, box["area"] + other["area"] - inter_area)
                > max_iou
            )

        return F.when(F.exists(acc, exceeds_max_iou), acc).otherwise(
            F.concat(acc, F.array(box))
        )

    return F.aggregate(
        F.sort_array(candidates), F.slice(candidates, 1, 0), append_unless_suppressed
    )


def suppress_per_class(
    cells: DataFrame,
    box: Box,
    min_score: float = PER_CLASS_MIN_SCORE,
    max_iou: float = PER_CLASS_MAX_IOU,
) -> DataFrame:
    """Apply greedy NMS per image and class, and return the retained cells with their decoded `box`."""
    scored = explode_class_scores(cells.select("*", *box.columns()), min_score)
    groups = scored.groupBy("image_id", "y_class").agg(
        F.collect_set(nms_candidate(*Box._fields)).alias("candidates")
    )
    retained = groups.select(
        "image_id", "y_class", F.inline(greedy_nms(F.col("candidates"), max_iou))
    )
    return retained.select("image_id", "y_class", "cell", "score", *Box._fields)


def suppress_objects(
    cells: DataFrame, box: Box, min_score: float, max_iou: float
) -> DataFrame:
    """Apply class-agnostic greedy NMS per image, ranking cells by objectness."""
    scored = cells.select(
        "*", *box.columns(), F.col("objectness").cast("double").alias("score")
    )
    candidates = F.collect_set(nms_candidate(*Box._fields, "class_probs")).alias(
        "candidates"
    )
    images = (
        scored.filter(F.col("score") > min_score).groupBy("image_id").agg(candidates)
    )
    retained = images.select(
        "image_id", F.inline(greedy_nms(F.col("candidates"), max_iou))
    )
    return retained.select("image_id", "cell", "score", *Box._fields, "class_probs")


def _suppress_pairs_in_place(
    corners: np.ndarray, areas: np.ndarray, scores: np.ndarray, max_iou: float
) -> None:
    """Iterate over one image's overlapping cell pairs in order, zeroing the lower score for each class."""
    sides = np.minimum(corners[:, None, 2:], corners[:, 2:]) - np.maximum(
        corners[:, None, :2], corners[:, :2]
    )
    inter_area = sides.clip(min=0).prod(axis=2)
    iou = np.divide(
        inter_area,
        areas[:, None] + areas - inter_area,
        out=inter_area,
        where=inter_area > 0,
    )
    overlapping_pairs = (
        pair for pair in np.argwhere(iou > max_iou).tolist() if pair[0] < pair[1]
    )
    for cell, cell_pairs in itertools.groupby(
        overlapping_pairs, key=lambda pair: pair[0]
    ):
        if scores[cell].any():
            for _, other in cell_pairs:
                is_lower = scores[cell] < scores[other]
                scores[other] *= is_lower
                scores[cell] *= ~is_lower


def suppress_pairwise(
    cells: DataFrame,
    anchors: Anchors,
    min_score: float = PAIRWISE_MIN_SCORE,
    max_iou: float = PAIRWISE_MAX_IOU,
) -> DataFrame:
    """Apply pairwise NMS without sorting by score, and return the retained class scores with boxes in grid units.

    Cells are processed in index order, and a cell whose scores are all suppressed is skipped. This makes the
    classes interdependent, so all cells and classes of an image are processed together as one small matrix.
    """

    def suppress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_cells = batch["cells"].flatten()
            corners = np.column_stack([flat_cells.field(name) for name in CORNERS])
            areas = flat_cells.field("area").to_numpy()
            probabilities = (
                flat_cells.field("class_probs")
                .flatten()
                .to_numpy()
                .reshape(len(flat_cells), -1)
            )
            scores = (
                probabilities.astype(np.float64)
                * flat_cells.field("objectness").to_numpy()[:, None]
            )
            scores[scores <= min_score] = 0
            end_offsets = np.cumsum(batch["cells"].value_lengths()).tolist()
            for start, stop in itertools.pairwise([0, *end_offsets]):
                _suppress_pairs_in_place(
                    corners[start:stop], areas[start:stop], scores[start:stop], max_iou
                )
            cell_indices, class_indices = np.nonzero(scores)
            yield pa.record_batch(
                {
                    "image_id": batch["image_id"].take(
                        np.searchsorted(end_offsets, cell_indices, side="right")
                    ),
                    "y_class": class_indices.astype(np.int32),
                    "cell": flat_cells.field("cell").take(cell_indices),
                    "score": scores[cell_indices, class_indices],
                    **{
                        name: flat_cells.field(name).take(cell_indices)
                        for name in "xywh"
                    },
                }
            )

    box = Box.of()
    cell = F.struct(
        "cell",
        "objectness",
        "class_probs",
        *Box._fields,
        *box.edges().columns(),
        box.area.alias("area")
    )
    decoded = cells.filter(F.col("objectness").cast("double") > min_score).select(
        "*", *grid_box(anchors).columns()
    )
    images = decoded.groupBy("image_id").agg(
        F.sort_array(F.collect_set(cell)).alias("cells")
    )
    schema = "image_id bigint, y_class int, cell int, score double, x double, y double, w double, h double"
    return images.mapInArrow(suppress_batches, schema)
