"""Decode the detector's grid cells into bounding boxes and class scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.arrays import argmax, typed_literal, to_double_array
from kerbside.functions.boxes import Box
from kerbside.functions.numbers import int_divide
from kerbside.operators.joins import join_video_columns
from kerbside.sources.lists import Anchors

# The anchor-based network divides a 416 x 416 pixel input into 13 x 13 cells, with 5 anchors per cell.
NETWORK_SIDE = 416
GRID_SIDE = 13
ANCHORS_PER_CELL = 5
CELL_PIXELS = NETWORK_SIDE // GRID_SIDE
CELLS_PER_IMAGE = ANCHORS_PER_CELL * GRID_SIDE * GRID_SIDE

# The direct (anchor-free) network divides the stretched image into 7 x 7 cells, with 2 boxes per cell.
DIRECT_GRID_SIDE, DIRECT_BOXES_PER_CELL = 7, 2
# Its validation thresholds: the score a box must exceed, and the maximum IoU with a higher-scoring box.
DIRECT_MIN_SCORE, DIRECT_MAX_IOU = 0.001, 0.5


def _as_double(name: str) -> Column:
    return F.col(name).cast("double")


def grid_position() -> tuple[Column, Column]:
    """Return the grid column and row of an anchor cell."""
    cell = F.col("cell")
    return cell % GRID_SIDE, int_divide(cell, GRID_SIDE) % GRID_SIDE


def grid_box(anchors: Anchors) -> Box:
    """Decode an anchor cell's box in grid units of the network input."""
    anchor = F.get(
        typed_literal(anchors, "array<array<double>>"),
        int_divide(F.col("cell"), GRID_SIDE**2).cast("int"),
    )
    col, row = grid_position()
    return Box(
        col + _as_double("tx"),
        row + _as_double("ty"),
        F.exp(_as_double("tw")) * anchor[0],
        F.exp(_as_double("th")) * anchor[1],
    )


def _letterbox_size() -> tuple[Column, Column]:
    """Return the scaled size of a `width` x `height` image before letterbox padding is added."""
    longer_side = F.greatest("width", "height")
    return tuple(
        int_divide(F.col(side).cast("bigint") * NETWORK_SIDE, longer_side)
        for side in ("width", "height")
    )


def to_image_box(box: Box) -> Box:
    """Convert a box from grid units to normalised image coordinates, removing the letterbox padding."""
    scaled_width, scaled_height = _letterbox_size()
    return Box(
        F.try_divide(
            box.x * CELL_PIXELS - (NETWORK_SIDE - scaled_width) / 2, scaled_width
        ),
        F.try_divide(
            box.y * CELL_PIXELS - (NETWORK_SIDE - scaled_height) / 2, scaled_height
        ),
        F.try_divide(box.w * CELL_PIXELS, scaled_width),
        F.try_divide(box.h * CELL_PIXELS, scaled_height),
    )


def to_letterboxed_box(box: Box) -> Box:
    """Convert a box normalised to the original image into one normalised to the letterboxed network input."""
    scaled_width, scaled_height = _letterbox_size()
    return Box(
        (box.x * scaled_width + (NETWORK_SIDE - scaled_width) / 2) / NETWORK_SIDE,
        (box.y * scaled_height + (NETWORK_SIDE - scaled_height) / 2) / NETWORK_SIDE,
        box.w * scaled_width / NETWORK_SIDE,
        box.h * scaled_height / NETWORK_SIDE,
    )


def max_class_score() -> Column:
    """Return a cell's objectness times its highest class probability."""
    return _as_double("objectness") * F.array_max("class_probs").cast("double")


def average_with_mirror(original: DataFrame, mirrored: DataFrame) -> DataFrame:
    """Average each image's cell predictions over the original and horizontally flipped passes.

    A cell present in only one pass keeps its values, but its objectness is halved.
    """
    offsets = ("tx", "ty", "tw", "th")

    def pack_predictions(
        cells: DataFrame, struct_name: str, **overrides: Column
    ) -> DataFrame:
        double_cols = {name: _as_double(name) for name in (*offsets, "objectness")} | {
            "class_probs": to_double_array("class_probs")
        }
        deduplicated = (
            cells.select("image_id", "cell", *double_cols)
            .distinct()
            .withColumns(double_cols)
            .withColumns(overrides)
        )
        return deduplicated.select(
            "image_id", "cell", F.struct(*double_cols).alias(struct_name)
        )

    col, _ = grid_position()
    unflipped = pack_predictions(
        mirrored,
        "b",
        cell=(F.col("cell") + GRID_SIDE - 1 - 2 * col),
        tx=1 - F.col("tx"),
    )
    a, b = F.col("a"), F.col("b")
    mean_probs = F.zip_with(
        a["class_probs"], b["class_probs"], lambda prob_a, prob_b: (prob_a + prob_b) / 2
    )
    return (
        pack_predictions(original, "a")
        .join(unflipped, ["image_id", "cell"], "full")
        .select(
            "image_id",
            "cell",
            *(
                F.coalesce((a[name] + b[name]) / 2, a[name], b[name]).alias(name)
                for name in offsets
            ),
            (
                sum(F.coalesce(side["objectness"], F.lit(0.0)) for side in (a, b)) / 2
            ).alias("objectness"),
            F.coalesce(mean_probs, a["class_probs"], b["class_probs"]).alias(
                "class_probs"
            ),
        )
    )


def decode_frame_cells(
    cells: DataFrame, videos: DataFrame, anchors: Anchors
) -> DataFrame:
    """Decode each cell of a known video into a normalised box with its highest-scoring class."""
    return join_video_columns(cells, videos, "width", "height").select(
        "video_id",
        "frame",
        "cell",
        *to_image_box(grid_box(anchors)).columns(),
        argmax(F.col("class_probs")).alias("y_class"),
        max_class_score().alias("score"),
        "width",
        "height",
    )


def explode_class_scores(cells: DataFrame, threshold: float) -> DataFrame:
    """Return one row per cell and `y_class` whose `score` (objectness times class probability) exceeds `threshold`."""
    candidates = cells.filter(_as_double("objectness") > threshold)
    per_class = candidates.select(
        "*", F.posexplode("class_probs").alias("y_class", "probability")
    )
    scored = per_class.withColumn(
        "score", _as_double("objectness") * _as_double("probability")
    )
    return scored.filter(F.col("score") > threshold).drop("class_probs", "probability")


def direct_box() -> Box:
    """Decode an anchor-free detector cell's box in normalised image coordinates."""
    grid_index = int_divide(F.col("cell"), DIRECT_BOXES_PER_CELL)
    return Box(
        (grid_index % DIRECT_GRID_SIDE + _as_double("tx")) / DIRECT_GRID_SIDE,
        (int_divide(grid_index, DIRECT_GRID_SIDE) + _as_double("ty"))
        / DIRECT_GRID_SIDE,
        _as_double("tw") * _as_double("tw"),
        _as_double("th") * _as_double("th"),
    )


def decode_direct_cells(
    cells: DataFrame, images: DataFrame, threshold: float = DIRECT_MIN_SCORE
) -> DataFrame:
    """Decode the anchor-free detector's cells into pixel boxes, one row per class scoring above `threshold`."""
    scored = explode_class_scores(
        cells.join(images.select("image_id", "width", "height"), "image_id"), threshold
    )
    pixel_box = direct_box().scaled(F.col("width"), F.col("height"))
    return scored.select(
        "image_id", "cell", "y_class", "score", *pixel_box.columns()
    ).distinct()
