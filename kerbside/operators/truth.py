"""Ground truth for detector training: label conversion, augmentation, capping, grid assignment and encoding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import draws, paths
from kerbside.functions.arrays import typed_literal
from kerbside.functions.boxes import (
    Box,
    Edges,
    box_distance,
    clamp,
    decode_box,
    encode_box,
)
from kerbside.operators.decoding import DIRECT_GRID_SIDE, GRID_SIDE
from kerbside.sources.annotations import XML_CORNERS, with_readable_file
from kerbside.sources.lists import Anchors

LABEL_KEY = ["image_id", "box_no"]

# Minimum normalised side length of a valid label (in a list and on the grid), maximum number of training
# labels per image, and the sentinel value for a label with no position.
MIN_LIST_SIDE, MIN_GRID_SIDE = 0.001, 0.005
MAX_LABELS = 30
MISSING_POSITION_SENTINEL = 999999.0

# Maximum offset of each edge in a random crop, as a fraction of the image width or height.
CROP_JITTER = 0.2


def _is_position_missing() -> Column:
    return (F.col("x") == 0) & (F.col("y") == 0)


def _has_min_size(min_side: float) -> Column:
    return F.least("w", "h") >= min_side


def annotations_to_labels(
    annotations: DataFrame, class_names: Sequence[str]
) -> DataFrame:
    """Convert valid annotations to `labels` (normalised boxes in file order), skipping unknown or difficult objects."""
    class_array = typed_literal(list(class_names), "array<string>")
    width, height = F.col("width"), F.col("height")

    def build_label(obj: Column, index: Column) -> Column:
        pixel_box = Edges(*(obj[tag] for tag in XML_CORNERS)).box()
        # Annotation pixel coordinates are 1-based.
        box = Box(
            (pixel_box.x - 1) / width,
            (pixel_box.y - 1) / height,
            pixel_box.w / width,
            pixel_box.h / height,
        )
        y_class = (F.array_position(class_array, obj["name"]) - 1).cast("int")
        return F.struct(
            (index + 1).alias("box_no"), y_class.alias("y_class"), *box.columns()
        )

    valid_objects = F.filter(
        "objects",
        lambda obj: (obj["difficult"] != 1)
        & F.array_contains(class_array, obj["name"]),
    )
    valid_annotations = annotations.filter(F.col("fault").isNull())
    return valid_annotations.select(
        "image_id", "file_path", F.transform(valid_objects, build_label).alias("labels")
    )


def label_files(labelled: DataFrame) -> DataFrame:
    """Build the label file path and text for each `annotations_to_labels` row. The text is empty if it has no labels."""

    def format_line(label: Column) -> Column:
        return F.concat(
            F.lower(F.concat_ws(" ", label["y_class"], *Box.of(label))), F.lit("\n")
        )

    return labelled.select(
        paths.derive_path(F.col("file_path"), paths.ANNOTATION_LABEL_PATH).alias(
            "file_path"
        ),
        F.array_join(F.transform("labels", format_line), "").alias("text"),
    ).dropDuplicates(["file_path"])


def relabel_by_first_name(
    images: DataFrame, raw_files: DataFrame, folder: str = "/sets/labelled"
) -> DataFrame:
    """Build a new path for each annotated image from its annotation's first `<name>` tag. Tolerates malformed XML."""
    annotated = with_readable_file(
        images.select("image_path").distinct(), raw_files, paths.ANNOTATION_PATH
    )
    label_text = F.regexp_extract("body", r"<name>((?:[^<\r\n]++|\r(?!\n))*+)", 1)
    stem = paths.strip_extension(paths.file_name(F.col("image_path")))
    new_path = F.concat(
        F.lit(f"{folder}/"), stem, F.lit("."), "label_text", F.lit(".JPEG")
    )
    return annotated.select("image_path", label_text.alias("label_text")).withColumn(
        "new_path", new_path
    )


def augment_labels(
    labels: DataFrame, jitter: float = CROP_JITTER, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Apply a per-image random crop and horizontal flip to the labels. `kept` is false for undersized boxes."""
    dimensions = {
        "crop_left": "width",
        "crop_right": "width",
        "crop_top": "height",
        "crop_bottom": "height",
    }

    def sample_margin(name: str) -> Column:
        max_offset = F.floor(jitter * F.col(dimensions[name]))
        return (
            draws.random_int(2 * max_offset + 1, seed, name, "image_id") - max_offset
        ).cast("int")

    def rescale_to_crop(edge: Column, start_margin: str, end_margin: str) -> Column:
        size = F.col(dimensions[start_margin])
        return (edge * size - F.col(start_margin)) / (
            size - F.col(start_margin) - F.col(end_margin)
        )

    crop_params = {name: sample_margin(name) for name in dimensions} | {
        "flipped": draws.random_int(F.lit(2), seed, "flip", "image_id") == 1
    }
    edges = Box.of().edges()
    left, right = (
        rescale_to_crop(edge, "crop_left", "crop_right")
        for edge in (edges.left, edges.right)
    )
    top, bottom = (
        rescale_to_crop(edge, "crop_top", "crop_bottom")
        for edge in (edges.top, edges.bottom)
    )
    left, right = (
        F.when(F.col("flipped"), 1 - opposite).otherwise(edge)
        for edge, opposite in ((left, right), (right, left))
    )
    clamped_box = Edges(
        *(clamp(edge, 0.0, 1.0) for edge in (left, top, right, bottom))
    ).box()
    output_box = Box(
        *(
            F.when(_is_position_missing(), MISSING_POSITION_SENTINEL).otherwise(value)
            for value in clamped_box
        )
    )
    augmented = labels.withColumns(crop_params).select(
        *LABEL_KEY, "y_class", *crop_params, *output_box.columns()
    )
    return augmented.withColumn("kept", _has_min_size(MIN_LIST_SIDE))


def cap_labels(
    labels: DataFrame, max_labels: int = MAX_LABELS, seed: int = draws.DEFAULT_SEED
) -> DataFrame:
    """Randomly order each image's labels and mark the first `max_labels` as `kept`, unless they are undersized."""
    random_order_window = Window.partitionBy("image_id").orderBy(
        draws.ticket(seed, "slot", *LABEL_KEY), "box_no"
    )
    ranked = labels.select(
        *LABEL_KEY,
        "y_class",
        *Box._fields,
        (F.row_number().over(random_order_window) - 1).alias("slot"),
    )
    return ranked.withColumn(
        "kept", (F.col("slot") < max_labels) & _has_min_size(MIN_LIST_SIDE)
    )


def assign_to_grid(labels: DataFrame, grid_side: int = DIRECT_GRID_SIDE) -> DataFrame:
    """Return the first valid label per grid cell, with its offset in the cell and the number of labels it displaces."""
    x, y = F.col("x"), F.col("y")
    in_bounds = (F.least(x, y) >= 0) & (F.greatest(x, y) < 1) & ~_is_position_missing()
    with_cells = labels.filter(in_bounds & _has_min_size(MIN_GRID_SIDE)).withColumns(
        {
            "grid_row": F.floor(grid_side * y).cast("int"),
            "grid_col": F.floor(grid_side * x).cast("int"),
        }
    )
    with_offsets = with_cells.withColumns(
        {
            "x_offset": grid_side * x - F.col("grid_col"),
            "y_offset": grid_side * y - F.col("grid_row"),
        }
    )
    first_label_aggs = (
        F.min_by(name, "box_no").alias(name)
        for name in ("box_no", "y_class", "x_offset", "y_offset", "w", "h")
    )
    return with_offsets.groupBy("image_id", "grid_row", "grid_col").agg(
        *first_label_aggs, (F.count("*") - 1).alias("displaced")
    )


def _anchor_box(size: Column) -> Box:
    """Return an anchor box of the given size (in grid cells), centred on the cell at `grid_col`, `grid_row`."""
    return Box(
        *(
            value / GRID_SIDE
            for value in (
                F.col("grid_col") + 0.5,
                F.col("grid_row") + 0.5,
                size[0],
                size[1],
            )
        )
    )


def encode_labels(labels: DataFrame, anchors: Anchors) -> DataFrame:
    """Encode each label of positive size relative to the nearest anchor in its grid cell; ties go to the lowest index."""
    box = Box.of()
    anchor_sizes = typed_literal(anchors, "array<array<double>>")
    anchor_distances = F.transform(
        anchor_sizes,
        lambda size, index: F.struct(
            box_distance(box, _anchor_box(size)).alias("distance"),
            index.alias("anchor"),
        ),
    )
    cell_columns = {
        "grid_row": F.floor(GRID_SIDE * box.y),
        "grid_col": F.floor(GRID_SIDE * box.x),
    }
    matched = (
        labels.filter(F.least("w", "h") > 0)
        .withColumns(cell_columns)
        .withColumn("nearest", F.array_min(anchor_distances))
    )
    encoded_box = encode_box(box, _anchor_box(F.get(anchor_sizes, "nearest.anchor")))
    return matched.select(
        *LABEL_KEY,
        *cell_columns,
        "nearest.anchor",
        "nearest.distance",
        *encoded_box.columns("enc_"),
    )


def decode_labels(encoded_labels: DataFrame, anchors: Anchors) -> DataFrame:
    """Invert `encode_labels`: add the box decoded from each row's encoded values, anchor and grid cell."""
    anchor = _anchor_box(
        F.get(typed_literal(anchors, "array<array<double>>"), "anchor")
    )
    return encoded_labels.select(
        "*",
        *decode_box(
            Box(*(F.col(f"enc_{name}") for name in Box._fields)), anchor
        ).columns(),
    )
