"""Motion, foreground and colour measurements for boxes on stored stills.

Spark joins each still to the boxes in its frame. Pixels are kept as a single binary value and sliced as arrays
within the task, since one row per pixel would be thousands of times larger.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.operators.cars import get_car_points
from kerbside.operators.ordered import FRAME
from kerbside.workspace import materialize, ensure_min_partitions

MAX_BROADCAST_BOXES = 1_000_000

# A box counts as moving if more than this fraction of its central region shows motion.
MOVING_RATIO = 0.18
# Squared RGB distance thresholds: for separating foreground from background, and for treating two colours as equal.
FOREGROUND_DISTANCE = 700
SAME_COLOUR_DISTANCE = 650
# Colour estimation needs over COLOUR_PIXELS pixels exclusive to the car and at least MIN_PAINT_PIXELS non-road pixels.
COLOUR_PIXELS, MIN_PAINT_PIXELS = 2000, 400


def _semi_join_stills(df: DataFrame, stills: DataFrame) -> DataFrame:
    return df.join(stills.select(*FRAME), FRAME, "left_semi")


def _measure_stills(
    boxes: DataFrame,
    stills: DataFrame,
    measure_fn: Callable[[dict], Iterable[tuple]],
    ddl: str,
) -> DataFrame:
    """Apply `measure_fn` to each still, with the list of its `boxes` attached, and return the resulting rows."""
    schema = StructType.fromDDL(f"video_id bigint, frame bigint, {ddl}")
    arrow_schema = to_arrow_schema(schema)

    def measure_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (still["video_id"], still["frame"], *row)
                for still in batch.to_pylist()
                for row in measure_fn(still)
            ]
            if rows:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=arrow_schema
                )

    box = F.struct(*(name for name in boxes.columns if name not in FRAME))
    boxes_by_frame = materialize(
        boxes.groupBy(*FRAME).agg(F.collect_set(box).alias("boxes"))
    )
    # Broadcast the boxes if there are few. Otherwise shuffle both sides: stills compress too well to trust size estimates.
    can_broadcast = (
        boxes_by_frame.agg(F.sum(F.size("boxes"))).first()[0] or 0
    ) <= MAX_BROADCAST_BOXES
    joined_df = (
        ensure_min_partitions(stills).join(F.broadcast(boxes_by_frame), FRAME)
        if can_broadcast
        else stills.join(boxes_by_frame.hint("merge"), FRAME)
    )
    return joined_df.mapInArrow(measure_partition, schema)


def _decode_plane(still: dict, name: str) -> np.ndarray:
    return np.frombuffer(still[name], np.uint8).reshape(
        still["height"], still["width"], -1
    )


def _clamped_slice(start: int, stop: int) -> slice:
    return slice(max(start, 0), max(stop, 0))


def _measure_core_motion(still: dict) -> Iterator[tuple]:
    motion_mask = _decode_plane(still, "motion")
    for core in still["boxes"]:
        motion_sum = motion_mask[
            _clamped_slice(core["top"], core["bottom"]),
            _clamped_slice(core["left"], core["right"]),
        ].sum()
        yield core["obj_id"], int(motion_sum), max(
            core["right"] - core["left"], 0
        ) * max(core["bottom"] - core["top"], 0)


def measure_motion(detections: DataFrame, stills: DataFrame) -> DataFrame:
    """Flag moving detections, using the motion mask over the central 60% of each box's width and height."""

    def inset_edge(edge: str, opposite: str) -> Column:
        return F.floor((4.0 * F.col(edge) + F.col(opposite)) / 5)

    core_boxes = _semi_join_stills(detections, stills).select(
        *FRAME,
        "obj_id",
        inset_edge("x_min", "x_max").alias("left"),
        inset_edge("x_max", "x_min").alias("right"),
        inset_edge("y_min", "y_max").alias("top"),
        inset_edge("y_max", "y_min").alias("bottom"),
    )
    masks = stills.select(*FRAME, "width", "height", "motion")
    motion_df = _measure_stills(
        core_boxes,
        masks,
        _measure_core_motion,
        "obj_id int, motion bigint, pixels bigint",
    )
    ratio = F.try_divide(F.col("motion"), 255.0 * F.col("pixels"))
    is_moving = F.when(ratio > MOVING_RATIO, 1).otherwise(0)
    return motion_df.select(
        *FRAME, "obj_id", ratio.alias("motion_ratio"), is_moving.alias("is_moving")
    )


def _colour_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a.astype(np.int32) - b
    return np.einsum("...c,...c->...", difference, difference)


def is_foreground(image: np.ndarray, background: np.ndarray) -> np.ndarray:
    """Return a mask of the pixels whose squared RGB distance from the background is at least `FOREGROUND_DISTANCE`."""
    return _colour_distance(image, background) >= FOREGROUND_DISTANCE


def _iter_car_masks(
    still: dict,
) -> Iterator[tuple[int, tuple[slice, slice], np.ndarray, np.ndarray]]:
    """Yield each car's ID, region of interest (ROI), foreground mask, and that mask excluding other cars' ROIs."""
    image = _decode_plane(still, "pixels")
    background = _decode_plane(still, "background")
    rois = {
        box["car_id"]: (
            _clamped_slice(box["y_min"], box["y_max"] + 1),
            _clamped_slice(box["x_min"], box["x_max"] + 1),
        )
        for box in still["boxes"]
    }
    box_counts = np.zeros(image.shape[:2], np.int32)
    for roi in rois.values():
        box_counts[roi] += 1
    for car_id, roi in rois.items():
        foreground = is_foreground(image[roi], background[roi])
        yield car_id, roi, foreground, foreground & (box_counts[roi] == 1)


def _iter_foreground_counts(still: dict) -> Iterator[tuple]:
    return (
        (car_id, int(foreground.sum()), int(exclusive_mask.sum()))
        for car_id, _, foreground, exclusive_mask in _iter_car_masks(still)
    )


def dominant_colour(colours: np.ndarray) -> np.ndarray:
    """Return the colour in an (n, 3) array that is similar to the most entries, choosing the first on ties."""
    _, first_indices, counts = np.unique(
        colours @ np.array([1 << 16, 1 << 8, 1]), return_index=True, return_counts=True
    )
    palette = colours[first_indices].astype(np.float32)
    squared_norms = (palette * palette).sum(axis=1)
    # Single precision is exact for these sums; chunking keeps the distance matrix small.
    chunks = (slice(start, start + 256) for start in range(0, len(palette), 256))
    similarity_masks = (
        squared_norms[chunk, None] + squared_norms - 2 * palette[chunk] @ palette.T
        < SAME_COLOUR_DISTANCE
        for chunk in chunks
    )
    support = np.concatenate([mask @ counts for mask in similarity_masks])
    return colours[first_indices[support == support.max()].min()]


def _iter_car_colours(still: dict) -> Iterator[tuple]:
    for car_id, roi, _, exclusive_mask in _iter_car_masks(still):
        pixel_count = int(exclusive_mask.sum())
        if pixel_count <= COLOUR_PIXELS:
            continue
        sample_mask = exclusive_mask & (
            (roi[1].start + np.arange(exclusive_mask.shape[1]))
            % (pixel_count // COLOUR_PIXELS)
            == 0
        )
        if not sample_mask.any():
            yield car_id, None, None, None, None
            continue
        road_colour = dominant_colour(
            _decode_plane(still, "background")[roi][sample_mask]
        )
        sampled_pixels = _decode_plane(still, "pixels")[roi][sample_mask]
        paint_pixels = sampled_pixels[
            _colour_distance(sampled_pixels, road_colour) >= SAME_COLOUR_DISTANCE
        ]
        from_road = len(paint_pixels) < MIN_PAINT_PIXELS
        yield car_id, *(
            road_colour if from_road else dominant_colour(paint_pixels)
        ).tolist(), from_road


def _measure_cars(
    track_log: DataFrame, stills: DataFrame, measure_fn: Callable, ddl: str
) -> DataFrame:
    stills_with_background = stills.where(F.col("background").isNotNull()).select(
        *FRAME, "width", "height", "pixels", "background"
    )
    return _measure_stills(
        get_car_points(_semi_join_stills(track_log, stills)),
        stills_with_background,
        measure_fn,
        f"car_id bigint, {ddl}",
    )


def count_foreground(track_log: DataFrame, stills: DataFrame) -> DataFrame:
    """Count the foreground pixels in each car's box, both in total and excluding other cars' boxes."""
    return _measure_cars(
        track_log,
        stills,
        _iter_foreground_counts,
        "foreground_pixels bigint, own_pixels bigint",
    )


def find_colours(track_log: DataFrame, stills: DataFrame) -> DataFrame:
    """Estimate the dominant colour of each car with enough exclusive pixels, sampling evenly spaced pixel columns.

    Pixels matching the road colour are excluded; if too few remain, the result falls back to the road colour.
    """
    return _measure_cars(
        track_log,
        stills,
        _iter_car_colours,
        "red int, green int, blue int, from_road boolean",
    )
