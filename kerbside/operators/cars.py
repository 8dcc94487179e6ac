"""Per-car trajectory features from a track log: endpoints, trace, velocity, turn, exit and best view.

A car's points are its rows with all four corners, deduplicated to the row with the lowest `obj_id` per frame.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.boxes import CORNERS, Edges, squared_norm
from kerbside.functions.numbers import (
    WORD_BITS,
    bitmap_count_distinct,
    int_divide,
    bitmap_word_index,
)
from kerbside.functions.vehicles import (
    HEAVY_CLASSES,
    box_area,
    exit_edge,
    is_too_small_to_track,
    turn_direction,
)
from kerbside.operators.folds import FoldRule, fold_series, make_vectorised_rule
from kerbside.operators.joins import (
    join_skewed_groups,
    broadcast_if_small,
    join_video_columns,
)
from kerbside.operators.kinematics import TRACE_SPACING, smooth_velocity, stabilise_area
from kerbside.operators.ordered import (
    FRAME,
    TASK,
    repartition_by_frame,
    get_first_per_group,
)
from kerbside.workspace import materialize, partition_count_for_rows

CAR = ["video_id", "car_id"]
GALLERY_TILE_PIXELS = 80


def filter_complete_boxes(track_log: DataFrame) -> DataFrame:
    """Keep rows where all four corners are non-null."""
    return track_log.filter(" AND ".join(f"{corner} IS NOT NULL" for corner in CORNERS))


def filter_confirmed_cars(track_log: DataFrame) -> DataFrame:
    """Keep rows of confirmed cars with a complete bounding box, without deduplicating."""
    return filter_complete_boxes(track_log).filter(F.col("car_id") > 0)


def get_car_points(track_log: DataFrame, by_frame: bool = False) -> DataFrame:
    """Return one row of box corners per car and frame.

    With `by_frame`, the only shuffle is `repartition_by_frame`, so downstream per-frame steps need no other.
    """
    rows = filter_confirmed_cars(track_log).select(*CAR, "frame", "obj_id", *CORNERS)
    keys = [*CAR, "frame"]
    if by_frame:
        # Downstream steps run in the same tasks, so use half the usual number of rows per partition.
        rows = repartition_by_frame(
            rows, partition_count_for_rows(rows.sparkSession, 2 * track_log.count())
        )
        keys = [*keys, TASK]
    return get_first_per_group(rows, keys, "obj_id").drop("obj_id")


def exact_centre() -> list[Column]:
    """Return the box centre as columns `x` and `y`."""
    return Edges.of().box().columns()[:2]


def pixel_centre() -> list[Column]:
    """Return the box centre, rounded down to a whole pixel, as columns `x` and `y`."""
    return [
        F.floor(value).cast("int").alias(name)
        for name, value in zip("xy", Edges.of().box())
    ]


def _fold_points(
    track_log: DataFrame,
    rule: FoldRule,
    *columns: Column | str,
    derived: Sequence[Column] = (),
    **measures: tuple[str, str],
) -> DataFrame:
    rows = filter_confirmed_cars(track_log).select(*CAR, "frame", "obj_id", *columns)
    return fold_series(
        rows, CAR, ["frame"], rule, prefer="obj_id", measures=measures, derived=derived
    ).drop("obj_id")


def _init_thinning(x, y):
    return (x, y), (True, 0, 0)


def _update_thinning(last_x, last_y, x, y):
    dx, dy = x - last_x, y - last_y
    keep_point = 1.0 * dx * dx + 1.0 * dy * dy > TRACE_SPACING
    return (last_x + dx * keep_point, last_y + dy * keep_point), (
        keep_point,
        dx * keep_point,
        dy * keep_point,
    )


def _init_smoothing(frame, x, y):
    return _update_smoothing(frame, x, y, 0, 0, frame, x, y)


def _update_smoothing(last_frame, last_x, last_y, vx, vy, frame, x, y):
    vx = smooth_velocity(vx, x - last_x)
    vy = smooth_velocity(vy, y - last_y)
    return (frame, x, y, vx, vy), (vx, vy, frame > last_frame + 1)


def _init_trend(x, y, area):
    state, (*trend, _) = _update_trend(x, y, area, area, 0, 0, x, y, area)
    return state, (*trend, True)


def _update_trend(last_x, last_y, last_area, stored, vx, vy, x, y, area):
    vx = smooth_velocity(vx, x - last_x)
    vy = smooth_velocity(vy, y - last_y)
    stable_area = stabilise_area(stored, area)
    return (x, y, area, stable_area, vx, vy), (
        vx,
        vy,
        stable_area < stored,
        last_area,
        False,
    )


_VELOCITY_FIELDS = {"vx": pa.int32(), "vy": pa.int32()}
_TREND_FIELDS = {
    **_VELOCITY_FIELDS,
    "shrinks": pa.bool_(),
    "last_area": pa.int64(),
    "is_first": pa.bool_(),
}
_STEP_FIELDS = {"kept": pa.bool_(), "step_x": pa.int32(), "step_y": pa.int32()}
THINNING_RULE = make_vectorised_rule(
    ("x", "y"), _STEP_FIELDS, _init_thinning, _update_thinning
)
SMOOTHING_RULE = make_vectorised_rule(
    ("frame", "x", "y"),
    {**_VELOCITY_FIELDS, "after_gap": pa.bool_()},
    _init_smoothing,
    _update_smoothing,
)
TREND_RULE = make_vectorised_rule(
    ("x", "y", "area"), _TREND_FIELDS, _init_trend, _update_trend
)


def get_track_endpoints(track_log: DataFrame) -> DataFrame:
    """Return each car's first and last frame and position, and its point count.

    Rows are pre-aggregated per car and 64-frame block using a frame bitmap, so only partial aggregates are shuffled.
    """
    # Packed sort keys order a block's rows by frame. Both break ties in favour of the lowest `obj_id`.
    frame_key = F.shiftleft(F.pmod("frame", F.lit(1 << WORD_BITS)), 32)
    start_key = frame_key + F.col("obj_id")
    end_key = frame_key - F.col("obj_id")
    centres = filter_confirmed_cars(track_log).select(
        *CAR, "frame", "obj_id", *exact_centre()
    )
    blocks = centres.groupBy(*CAR, bitmap_word_index("frame")).agg(
        bitmap_count_distinct("frame").alias("points"),
        F.min("frame").alias("start_frame"),
        F.max("frame").alias("end_frame"),
        *(F.min_by(axis, start_key).alias(f"start_{axis}") for axis in "xy"),
        *(F.max_by(axis, end_key).alias(f"end_{axis}") for axis in "xy"),
    )
    return blocks.groupBy(*CAR).agg(
        F.sum("points").alias("points"),
        F.min("start_frame").alias("start_frame"),
        F.max("end_frame").alias("end_frame"),
        *(F.min_by(name, "start_frame").alias(name) for name in ("start_x", "start_y")),
        *(F.max_by(name, "end_frame").alias(name) for name in ("end_x", "end_y")),
    )


def traces(track_log: DataFrame) -> DataFrame:
    """Downsample each car's trajectory by distance, with the displacement between consecutive retained points."""
    downsampled = _fold_points(
        track_log, THINNING_RULE, *pixel_centre(), point_no=("sum", "kept")
    ).filter("kept")
    return downsampled.select(
        *CAR, F.col("point_no").cast("int"), "frame", "x", "y", "step_x", "step_y"
    )


def velocities(track_log: DataFrame, *columns: str) -> DataFrame:
    """Return each point with `columns` and its smoothed velocity. `run_no` increments after every frame gap."""
    # If the corners are shuffled anyway, derive the centre after the shuffle.
    shuffled, derived = (
        ([], exact_centre()) if set(CORNERS) <= set(columns) else (exact_centre(), [])
    )
    smoothed = _fold_points(
        track_log,
        SMOOTHING_RULE,
        *columns,
        *shuffled,
        derived=derived,
        run_no=("sum", "after_gap"),
    )
    return smoothed.select(*CAR, "frame", *columns, "vx", "vy", "run_no")


def _get_frame_ranges(df: DataFrame, *keys: str) -> DataFrame:
    """Return each group's first and last frame per 64-frame block (`stretch`)."""
    blocks = df.groupBy(*keys, bitmap_word_index("frame").alias("stretch"))
    return blocks.agg(
        F.min("frame").alias("first_frame"), F.max("frame").alias("last_frame")
    )


def _find_cars_near_frames(track_log: DataFrame, frames: DataFrame) -> DataFrame:
    """Return all cars in `frames`, plus a few false positives. Joins on frame ranges to avoid shuffling points."""
    car_ranges = _get_frame_ranges(filter_confirmed_cars(track_log), *CAR)
    requested_ranges = broadcast_if_small(
        materialize(_get_frame_ranges(frames, "video_id"))
    )
    joined = car_ranges.alias("seen").join(
        requested_ranges.alias("asked"), ["video_id", "stretch"]
    )
    overlapping = joined.filter(
        "seen.first_frame <= asked.last_frame AND asked.first_frame <= seen.last_frame"
    )
    return overlapping.select(*CAR).distinct()


def compute_velocities_at_frames(track_log: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the points in `frames` with corners and velocity, partitioned by `repartition_by_frame`.

    Velocities are computed only for cars in or near those frames.
    """
    requested_frames = materialize(frames.select(*FRAME).distinct())
    candidate_tracks = join_skewed_groups(
        track_log, materialize(_find_cars_near_frames(track_log, requested_frames)), CAR
    )
    n_partitions = partition_count_for_rows(
        track_log.sparkSession, candidate_tracks.count() + requested_frames.count()
    )
    points = repartition_by_frame(
        velocities(candidate_tracks, *CORNERS).drop("run_no"), n_partitions
    )
    # A semi-join would be pushed below the repartition and shuffle the points one more time.
    return points.join(
        repartition_by_frame(requested_frames, n_partitions).hint("shuffle_hash"),
        [*FRAME, TASK],
    )


def summarize_passages(track_log: DataFrame) -> DataFrame:
    """Return one row per car: its frame range, heavy-vehicle flag, and turn between its first and last trace step.

    The headings, their dot and cross products and `direction` are null if the trace has fewer than two steps.
    """
    is_heavy = (
        F.col("y_class").isin(*HEAVY_CLASSES)
        if "y_class" in track_log.columns
        else F.lit(False)
    )
    points = _fold_points(
        track_log, THINNING_RULE, *pixel_centre(), is_heavy.alias("heavy")
    )
    step_frame = F.when((F.col("step_x") != 0) | (F.col("step_y") != 0), F.col("frame"))
    cars = points.groupBy(*CAR).agg(
        F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"),
        (2 * F.count_if("heavy") > F.count("*")).alias("is_heavy"),
        F.count(step_frame).alias("steps"),
        *(
            F.min_by(f"step_{axis}", step_frame).cast("double").alias(f"d{axis}1")
            for axis in "xy"
        ),
        *(
            F.max_by(f"step_{axis}", step_frame).cast("double").alias(f"d{axis}2")
            for axis in "xy"
        ),
    )
    dx1, dy1, dx2, dy2 = map(F.col, ("dx1", "dy1", "dx2", "dy2"))
    norm1, norm2 = (
        F.when(F.col("steps") > 1, F.sqrt(squared_norm(*step)))
        for step in ((dx1, dy1), (dx2, dy2))
    )
    return (
        cars.withColumns(
            {
                "dx1": dx1 / norm1,
                "dy1": dy1 / norm1,
                "dx2": dx2 / norm2,
                "dy2": dy2 / norm2,
            }
        )
        .withColumns(
            {
                "dot_product": dx1 * dx2 + dy1 * dy2,
                "cross_product": dx1 * dy2 - dx2 * dy1,
            }
        )
        .withColumn(
            "direction", turn_direction(F.col("dot_product"), F.col("cross_product"))
        )
    )


def turns(track_log: DataFrame) -> DataFrame:
    """Return the turn of each car with at least two trace steps, with metrics rounded to four decimals."""
    metrics = (
        F.round(name, 4).alias(name)
        for name in ("dx1", "dy1", "dx2", "dy2", "dot_product", "cross_product")
    )
    return (
        summarize_passages(track_log)
        .filter(F.col("steps") > 1)
        .select(*CAR, *metrics, "direction")
    )


def classify_exits(track_log: DataFrame, videos: DataFrame) -> DataFrame:
    """Return the first frame where each car exits by an edge or gets too small to track; else its last, as 'lost'."""
    columns = (*CORNERS, "width", "height", *exact_centre(), box_area().alias("area"))
    with_dimensions = join_video_columns(track_log, videos, "width", "height")
    points = _fold_points(
        with_dimensions, TREND_RULE, *columns, largest=("max", "last_area")
    )
    # A car whose area exceeds its previous maximum is still entering the scene.
    can_exit = ~F.col("is_first") & (F.col("area") <= F.col("largest"))
    edge = exit_edge(F.col("vx"), F.col("vy"), F.col("shrinks"))
    reason = F.when(
        can_exit,
        F.coalesce(edge, F.when(is_too_small_to_track(F.col("largest")), "shrunk")),
    )
    classified = points.withColumn("reason", reason)
    frame_ranges = classified.groupBy(*CAR, "reason").agg(
        F.min("frame").alias("first"), F.max("frame").alias("last")
    )
    exit_frame = F.when(F.col("reason").isNotNull(), F.col("first"))
    return frame_ranges.groupBy(*CAR).agg(
        F.coalesce(F.min(exit_frame), F.max("last")).alias("frame"),
        F.coalesce(F.min_by("reason", exit_frame), F.lit("lost")).alias("reason"),
    )


def build_gallery(track_log: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each car's largest box. A video's latest cars get a slot in a row of tiles as wide as the frame."""
    ranked_box = F.struct((-box_area()).alias("rank"), "frame", *CORNERS)
    largest_boxes = (
        get_car_points(track_log)
        .groupBy(*CAR)
        .agg(F.min(ranked_box).alias("view"))
        .select(*CAR, "view.*")
    )
    max_car_ids = (
        filter_confirmed_cars(track_log)
        .groupBy("video_id")
        .agg(F.max("car_id").alias("newest"))
    )
    galleries = max_car_ids.join(videos, "video_id").select(
        "video_id",
        "newest",
        int_divide(F.col("width"), GALLERY_TILE_PIXELS).alias("slots"),
    )
    slot = F.when(
        F.col("newest") - F.col("car_id") < F.col("slots"),
        (F.col("car_id") - 1) % F.col("slots"),
    )
    return largest_boxes.join(galleries, "video_id").select(
        *CAR,
        "frame",
        *CORNERS,
        box_area().alias("area"),
        slot.cast("int").alias("gallery_slot"),
    )
