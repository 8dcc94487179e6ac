"""Spatial joins that find intersecting boxes within a frame."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.boxes import (
    CORNERS,
    Box,
    Edges,
    clamp,
    edges_iou,
    enclosing_box,
    intersection_area,
    squared_norm,
    intersects,
)
from kerbside.functions.vehicles import is_vehicle, corrected_class
from kerbside.operators.cars import (
    CAR,
    filter_complete_boxes,
    pixel_centre,
    velocities,
    compute_velocities_at_frames,
)
from kerbside.operators.joins import broadcast_if_small
from kerbside.operators.ordered import FRAME, TASK, repartition_by_frame, frame_keys
from kerbside.operators.staged_tracking import (
    FARTHEST,
    SPLIT_OVERLAP_RATIO,
    ISOLATED_IOU,
    MERGED_IOU,
)
from kerbside.workspace import materialize, partition_count_for_rows

DUPLICATE_IOU = 0.6

# The outermost tiles are unbounded, which caps how many times a box is replicated, regardless of its size.
TILE_PIXELS, TILES_PER_SIDE = 512, 16

_PAIR = [*FRAME, "obj_a", "obj_b"]

# Sorting by frame first is fastest, except after `repartition_by_frame`, where rows arrive in runs of one video.
_TILE = ["frame", "video_id", "tile"]
_DEALT_TILE = [*FRAME, "tile", TASK]


def _extent(side: str | None = None) -> Edges:
    """Return the extent columns of a tiled row, or of side `a` or `b` of a pair."""
    return Edges(*(F.col(f"{side}.{edge}" if side else edge) for edge in Edges._fields))


def _explode_tiles(df: DataFrame, extent: Edges) -> DataFrame:
    """Replicate each row for every `tile` it intersects. `starts_x` and `starts_y` flag its first tile on each axis."""
    df = df.withColumns(extent._asdict())
    left, top, right, bottom = _extent()
    for axis, bounds in (("x", (left, right)), ("y", (top, bottom))):
        first, last = (
            clamp(edge / TILE_PIXELS, 0.0, TILES_PER_SIDE - 1.0).cast("int")
            for edge in bounds
        )
        tiles = F.sequence(first, F.greatest(first, last))
        df = df.select("*", F.posexplode(tiles).alias(f"offset_{axis}", f"tile_{axis}"))
    tile = F.col("tile_x") * TILES_PER_SIDE + F.col("tile_y")
    start_flags = {f"starts_{axis}": F.col(f"offset_{axis}") == 0 for axis in "xy"}
    return df.withColumns({"tile": tile, **start_flags}).drop(
        "offset_x", "offset_y", "tile_x", "tile_y"
    )


def _in_first_common_tile() -> Column:
    is_first_x, is_first_y = (
        F.col(f"a.starts_{axis}") | F.col(f"b.starts_{axis}") for axis in "xy"
    )
    return is_first_x & is_first_y


def join_touching(
    left: DataFrame,
    right: DataFrame,
    left_extent: Edges | None = None,
    right_extent: Edges | None = None,
    num_partitions: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join rows of the same frame whose extents intersect, aliasing the two sides as `a` and `b`.

    Each row is replicated to the tiles it intersects, and the tile is part of the join key, so distant boxes
    are never compared. A pair is emitted only in its first common tile. Extents default to `Box.tracked`.
    With `num_partitions`, both sides go through `repartition_by_frame` first, so replicated rows are never shuffled.
    If `how` is "left", a left row also appears once for each of its tiles in which it has no match.
    An inner self-join of `repartition_by_frame` output with the default extents needs no shuffle at all.
    """
    if (
        left is right
        and TASK in left.columns
        and how == "inner"
        and not (left_extent or right_extent)
    ):
        return _self_join_touching(
            left.filter("video_id IS NOT NULL AND frame IS NOT NULL")
        )
    default_extent, join_keys = Box.tracked().edges(), _TILE
    if num_partitions:
        left, right, join_keys = (
            repartition_by_frame(left, num_partitions),
            repartition_by_frame(right, num_partitions),
            _DEALT_TILE,
        )
    a = _explode_tiles(left, left_extent or default_extent).alias("a")
    b = _explode_tiles(right, right_extent or default_extent).alias("b")
    same_tile = [F.col(f"a.{key}") == F.col(f"b.{key}") for key in join_keys]
    # Prevent a broadcast of either side: the planner's size estimates ignore the replicated rows.
    pairs = a.join(
        b.hint("merge"),
        [*same_tile, intersects(_extent("a"), _extent("b")), _in_first_common_tile()],
        how,
    )
    return pairs.drop(*(F.col(f"b.{key}") for key in join_keys))


def _self_join_touching(df: DataFrame) -> DataFrame:
    """Return the pairs of `join_touching(df, df)` as structs `a` and `b`. `df` must come from `repartition_by_frame`.

    A join would read every row once per side, whereas grouping by tile reads it only once.
    """
    tiled_df = _explode_tiles(df, Box.tracked().edges())
    tile_keys = _DEALT_TILE
    boxes_by_tile = tiled_df.groupBy(*tile_keys).agg(
        F.collect_list(F.struct(*tiled_df.drop(*tile_keys).columns)).alias("boxes")
    )
    pairs = boxes_by_tile.withColumn("a", F.explode("boxes")).select(
        *FRAME, TASK, "a", F.explode("boxes").alias("b")
    )
    return pairs.filter(
        intersects(_extent("a"), _extent("b")) & _in_first_common_tile()
    )


def _pair_iou() -> Column:
    return edges_iou(_extent("a"), _extent("b"))


def _distinct_pairs(joined_df: DataFrame) -> DataFrame:
    pairs = joined_df.filter(F.col("a.obj_id") < F.col("b.obj_id"))
    return pairs.withColumns({"obj_a": F.col("a.obj_id"), "obj_b": F.col("b.obj_id")})


def _join_neighbours(boxes: DataFrame, id_col: str) -> DataFrame:
    """Pair each box with every `other` box it intersects and compute their `iou`.

    Each box is also paired with itself, with an IoU of 0, so boxes without neighbours stay in the result.
    """
    box_id = F.col(f"a.{id_col}")
    other_id = F.col(f"b.{id_col}")
    iou = F.when(box_id != other_id, _pair_iou()).otherwise(0.0)
    return join_touching(boxes, boxes).select(
        *frame_keys(boxes), box_id, other_id.alias("other"), iou.alias("iou")
    )


def compute_vehicle_crowding(detections: DataFrame) -> DataFrame:
    """Compute each vehicle's maximum IoU with another vehicle in its frame, and the number of vehicles it overlaps."""
    vehicles = (
        detections.filter(is_vehicle(corrected_class()))
        .select(*FRAME, "obj_id", *CORNERS)
        .distinct()
    )
    per_vehicle = _join_neighbours(vehicles, "obj_id").groupBy(*FRAME, "obj_id")
    return per_vehicle.agg(
        F.max("iou").alias("max_iou"), F.count_if(F.col("iou") > 0).alias("neighbours")
    )


def find_duplicate_pairs(
    detections: DataFrame, min_iou: float = DUPLICATE_IOU
) -> DataFrame:
    """Return the pairs of detections, of any class, whose IoU exceeds `min_iou`."""
    boxes = detections.select(*FRAME, "obj_id", "y_class", *CORNERS).distinct()
    pairs = _distinct_pairs(join_touching(boxes, boxes))
    same_class = F.col("a.y_class") == F.col("b.y_class")
    return pairs.select(
        *_PAIR, _pair_iou().alias("iou"), same_class.alias("same_class")
    ).filter(F.col("iou") > min_iou)


def find_occlusions(points: DataFrame) -> DataFrame:
    """For each car point, find the other car with the highest IoU, breaking ties by lowest ID."""
    sort_key = F.struct("iou", (-F.col("other")).alias("rank"))
    max_overlaps = (
        _join_neighbours(points, "car_id")
        .groupBy(*frame_keys(points), "car_id")
        .agg(F.max(sort_key).alias("worst"))
    )
    max_iou = F.col("worst.iou")
    other_car_id = F.when(max_iou > 0, -F.col("worst.rank"))
    return max_overlaps.select(
        *CAR, "frame", max_iou.alias("max_iou"), other_car_id.alias("other_car_id")
    )


def _filter_vehicles(track_log: DataFrame) -> DataFrame:
    return filter_complete_boxes(track_log).filter(is_vehicle(F.col("y_class")))


def _semi_join_frames(df: DataFrame, frames_df: DataFrame) -> DataFrame:
    """Filter `df` to the frames in `frames_df`, a much smaller, materialized table."""
    return df.join(broadcast_if_small(frames_df.select(*FRAME)), FRAME, "left_semi")


def _find_split_candidates(track_log: DataFrame, num_partitions: int) -> DataFrame:
    """Return the pairs of vehicle boxes that overlap enough to be one car, with the corners of their enclosing box."""
    vehicles = repartition_by_frame(
        _filter_vehicles(track_log).select(*FRAME, "obj_id", *CORNERS), num_partitions
    ).distinct()
    a, b = _extent("a"), _extent("b")
    is_candidate = intersection_area(a, b) > SPLIT_OVERLAP_RATIO * F.greatest(
        F.least(a.area, b.area), F.lit(0.0)
    )
    enclosing_corners = (
        corner.cast("int")
        for corner in enclosing_box(Edges.of("a"), Edges.of("b")).columns()
    )
    return (
        _distinct_pairs(_self_join_touching(vehicles))
        .filter(is_candidate)
        .select(*_PAIR, *enclosing_corners)
    )


def _filter_isolated(points: DataFrame) -> DataFrame:
    """Filter points from `repartition_by_frame` to those whose IoU with every other car is below `ISOLATED_IOU`."""
    is_crowded = (F.col("a.car_id") != F.col("b.car_id")) & (
        _pair_iou() >= ISOLATED_IOU
    )
    point_cols = (f"a.{name}" for name in points.drop(*FRAME, TASK).columns)
    pairs = _self_join_touching(points).select(
        *FRAME, TASK, *point_cols, is_crowded.alias("crowded")
    )
    return (
        pairs.groupBy(*points.columns)
        .agg(F.max("crowded").alias("crowded"))
        .filter("NOT crowded")
        .drop("crowded")
    )


def _with_matching_car(
    candidates: DataFrame, points: DataFrame, num_partitions: int
) -> DataFrame:
    """Add to each split candidate the lowest `car_id` whose predicted box matches its enclosing box, or null."""
    box = Box.tracked()
    predicted_extent = box._replace(
        x=box.x + F.col("vx"), y=box.y + F.col("vy")
    ).edges()
    # MERGED_IOU exceeds 0.5, so any match contains the centre of the enclosing box, which lies in a single tile.
    centre = Edges(box.x, box.y, box.x, box.y)
    joined_df = join_touching(
        candidates, points, centre, predicted_extent, num_partitions, how="left"
    )
    is_match = edges_iou(Box.tracked("a").edges(), _extent("b")) > MERGED_IOU
    flagged_df = joined_df.select(
        *_PAIR,
        TASK,
        *(f"a.{corner}" for corner in CORNERS),
        "car_id",
        is_match.alias("fits"),
    )
    # Unlike a groupBy, ranking preserves every candidate row, even when a frame has two boxes with the same `obj_id`.
    ranked_df = flagged_df.withColumn(
        "rank",
        F.rank().over(Window.partitionBy(*_PAIR, TASK, *CORNERS).orderBy("car_id")),
    )
    min_car_id = F.min(F.when(F.col("fits"), F.col("car_id"))).over(
        Window.partitionBy(*_PAIR, TASK)
    )
    return (
        ranked_df.withColumn("car_id", min_car_id)
        .filter(F.col("rank") == 1)
        .select(*candidates.columns, "car_id")
    )


def find_split_boxes(track_log: DataFrame) -> DataFrame:
    """Find overlapping vehicle boxes that may be one car split in two, and the isolated car matching their enclosing box."""
    spark = track_log.sparkSession
    num_boxes = filter_complete_boxes(track_log).count()
    candidates = materialize(
        _find_split_candidates(track_log, partition_count_for_rows(spark, num_boxes))
    )
    # Take the points from the previous frame and shift them forward to the frame they predict.
    predictions = _filter_isolated(
        compute_velocities_at_frames(
            track_log, candidates.withColumn("frame", F.col("frame") - 1)
        )
    )
    points = predictions.withColumn("frame", F.col("frame") + 1)
    return _with_matching_car(
        candidates,
        points,
        partition_count_for_rows(spark, num_boxes + candidates.count()),
    )


def find_nearest_to_missing(track_log: DataFrame) -> DataFrame:
    """For each frame in which a car goes missing, find the vehicle box nearest to its predicted position."""
    points = velocities(track_log, *CORNERS).select("*", *pixel_centre())
    missing_cars = materialize(
        points.groupBy(*CAR, "run_no").agg(
            (F.max("frame") + 1).alias("frame"),
            *(
                F.max_by(F.col(axis).cast("bigint") + F.col(f"v{axis}"), "frame").alias(
                    axis
                )
                for axis in "xy"
            ),
        )
    )
    vehicles = _filter_vehicles(track_log).select(*FRAME, "obj_id", *pixel_centre())
    candidates = _semi_join_frames(vehicles, missing_cars).distinct()

    x = F.col("x")
    y = F.col("y")
    radius = FARTHEST**0.5
    nearby_df = join_touching(
        missing_cars,
        candidates,
        Edges(x - radius, y - radius, x + radius, y + radius),
        Edges(x, y, x, y),
    )
    distance_sq = squared_norm(
        *(F.col(f"a.{axis}") - F.col(f"b.{axis}") for axis in "xy")
    )
    nearest_df = (
        nearby_df.filter(distance_sq < FARTHEST)
        .groupBy(*CAR, "frame")
        .agg(
            F.min(F.struct(distance_sq.alias("distance_sq"), "obj_id")).alias("nearest")
        )
    )
    return missing_cars.join(nearest_df, [*CAR, "frame"], "left").select(
        *CAR,
        "frame",
        F.coalesce("nearest.obj_id", F.lit(-1)).alias("obj_id"),
        "nearest.distance_sq",
    )
