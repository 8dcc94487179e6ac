"""Vehicle tracking: predict boxes, match detections, and create, confirm and expire tracks.

Each video is partitioned into blocks of frames that are tracked in parallel (see `folds`). Within a block, a car
is keyed by the detection that confirmed it. Sequential car IDs would make every block depend on the previous one,
so they are assigned afterwards by ranking those confirmations.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.boxes import CORNERS
from kerbside.functions.vehicles import confirm_frames, expiry_frames
from kerbside.operators.folds import BlockFold, FoldRule
from kerbside.operators.joins import broadcast_if_small
from kerbside.operators.kinematics import (
    Rectangle,
    next_velocity,
    overlap,
    predict_next_box,
)
from kerbside.operators.ordered import counter_block, number_rows
from kerbside.workspace import materialize

MATCH_IOU = 0.4125

# Sentinel car IDs for detections without a confirmed track.
NO_TRACK, UNCONFIRMED = -1, 0

# 2,048 frames per block. The warm-up period is longer than a passing car stays in view.
BLOCK_BITS, RUN_UP_FRAMES = 11, 256

TRACK_ROW_COLUMNS = ("video_id", "frame", "obj_id", "car_id", *CORNERS)
CAR_KEY = ("video_id", "car_frame", "car_obj")


@dataclass(slots=True, eq=False)
class _Track:
    live_until: int
    box: Rectangle
    expected: Rectangle
    velocity: tuple[int, int] = (0, 0)
    sightings: int = 1
    car: tuple[int, int] | None = None


def _link_detections(state: list | None, rows: list[tuple]) -> tuple[list, list[tuple]]:
    tracks = [_Track(*values) for values in state or ()]
    car_keys = []
    unmatched_tracks = []
    current_frame = None
    for (
        frame,
        obj_id,
        x_min,
        y_min,
        x_max,
        y_max,
        opens_track,
        expiry,
        confirm_threshold,
    ) in rows:
        if frame != current_frame:
            tracks = [track for track in tracks if track.live_until >= frame]
            unmatched_tracks = tracks.copy()
            current_frame = frame
        box = (x_min, y_min, x_max - x_min, y_max - y_min)
        match, best_iou = None, MATCH_IOU
        for track in unmatched_tracks:
            if (iou := overlap(track.expected, box)) > best_iou:
                match, best_iou = track, iou
        if match:
            unmatched_tracks.remove(match)
            match.velocity = next_velocity(match.velocity, match.box, box)
            match.box, match.expected, match.live_until = (
                box,
                predict_next_box(box, match.velocity),
                frame + expiry + 1,
            )
            if not match.car:
                match.sightings += 1
                match.car = (
                    (frame, obj_id) if match.sightings > confirm_threshold else None
                )
            car_keys.append(tuple(match.car or (frame, UNCONFIRMED)))
        elif opens_track:
            tracks.append(_Track(frame + expiry + 1, box, box))
            car_keys.append((frame, UNCONFIRMED))
        else:
            car_keys.append((frame, NO_TRACK))
    return [astuple(track) for track in tracks], car_keys


def live_tracks(state: list | None, frame: int) -> list | None:
    """Return the tracks still live at `frame`, or None. The first value of a serialised track is `live_until`."""
    return [track for track in state or () if track[0] >= frame] or None


def postponed_tracks(state: list | None, frames: int) -> list:
    """Return the tracks with their expiry shifted by `frames` and all other values unchanged."""
    return [(live_until + frames, *values) for live_until, *values in state or ()]


# `car_frame` and `car_obj` identify the confirming detection. Without one, `car_obj` is a sentinel and `car_frame`
# is the row's own frame, which avoids skew on a single join key.
LINKING_RULE = FoldRule(
    inputs=("frame", "obj_id", *CORNERS, "opens_track", "expiry", "confirm"),
    outputs={"car_frame": pa.int64(), "car_obj": pa.int32()},
    advance=_link_detections,
    forget=live_tracks,
    postpone=postponed_tracks,
)


def make_video_fold(
    rule: FoldRule, bits: int = BLOCK_BITS, run_up: int = RUN_UP_FRAMES
) -> BlockFold:
    """Build a fold that applies `rule` to each video's detections, ordered by `frame` and `obj_id`."""
    return BlockFold(rule, ["video_id"], ["frame", "obj_id"], bits, run_up)


def prepare_linking_input(detections: DataFrame, *carried: str) -> DataFrame:
    """Filter cleaned detections to vehicles and select the `LINKING_RULE` inputs and the `carried` columns."""
    vehicles = detections.filter("is_vehicle").withColumns(
        {"expiry": expiry_frames(), "confirm": confirm_frames()}
    )
    return vehicles.select("video_id", *LINKING_RULE.inputs, *carried)


def generate_car_ids(confirmations: DataFrame) -> DataFrame:
    """Assign a sequential `car_id` to each confirmation in chronological order, starting at 1 for each video."""
    materialized = materialize(confirmations)
    return materialize(
        number_rows(
            materialized,
            ["video_id"],
            CAR_KEY[1:],
            "car_id",
            block=counter_block("car_frame"),
        )
    )


def with_car_ids(linked: DataFrame, car_ids: DataFrame | None = None) -> DataFrame:
    """Add `car_id` to linked rows, falling back to the sentinel. `car_ids` is the output of `generate_car_ids`."""
    if car_ids is None:
        is_confirmation = (F.col("car_frame") == F.col("frame")) & (
            F.col("car_obj") == F.col("obj_id")
        )
        car_ids = generate_car_ids(linked.filter(is_confirmation).select(*CAR_KEY))
    return linked.join(broadcast_if_small(car_ids), list(CAR_KEY), "left").withColumn(
        "car_id", F.coalesce("car_id", "car_obj")
    )


def track_cars(
    detections: DataFrame,
    bits: int = BLOCK_BITS,
    run_up: int = RUN_UP_FRAMES,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per cleaned vehicle detection with its `car_id`, which is 0 if unconfirmed and -1 if untracked.

    Each detection is assigned to the live, unmatched track whose predicted box has the highest IoU, with ties going
    to the oldest. `bits` and `run_up` only control partitioning and never change the result. The `carried` columns
    are passed through.
    """
    linked = make_video_fold(LINKING_RULE, bits, run_up).run(
        prepare_linking_input(detections, *carried)
    )
    return with_car_ids(linked).select(*TRACK_ROW_COLUMNS, *carried)
