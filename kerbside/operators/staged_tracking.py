"""Full vehicle tracker, which matches each frame's detections to tracks in four stages of decreasing confidence.

1. Match confirmed tracks to detections that have a high IoU with their predicted box.
2. Merge split detections: two overlapping boxes that together match an isolated, confirmed track.
3. Match high-quality detections to a similar track, adding to its evidence, or else start a new track.
4. Match the remaining tracks to the best unmatched detection, with looser thresholds if no other car is nearby.

A track is removed when it leaves the image, shrinks too much or is missed too often. This includes unconfirmed
tracks, as false positives would otherwise accumulate in the state of an unbounded stream. Older tracks win ties.
Cleaning, block partitioning and car ID assignment are the same as in `tracking`.
"""

import itertools
import math
from collections import namedtuple
from collections.abc import Iterable
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.boxes import CORNERS
from kerbside.functions.vehicles import (
    EDGE_MARGIN,
    SHRUNK_AREA_FACTOR,
    confirm_frames,
    expiry_frames,
    track_init_min_side,
    shrunk_side,
)
from kerbside.operators.folds import FoldRule
from kerbside.operators.kinematics import (
    TRACE_SPACING,
    Rectangle,
    area_of,
    centre_of,
    intersection_area,
    enclosing_box,
    next_velocity,
    overlap,
    predict_next_box,
    squared_distance,
    stabilise_area,
)
from kerbside.operators.tracking import (
    BLOCK_BITS,
    MATCH_IOU,
    NO_TRACK,
    RUN_UP_FRAMES,
    UNCONFIRMED,
    live_tracks,
    postponed_tracks,
    make_video_fold,
    with_car_ids,
)
from kerbside.sources.logs import TRACK_LOG_FIELDS
from kerbside.workspace import materialize

# IoU thresholds against the predicted box: high-confidence match, the same if uncrowded, firm match and merged pair.
SURE_IOU = 0.85
SURE_UNCROWDED_IOU = 0.7225
FIRM_IOU = 0.75
MERGED_IOU = 0.57
# IoU with other cars below which a car counts as uncrowded or isolated, respectively.
UNCROWDED_IOU, ISOLATED_IOU = 0.25, 0.1
# Fraction of the smaller box that two boxes must share to be candidates for a split detection.
SPLIT_OVERLAP_RATIO = 0.05
# Squared centre distance threshold: its fraction of the box area, its multiplier if uncrowded, and its upper bound.
NEAR_SHARE = 0.18
UNCROWDED_STRETCH = 1.2
FARTHEST = 100_000
# Evidence penalty per unit of IoU with neighbouring detections, and the multiple of the minimum side length
# below which a box counts as borderline small.
CROWDING_PENALTY, BARELY_LARGE_SHARE = 1.6, 1.05
# Motion cannot be measured before this frame, so earlier rows are logged as unassigned.
FIRST_LOGGED_FRAME = 3

_Limits = namedtuple("_Limits", "width height expiry confirm barely_side shrunk_side")


@dataclass(slots=True, eq=False)
class _Track:
    live_until: int
    box: Rectangle
    expected: Rectangle
    area: int
    largest: int
    velocity: tuple[int, int] = (0, 0)
    evidence: float = 1.0
    car: tuple[int, int] | None = None
    trace_end: tuple[int, int] | None = None
    step: tuple[int, int] = (0, 0)


@dataclass(slots=True, eq=False)
class _Detection:
    obj_id: int
    box: Rectangle
    opens_track: bool
    free: bool = True
    track: _Track | None = None


def _max_overlap(box: Rectangle, others: Iterable[Rectangle]) -> float:
    return max([overlap(box, other) for other in others], default=0.0)


def _matches_track(track: _Track, box: Rectangle) -> bool:
    max_sq_dist = int(NEAR_SHARE * math.sqrt(max(area_of(box) * area_of(track.box), 0)))
    return (
        squared_distance(centre_of(track.expected), centre_of(box)) < max_sq_dist
        or overlap(track.expected, box) > FIRM_IOU
    )


def _is_split_candidate(a: Rectangle, b: Rectangle) -> bool:
    intersection = intersection_area(a, b)
    return intersection > 0 and intersection > SPLIT_OVERLAP_RATIO * min(
        area_of(a), area_of(b)
    )


class _FrameMatcher:
    """Matches one frame's detections to the live tracks, oldest first. Each stage updates both in place."""

    def __init__(
        self,
        frame: int,
        limits: _Limits,
        tracks: list[_Track],
        detections: list[_Detection],
    ):
        self.number = frame
        self.limits = limits
        self.tracks = tracks
        self.vehicles = detections
        self.boxes_before = {track: track.box for track in tracks}
        self.cars_before = self.cars()

    def cars(self) -> list[_Track]:
        return [track for track in self.tracks if track.car]

    def cars_first(self) -> list[_Track]:
        return self.cars() + [track for track in self.tracks if not track.car]

    def crowding_before(self, track: _Track) -> float:
        """Return the maximum IoU with another track at the start of the frame, where at least one was confirmed."""
        others = self.boxes_before if track in self.cars_before else self.cars_before
        return _max_overlap(
            self.boxes_before[track],
            (self.boxes_before[other] for other in others if other is not track),
        )

    def match_sure(self) -> None:
        for det in self.vehicles:
            for track in self.tracks:
                if (
                    not track.car
                    or (iou := overlap(track.expected, det.box)) < SURE_UNCROWDED_IOU
                ):
                    continue
                if (
                    iou >= SURE_IOU or self.crowding_before(track) < UNCROWDED_IOU
                ) and _matches_track(track, det.box):
                    self.assign(det, track, firmly=True)
                    break

    def merge_halves(self) -> None:
        for det, other in itertools.product(
            [det for det in self.vehicles if det.free], self.vehicles
        ):
            if (
                det is other
                or not det.free
                or not _is_split_candidate(det.box, other.box)
            ):
                continue
            merged_box = enclosing_box(det.box, other.box)
            candidates = (
                car
                for car in self.cars()
                if overlap(car.expected, merged_box) > MERGED_IOU
            )
            car = next(
                (car for car in candidates if self.crowding_before(car) < ISOLATED_IOU),
                None,
            )
            if car and other.track:
                det.box, det.free = other.box, False
            elif car:
                det.box = other.box = self.widened(merged_box, car)
                other.free = False
                if _matches_track(car, det.box):
                    self.assign(det, car, firmly=True)

    def open_and_confirm(self) -> None:
        for det in [det for det in self.vehicles if det.free and det.opens_track]:
            candidates = (
                track for track in self.cars_first() if _matches_track(track, det.box)
            )
            if track := next(
                (track for track in candidates if track.car or self.weigh(track, det)),
                None,
            ):
                self.assign(det, track, firmly=True)
            else:
                area = area_of(det.box)
                det.track = _Track(
                    self.number + self.limits.expiry + 1, det.box, det.box, area, area
                )
                det.free = False
                self.tracks.append(det.track)

    def match_rest(self) -> None:
        if not any(det.free for det in self.vehicles):
            return
        matched_tracks = {det.track for det in self.vehicles}
        unmatched_tracks = [
            track for track in self.cars_first() if track not in matched_tracks
        ]
        unmatched_car_boxes = {
            track: track.box for track in unmatched_tracks if track.car
        }
        for track in unmatched_tracks:
            unmatched_dets = [det for det in self.vehicles if det.free]
            if not unmatched_dets:
                break
            other_boxes = (
                box for car, box in unmatched_car_boxes.items() if car is not track
            )
            crowding = (
                _max_overlap(track.box, other_boxes)
                if track.car
                else self.crowding_before(track)
            )
            uncrowded, predicted_centre = crowding < UNCROWDED_IOU, centre_of(
                track.expected
            )
            max_sq_dist = int(
                int(NEAR_SHARE * track.box[2] * track.box[3])
                * (UNCROWDED_STRETCH if uncrowded else 1)
            )
            best = max(unmatched_dets, key=lambda det: overlap(track.expected, det.box))
            nearest = min(
                unmatched_dets,
                key=lambda det: squared_distance(predicted_centre, centre_of(det.box)),
            )
            if overlap(track.expected, best.box) > (
                MATCH_IOU if uncrowded else FIRM_IOU
            ):
                self.assign(best, track, firmly=False)
            elif squared_distance(predicted_centre, centre_of(nearest.box)) < min(
                max_sq_dist, FARTHEST
            ):
                self.assign(nearest, track, firmly=False)

    def widened(self, merged_box: Rectangle, car: _Track) -> Rectangle:
        """Expand a merged box to the car's predicted top-left and last bottom-right corners, clipped to the image."""
        left, top = (
            max(min(merged_box[axis], car.expected[axis]), 0) for axis in (0, 1)
        )
        x, y, width, height = enclosing_box(merged_box, car.box)
        return (
            left,
            top,
            min(x + width, self.limits.width - 1) - left,
            min(y + height, self.limits.height - 1) - top,
        )

    def is_leaving(self, track: _Track, shrinks: bool) -> bool:
        for axis, size in enumerate((self.limits.width, self.limits.height)):
            low = track.box[axis]
            high = track.box[axis] + track.box[axis + 2]
            speed = track.velocity[axis]
            if (low < EDGE_MARGIN and (shrinks or speed < 0)) or (
                high > size - EDGE_MARGIN and (shrinks or speed > 0)
            ):
                return True
        return False

    def weigh(self, track: _Track, det: _Detection) -> bool:
        """Update the track's confirmation evidence. Return False if it is removed for leaving the image."""
        if overlap(track.expected, det.box) > FIRM_IOU:
            neighbours = (other.box for other in self.vehicles if other is not det)
            track.evidence += max(
                1 - CROWDING_PENALTY * _max_overlap(det.box, neighbours), 0
            )
            if track.evidence > self.limits.confirm:
                if self.is_leaving(track, shrinks=area_of(track.box) < track.area):
                    self.tracks.remove(track)
                    return False
                track.car, track.trace_end = (self.number, det.obj_id), centre_of(
                    det.box
                )
        return True

    def assign(self, det: _Detection, track: _Track, firmly: bool) -> None:
        """Update a track with a detection. A firm match resets its expiry; any other extends it by one frame."""
        det.track, det.free = track, False
        box = det.box
        area = area_of(det.box)
        min_side = min(det.box[2:])
        prev_area = track.area
        track.live_until = (
            self.number + self.limits.expiry + 1 if firmly else track.live_until + 1
        )
        track.velocity = next_velocity(track.velocity, track.box, box)
        track.box, track.expected, track.area = (
            box,
            predict_next_box(box, track.velocity),
            stabilise_area(prev_area, area),
        )
        if not track.car and area < track.area and min_side < self.limits.barely_side:
            track.evidence -= 1
        too_small = (
            area * SHRUNK_AREA_FACTOR < track.largest
            or min_side < self.limits.shrunk_side
        )
        if area <= track.largest and (
            too_small or self.is_leaving(track, shrinks=track.area < prev_area)
        ):
            self.tracks.remove(track)
        elif (
            track.car
            and squared_distance(centre := centre_of(box), track.trace_end)
            > TRACE_SPACING
        ):
            track.step, track.trace_end = (
                centre[0] - track.trace_end[0],
                centre[1] - track.trace_end[1],
            ), centre
        track.largest = max(track.largest, area)

    def logged(self, det: _Detection) -> tuple:
        """Return the `STAGED_LINKING_RULE` outputs for a detection. A track removed in this frame has no car ID."""
        x, y, width, height = det.box
        car_key = (self.number, NO_TRACK)
        displacement = (0, 0)
        if det.track in self.tracks:
            car_key = det.track.car or (self.number, UNCONFIRMED)
            displacement = det.track.step
        return (
            det.track is not None,
            *car_key,
            *displacement,
            x,
            y,
            x + width,
            y + height,
        )


def _link_in_stages(state: list | None, rows: list[tuple]) -> tuple[list, list[tuple]]:
    tracks, outputs = [_Track(*values) for values in state or ()], []
    key_length = 1 + len(_Limits._fields)
    for (frame, *limits), frame_rows in itertools.groupby(
        rows, key=lambda row: row[:key_length]
    ):
        detections = [
            _Detection(
                obj_id, (x_min, y_min, x_max - x_min, y_max - y_min), opens_track
            )
            for obj_id, x_min, y_min, x_max, y_max, opens_track in (
                row[key_length:] for row in frame_rows
            )
        ]
        tracks = [track for track in tracks if track.live_until >= frame]
        matcher = _FrameMatcher(frame, _Limits(*limits), tracks, detections)
        for stage in (
            matcher.match_sure,
            matcher.merge_halves,
            matcher.open_and_confirm,
            matcher.match_rest,
        ):
            stage()
        outputs += map(matcher.logged, detections)
    return [astuple(track) for track in tracks], outputs


STAGED_LINKING_RULE = FoldRule(
    inputs=("frame", *_Limits._fields, "obj_id", *CORNERS, "opens_track"),
    outputs={
        "assigned": pa.bool_(),
        "car_frame": pa.int64(),
        **dict.fromkeys(
            ["car_obj", "dx", "dy", *(f"logged_{corner}" for corner in CORNERS)],
            pa.int32(),
        ),
    },
    advance=_link_in_stages,
    forget=live_tracks,
    postpone=postponed_tracks,
)


def prepare_staged_input(detections: DataFrame) -> DataFrame:
    """Filter cleaned detections to vehicles and select the columns needed by `STAGED_LINKING_RULE` and the log."""
    limits = {
        "expiry": expiry_frames(),
        "confirm": confirm_frames(),
        "barely_side": F.floor(BARELY_LARGE_SHARE * track_init_min_side()),
        "shrunk_side": shrunk_side(),
    }
    vehicles = detections.filter("is_vehicle").withColumns(limits)
    return vehicles.select(
        "video_id", "is_moving", "y_class", "confidence", *STAGED_LINKING_RULE.inputs
    )


def to_track_log(tracked: DataFrame) -> DataFrame:
    """Convert linked vehicle detections with a `car_id` to the track log schema."""
    is_assigned = F.col("assigned") & (F.col("frame") >= FIRST_LOGGED_FRAME)
    log_columns = {
        "is_moving": F.when(is_assigned, F.coalesce("is_moving", F.lit(0))).otherwise(
            NO_TRACK
        ),
        "car_id": F.when(is_assigned, F.col("car_id")).otherwise(NO_TRACK),
        **{corner: F.col(f"logged_{corner}") for corner in CORNERS},
    }
    return tracked.withColumns(log_columns).select("video_id", *TRACK_LOG_FIELDS)


def build_untracked_rows(detections: DataFrame) -> DataFrame:
    """Build track log rows for the cleaned detections that are not vehicles."""
    defaults = {
        "is_moving": F.lit(NO_TRACK),
        "car_id": F.lit(NO_TRACK).cast("bigint"),
        "dx": F.lit(0),
        "dy": F.lit(0),
    }
    return (
        detections.filter("NOT is_vehicle")
        .withColumns(defaults)
        .select("video_id", *TRACK_LOG_FIELDS)
    )


def build_track_log(
    detections: DataFrame, bits: int = BLOCK_BITS, run_up: int = RUN_UP_FRAMES
) -> DataFrame:
    """Build the twelve-column track log, with one row per cleaned detection, including non-vehicles.

    `is_moving` is 1 or 0 for a detection assigned to a track and -1 otherwise. Split detections report their
    merged box, and (`dx`, `dy`) is the latest displacement in the car's downsampled trajectory.
    """
    materialized = materialize(detections)
    linked = make_video_fold(STAGED_LINKING_RULE, bits, run_up).run(
        prepare_staged_input(materialized)
    )
    return to_track_log(with_car_ids(linked)).unionByName(
        build_untracked_rows(materialized)
    )
