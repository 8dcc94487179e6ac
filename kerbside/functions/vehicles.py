"""Rules for vehicle classification, track initiation and termination, and turn direction.

The expressions read the standard detection columns (`y_class`, `confidence`, `is_moving` and the box
corners) and video columns (`width`, `height`, `fps` and `started_at`).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Detector class IDs.
CAR, BUS, TRUCK, LUGGAGE = 2, 5, 7, 28
VEHICLE_CLASSES = (CAR, BUS, TRUCK)
HEAVY_CLASSES = (BUS, TRUCK)

# Detection thresholds, in pixels, percent, or fractions of the frame width or height.
MAX_LUGGAGE_SIDE = 40
MAX_WIDTH_SHARE, MAX_HEIGHT_SHARE = 0.5, 0.6
TRACK_INIT_CONFIDENCE = 60
TRACK_INIT_SIDE_RATIO = 0.07
TRACK_INIT_WIDTH_RATIO = 0.4

# Track lifecycle thresholds: confirmation, expiry, and termination by exiting the frame or shrinking.
CONFIRM_SECONDS = 0.1001
MIN_CONFIRM_FRAMES = 5
MAX_CONFIRM_FRAMES = 8
EXPIRY_SECONDS = 0.15
EDGE_MARGIN = 22
SHRUNK_AREA_FACTOR = 10
SHRUNK_SIDE_RATIO = 0.8

# Cosine of 45 degrees, the threshold separating left and right turns from going straight or making a U-turn.
TURN_COSINE = 0.707
STRAIGHT = "straight"
LEFT = "left"
RIGHT = "right"
U_TURN = "U turn"


def box_width() -> Column:
    """Return the box width in pixels."""
    return F.col("x_max").cast("bigint") - F.col("x_min")


def box_height() -> Column:
    """Return the box height in pixels."""
    return F.col("y_max").cast("bigint") - F.col("y_min")


def box_area() -> Column:
    """Return the box area in pixels."""
    return box_width() * box_height()


def corrected_class() -> Column:
    """Return the class ID, relabelling large luggage as a car: the detector misclassifies cars seen from above."""
    is_large = (box_width() > MAX_LUGGAGE_SIDE) & (box_height() > MAX_LUGGAGE_SIDE)
    return F.when((F.col("y_class") == LUGGAGE) & is_large, CAR).otherwise(
        F.col("y_class")
    )


def is_vehicle(y_class: Column) -> Column:
    """Check whether the class is car, bus or truck."""
    return y_class.isin(*VEHICLE_CLASSES)


def has_plausible_size() -> Column:
    """Check whether the box is small enough to be a single object."""
    within_max_width = box_width() < F.floor(MAX_WIDTH_SHARE * F.col("width"))
    return within_max_width & (
        box_height() < F.floor(MAX_HEIGHT_SHARE * F.col("height"))
    )


def track_init_min_side() -> Column:
    """Return the length that both sides of a box must exceed to start a track."""
    return F.floor(TRACK_INIT_SIDE_RATIO * F.col("height"))


def shrunk_side() -> Column:
    """Return the side length below which a box is too small to keep tracking."""
    return F.floor(SHRUNK_SIDE_RATIO * track_init_min_side())


def can_start_track() -> Column:
    """Check whether a vehicle detection meets the motion, confidence and size criteria to start a track."""
    exceeds_min_side = F.least(box_width(), box_height()) > track_init_min_side()
    within_max_width = box_width() <= TRACK_INIT_WIDTH_RATIO * F.col("width")
    is_confident = F.col("confidence") > TRACK_INIT_CONFIDENCE
    return (
        F.col("is_moving").eqNullSafe(1)
        & is_confident
        & exceeds_min_side
        & within_max_width
    )


def confirm_frames() -> Column:
    """Return the detection count that a track must exceed to be confirmed as a vehicle."""
    frames = F.floor(CONFIRM_SECONDS * F.col("fps"))
    return F.least(
        F.greatest(frames, F.lit(MIN_CONFIRM_FRAMES)), F.lit(MAX_CONFIRM_FRAMES)
    )


def expiry_frames() -> Column:
    """Return the number of frames a track can go without a detection before it expires."""
    return F.floor(EXPIRY_SECONDS * F.col("fps"))


def exit_edge(vx: Column, vy: Column, is_shrinking: Column) -> Column:
    """Return the frame edge the box is exiting, or null. The box must be near it and approaching it or shrinking."""
    return (
        F.when((F.col("x_min") < EDGE_MARGIN) & ((vx < 0) | is_shrinking), "left")
        .when(
            (F.col("x_max") > F.col("width") - EDGE_MARGIN) & ((vx > 0) | is_shrinking),
            "right",
        )
        .when((F.col("y_min") < EDGE_MARGIN) & ((vy < 0) | is_shrinking), "top")
        .when(
            (F.col("y_max") > F.col("height") - EDGE_MARGIN)
            & ((vy > 0) | is_shrinking),
            "bottom",
        )
    )


def is_too_small_to_track(max_area: Column) -> Column:
    """Check whether the box is too small to track, by side length or relative to the track's maximum area."""
    return (box_area() < max_area / SHRUNK_AREA_FACTOR) | (
        F.least(box_width(), box_height()) < shrunk_side()
    )


def turn_direction(dot_product: Column, cross_product: Column) -> Column:
    """Classify the turn between two unit headings. Since y points down, a positive cross product is a right turn."""
    return (
        F.when(dot_product > TURN_COSINE, STRAIGHT)
        .when(dot_product < -TURN_COSINE, U_TURN)
        .when(cross_product > 0, RIGHT)
        .when(cross_product <= 0, LEFT)
    )


def period_start(frame: Column, window_seconds: int) -> Column:
    """Return the start of the UTC tumbling window of `window_seconds` in which a frame was recorded."""
    epoch_seconds = F.unix_seconds("started_at") + F.floor(frame / F.col("fps"))
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(window_seconds))
    )


def camera_name() -> Column:
    """Return the video's camera name, or 'unknown' if it is null."""
    return F.coalesce("camera", F.lit("unknown"))
