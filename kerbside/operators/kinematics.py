"""Geometry and motion helpers for the sequential rules. A rectangle is (x_min, y_min, width, height) in pixels."""

from collections.abc import Sequence

import numpy as np

Rectangle = Sequence[int]

# Smoothing gives the previous velocity a weight of 75%. A stored area is only updated by changes of over 5%.
# Trace points are more than sqrt(TRACE_SPACING) pixels apart.
VELOCITY_DECAY = 0.75
AREA_JITTER_TOLERANCE = 0.05
TRACE_SPACING = 500


def area_of(box: Rectangle) -> int:
    """Return the area of the box."""
    return box[2] * box[3]


def centre_of(box: Rectangle) -> tuple[int, int]:
    """Return the geometric centre of the box, rounded down to a whole pixel."""
    x, y, width, height = box
    return x + width // 2, y + height // 2


def squared_distance(a: Sequence[int], b: Sequence[int]) -> int:
    """Return the squared Euclidean distance between two points."""
    return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2


def enclosing_box(a: Rectangle, b: Rectangle) -> Rectangle:
    """Return the smallest rectangle that contains both rectangles."""
    ax, ay, aw, ah = a
    bx, by, bw, bh = b
    x, y = min(ax, bx), min(ay, by)
    return x, y, max(ax + aw, bx + bw) - x, max(ay + ah, by + bh) - y


def intersection_area(a: Rectangle, b: Rectangle) -> float:
    """Return the intersection area under the tracker's convention, which treats (x_min, y_min) as the centre."""
    ax, ay, aw, ah = a
    bx, by, bw, bh = b
    # Most pairs are disjoint, so reject them early using integer arithmetic.
    if (twice_width := aw + bw - 2 * abs(ax - bx)) <= 0 or (
        twice_height := ah + bh - 2 * abs(ay - by)
    ) <= 0:
        return 0.0
    width = min(twice_width / 2, aw, bw)
    height = min(twice_height / 2, ah, bh)
    return width * height if width > 0 and height > 0 else 0.0


def overlap(a: Rectangle, b: Rectangle) -> float:
    """Return the IoU of two rectangles under the tracker's convention."""
    intersection = intersection_area(a, b)
    return intersection and intersection / (a[2] * a[3] + b[2] * b[3] - intersection)


def smooth_velocity(velocity, displacement):
    """Exponentially smooth a velocity with a centre displacement, truncating toward zero. Accepts scalars or arrays."""
    smoothed = VELOCITY_DECAY * velocity + (1 - VELOCITY_DECAY) * displacement
    return int(smoothed) if isinstance(smoothed, float) else smoothed.astype(np.int64)


def next_velocity(
    velocity: Sequence[int], old_box: Rectangle, new_box: Rectangle
) -> tuple[int, int]:
    """Return a track's updated velocity after it moves from `old_box` to `new_box`."""
    return (
        smooth_velocity(
            velocity[0], new_box[0] - old_box[0] + (new_box[2] - old_box[2]) / 2
        ),
        smooth_velocity(
            velocity[1], new_box[1] - old_box[1] + (new_box[3] - old_box[3]) / 2
        ),
    )


def predict_next_box(box: Rectangle, velocity: Sequence[int]) -> Rectangle:
    """Predict the box's next position, assuming constant velocity."""
    return box[0] + velocity[0], box[1] + velocity[1], box[2], box[3]


def stabilise_area(stored_area, area):
    """Return the updated area, ignoring small changes as detector jitter. Accepts scalars or arrays."""
    return stored_area + (area - stored_area) * (
        abs(area - stored_area) > AREA_JITTER_TOLERANCE * stored_area
    )
