"""Bounding box geometry as column expressions. The y axis points down."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CORNERS = ("x_min", "y_min", "x_max", "y_max")

# Source of a box's fields: a struct column, a DataFrame alias, or None for top-level columns.
Source = Column | str | None


def _fields(source: Source, *names: str) -> list[Column]:
    if isinstance(source, Column):
        return [source[name] for name in names]
    return [F.col(f"{source}.{name}" if source else name) for name in names]


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to the range [`lower`, `upper`]."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


class Edges(NamedTuple):
    """A bounding box in corner format (left, top, right, bottom)."""

    left: Column
    top: Column
    right: Column
    bottom: Column

    @classmethod
    def of(cls, source: Source = None) -> "Edges":
        """Build a box from the corner columns `x_min`, `y_min`, `x_max` and `y_max`."""
        return cls(*(corner.cast("double") for corner in _fields(source, *CORNERS)))

    @property
    def area(self) -> Column:
        """The area of the box."""
        return (self.right - self.left) * (self.bottom - self.top)

    def box(self) -> "Box":
        """Convert to centre-size format."""
        left, top, right, bottom = self
        return Box(
            (left + right) * 0.5, (top + bottom) * 0.5, right - left, bottom - top
        )

    def scaled(self, width: Column, height: Column) -> "Edges":
        """Scale normalised coordinates to pixels for the given image size."""
        return Edges(
            self.left * width,
            self.top * height,
            self.right * width,
            self.bottom * height,
        )

    def clipped(self, min_coord: int, max_x: Column, max_y: Column) -> "Edges":
        """Clip left and top to at least `min_coord`, and right and bottom to at most `max_x` and `max_y`."""
        left, top = (
            F.greatest(edge, F.lit(float(min_coord))) for edge in (self.left, self.top)
        )
        return Edges(left, top, F.least(self.right, max_x), F.least(self.bottom, max_y))

    def columns(self) -> list[Column]:
        """Return the four corner columns."""
        return [edge.alias(name) for edge, name in zip(self, CORNERS)]


class Box(NamedTuple):
    """A bounding box in centre-size format (x, y, w, h)."""

    x: Column
    y: Column
    w: Column
    h: Column

    @classmethod
    def of(cls, source: Source = None) -> "Box":
        """Build a box from the columns `x`, `y`, `w` and `h`."""
        return cls(*_fields(source, *cls._fields))

    @classmethod
    def tracked(cls, source: Source = None) -> "Box":
        """Build the pixel box used for track matching: original size, but centred on (`x_min`, `y_min`).

        The tracker's thresholds were tuned for this convention. Use `Edges.of(source).box()` for the actual box.
        """
        left, top, right, bottom = Edges.of(source)
        return cls(left, top, right - left, bottom - top)

    @property
    def area(self) -> Column:
        """The area of the box."""
        return self.w * self.h

    def edges(self) -> Edges:
        """Convert to corner format."""
        half_w, half_h = self.w * 0.5, self.h * 0.5
        return Edges(self.x - half_w, self.y - half_h, self.x + half_w, self.y + half_h)

    def scaled(self, width: Column, height: Column) -> "Box":
        """Scale normalised coordinates to pixels for the given image size."""
        return Box(self.x * width, self.y * height, self.w * width, self.h * height)

    def columns(self, prefix: str = "") -> list[Column]:
        """Return the columns `x`, `y`, `w` and `h`, with an optional name prefix."""
        return [value.alias(prefix + name) for name, value in self._asdict().items()]


def intersection_area(a: Edges, b: Edges) -> Column:
    """Return the intersection area of two boxes, or 0 if either is empty."""
    width = F.least(a.right, b.right) - F.greatest(a.left, b.left)
    height = F.least(a.bottom, b.bottom) - F.greatest(a.top, b.top)
    return F.greatest(width, F.lit(0.0)) * F.greatest(height, F.lit(0.0))


def intersects(a: Edges, b: Edges) -> Column:
    """Check whether two boxes touch or overlap. This is a cheap prefilter with no false negatives."""
    overlaps_x = (a.left <= F.greatest(b.left, b.right)) & (
        b.left <= F.greatest(a.left, a.right)
    )
    return (
        overlaps_x
        & (a.top <= F.greatest(b.top, b.bottom))
        & (b.top <= F.greatest(a.top, a.bottom))
    )


def union(a: Box, b: Box) -> Column:
    """Return the union area of two boxes."""
    return a.area + b.area - intersection_area(a.edges(), b.edges())


def iou_from_areas(intersection: Column, area_a: Column, area_b: Column) -> Column:
    """Return the IoU of two boxes from their intersection and individual areas, or 0 if they do not overlap."""
    return F.when(
        intersection > 0, F.try_divide(intersection, area_a + area_b - intersection)
    ).otherwise(0.0)


def iou(a: Box, b: Box) -> Column:
    """Return the intersection over union (IoU) of two boxes, or 0 if they do not overlap."""
    return iou_from_areas(intersection_area(a.edges(), b.edges()), a.area, b.area)


def edges_iou(a: Edges, b: Edges) -> Column:
    """Return the IoU of two boxes in corner format."""
    return iou_from_areas(intersection_area(a, b), a.area, b.area)


def enclosing_box(a: Edges, b: Edges) -> Edges:
    """Return the smallest box that encloses both boxes."""
    return Edges(
        F.least(a.left, b.left),
        F.least(a.top, b.top),
        F.greatest(a.right, b.right),
        F.greatest(a.bottom, b.bottom),
    )


def squared_norm(*components: Column) -> Column:
    """Return the sum of the squared components."""
    first, *rest = (component * component for component in components)
    return sum(rest, first)


def box_distance(a: Box, b: Box) -> Column:
    """Return the Euclidean distance between two boxes, treated as (x, y, w, h) vectors."""
    return F.sqrt(squared_norm(*(coord_a - coord_b for coord_a, coord_b in zip(a, b))))


def encode_box(box: Box, anchor: Box) -> Box:
    """Encode a box as deltas from an anchor: centre offsets divided by anchor size, and log2 size ratios."""
    return Box(
        (box.x - anchor.x) / anchor.w,
        (box.y - anchor.y) / anchor.h,
        F.log2(box.w / anchor.w),
        F.log2(box.h / anchor.h),
    )


def decode_box(delta: Box, anchor: Box) -> Box:
    """Decode anchor-relative deltas into a box. This is the inverse of `encode_box`."""
    return Box(
        delta.x * anchor.w + anchor.x,
        delta.y * anchor.h + anchor.y,
        2.0**delta.w * anchor.w,
        2.0**delta.h * anchor.h,
    )
