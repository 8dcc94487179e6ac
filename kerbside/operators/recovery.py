"""Recovery of cars the detector has lost, by template matching their last image patch against subsequent stills.

Spark finds the track gaps and the stills each one needs from frame numbers alone. Only those stills are then
repartitioned, keyed by short blocks of frames.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.functions.boxes import CORNERS
from kerbside.functions.vehicles import expiry_frames
from kerbside.operators.cars import CAR, compute_velocities_at_frames
from kerbside.operators.joins import join_video_columns
from kerbside.operators.kinematics import smooth_velocity
from kerbside.operators.ordered import BLOCK, FRAME, TASK, counter_block
from kerbside.workspace import materialize, get_parallelism

# The search margin around the predicted box is the larger of a minimum in pixels and a multiple of the speed.
MIN_MARGIN, MARGIN_PER_SPEED = 48, 1.5
MAX_DIFFERENCE = 0.006

BLOCK_BITS = 4

_MATCH_SCHEMA = pa.schema(
    dict.fromkeys([*CAR, "frame"], pa.int64())
    | dict.fromkeys(CORNERS, pa.int32())
    | {"difference": pa.float64(), "recovered": pa.bool_()}
)


def match_template(template: np.ndarray, window: np.ndarray) -> tuple[float, int, int]:
    """Return the lowest normalised squared difference of a template within a search window, and its x and y.

    Cross-correlation is computed by FFT and the sums of squares from a summed-area table. Both are integer-valued, so
    equally good matches tie exactly. Ties go to the topmost, then leftmost, position.
    """
    (height, width, _), shape = template.shape, window.shape[:2]
    spectrum = (
        np.fft.rfft2(window, axes=(0, 1))
        * np.fft.rfft2(template, shape, axes=(0, 1)).conj()
    )
    correlation = np.fft.irfft2(spectrum.sum(axis=2), shape).round()[
        : shape[0] - height + 1, : shape[1] - width + 1
    ]
    integral = np.pad(
        np.square(window, dtype=np.int64).sum(axis=2).cumsum(axis=0).cumsum(axis=1),
        ((1, 0), (1, 0)),
    )
    window_sum_sq = (
        integral[height:, width:]
        - integral[:-height, width:]
        - integral[height:, :-width]
        + integral[:-height, :-width]
    )
    template_sum_sq = float(np.square(template, dtype=np.int64).sum())
    norms = np.sqrt(template_sum_sq * window_sum_sq)
    differences = np.divide(
        template_sum_sq - 2 * correlation + window_sum_sq,
        norms,
        out=np.ones(norms.shape),
        where=norms > 0,
    )
    y, x = divmod(int(differences.argmin()), differences.shape[1])
    return float(differences[y, x]), x, y


def _search_range(low: int, high: int, velocity: int, axis_length: int) -> slice:
    margin = max(MIN_MARGIN, int(MARGIN_PER_SPEED * abs(velocity)))
    return slice(
        *(
            min(max(edge, 0), axis_length - 1)
            for edge in (low + velocity - margin, high + velocity + margin)
        )
    )


def _track_through_gap(gap: dict, images: Mapping[int, np.ndarray]) -> Iterator[dict]:
    x_min, y_min, x_max, y_max, vx, vy = (gap[name] for name in (*CORNERS, "vx", "vy"))
    first_image = images[gap["frame"]]
    has_template = (
        0 <= x_min < x_max <= first_image.shape[1]
        and 0 <= y_min < y_max <= first_image.shape[0]
    )
    template = first_image[y_min:y_max, x_min:x_max]
    for frame in range(gap["frame"] + 1, gap["last_frame"] + 1):
        result = {
            "video_id": gap["video_id"],
            "car_id": gap["car_id"],
            "frame": frame,
            "recovered": False,
        }
        image = images[frame]
        y_range = _search_range(y_min, y_max, vy, len(image))
        x_range = _search_range(x_min, x_max, vx, image.shape[1])
        window = image[y_range, x_range]
        if has_template and np.greater_equal(window.shape, template.shape).all():
            difference, x, y = match_template(template, window)
            dx = x_range.start + x - x_min
            dy = y_range.start + y - y_min
            box = (x_min + dx, y_min + dy, x_max + dx, y_max + dy)
            result |= dict(
                zip(CORNERS, box),
                difference=difference,
                recovered=difference < MAX_DIFFERENCE,
            )
            if result["recovered"]:
                x_min, y_min, x_max, y_max = box
                template = image[y_min:y_max, x_min:x_max]
                vx = smooth_velocity(vx, dx)
                vy = smooth_velocity(vy, dy)
        yield result


def _search_block(gaps: pa.Table, stills: pa.Table) -> pa.Table:
    images = {
        still["frame"]: np.frombuffer(still["pixels"], np.uint8).reshape(
            still["height"], still["width"], 3
        )
        for still in stills.to_pylist()
    }
    return pa.Table.from_pylist(
        [
            result
            for gap in gaps.to_pylist()
            for result in _track_through_gap(gap, images)
        ],
        _MATCH_SCHEMA,
    )


def _find_track_gaps(
    track_log: DataFrame, clips: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return the car points that have a still and precede a searchable gap, which ends at `last_frame`."""
    still_frames = materialize(
        join_video_columns(clips.select(*FRAME).distinct(), videos, "fps")
    )
    points = materialize(
        compute_velocities_at_frames(track_log, still_frames).drop(TASK)
    )
    search_frames = F.sequence(F.col("frame") + 1, F.col("frame") + expiry_frames() + 1)
    lookahead_df = points.join(still_frames, FRAME).select(
        *CAR, F.col("frame").alias("start"), F.explode(search_frames).alias("frame")
    )
    # A non-null `fps` means the frame has a still; a non-null `vx` means the car has reappeared in it.
    joined_df = lookahead_df.join(still_frames, FRAME, "left").join(
        points.select(*CAR, "frame", "vx"), [*CAR, "frame"], "left"
    )
    stop_frame = F.when(F.col("fps").isNull() | F.col("vx").isNotNull(), F.col("frame"))
    last_frame = F.coalesce(F.min(stop_frame) - 1, F.max("frame")).alias("last_frame")
    gap_ends = (
        joined_df.groupBy(*CAR, "start")
        .agg(last_frame)
        .withColumnRenamed("start", "frame")
    )
    return points.join(gap_ends.where("last_frame > frame"), [*CAR, "frame"])


def recover_lost_cars(
    track_log: DataFrame, clips: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return one row per car and searched frame, with the best match's corners, `difference` and `recovered` flag.

    A search starts at each car point that has a still and continues until the track would expire, the car reappears
    or a still is missing. A successful match updates the car's box and template.
    Corners and difference are null if the template is empty, extends outside the image or exceeds the search window.
    """
    gaps = materialize(
        _find_track_gaps(track_log, clips, videos).withColumn(
            "block", counter_block("frame", BLOCK_BITS)
        )
    )
    required_frames = gaps.select(
        *BLOCK, F.explode(F.sequence("frame", "last_frame")).alias("frame")
    ).distinct()
    stills = clips.join(required_frames, FRAME).dropDuplicates([*BLOCK, "frame"])
    partitioned_dfs = (
        df.toDF(*df.columns).repartition(get_parallelism(clips.sparkSession), *BLOCK)
        for df in (gaps, stills)
    )
    grouped_gaps, grouped_stills = (df.groupBy(*BLOCK) for df in partitioned_dfs)
    return grouped_gaps.cogroup(grouped_stills).applyInArrow(
        _search_block, from_arrow_schema(_MATCH_SCHEMA)
    )
