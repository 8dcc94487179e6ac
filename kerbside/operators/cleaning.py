"""Filter and deduplicate detections before tracking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.boxes import CORNERS
from kerbside.functions.vehicles import (
    has_plausible_size,
    is_vehicle,
    can_start_track,
    corrected_class,
)
from kerbside.operators.joins import join_video_columns


def filter_valid_detections(detections: DataFrame, videos: DataFrame) -> DataFrame:
    """Drop detections that are oversized or from unknown videos, correct classes and add the tracker's flags.

    Each row is validated independently and enriched with its video's dimensions and frame rate.
    """
    enriched = join_video_columns(detections, videos, "width", "height", "fps")
    corrected = enriched.filter(has_plausible_size()).withColumn(
        "y_class", corrected_class()
    )
    is_vehicle_class = is_vehicle(F.col("y_class"))
    return corrected.select(
        "video_id",
        "frame",
        F.col("obj_id").alias("source_obj_id"),
        "y_class",
        "confidence",
        *CORNERS,
        is_vehicle_class.alias("is_vehicle"),
        (is_vehicle_class & can_start_track()).alias("opens_track"),
        "is_moving",
        "width",
        "height",
        "fps",
    )


def deduplicate_and_renumber_boxes(
    detections: DataFrame, by_frame: bool = False
) -> DataFrame:
    """Drop duplicate rows and assign a 1-based `obj_id` within each frame, ordered by `source_obj_id`.

    Set `by_frame` if the input is already partitioned by frame, so both steps run in the same task. Deduplication
    then reuses that task's sort, which avoids also holding every row in hash tables.
    """
    frame_window = Window.partitionBy("video_id", "frame")
    if by_frame:
        value_cols = detections.drop("video_id", "frame").columns
        previous_row = F.lag(F.struct(*value_cols)).over(
            frame_window.orderBy("source_obj_id", *value_cols)
        )
        flagged = detections.withColumn(
            "repeats", F.struct(*value_cols).eqNullSafe(previous_row)
        )
        deduplicated = flagged.filter("NOT repeats").drop("repeats")
    else:
        deduplicated = detections.distinct()
    return deduplicated.withColumn(
        "obj_id", F.row_number().over(frame_window.orderBy("source_obj_id"))
    )


def clean_detections(
    detections: DataFrame, videos: DataFrame, by_frame: bool = False
) -> DataFrame:
    """Filter, deduplicate and renumber detections for the trackers."""
    return deduplicate_and_renumber_boxes(
        filter_valid_detections(detections, videos), by_frame
    )
