"""Jobs for pixel-level analysis of stored frame images."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import pixels
from kerbside.operators.background import (
    STILLS_PER_RUN,
    detect_motion,
    estimate_backgrounds,
)
from kerbside.operators.counters import (
    compute_background_learning_rates,
    get_last_frames,
)
from kerbside.operators.joins import join_video_columns
from kerbside.operators.recovery import recover_lost_cars
from kerbside.sources.tables import read_table, read_tables
from kerbside.workspace import materialize


def moving_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each detected object is moving, based on the frame's motion mask."""
    return pixels.measure_motion(
        *read_tables(spark, data_dir, "detections", "frame_images")
    )


def car_foreground_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the foreground pixels in each car's box, both in total and exclusive to that car."""
    return pixels.count_foreground(
        *read_tables(spark, data_dir, "track_log", "frame_images")
    )


def car_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each car's dominant colour in a frame, ignoring the background and other cars."""
    return pixels.find_colours(
        *read_tables(spark, data_dir, "track_log", "frame_images")
    )


def recover_missing_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover cars with missing boxes by template matching their last patch in subsequent frames."""
    return recover_lost_cars(
        *read_tables(spark, data_dir, "track_log", "frame_clips", "videos")
    )


def learned_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each video's background by blending its frames, with a higher learning rate when vehicles are fewer.

    Vehicle counts come from `detections`, or from `track_log` for videos that are already archived.
    """
    frame_images, detections, track_log, videos = read_tables(
        spark, data_dir, "frame_images", "detections", "track_log", "videos"
    )
    last_frames = materialize(get_last_frames(frame_images))
    videos_with_images = materialize(
        videos.select("video_id", "width", "height", "fps").join(
            last_frames, "video_id", "left_semi"
        )
    )
    archived_tracks = join_video_columns(
        track_log,
        materialize(
            videos_with_images.join(
                get_last_frames(detections), "video_id", "left_anti"
            )
        ),
    )
    boxes = detections.unionByName(archived_tracks.select(*detections.columns))
    return estimate_backgrounds(
        frame_images,
        compute_background_learning_rates(boxes, videos_with_images, last_frames),
    )


def motion_masks(
    spark: SparkSession, data_dir: str, run_length: int = STILLS_PER_RUN
) -> DataFrame:
    """Compute a motion mask per frame by differencing adjacent frames, for cameras that do not provide masks."""
    return detect_motion(read_table(spark, data_dir, "frame_images"), run_length)
