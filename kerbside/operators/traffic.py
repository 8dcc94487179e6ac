"""Aggregations over the full track archive, grouped by camera or video."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.vehicles import box_area, camera_name, period_start
from kerbside.operators.cars import CAR, filter_confirmed_cars, summarize_passages
from kerbside.operators.joins import join_video_columns
from kerbside.sources.logs import TRACK_LOG_FIELDS

QUARTER_HOUR_SECONDS = 900

# 2 ** 14 HLL buckets give a 0.8% standard error on distinct car counts; quantile rank error is at most 1/2000.
SKETCH_BITS, QUANTILE_ACCURACY = 14, 2000


def count_turning_movements(
    track_log: DataFrame, videos: DataFrame, period_seconds: int = QUARTER_HOUR_SECONDS
) -> DataFrame:
    """Compute car count, heavy vehicle count and mean time in view per camera, period and turn direction."""
    grouped = (
        summarize_passages(track_log)
        .join(videos, "video_id")
        .groupBy(
            camera_name().alias("camera"),
            period_start(F.col("first_frame"), period_seconds).alias("period_start"),
            F.coalesce("direction", F.lit("unknown")).alias("direction"),
        )
    )
    return grouped.agg(
        F.count("*").alias("cars"),
        F.count_if("is_heavy").alias("heavy_cars"),
        F.avg((F.col("last_frame") - F.col("first_frame") + 1) / F.col("fps")).alias(
            "mean_seconds"
        ),
    )


def estimate_camera_profiles(track_log: DataFrame, videos: DataFrame) -> DataFrame:
    """Estimate the distinct car count and box area percentiles per camera using mergeable sketches."""
    boxes = join_video_columns(filter_confirmed_cars(track_log), videos, "camera")
    profiles = boxes.groupBy(camera_name().alias("camera")).agg(
        F.count("*").alias("boxes"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*CAR), SKETCH_BITS)).alias(
            "cars"
        ),
        F.percentile_approx(box_area(), [0.5, 0.95], QUANTILE_ACCURACY).alias("areas"),
    )
    return profiles.withColumns(
        {"area_p50": F.col("areas")[0], "area_p95": F.col("areas")[1]}
    ).drop("areas")


def describe_videos(track_log: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max of each track log column per video in one pass."""
    aggregations = {
        "value_count": F.count,
        "mean": F.avg,
        "stddev": F.stddev_samp,
        "min_value": lambda name: F.min(name).cast("bigint"),
        "max_value": lambda name: F.max(name).cast("bigint"),
    }
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(agg_fn(name).alias(stat) for stat, agg_fn in aggregations.items())
        )
        for name in TRACK_LOG_FIELDS
    ]
    video_stats = track_log.groupBy("video_id").agg(
        F.array(*column_stats).alias("columns")
    )
    return video_stats.select("video_id", F.inline("columns"))


def summarise_archive(track_log: DataFrame) -> DataFrame:
    """Return the record count, distinct car count, and first and last frame of each video."""
    return track_log.groupBy("video_id").agg(
        F.count("*").alias("records"),
        F.count_distinct(F.when(F.col("car_id") > 0, F.col("car_id"))).alias("cars"),
        F.min("frame").alias("first_frame"),
        F.max("frame").alias("last_frame"),
    )
