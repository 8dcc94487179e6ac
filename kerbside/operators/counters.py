"""Per-frame counts for each video, including frames with no input rows."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import bitmap_count_distinct, bitmap_word_index
from kerbside.operators.cleaning import filter_valid_detections
from kerbside.operators.ordered import (
    BLOCK,
    FRAME,
    counter_block,
    generate_frames,
    generate_frame_blocks,
    with_running_aggregates,
)
from kerbside.workspace import materialize, get_parallelism

# Background model parameters: the learning rate at the minimum vehicle count, the penalty for excess vehicles,
# the excess at which updates stop, and the initial value of the running minimum.
QUIET_LEARNING_RATE = 0.05
TRAFFIC_PENALTY = 10
TOO_BUSY = 5
FEWEST_AT_START = 1000


def is_matched() -> Column:
    """Return whether a track log row was assigned to a track, confirmed or not."""
    return F.col("is_moving").isin(0, 1)


def get_last_frames(df: DataFrame) -> DataFrame:
    """Return each video's maximum frame number as `last_frame`."""
    return df.groupBy("video_id").agg(F.max("frame").alias("last_frame"))


def _partial_box_counts(boxes: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Return partial counts that sum to the number of distinct `id_col` values in each frame."""
    return (
        boxes.groupBy(*FRAME, bitmap_word_index(id_col))
        .agg(bitmap_count_distinct(id_col).alias(output_col))
        .select(*FRAME, output_col)
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def count_cars(track_log: DataFrame, extents: DataFrame) -> DataFrame:
    """Count confirmed cars (cumulative) and track-matched boxes for each frame up to `last_frame` in `extents`.

    Each block of frames is offset by the total of all preceding blocks, then computes its running sum independently.
    Missing frames are filled in last, so they are never shuffled.
    """
    cars = (
        track_log.filter(F.col("car_id") > 0)
        .groupBy("video_id", "car_id")
        .agg(F.min("frame").alias("frame"))
    )
    block = counter_block("frame").alias("block")
    new_cars = cars.select(*FRAME, F.lit(1).alias("new_cars"))
    blocks = generate_frame_blocks(extents).join(
        new_cars.groupBy("video_id", block).count(), BLOCK, "full"
    )
    preceding_blocks = (
        Window.partitionBy("video_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_total = F.coalesce(F.sum("count").over(preceding_blocks), F.lit(0))
    block_offsets = blocks.select(
        "video_id",
        F.col("first_frame").alias("frame"),
        "last_frame",
        preceding_total.alias("new_cars"),
    )

    partial_counts = _union_all(
        block_offsets,
        new_cars,
        _partial_box_counts(track_log.filter(is_matched()), "obj_id", "cars_matched"),
    )
    repartitioned = partial_counts.select("*", block).repartition(
        get_parallelism(track_log.sparkSession), *BLOCK
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("new_cars", "cars_matched")
    )
    frame_counts = repartitioned.groupBy(*BLOCK, "frame").agg(
        *sums, F.max("last_frame").alias("last_frame")
    )

    block_window = Window.partitionBy(*BLOCK).orderBy("frame")
    fill_end_frame = F.least(
        F.lead("frame").over(block_window) - 1, F.max("last_frame").over(block_window)
    )
    totals = frame_counts.withColumns(
        {
            "cars_total": F.sum("new_cars").over(block_window),
            "holds_until": fill_end_frame,
        }
    )
    filled = totals.filter(F.col("frame").between(1, F.col("holds_until"))).select(
        "video_id",
        "cars_total",
        "cars_matched",
        F.posexplode(F.sequence("frame", "holds_until")).alias("gap", "frame"),
    )
    matched_count = F.when(F.col("gap") == 0, F.col("cars_matched")).otherwise(0)
    return filled.select(*FRAME, "cars_total", matched_count.alias("cars_matched"))


def compute_background_learning_rates(
    detections: DataFrame, videos: DataFrame, extents: DataFrame
) -> DataFrame:
    """Compute per-frame background learning rates, which fall as the vehicle count rises above its running minimum.

    Each known video has a row for every frame up to its `last_frame` in `extents`.
    """
    vehicles = filter_valid_detections(detections, videos).filter("is_vehicle")
    partial_counts = _partial_box_counts(
        vehicles.filter(F.col("frame") >= 1), "source_obj_id", "vehicles"
    )
    with_all_frames = _union_all(
        generate_frames(extents.join(videos, "video_id", "left_semi")), partial_counts
    )
    frame_counts = materialize(
        with_all_frames.groupBy(*FRAME).agg(
            F.coalesce(F.sum("vehicles"), F.lit(0)).alias("vehicles")
        )
    )
    running_min = {"fewest": ("min", F.least("vehicles", F.lit(FEWEST_AT_START)))}
    excess = F.col("vehicles") - F.col("fewest")
    return with_running_aggregates(
        frame_counts, ["video_id"], ["frame"], running_min, counter_block("frame")
    ).withColumns(
        {
            "learning_rate": QUIET_LEARNING_RATE / (1 + TRAFFIC_PENALTY * excess**4),
            "updates_background": excess < TOO_BUSY,
        }
    )
