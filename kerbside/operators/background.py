"""Background estimation from the stills of quiet frames, and motion detection by background subtraction.

Each still is blended into the background at its frame's learning rate. That recurrence unrolls into a weighted mean
whose weights come from a running sum, so the images themselves need no sorting.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import split_index, int_divide
from kerbside.operators.joins import broadcast_if_small
from kerbside.operators.ordered import (
    FRAME,
    counter_block,
    number_rows,
    with_running_aggregates,
)
from kerbside.operators.pixels import is_foreground
from kerbside.workspace import materialize, get_parallelism

# Weights are fixed-point multiples of 1 / WEIGHT_SCALE, so their sums are exact in any order.
WEIGHT_SCALE = 2**40

SUM_BLOCK_BITS, PARTIAL_SUMS = 10, 256

# Two colours match if no channel differs by more than this.
COLOUR_TOLERANCE = 8

# The number of stills per motion detection run, and the mask value of a moving pixel.
STILLS_PER_RUN, MOVING = 32, 255

_IMAGE_KEY = ("video_id", "width", "height")


def compute_still_weights(stills: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each quiet still's `weight` in its video's background: its learning rate, decayed by later stills."""
    updates = materialize(
        stills.select(*FRAME).join(schedule.filter("updates_background"), FRAME)
    )
    rate = F.col("learning_rate")
    aggregates = {"faded": ("sum", F.log1p(-rate))}
    with_decay = with_running_aggregates(
        updates, ["video_id"], [F.desc("frame")], aggregates, -counter_block("frame")
    )
    weight = rate / (1 - rate) * F.exp("faded")
    return with_decay.select(
        *FRAME, F.round(weight * WEIGHT_SCALE).cast("bigint").alias("weight")
    )


def _add_up(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums, total_weight = 0, 0
    for batch in batches:
        for pixels, weight in zip(batch["pixels"], batch["weight"].to_pylist()):
            sums += (
                np.frombuffer(pixels.as_buffer(), np.uint8).astype(np.int64) * weight
            )
            total_weight += weight
    yield _build_image_row(key, sums=sums.tobytes(), weight=total_weight)


def _weighted_mean(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums, total_weight = 0, 0
    for batch in batches:
        sums += sum(
            np.frombuffer(partial_sum.as_buffer(), np.int64)
            for partial_sum in batch["sums"]
        )
        total_weight += sum(batch["weight"].to_pylist())
    yield _build_image_row(
        key,
        background=((2 * sums + total_weight) // max(2 * total_weight, 1))
        .astype(np.uint8)
        .tobytes(),
    )


def _build_image_row(
    key: tuple[pa.Scalar, ...], **values: bytes | int
) -> pa.RecordBatch:
    columns = {
        name: pa.array([value], value.type) for name, value in zip(_IMAGE_KEY, key)
    }
    return pa.record_batch(columns | {name: [value] for name, value in values.items()})


def estimate_backgrounds(stills: DataFrame, schedule: DataFrame) -> DataFrame:
    """Estimate each video's `background`, in the pixel layout of a still. `schedule` provides the learning rates.

    A video's frame blocks are distributed over at most `PARTIAL_SUMS` tasks, which aggregate them one batch at a
    time. Only the partial sums are merged in a single task.
    """
    weighted = stills.join(
        compute_still_weights(stills, schedule).hint("shuffle_hash"), FRAME
    )
    salt = F.pmod(counter_block("frame", SUM_BLOCK_BITS), F.lit(PARTIAL_SUMS)).alias(
        "share"
    )
    key_schema = "video_id bigint, width int, height int"
    salted_groups = weighted.select(*_IMAGE_KEY, salt, "pixels", "weight").groupBy(
        *_IMAGE_KEY, "share"
    )
    partial_sums = salted_groups.applyInArrow(
        _add_up, f"{key_schema}, sums binary, weight bigint"
    )
    return partial_sums.groupBy(*_IMAGE_KEY).applyInArrow(
        _weighted_mean, f"{key_schema}, background binary"
    )


def _dominant_colours(images: np.ndarray) -> np.ndarray:
    """Return, for each pixel, the colour that matches the most other images. Ties go to the earliest image."""
    match_counts = np.zeros(images.shape[:2], np.int16)
    channels = np.moveaxis(images, 2, 0).astype(np.int16)
    for i in range(1, len(images)):
        is_match = (
            np.abs(channels[:, :i] - channels[:, i, None]) <= COLOUR_TOLERANCE
        ).all(axis=0)
        match_counts[:i] += is_match
        match_counts[i] += is_match.sum(axis=0, dtype=np.int16)
    return images[match_counts.argmax(axis=0), np.arange(images.shape[1])]


def _subtract_background(stills: pa.Table) -> pa.Table:
    stills = stills.sort_by("frame")
    images = np.stack(
        [
            np.frombuffer(pixels.as_buffer(), np.uint8).reshape(-1, 3)
            for pixels in stills["pixels"]
        ]
    )
    background = _dominant_colours(images)
    masks = [is_foreground(image, background) for image in images]
    motion = pa.array([(mask * np.uint8(MOVING)).tobytes() for mask in masks])
    with_motion = stills.select([*FRAME, "width", "height"]).append_column(
        "motion", motion
    )
    return with_motion.append_column(
        "moving_share", pa.array([mask.mean() for mask in masks])
    )


def detect_motion(stills: DataFrame, run_length: int = STILLS_PER_RUN) -> DataFrame:
    """Return each still's `motion` mask: pixels that differ from their dominant colour in a run of adjacent stills.

    A video's stills are split into near-equal runs of at most `run_length`. Unlike a median, the dominant colour
    recovers the road even where cars of different colours occlude it most of the time. Runs are assigned from frame
    numbers alone, without the pixel data.
    """
    numbered = number_rows(
        stills.select(*FRAME),
        ["video_id"],
        ["frame"],
        "place",
        0,
        counter_block("frame"),
        "stills",
    )
    n_runs = int_divide(F.col("stills") + (run_length - 1), run_length)
    frame_runs = materialize(
        numbered.select(
            *FRAME, split_index(F.col("place"), F.col("stills"), n_runs).alias("run")
        )
    )
    images = stills.select(*_IMAGE_KEY, "frame", "pixels").join(
        broadcast_if_small(frame_runs), FRAME
    )
    repartitioned = images.repartition(
        get_parallelism(stills.sparkSession), *_IMAGE_KEY, "run"
    )
    schema = "video_id bigint, frame bigint, width int, height int, motion binary, moving_share double"
    return repartitioned.groupBy(*_IMAGE_KEY, "run").applyInArrow(
        _subtract_background, schema
    )
