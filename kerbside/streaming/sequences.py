"""Live tables in which each frame depends on earlier frames: alarm levels and counters.

A micro-batch recomputes the blocks that received new rows, then any later blocks whose entry state changed as a
result. The state carried between blocks is persisted in each block's summary, so it survives a restart.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.cars import CAR
from kerbside.operators.counters import is_matched
from kerbside.operators.folds import NO_STATE, SEAM_COLUMNS, BlockFold
from kerbside.operators.ordered import BLOCK, counter_block, upsert
from kerbside.operators.smoothing import (
    ALARM_RULE,
    compute_incident_scores,
    with_alarm_level,
)
from kerbside.operators.tracking import RUN_UP_FRAMES
from kerbside.streaming.live import BLOCK_BITS, LiveTable, build_block_stream
from kerbside.streaming.tables import BlockTable, UpsertTable
from kerbside.workspace import materialize

BOUNDARY_STATE_SCHEMA = ", ".join(f"{state} string" for state in SEAM_COLUMNS)


def reconcile_speculative_blocks(
    fold: BlockFold,
    table: BlockTable,
    speculative: DataFrame,
    context: DataFrame,
    batch_id: int,
) -> DataFrame:
    """Reconcile speculative blocks with the boundary states in `context`, returning all recomputed blocks' rows."""

    def load_blocks(blocks: DataFrame) -> DataFrame:
        existing_rows = table.load(context.join(blocks, BLOCK, "left_semi"), batch_id)
        return upsert(existing_rows.select(*speculative.columns), speculative, BLOCK)

    # The last block before the change is already correct, so treat it as the video's first and skip earlier blocks.
    preceding_block = (
        context.filter("is_earlier")
        .groupBy("video_id")
        .agg(
            F.max("block").alias("block"),
            F.lit(NO_STATE).alias("entry_state"),
            F.max_by("exit_state", "block").alias("exit_state"),
        )
    )
    boundary_states = upsert(
        fold.seams(context.filter("NOT is_earlier")), fold.seams(speculative), BLOCK
    ).unionByName(preceding_block)
    recomputed = speculative
    for repair in fold.repairs(boundary_states, load_blocks):
        recomputed = repair.applied_to(recomputed)
    return recomputed


def live_alarms(
    frame_scores: DataFrame, folder: str, bits: int = BLOCK_BITS
) -> LiveTable:
    """Maintain each scored frame's incident score, smoothed in frame order and mapped to an alarm level."""
    fold = BlockFold(
        ALARM_RULE, ["video_id"], ["frame"], bits, min(RUN_UP_FRAMES, 1 << bits)
    )
    row_schema = f"frame bigint, raw_score double, alarm double, alarm_level int, {BOUNDARY_STATE_SCHEMA}"
    table = BlockTable(
        frame_scores.sparkSession, folder, row_schema, BOUNDARY_STATE_SCHEMA
    )

    def merge(blocks: DataFrame, batch_id: int) -> None:
        recomputed = reconcile_speculative_blocks(
            fold,
            table,
            fold.guess(blocks.drop("block")),
            table.context(blocks, batch_id),
            batch_id,
        )
        table.write(with_alarm_level(recomputed), fold.seams(recomputed), batch_id)

    scores = compute_incident_scores(frame_scores)
    return build_block_stream(
        scores,
        folder,
        bits,
        merge,
        lambda: table.rows.read().drop("block", *SEAM_COLUMNS),
    )


def with_cumulative_car_count(summaries: DataFrame) -> DataFrame:
    """Recompute `cars_before` as the first stored count plus the running sum of `new_cars` in preceding blocks."""
    video_window = Window.partitionBy("video_id")
    preceding_window = video_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counts = (
        F.min("cars_before").over(video_window),
        F.sum("new_cars").over(preceding_window),
    )
    return summaries.withColumn(
        "cars_before", sum(F.coalesce(count, F.lit(0)) for count in counts)
    )


def live_counters(
    track_log: DataFrame, folder: str, bits: int = BLOCK_BITS
) -> LiveTable:
    """Maintain the cumulative car count and matched box count per logged frame. Late cars update later totals."""
    spark = track_log.sparkSession
    first_frame_table = UpsertTable(
        spark,
        f"{folder}/first_frames",
        CAR,
        "video_id bigint, car_id bigint, frame bigint",
    )
    table = BlockTable(
        spark,
        folder,
        "frame bigint, cars_total bigint, cars_matched bigint",
        "debuts array<struct<frame: bigint, car_id: bigint>>, cars_before bigint",
    )

    def merge(blocks: DataFrame, batch_id: int) -> None:
        batch_first_frames = (
            blocks.filter("car_id > 0").groupBy(*CAR).agg(F.min("frame").alias("frame"))
        )
        stored_first_frames = first_frame_table.versions(
            batch_id, batch_first_frames.select(*CAR)
        ).select(*CAR, F.col("frame").alias("known"))
        first_frame_table.write(
            batch_first_frames.join(stored_first_frames, CAR, "left").filter(
                "known IS NULL OR frame < known"
            ),
            batch_id,
        )

        context = table.context(blocks, batch_id)
        first_frames = upsert(
            context.select("video_id", F.inline("debuts")),
            first_frame_table.written_by(batch_id),
            CAR,
        )
        new_cars_per_block = first_frames.groupBy(
            "video_id", counter_block("frame", bits).alias("block")
        ).agg(
            F.sort_array(F.collect_list(F.struct("frame", "car_id"))).alias("debuts"),
            F.count("*").alias("new_cars"),
        )
        block_state = F.struct("debuts", "cars_before")
        stored_summaries = context.select(
            *BLOCK, "cars_before", block_state.alias("was")
        )
        affected_blocks = blocks.select(*BLOCK, F.lit(True).alias("touched")).distinct()
        summaries = with_cumulative_car_count(
            stored_summaries.join(affected_blocks, BLOCK, "full").join(
                new_cars_per_block, BLOCK, "left"
            )
        )
        changed_summaries = materialize(
            summaries.filter(F.col("touched") | ~block_state.eqNullSafe(F.col("was")))
        )

        matched_counts = blocks.groupBy(*BLOCK, "frame").agg(
            F.count_if("matched").alias("cars_matched")
        )
        frame_rows = table.load(
            changed_summaries.filter("touched IS NULL"), batch_id
        ).unionByName(matched_counts, allowMissingColumns=True)
        new_cars_up_to_frame = F.filter(
            "debuts", lambda first_seen: first_seen["frame"] <= F.col("frame")
        )
        cars_total = F.col("cars_before") + F.coalesce(
            F.array_size(new_cars_up_to_frame), F.lit(0)
        )
        table.write(
            frame_rows.join(changed_summaries, BLOCK).withColumn(
                "cars_total", cars_total
            ),
            changed_summaries,
            batch_id,
        )

    boxes = track_log.select(
        "video_id", "frame", "obj_id", "car_id", is_matched().alias("matched")
    )
    return build_block_stream(
        boxes, folder, bits, merge, lambda: table.rows.read().drop("block")
    )
