"""Live tables whose results are independent of arrival order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.vehicles import (
    camera_name,
    expiry_frames,
    is_vehicle,
    period_start,
    corrected_class,
)
from kerbside.operators.cars import CAR
from kerbside.operators.decoding import max_class_score
from kerbside.operators.joins import join_video_columns
from kerbside.operators.labelling import (
    MIN_SCORE,
    suppress_frame_candidates,
    collect_frame_candidates,
)
from kerbside.operators.ordered import FRAME, upsert
from kerbside.operators.smoothing import build_watch_alerts
from kerbside.sources.lists import Anchors
from kerbside.streaming.live import (
    BLOCK_BITS,
    Catalogue,
    LiveTable,
    build_block_stream,
    build_catalogued_block_stream,
)
from kerbside.streaming.tables import UpsertTable


def live_labels(
    cells: DataFrame, catalogue: Catalogue, anchors: Anchors, folder: str
) -> LiveTable:
    """Maintain each frame's boxes. A late cell reruns non-maximum suppression for its frame and may replace a box."""
    schema = (
        "video_id bigint, frame bigint, obj_id int, y_class int, confidence int, "
        "x_min int, y_min int, x_max int, y_max int"
    )
    table = UpsertTable(cells.sparkSession, f"{folder}/boxes", FRAME, schema)

    def merge(frames: DataFrame, videos: DataFrame, batch_id: int) -> None:
        # A frame with no remaining boxes gets a tombstone row of nulls, which supersedes the old boxes.
        boxes = suppress_frame_candidates(
            collect_frame_candidates(frames, videos, anchors)
        )
        table.write(boxes.select(*FRAME, F.inline_outer("boxes")), batch_id)

    candidate_cells = cells.filter(max_class_score() > MIN_SCORE).drop("received_at")
    return build_catalogued_block_stream(
        candidate_cells,
        catalogue,
        folder,
        0,
        merge,
        lambda: table.read().filter("obj_id IS NOT NULL"),
    )


def live_alerts(
    frame_scores: DataFrame,
    scenes: Sequence[str],
    watch_list: Sequence[int],
    folder: str,
) -> LiveTable:
    """Maintain a table of watch list alerts, appending each alert exactly once."""
    alerts = build_watch_alerts(frame_scores, scenes, watch_list)
    table = UpsertTable(
        frame_scores.sparkSession,
        f"{folder}/alerts",
        FRAME,
        alerts.schema.toNullable().toDDL(),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        existing_alerts = table.versions(batch_id, batch.select(*FRAME))
        table.write(
            batch.dropDuplicates(FRAME).join(existing_alerts, FRAME, "left_anti"),
            batch_id,
        )

    return LiveTable(alerts, folder, merge, table.read)


def _upsert_two_stage_aggregate(
    changed_partials: DataFrame,
    partial_table: UpsertTable,
    final_table: UpsertTable,
    combine_partials: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Upsert changed per-block partial aggregates, then recompute the final aggregate for each affected key."""
    partial_table.write(changed_partials, batch_id)
    new_partials = partial_table.written_by(batch_id)
    old_partials = partial_table.versions(
        batch_id, new_partials.select(*final_table.keys)
    )
    final_table.write(
        combine_partials(upsert(old_partials, new_partials, partial_table.keys)),
        batch_id,
    )


def live_car_index(track_log: DataFrame, folder: str) -> LiveTable:
    """Maintain an index of each car's frame range, box counts and best confidence, so searches avoid log scans."""
    schema = (
        "video_id bigint, car_id bigint, start_frame bigint, last_frame bigint, "
        "boxes bigint, moving_boxes bigint, best_confidence int"
    )
    partial_table = UpsertTable(
        track_log.sparkSession,
        f"{folder}/car_blocks",
        [*CAR, "block"],
        f"{schema}, block bigint",
    )
    index_table = UpsertTable(track_log.sparkSession, f"{folder}/cars", CAR, schema)

    def combine_partials(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*CAR).agg(
            F.min("start_frame").alias("start_frame"),
            F.max("last_frame").alias("last_frame"),
            F.sum("boxes").alias("boxes"),
            F.sum("moving_boxes").alias("moving_boxes"),
            F.max("best_confidence").alias("best_confidence"),
        )

    def merge(blocks: DataFrame, batch_id: int) -> None:
        changed_partials = blocks.groupBy(*partial_table.keys).agg(
            F.min("frame").alias("start_frame"),
            F.max("frame").alias("last_frame"),
            F.count("*").alias("boxes"),
            F.count_if(F.col("is_moving") == 1).alias("moving_boxes"),
            F.max("confidence").alias("best_confidence"),
        )
        _upsert_two_stage_aggregate(
            changed_partials, partial_table, index_table, combine_partials, batch_id
        )

    boxes = track_log.filter("car_id > 0").select(
        *CAR, "frame", "obj_id", "is_moving", "confidence"
    )
    return build_block_stream(boxes, folder, BLOCK_BITS, merge, index_table.read)


def _sessionize_frames(blocks: DataFrame) -> DataFrame:
    """Split each sorted `frames` array into runs wherever a gap exceeds the tracker's expiry threshold.

    The first and last run of a block are flagged `at_border` because they may continue in other blocks.
    """
    frames = F.col("frames")

    def get_run_start(frame: Column, index: Column) -> Column:
        return F.when(
            (index == 0) | (frame - F.get(frames, index - 1) > expiry_frames() + 1),
            index,
        )

    def build_run(start: Column, run_index: Column) -> Column:
        stop = F.coalesce(F.get("starts", run_index + 1), F.size(frames))
        return F.struct(
            F.get(frames, start).alias("first_frame"),
            F.get(frames, stop - 1).alias("last_frame"),
            (stop - start).alias("frames"),
            ((start == 0) | (stop == F.size(frames))).alias("at_border"),
        )

    with_run_starts = blocks.withColumn(
        "starts", F.array_compact(F.transform(frames, get_run_start))
    )
    return with_run_starts.select(
        *CAR, "block", "fps", F.inline(F.transform("starts", build_run))
    )


def _merge_runs_across_blocks(runs: DataFrame) -> DataFrame:
    """Merge runs across block boundaries into sightings."""
    car_window = Window.partitionBy(*CAR).orderBy("first_frame")
    is_continuation = (
        F.col("first_frame") - F.lag("last_frame").over(car_window)
        <= expiry_frames() + 1
    )
    boundary_runs = runs.filter("at_border").withColumn(
        "start", F.when(~is_continuation.eqNullSafe(True), F.col("first_frame"))
    )
    merged_runs = (
        boundary_runs.withColumn("first_frame", F.max("start").over(car_window))
        .groupBy(*CAR, "first_frame", "fps")
        .agg(F.max("last_frame").alias("last_frame"), F.sum("frames").alias("frames"))
    )
    sightings = merged_runs.unionByName(
        runs.filter(~F.col("at_border")).select(*merged_runs.columns)
    )
    return sightings.withColumn(
        "duration_seconds",
        (F.col("last_frame") - F.col("first_frame") + 1) / F.col("fps"),
    )


def live_sightings(
    track_log: DataFrame, catalogue: Catalogue, folder: str
) -> LiveTable:
    """Maintain each car's continuous sightings, including those in progress. A late row can merge two sightings."""
    spark = track_log.sparkSession
    span_schema = "video_id bigint, car_id bigint, first_frame bigint, last_frame bigint, frames bigint"
    run_schema = f"{span_schema}, block bigint, fps double, at_border boolean"
    runs = UpsertTable(spark, f"{folder}/runs", [*CAR, "block"], run_schema)
    sightings = UpsertTable(
        spark, f"{folder}/sightings", CAR, f"{span_schema}, duration_seconds double"
    )

    def merge(blocks: DataFrame, videos: DataFrame, batch_id: int) -> None:
        by_car_block = join_video_columns(blocks, videos, "fps").groupBy(
            *runs.keys, "fps"
        )
        changed_runs = _sessionize_frames(
            by_car_block.agg(F.sort_array(F.collect_list("frame")).alias("frames"))
        )
        _upsert_two_stage_aggregate(
            changed_runs, runs, sightings, _merge_runs_across_blocks, batch_id
        )

    car_frames = track_log.filter("car_id > 0").select(*CAR, "frame")
    return build_catalogued_block_stream(
        car_frames, catalogue, folder, BLOCK_BITS, merge, sightings.read
    )


def live_traffic(
    detections: DataFrame, catalogue: Catalogue, folder: str, window_seconds: int = 60
) -> LiveTable:
    """Maintain vehicle box counts and the peak per-frame count for each camera and event-time window."""
    # Windows are keyed by epoch second, since data skipping works better on integers than on timestamps.
    spark = detections.sparkSession
    window_keys = ["camera", "second"]
    traffic_schema = "camera string, second bigint, vehicle_boxes bigint, moving_boxes bigint, peak_vehicles bigint"
    partial_keys = [*window_keys, "video_id", "block"]
    partial_schema = f"{traffic_schema}, video_id bigint, block bigint"
    partial_table = UpsertTable(
        spark, f"{folder}/block_windows", partial_keys, partial_schema
    )
    window_table = UpsertTable(spark, f"{folder}/windows", window_keys, traffic_schema)

    def aggregate_traffic(
        df: DataFrame, keys: Sequence[str] = window_keys
    ) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("vehicle_boxes", "moving_boxes"))
        return df.groupBy(*keys).agg(
            *sums, F.max("peak_vehicles").alias("peak_vehicles")
        )

    def merge(blocks: DataFrame, videos: DataFrame, batch_id: int) -> None:
        window_start = F.unix_seconds(period_start(F.col("frame"), window_seconds))
        frame_counts = (
            join_video_columns(blocks, videos, "camera", "started_at", "fps")
            .withColumns({"camera": camera_name(), "second": window_start})
            .groupBy(*partial_keys, "frame")
            .agg(
                F.count("*").alias("vehicle_boxes"),
                F.count_if(F.col("is_moving") == 1).alias("moving_boxes"),
            )
        )
        changed_partials = aggregate_traffic(
            frame_counts.withColumn("peak_vehicles", F.col("vehicle_boxes")),
            partial_keys,
        )
        _upsert_two_stage_aggregate(
            changed_partials, partial_table, window_table, aggregate_traffic, batch_id
        )

    def read() -> DataFrame:
        with_timestamp = window_table.read().withColumn(
            "second", F.timestamp_seconds("second")
        )
        return with_timestamp.withColumnRenamed("second", "window_start")

    vehicles = detections.filter(is_vehicle(corrected_class())).select(
        *FRAME, "obj_id", "is_moving"
    )
    return build_catalogued_block_stream(
        vehicles, catalogue, folder, BLOCK_BITS, merge, read
    )
