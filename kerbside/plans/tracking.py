"""Jobs that build vehicle tracks, frame counters and turn counts from detections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.boxes import CORNERS
from kerbside.functions.vehicles import LEFT, RIGHT, STRAIGHT, U_TURN
from kerbside.operators.cars import turns
from kerbside.operators.cleaning import clean_detections
from kerbside.operators.counters import (
    compute_background_learning_rates,
    count_cars,
    get_last_frames,
)
from kerbside.operators.joins import join_video_columns
from kerbside.operators.staged_tracking import build_track_log
from kerbside.operators.tracking import NO_TRACK, track_cars
from kerbside.operators.worker_logs import merge_logs
from kerbside.plans.labelling import label_frames
from kerbside.sources import files, logs
from kerbside.sources.sinks import overwrite_video_partitions
from kerbside.sources.storage import exists
from kerbside.sources.tables import read_table, read_tables
from kerbside.workspace import materialize, resolve_output_folder

_TURN_COUNTS = {
    "straight": STRAIGHT,
    "left_turns": LEFT,
    "right_turns": RIGHT,
    "u_turns": U_TURN,
}
_CHAIN_SCHEMA = ", ".join(
    f"{name} bigint"
    for name in ("video_id", "boxes", "vehicle_boxes", "cars", *_TURN_COUNTS)
)


def detection_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare detections for tracking: drop oversized boxes, renumber, correct classes and set the tracker flags."""
    cleaned = clean_detections(*read_tables(spark, data_dir, "detections", "videos"))
    return cleaned.select(
        "video_id",
        "frame",
        "obj_id",
        "source_obj_id",
        "y_class",
        "confidence",
        *CORNERS,
        "is_vehicle",
        "opens_track",
    )


def background_learning_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per frame and flag the low-traffic frames that can update the background model."""
    detections, videos = read_tables(spark, data_dir, "detections", "videos")
    return compute_background_learning_rates(
        detections, videos, get_last_frames(detections)
    )


def track_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link vehicle detections into tracks with car IDs and write them partitioned by video and sorted by frame."""
    detections, videos = read_tables(spark, data_dir, "detections", "videos")
    tracks = track_cars(clean_detections(detections, videos))
    overwrite_video_partitions(
        tracks, detections, f"{resolve_output_folder(spark, output_dir)}/tracks"
    )
    return tracks


def track_vehicles_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track with staged matching and split-box merging; write each video's track log, counters and turn file."""
    detections, videos = read_tables(spark, data_dir, "detections", "videos")
    track_log = materialize(build_track_log(clean_detections(detections, videos)))
    last_frames = materialize(
        get_last_frames(detections).join(videos, "video_id", "left_semi")
    )
    counters = count_cars(track_log, last_frames)
    outputs = (
        logs.format_track_log(track_log),
        logs.format_counter_files(counters),
        logs.format_turn_file(turns(track_log)),
    )
    logs.write_video_files(
        resolve_output_folder(spark, output_dir), last_frames, *outputs
    )
    return track_log


def frame_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the cumulative car count and matched box count per frame, and write both counter files per video."""
    track_log = read_table(spark, data_dir, "track_log")
    last_frames = materialize(get_last_frames(track_log))
    counters = materialize(count_cars(track_log, last_frames))
    logs.write_video_files(
        resolve_output_folder(spark, output_dir),
        last_frames,
        logs.format_counter_files(counters),
    )
    return counters


def _with_default_motion_flag(tracks: DataFrame) -> DataFrame:
    """Add `is_moving` for videos without motion masks, treating every box assigned to a track as moving."""
    return tracks.withColumn(
        "is_moving", F.when(F.col("car_id") != NO_TRACK, 1).otherwise(NO_TRACK)
    )


def cells_to_car_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label the network's grid cells, track vehicles, publish the logs, and query them for each car's frame range.

    Overwrites the detector log and track log in `videos/<video_id>` for each labelled video. The track log marks every
    tracked box as moving and sets `dx` and `dy` to 0. Other videos are left unchanged and excluded from the result.
    """
    folder = resolve_output_folder(spark, output_dir)
    cells, videos = read_tables(spark, data_dir, "frame_cells", "videos")
    detections = label_frames(spark, data_dir, folder).withColumn("is_moving", F.lit(1))
    tracks = track_cars(
        clean_detections(detections, videos), carried=["y_class", "confidence"]
    )
    track_log = _with_default_motion_flag(tracks).withColumns(
        {"dx": F.lit(0), "dy": F.lit(0)}
    )
    labelled_videos = materialize(
        videos.select("video_id", "fps").join(
            cells.select("video_id").distinct(), "video_id"
        )
    )
    logs.write_video_files(folder, labelled_videos, logs.format_track_log(track_log))

    published = logs.parse_track_lines(
        files.read_track_log_lines(spark, f"{folder}/videos")
    ).filter("car_id > 0")
    cars = published.groupBy(
        files.derive_video_id(F.col("video_name")).alias("video_id"), "car_id"
    ).agg(
        F.min("frame").alias("start_frame"),
        F.max("frame").alias("last_frame"),
        F.count("*").alias("boxes"),
    )
    return (
        cars.join(labelled_videos, "video_id")
        .withColumn("start_seconds", F.col("start_frame") / F.col("fps"))
        .drop("fps")
    )


def _run_pipeline(worker_logs: DataFrame, videos: DataFrame, folder: str) -> DataFrame:
    """Merge worker logs, clean and track the detections, write the output files, and return counts per video."""
    merged = merge_logs(worker_logs, by_frame=True)
    # These videos have no motion masks, so treat every box as moving.
    cleaned = clean_detections(
        merged.boxes.withColumn("is_moving", F.lit(1)), videos, by_frame=True
    )
    tracks = materialize(track_cars(cleaned))
    car_turns = materialize(turns(tracks))
    overwrite_video_partitions(
        merged.quarantine,
        videos,
        f"{folder}/quarantine/worker_lines",
        order=["line_no", "worker"],
    )
    logs.write_video_files(
        folder,
        videos,
        logs.concat_lines_by_frame(
            logs.format_detector_log(merged.frames, merged.boxes)
        ),
        logs.format_track_rows_file(tracks),
        logs.format_counter_files(
            count_cars(
                _with_default_motion_flag(tracks), get_last_frames(merged.frames)
            )
        ),
        logs.format_turn_file(car_turns),
    )

    combined = videos.select("video_id")
    for df, column in (
        (merged.boxes, "worker"),
        (tracks, "car_id"),
        (car_turns, "direction"),
    ):
        combined = combined.unionByName(
            df.select("video_id", column), allowMissingColumns=True
        )
    return combined.groupBy("video_id").agg(
        F.count("worker").alias("boxes"),
        F.count("car_id").alias("vehicle_boxes"),
        F.greatest(F.max("car_id"), F.lit(0)).alias("cars"),
        *(
            F.count_if(F.col("direction") == direction).alias(name)
            for name, direction in _TURN_COUNTS.items()
        ),
    )


def logs_to_turn_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    videos_per_wave: int = 500_000,
) -> DataFrame:
    """Run the full offline pipeline, from worker logs to car counts per video and turn direction.

    Videos are processed in batches of `videos_per_wave`. Once a batch's files are written, its counts are appended
    to the `finished` table. A restart with the same `output_dir` skips the videos already in that table.
    """
    folder = resolve_output_folder(spark, output_dir)
    finished_path = f"{folder}/finished"
    worker_logs, videos = read_tables(spark, data_dir, "worker_logs", "videos")
    video_metadata = videos.select("video_id", "width", "height", "fps")
    logged_videos = materialize(
        video_metadata.join(worker_logs.select("video_id").distinct(), "video_id")
    )

    def read_finished() -> DataFrame:
        if exists(spark, finished_path):
            return spark.read.schema(_CHAIN_SCHEMA).parquet(finished_path)
        return spark.createDataFrame([], _CHAIN_SCHEMA).limit(0)

    while True:
        batch = materialize(
            logged_videos.join(read_finished(), "video_id", "left_anti")
            .orderBy("video_id")
            .limit(videos_per_wave)
        )
        min_id, max_id, batch_size = batch.agg(
            F.min("video_id"), F.max("video_id"), F.count("*")
        ).first()
        if batch_size:
            logs_in_range = worker_logs.filter(
                F.col("video_id").between(min_id, max_id)
            )
            counts = _run_pipeline(
                join_video_columns(logs_in_range, batch), batch, folder
            )
            counts.write.mode("append").parquet(finished_path)
        if batch_size < videos_per_wave:
            return read_finished().join(logged_videos, "video_id", "left_semi")
