"""Incremental ingestion of source files into the input tables.

Each command appends only new videos, images or files to its table, as new Parquet files. Existing rows are never
modified, so the commands are idempotent.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kerbside.operators.catalog import catalogue_videos
from kerbside.operators.ordered import number_rows
from kerbside.operators.pixels import measure_motion
from kerbside.operators.worker_logs import merge_logs
from kerbside.sources import files
from kerbside.sources.logs import DETECTOR_LOG, parse_track_lines
from kerbside.sources.storage import exists
from kerbside.sources.tables import (
    append_new_rows,
    append_new_to_table,
    filter_new_rows,
    read_table,
    table_path,
)
from kerbside.workspace import materialize

_LIST_ENTRY = ("task", "edition", "image_set", "image_path")


def ingest_videos(spark: SparkSession, root: str, data_dir: str) -> None:
    """Ingest `videos` from the `metadata.json` in each video's directory.

    Videos without a valid resolution or frame rate are written to `quarantine/videos`.
    """
    dirs_df = files.read_video_folders(spark, root).withColumn(
        "video_id", files.derive_video_id(F.col("video_name"))
    )
    videos_df = materialize(catalogue_videos(dirs_df))
    is_valid = F.coalesce(
        (F.col("width") > 0) & (F.col("height") > 0) & (F.col("fps") > 0), F.lit(False)
    )
    append_new_to_table(videos_df.filter(is_valid), data_dir, "videos")
    append_new_rows(
        videos_df.filter(~is_valid), f"{data_dir}/quarantine/videos", ["video_id"]
    )


def ingest_track_logs(spark: SparkSession, root: str, data_dir: str) -> None:
    """Build `track_log` from the `out.log` in each video's folder; bad lines go to `quarantine/track_lines`."""
    lines_df = files.read_track_log_lines(spark, root)
    parsed_df = parse_track_lines(lines_df).withColumns(
        {
            "video_id": files.derive_video_id(F.col("video_name")),
            "received_at": F.current_timestamp(),
        }
    )
    append_new_to_table(parsed_df.filter("is_good"), data_dir, "track_log")
    append_new_rows(
        parsed_df.filter("NOT is_good").select(*lines_df.columns),
        f"{data_dir}/quarantine/track_lines",
        ["file_path"],
    )


def ingest_worker_logs(spark: SparkSession, root: str, data_dir: str) -> None:
    """Ingest `worker_logs` from the `<name>_<worker>.log` files in each video's directory."""
    append_new_to_table(
        files.read_worker_logs(spark, root),
        data_dir,
        "worker_logs",
        ["video_id", "worker"],
    )


def ingest_detections(
    spark: SparkSession, root: str, data_dir: str, names: str = DETECTOR_LOG
) -> None:
    """Ingest `detections` by merging the detector logs that match the glob `names` in each video's directory.

    `is_moving` is derived from the frame's motion mask in `frame_images` when available. All other boxes default
    to moving, so that they can start tracks. Invalid records are written to `quarantine/detector_lines`.
    """
    lines_df = files.read_worker_logs(spark, root, names)
    merged = merge_logs(
        filter_new_rows(lines_df, table_path(data_dir, "detections"), ["video_id"])
    )
    if exists(spark, table_path(data_dir, "frame_images")):
        motion_df = measure_motion(
            merged.boxes, read_table(spark, data_dir, "frame_images")
        )
        boxes_df = merged.boxes.join(
            motion_df, ["video_id", "frame", "obj_id"], "left"
        ).fillna({"is_moving": 1})
    else:
        boxes_df = merged.boxes.withColumn("is_moving", F.lit(1))
    append_new_to_table(
        boxes_df.withColumn("received_at", F.current_timestamp()),
        data_dir,
        "detections",
    )
    append_new_rows(
        merged.quarantine, f"{data_dir}/quarantine/detector_lines", ["video_id"]
    )


def ingest_images(
    spark: SparkSession, root: str, data_dir: str, lists: str = "lists"
) -> None:
    """Ingest `images` from the manifests `<lists>/<task>/<edition>_<image set>.txt` and the image headers.

    Manifests and their paths are relative to `root`. Entries with no readable image are written to
    `quarantine/images`. New entries are assigned IDs after the highest existing `image_id`.
    """
    manifest_df = files.read_image_lists(spark, f"{root}/{lists}")
    if exists(spark, table_path(data_dir, "images")):
        existing_df = read_table(spark, data_dir, "images")
        join_key = F.struct(*_LIST_ENTRY).alias("entry")
        next_id = (existing_df.agg(F.max("image_id")).first()[0] or 0) + 1
        entries_df = manifest_df.select(F.col("image_id").alias("place"), join_key)
        new_entries_df = entries_df.join(
            existing_df.select(join_key), "entry", "left_anti"
        )
        manifest_df = number_rows(
            new_entries_df, [], ["place"], "image_id", next_id
        ).select("image_id", "entry.*")
    images_df = materialize(
        manifest_df.join(files.read_image_sizes(spark, root), "image_path", "left")
    )
    is_valid = F.coalesce(F.least("width", "height") > 0, F.lit(False))
    append_new_to_table(images_df.filter(is_valid), data_dir, "images", ["image_id"])
    append_new_rows(
        images_df.filter(~is_valid),
        f"{data_dir}/quarantine/images",
        ["task", "edition", "image_path"],
    )


def ingest_raw_files(spark: SparkSession, root: str, data_dir: str) -> None:
    """Ingest `raw_files` from all files under `root`: annotations, labels, masks, matrices and batches."""
    append_new_to_table(
        files.read_raw_files(spark, root), data_dir, "raw_files", ["file_path"]
    )


def ingest_model_lists(spark: SparkSession, root: str, data_dir: str) -> None:
    """Build `model_lists` from a folder of line files, such as `anchors.txt` and `objects.names`."""
    append_new_to_table(
        files.read_model_lists(spark, root), data_dir, "model_lists", ["list_name"]
    )
