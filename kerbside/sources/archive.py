"""Conversion between the archive layout, `/videos/<video name>/out.log`, and the table used for search queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.text import split_lines, is_blank
from kerbside.operators.joins import join_video_columns
from kerbside.operators.ordered import BLOCK, counter_block, number_rows
from kerbside.operators.search import video_view_name
from kerbside.sources.logs import (
    TRACK_LOG,
    TRACK_LOG_FIELDS,
    parse_track_lines,
    format_track_log_line,
)
from kerbside.sources.named_files import is_safe_path, write_logs
from kerbside.sources.sinks import write_table, overwrite_video_partitions
from kerbside.workspace import repartition_by_row_count, materialize

ARCHIVE_ROOT = "/videos/"
LOG_PATH_PATTERN = r"\A/videos/([^/]+)/out\.log\z"
LOADED_SCHEMA = ", ".join(
    [
        "video_name string",
        *(f"{name} {dtype}" for name, (dtype, _) in TRACK_LOG_FIELDS.items()),
    ]
)


def filter_track_log_files(raw_files: DataFrame) -> DataFrame:
    """Filter raw files to track logs and extract `video_name` from each path."""
    path = F.col("file_path")
    logs = raw_files.filter(
        path.startswith(ARCHIVE_ROOT) & path.rlike(LOG_PATH_PATTERN)
    )
    return logs.select(
        F.regexp_extract(path, LOG_PATH_PATTERN, 1).alias("video_name"),
        "file_path",
        "body",
    )


def explode_log_lines(logs: DataFrame) -> DataFrame:
    """Explode log files into one row per non-blank line, replacing `body` with `line_text`."""
    lines = logs.withColumn("line_text", F.explode(split_lines(F.col("body"))))
    return lines.filter(~is_blank(F.col("line_text"))).drop("body")


def list_video_folders(raw_files: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Return the `video_name` of each folder directly under `root` that has files; empty if `root` is missing."""
    prefix = root.rstrip("/") + "/"
    relative_path = F.substr("file_path", F.lit(len(prefix) + 1))
    files = raw_files.filter(
        F.col("file_path").startswith(prefix) & relative_path.contains("/")
    )
    return files.select(
        F.substring_index(relative_path, "/", 1).alias("video_name")
    ).distinct()


def split_valid_invalid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split log lines into valid rows (twelve parsed fields plus pass-through columns) and unchanged invalid rows."""
    is_invalid = ~F.col("is_good")
    # Keep the path and raw text only for invalid lines, so the materialized rows stay narrow.
    quarantine_columns = {
        name: F.when(is_invalid, F.col(name)) for name in ("file_path", "line_text")
    }
    parsed = materialize(parse_track_lines(lines).withColumns(quarantine_columns))
    return parsed.filter("is_good").drop("is_good", *quarantine_columns), parsed.filter(
        is_invalid
    ).select(*lines.columns)


def load_log_lines(lines: DataFrame, logs: DataFrame, folder: str) -> DataFrame:
    """Load log lines into the typed table `<folder>/track_log`, partitioned by video, and quarantine invalid lines.

    Existing rows are removed for every `video_name` in `logs`, even if the video no longer has any valid lines.
    """
    valid_rows, invalid_lines = split_valid_invalid_lines(lines)
    write_table(invalid_lines, f"{folder}/quarantine/track_lines")
    overwrite_video_partitions(
        valid_rows, logs, f"{folder}/track_log", video="video_name"
    )
    return valid_rows


def register_video_view(df: DataFrame, video_name: str) -> None:
    """Register a temp view for querying a video by its exact name, with `isMoving` as an alias of `is_moving`."""
    df.withColumn("isMoving", F.col("is_moving")).createOrReplaceTempView(
        video_view_name(video_name)
    )


def ensure_video_view(
    spark: SparkSession, table_folder: str, video_name: str
) -> DataFrame:
    """Return a video's temp view, registering it from the loaded table if it does not exist in the session."""
    view_name = video_view_name(video_name)
    if not spark.catalog.tableExists(view_name):
        video_rows = (
            spark.read.schema(LOADED_SCHEMA)
            .parquet(table_folder)
            .filter(F.col("video_name") == video_name)
        )
        if video_rows.isEmpty():
            raise ValueError(f"there is no video {video_name!r} in {table_folder}")
        register_video_view(video_rows.select(*TRACK_LOG_FIELDS), video_name)
    return spark.table(view_name)


def deduplicate_track_rows(track_rows: DataFrame) -> DataFrame:
    """Drop duplicate track rows, repartitioning by frame block to bound the number of rows per task."""
    return (
        repartition_by_row_count(
            track_rows.withColumn("block", counter_block("frame")), BLOCK
        )
        .distinct()
        .drop("block")
    )


def split_complete_rows(
    track_log: DataFrame, videos: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the deduplicated rows of known videos into complete (all twelve fields non-null) and incomplete rows."""
    matched_rows = join_video_columns(track_log, videos).select(
        "video_id", *TRACK_LOG_FIELDS
    )
    is_complete = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in TRACK_LOG_FIELDS)
    )
    return deduplicate_track_rows(
        matched_rows.filter(is_complete)
    ), deduplicate_track_rows(matched_rows.filter(~is_complete))


def build_log_paths(videos: DataFrame) -> DataFrame:
    """Build the archive `file_path` of each video's track log."""
    path = F.concat(F.lit(ARCHIVE_ROOT), "video_name", F.lit(f"/{TRACK_LOG}"))
    return videos.select("video_id", path.alias("file_path"))


def format_export_lines(complete_rows: DataFrame) -> DataFrame:
    """Format complete rows as track log lines, numbered within each video."""
    numbered = number_rows(
        complete_rows,
        ["video_id"],
        ["frame", "obj_id"],
        "line_no",
        block=counter_block("frame"),
    )
    return numbered.select(
        "video_id", "line_no", format_track_log_line().alias("line_text")
    )


def publish_logs(lines: DataFrame, paths: DataFrame, folder: str) -> None:
    """Write a log under `folder` for every `file_path` in `paths`, leaving it empty if it has no exported lines.

    Overwrites the video's existing log. Paths that would escape the folder are skipped.
    """
    entries = lines.unionByName(paths.select("file_path"), allowMissingColumns=True)
    output_lines = entries.filter(is_safe_path(F.col("file_path"))).select(
        F.substr("file_path", F.lit(len(ARCHIVE_ROOT) + 1)).alias("file_path"),
        F.col("line_no").alias("position"),
        F.col("video_id").alias("offset"),
        F.col("line_text").alias("line"),
    )
    write_logs(output_lines, folder + ARCHIVE_ROOT)
