"""Jobs that load, publish, describe and search the track archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.sql import register_functions
from kerbside.operators import search
from kerbside.operators.catalog import flatten_metadata
from kerbside.operators.joins import join_skewed_groups, broadcast_if_small
from kerbside.operators.traffic import summarise_archive, describe_videos
from kerbside.sources import archive
from kerbside.sources.named_files import is_safe_path
from kerbside.sources.sinks import write_lines, write_table
from kerbside.sources.tables import (
    append_new_rows,
    append_new_to_table,
    filter_new_rows,
    read_table,
    read_tables,
    table_path,
)
from kerbside.workspace import materialize, resolve_output_folder, ensure_min_partitions

# First and last frame of each car in each motion state: moving, stationary or unknown.
CAR_SEARCH_SELECT = "video_id, car_id, coalesce(is_moving, -1) AS is_moving, min(frame) AS start_frame, max(frame) AS last_frame"
CAR_SEARCH_CONDITION = "car_id > 0 GROUP BY video_id, car_id, coalesce(is_moving, -1) ORDER BY start_frame, car_id"

# Videos and vehicle classes ranked by record count, with subtotals. ROLLUP would omit the grand total on empty input.
BUSIEST_VIDEOS_REQUEST = """
    WITH per_car AS (
        SELECT video_id, y_class, car_id, count(*) AS records
        FROM track_log WHERE car_id > 0 AND y_class IN (2, 5, 7)
        GROUP BY video_id, y_class, car_id
    )
    SELECT video_id, y_class, sum(records) AS total_records, count(DISTINCT car_id) AS cars
    FROM per_car GROUP BY GROUPING SETS ((video_id, y_class), (video_id))
    UNION ALL
    SELECT NULL, NULL, coalesce(sum(records), 0), count(DISTINCT video_id, car_id) FROM per_car
    ORDER BY total_records DESC, video_id NULLS FIRST, y_class NULLS FIRST
"""

SEARCH_TABLES = ("track_log", "videos")


def _register_tables(spark: SparkSession, data_dir: str) -> None:
    """Register the library's SQL functions, and the archive tables as temp views with the same names."""
    register_functions(spark)
    for name in SEARCH_TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def _register_video_view(spark: SparkSession, video_name: str) -> None:
    """Register a view of the named video's track log, if the video exists."""
    if video := spark.table("videos").filter(F.col("video_name") == video_name).first():
        track_rows = spark.table("track_log").filter(
            F.col("video_id") == video.video_id
        )
        archive.register_video_view(track_rows.drop("received_at"), video_name)


def track_log_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw text logs into a typed table partitioned by video, and quarantine invalid lines.

    Use `archive.ensure_video_view` afterwards to query a single video in `<output_dir>/track_log` by name.
    """
    folder = resolve_output_folder(spark, output_dir)
    raw_files = read_table(spark, data_dir, "raw_files")
    write_table(archive.list_video_folders(raw_files), f"{folder}/video_folders")
    logs = archive.filter_track_log_files(raw_files)
    return archive.load_log_lines(
        archive.explode_log_lines(ensure_min_partitions(logs)), logs, folder
    )


def track_log_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as `videos/<video name>/out.log` files.

    Rows with missing values are quarantined, as are videos whose name would cause path traversal.
    """
    folder = resolve_output_folder(spark, output_dir)
    track_log, videos = read_tables(spark, data_dir, "track_log", "videos")
    complete, incomplete = archive.split_complete_rows(track_log, videos)
    paths = archive.build_log_paths(videos)
    export_paths = materialize(
        paths.join(track_log.select("video_id").distinct(), "video_id")
    )
    lines = join_skewed_groups(
        materialize(archive.format_export_lines(complete)), export_paths, ["video_id"]
    )
    write_table(incomplete, f"{folder}/quarantine/track_rows")
    write_table(
        paths.filter(~is_safe_path(F.col("file_path"))),
        f"{folder}/quarantine/video_paths",
    )
    archive.publish_logs(lines, export_paths, folder)
    return lines.select("video_id", "line_no", "file_path", "line_text")


def archive_add_videos(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load new video folders into the archive, and return a per-video summary of its contents.

    The archive consists of the `track_log` and `videos` tables in `output_dir`, so searches and streams use that as
    their data directory. It is initialised from the tables in `data_dir`. An incoming `/videos/<name>/out.log` maps to
    the lowest `video_id` with that name, and is skipped if the archive already has rows for that video. Invalid lines
    are quarantined, and folders of unknown videos are listed in `unknown_folders`.
    """
    folder = resolve_output_folder(spark, output_dir)
    track_log, raw_files, videos = read_tables(
        spark, data_dir, "track_log", "raw_files", "videos"
    )
    append_new_to_table(videos, folder, "videos")
    append_new_to_table(archive.deduplicate_track_rows(track_log), folder, "track_log")

    logs = archive.filter_track_log_files(raw_files)
    video_ids = videos.groupBy("video_name").agg(F.min("video_id").alias("video_id"))
    incoming_logs = materialize(logs.drop("body").join(video_ids, "video_name", "left"))
    write_table(
        incoming_logs.filter("video_id IS NULL").drop("video_id"),
        f"{folder}/unknown_folders",
    )
    matched_videos = incoming_logs.filter("video_id IS NOT NULL").select(
        "video_name", "video_id"
    )
    new_videos = materialize(
        filter_new_rows(matched_videos, table_path(folder, "track_log"), ["video_id"])
    )
    valid_rows, invalid_lines = archive.split_valid_invalid_lines(
        archive.explode_log_lines(
            ensure_min_partitions(logs).join(
                broadcast_if_small(new_videos), "video_name"
            )
        )
    )
    append_new_rows(invalid_lines, f"{folder}/quarantine/track_lines", ["file_path"])
    append_new_to_table(
        archive.deduplicate_track_rows(valid_rows).withColumn(
            "received_at", F.current_timestamp()
        ),
        folder,
        "track_log",
    )

    initial_videos = track_log.select(
        "video_id", F.lit(False).alias("added")
    ).distinct()
    summary = summarise_archive(read_table(spark, folder, "track_log")).join(
        initial_videos, "video_id", "left"
    )
    enriched = summary.fillna({"added": True}).join(videos, "video_id", "left")
    return enriched.select(
        "video_id",
        "video_name",
        "added",
        "records",
        "cars",
        "first_frame",
        "last_frame",
    )


def video_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all videos with their metadata as ordered key-value rows."""
    entries = flatten_metadata(read_table(spark, data_dir, "videos"))
    return entries.select(
        "video_id", "entry_no", "video_name", "status", "meta_key", "meta_value"
    )


def track_log_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every column of each video's track log: count, mean, standard deviation, min and max."""
    return describe_videos(read_table(spark, data_dir, "track_log"))


def car_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    select: str = CAR_SEARCH_SELECT,
    table: str = "track_log",
    condition: str = CAR_SEARCH_CONDITION,
) -> DataFrame:
    """Query the archive and write the result as a JSON array. Defaults to each car's frame range per motion state.

    `table` is `track_log`, `videos` or a video name. If the result has `video_id`, `start_frame` and `car_id`,
    the video seek position is added as `start_seconds`. With the default `condition` the result is sorted by
    those three columns; otherwise it follows the ordering in `condition`.
    """
    _register_tables(spark, data_dir)
    if table not in SEARCH_TABLES:
        _register_video_view(spark, table)
    result = search.run_query(spark, select, table, condition)
    if set(search.SEEK_ORDER) <= set(result.columns):
        sort_columns = search.SEEK_ORDER if condition == CAR_SEARCH_CONDITION else ()
        result = search.with_seek_times(result, spark.table("videos"), sort_columns)
    result = materialize(result)
    write_lines(
        search.to_json_array_lines(result),
        F.col("line"),
        f"{resolve_output_folder(spark, output_dir)}/answer",
    )
    return result


def adhoc_top_results(
    spark: SparkSession,
    data_dir: str,
    request: str = BUSIEST_VIDEOS_REQUEST,
    limit: int = search.MAX_RESULTS,
) -> DataFrame:
    """Run an ad hoc query and return at most 200 JSON rows. Defaults to the busiest videos and vehicle classes."""
    _register_tables(spark, data_dir)
    return search.get_top_results(spark, request, limit)
