"""Streaming jobs. Each processes the available files in its source table and returns its output table.

Rerunning a job with the same `output_dir` resumes from its checkpoint. `files_per_batch` limits the size of
a micro-batch. To keep a stream running instead, call `start` on the tables in `kerbside.streaming`.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.lists import parse_numbers, read_anchors, read_lists
from kerbside.sources.tables import stream_table
from kerbside.streaming import aggregates, sequences, tracks
from kerbside.streaming.live import Catalogue
from kerbside.workspace import resolve_output_folder


def label_frames_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Label frames from streaming grid cell predictions, keeping the latest set of boxes per frame."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_labels"
    cells = stream_table(spark, data_dir, "frame_cells", files_per_batch)
    videos = Catalogue(spark, data_dir)
    return aggregates.live_labels(
        cells, videos, read_anchors(spark, data_dir), folder
    ).catch_up()


def track_vehicles_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track vehicles, keeping each video's active tracks and car IDs as state across micro-batches."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_tracks"
    detections = stream_table(spark, data_dir, "detections", files_per_batch)
    videos = Catalogue(spark, data_dir)
    return tracks.live_tracks(detections, videos, folder).catch_up()


def track_vehicles_full_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the full streaming tracker: update its log and counters, and emit each car's turn when its track ends.

    Turns for tracks that are still active are flushed at the end of the input.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/live_track_log"
    detections = stream_table(spark, data_dir, "detections", files_per_batch)
    tracker = tracks.LiveTrackLog(detections, Catalogue(spark, data_dir), folder)
    track_log = tracker.log.catch_up()
    tracker.flush_turns()
    return track_log


def car_index_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert per-car aggregates into the car index as track log rows arrive."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_car_index"
    track_log = stream_table(spark, data_dir, "track_log", files_per_batch)
    return aggregates.live_car_index(track_log, folder).catch_up()


def frame_counters_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each frame's cumulative car count and its count of matched boxes."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_counters"
    track_log = stream_table(spark, data_dir, "track_log", files_per_batch)
    return sequences.live_counters(track_log, folder).catch_up()


def car_sightings_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each car's frames into sightings, splitting on gaps longer than the tracker's timeout."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_sightings"
    track_log = stream_table(spark, data_dir, "track_log", files_per_batch)
    videos = Catalogue(spark, data_dir)
    return aggregates.live_sightings(track_log, videos, folder).catch_up()


def traffic_windows_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Aggregate traffic load per camera over one-minute tumbling event-time windows."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_traffic"
    detections = stream_table(spark, data_dir, "detections", files_per_batch)
    videos = Catalogue(spark, data_dir)
    return aggregates.live_traffic(detections, videos, folder).catch_up()


def alarm_levels_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain an exponentially smoothed incident score per video and map it to an alarm level."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_alarms"
    scores = stream_table(spark, data_dir, "frame_scores", files_per_batch)
    return sequences.live_alarms(scores, folder).catch_up()


def watch_list_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit one alert for each frame in which a scene class on the watch list exceeds the score threshold."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_alerts"
    scores = stream_table(spark, data_dir, "frame_scores", files_per_batch)
    scenes, watch_list = read_lists(spark, data_dir, "scenes", "watch")
    return aggregates.live_alerts(
        scores, scenes, parse_numbers(watch_list), folder
    ).catch_up()
