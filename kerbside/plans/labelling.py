"""Jobs that process stored frames into one detector log per video."""

from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import labelling, worker_logs
from kerbside.operators.decoding import decode_frame_cells
from kerbside.operators.ordered import FRAME
from kerbside.operators.scoring import DetectorLoader, colour_detector, score_stills
from kerbside.sources.lists import read_anchors
from kerbside.sources.logs import format_detector_log, write_video_files
from kerbside.sources.sinks import write_table
from kerbside.sources.tables import filter_new_rows, read_table, read_tables, table_path
from kerbside.workspace import materialize, resolve_output_folder, ensure_min_partitions


def score_frames(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_detector: DetectorLoader | str | None = None,
) -> DataFrame:
    """Run a detector over the stored frames and append its output to the `frame_cells` table.

    `load_detector` is a function that returns the model, or its name as `module:function`. The default model is
    a baseline that detects colour against a grey road. Scoring is incremental: frames that already have cells in
    `output_dir` are skipped.
    """
    if isinstance(load_detector, str):
        load_detector = resolve_name(load_detector)
    load_detector = load_detector or partial(
        colour_detector, read_anchors(spark, data_dir)
    )
    folder = resolve_output_folder(spark, output_dir)
    cells_path = table_path(folder, "frame_cells")
    new_frames = filter_new_rows(
        ensure_min_partitions(read_table(spark, data_dir, "frame_images")),
        cells_path,
        FRAME,
    )
    cells = score_stills(new_frames, load_detector).withColumn(
        "received_at", F.current_timestamp()
    )
    cells.write.mode("append").parquet(cells_path)
    return read_table(spark, folder, "frame_cells").drop("received_at")


def frame_box_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the detector's grid cells into boxes relative to the original image, with class and score."""
    cells, videos = read_tables(spark, data_dir, "frame_cells", "videos")
    return (
        decode_frame_cells(cells, videos, read_anchors(spark, data_dir))
        .drop("width", "height")
        .distinct()
    )


def label_frames(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_score: float = labelling.MIN_SCORE,
    max_iou: float = labelling.MAX_IOU,
) -> DataFrame:
    """Decode grid cells into pixel boxes, apply non-maximum suppression, and write each video's detector log."""
    cells, videos = read_tables(spark, data_dir, "frame_cells", "videos")
    candidates = labelling.collect_frame_candidates(
        cells, videos, read_anchors(spark, data_dir), min_score
    )
    frames = materialize(labelling.suppress_frame_candidates(candidates, max_iou))
    boxes = labelling.explode_frame_boxes(frames)
    extents = materialize(labelling.get_labelled_extents(cells, videos))
    log = format_detector_log(labelling.build_frame_headers(frames, extents), boxes)
    write_video_files(resolve_output_folder(spark, output_dir), extents, log)
    return boxes


def frame_work_plan(
    spark: SparkSession, data_dir: str, nodes: int = 8, workers_per_node: int = 4
) -> DataFrame:
    """Plan a labelling run by assigning each video's frames to nodes and workers."""
    return labelling.plan_frame_work(
        read_table(spark, data_dir, "videos"), nodes, workers_per_node
    )


def merge_worker_logs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge worker logs into one frame-ordered detector log per video, and quarantine invalid lines."""
    folder = resolve_output_folder(spark, output_dir)
    logs = read_table(spark, data_dir, "worker_logs")
    merged = worker_logs.merge_logs(logs)
    write_table(merged.quarantine, f"{folder}/quarantine/worker_lines")
    write_video_files(folder, logs, format_detector_log(merged.frames, merged.boxes))
    return merged.boxes


def worker_log_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the worker logs, write all faults and a per-video summary, and return the faults."""
    folder = resolve_output_folder(spark, output_dir)
    logs, videos = read_tables(spark, data_dir, "worker_logs", "videos")
    logged_videos = logs.select("video_id").distinct()
    faults = write_table(
        worker_logs.log_faults(logs, logged_videos, videos), f"{folder}/log_faults"
    )
    write_table(
        worker_logs.summarise_audit(faults, logged_videos), f"{folder}/log_verdicts"
    )
    return faults
