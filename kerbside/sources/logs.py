"""Per-video text file formats: detector log, track log, track rows, frame counters and turn file."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.boxes import CORNERS
from kerbside.functions.text import (
    INTEGER,
    SPACE,
    matches,
    left_pad,
    build_line_pattern,
)
from kerbside.sources.named_files import LOG_BLOCK_BITS, write_logs

DETECTOR_LOG = "detector.log"
TRACK_LOG = "out.log"
TRACK_ROWS = "tracks.csv"
TURNS = "turns.csv"
COUNTER_FILES = {"cars_total": "cars_total.txt", "cars_matched": "cars_matched.txt"}

BOX_LINE_FIELDS = ("y_class", *CORNERS, "confidence")

# The twelve track log columns, mapped to their data type and padded width.
TRACK_LOG_FIELDS = {
    "frame": ("bigint", 5),
    "obj_id": ("int", 5),
    "is_moving": ("int", 5),
    "car_id": ("bigint", 5),
    "y_class": ("int", 2),
    "confidence": ("int", 2),
    "x_min": ("int", 4),
    "y_min": ("int", 4),
    "x_max": ("int", 4),
    "y_max": ("int", 4),
    "dx": ("int", 4),
    "dy": ("int", 4),
}
TURN_LINE = "%4d, %7.4f, %7.4f, %7.4f, %7.4f, %7.4f, %7.4f, %s"


class VideoFiles(NamedTuple):
    """Output file `names` and their `lines` across videos: `video_id`, `file`, `position`, `offset` and `line`."""

    names: Sequence[str]
    lines: DataFrame


def _build_video_files(
    df: DataFrame,
    line_exprs: Mapping[str, Column],
    position: str,
    offset: str | None = None,
) -> VideoFiles:
    """Generate one line per input row for each file in `line_exprs`, scanning the input only once."""
    entries = (
        F.struct(F.lit(name).alias("file"), line.alias("line"))
        for name, line in line_exprs.items()
    )
    sort_columns = F.col(position).alias("position"), (
        F.col(offset) if offset else F.lit(0)
    ).alias("offset")
    return VideoFiles(
        list(line_exprs),
        df.select("video_id", *sort_columns, F.inline(F.array(*entries))),
    )


def concat_lines_by_frame(files: VideoFiles) -> VideoFiles:
    """Concatenate each frame's lines into one row, which reduces shuffle size if the input is partitioned by frame."""
    # Frames with very many lines are concatenated in chunks.
    frames = files.lines.groupBy(
        "video_id", "position", "file", F.shiftright("offset", LOG_BLOCK_BITS)
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("offset", "line")))["line"]
    concatenated = frames.agg(
        F.min("offset").alias("offset"), F.array_join(sorted_lines, "\n").alias("line")
    )
    return VideoFiles(files.names, concatenated.select(*files.lines.columns))


def format_detector_log(headers: DataFrame, boxes: DataFrame) -> VideoFiles:
    """Format each frame as a `frame count` header and one `class x_min y_min x_max y_max confidence` line per box."""
    header_log = _build_video_files(
        headers,
        {
            DETECTOR_LOG: F.concat_ws(
                " ", left_pad("frame", 5), left_pad("box_count", 3)
            )
        },
        "frame",
    )
    box_log = _build_video_files(
        boxes, {DETECTOR_LOG: F.concat_ws(" ", *BOX_LINE_FIELDS)}, "frame", "obj_id"
    )
    return VideoFiles([DETECTOR_LOG], header_log.lines.unionByName(box_log.lines))


def format_track_log_line() -> Column:
    """Format a track log row as twelve space-padded, comma-separated values."""
    return F.concat_ws(
        ", ", *(left_pad(name, width) for name, (_, width) in TRACK_LOG_FIELDS.items())
    )


def format_track_log(track_log: DataFrame) -> VideoFiles:
    """Format the twelve-column track log file."""
    return _build_video_files(
        track_log, {TRACK_LOG: format_track_log_line()}, "frame", "obj_id"
    )


def format_track_rows_file(tracks: DataFrame) -> VideoFiles:
    """Format tracks as `frame, obj_id, car_id, x_min, y_min, x_max, y_max` lines."""
    return _build_video_files(
        tracks,
        {TRACK_ROWS: F.concat_ws(", ", "frame", "obj_id", "car_id", *CORNERS)},
        "frame",
        "obj_id",
    )


def format_counter_files(counters: DataFrame) -> VideoFiles:
    """Format both counter files as `frame count` lines."""
    line_exprs = {
        file: F.concat_ws(" ", left_pad("frame", 6), counter)
        for counter, file in COUNTER_FILES.items()
    }
    return _build_video_files(counters, line_exprs, "frame")


def format_turn_file(turns: DataFrame) -> VideoFiles:
    """Format turns as `car, dx1, dy1, dx2, dy2, dot product, cross product, direction` lines."""
    fields = (
        "car_id",
        "dx1",
        "dy1",
        "dx2",
        "dy2",
        "dot_product",
        "cross_product",
        "direction",
    )
    return _build_video_files(
        turns, {TURNS: F.format_string(TURN_LINE, *fields)}, "car_id"
    )


def write_video_files(folder: str, videos: DataFrame, *files: VideoFiles) -> None:
    """Write `<folder>/videos/<video_id>/<file name>` for every `video_id` in `videos`, empty if it has no lines.

    Overwrites existing files with the same video and name. All other videos and files are left unchanged.
    """
    file_names = [name for group in files for name in group.names]
    placeholders = (
        videos.select("video_id")
        .distinct()
        .withColumn("file", F.explode(F.lit(file_names)))
    )
    lines = reduce(DataFrame.unionByName, (group.lines for group in files))
    path = F.concat_ws("/", "video_id", "file")
    output_lines = lines.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "file_path", path
    )
    write_logs(output_lines, f"{folder}/videos")


def parse_track_lines(lines: DataFrame) -> DataFrame:
    """Parse track log lines into the twelve typed columns, which are null where `is_good` is false."""
    text = F.col("line_text")
    pattern = build_line_pattern(
        *[INTEGER] * len(TRACK_LOG_FIELDS), separator=f"{SPACE}*+,{SPACE}*+"
    )
    tokenized = lines.withColumn(
        "fields", F.when(matches(text, pattern), F.split(text, ","))
    )
    columns = {
        name: F.col("fields")[i].cast(dtype)
        for i, (name, (dtype, _)) in enumerate(TRACK_LOG_FIELDS.items())
    }
    return tokenized.withColumns(
        {"is_good": F.col("fields").isNotNull(), **columns}
    ).drop("fields")
