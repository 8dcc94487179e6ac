"""Merge and validate the labelling workers' logs.

A log is a sequence of records: a header `frame count`, then `count` lines `class x_min y_min x_max y_max
confidence`. Each block of log lines is split at its headers into fragments. Most fragments are complete records;
only those at block boundaries need to be linked, using just their headers and counts. The lines are therefore
shuffled once to assign them to records, and neither a long log nor a long record has to fit in a single task.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.arrays import split_before
from kerbside.functions.boxes import CORNERS
from kerbside.functions.text import (
    INTEGER,
    is_blank,
    matches,
    build_line_pattern,
    tokens,
)
from kerbside.operators.ordered import FRAME, counter_block, with_lag_columns
from kerbside.sources.logs import BOX_LINE_FIELDS
from kerbside.workspace import materialize, materialize_partitioned

_LOG_KEY = ["video_id", "worker"]
_RECORD_KEY = [*_LOG_KEY, "header_line"]
FAULT_KINDS = (
    "bad_line",
    "stray_box",
    "wrong_count",
    "repeated_frame",
    "missing_frames",
)


def _is_integer_line(field_count: int) -> Column:
    return matches(
        F.col("line_text"), build_line_pattern(*[INTEGER] * field_count)
    ).eqNullSafe(True)


def _is_record_start() -> Column:
    return F.col("first_line") == F.col("header_line")


def _parse_block_fragments(worker_logs: DataFrame) -> DataFrame:
    """Parse each block into fragments independently. Header columns are null for fragments with no leading header."""
    text = F.col("line_text")
    line_type_flags = _is_integer_line(2).alias("is_header"), _is_integer_line(
        len(BOX_LINE_FIELDS)
    ).alias("is_box")
    blocks = (
        worker_logs.filter(text.isNull() | ~is_blank(text))
        .groupBy(*_LOG_KEY, counter_block("line_no"))
        .agg(
            F.sort_array(
                F.collect_set(F.struct("line_no", "line_text", *line_type_flags))
            ).alias("lines")
        )
        .select(
            *_LOG_KEY,
            split_before(F.col("lines"), lambda line: line["is_header"]).alias(
                "pieces"
            ),
        )
    )
    fragments = blocks.select(
        *_LOG_KEY, F.size("pieces").alias("piece_count"), "pieces"
    ).select(
        *_LOG_KEY, "piece_count", F.posexplode("pieces").alias("piece_no", "lines")
    )
    first_line = F.col("lines")[0]
    return fragments.withColumn(
        "header", F.when(first_line["is_header"], tokens(first_line["line_text"]))
    ).select(
        *_LOG_KEY,
        "lines",
        first_line["line_no"].alias("first_line"),
        F.when(first_line["is_header"], first_line["line_no"]).alias("header_line"),
        F.col("header")[0].cast("bigint").alias("frame"),
        F.col("header")[1].cast("int").alias("box_count"),
        (F.size("lines") - first_line["is_header"].cast("int")).alias("line_count"),
        F.size(F.array_remove("lines.is_box", False)).alias("good_lines"),
        (
            ~first_line["is_header"] | (F.col("piece_no") == F.col("piece_count") - 1)
        ).alias("at_border"),
    )


def _link_boundary_fragments(fragments: DataFrame) -> DataFrame:
    """Add the header and total line counts of the enclosing record to fragments at block boundaries."""
    log_window = Window.partitionBy(*_LOG_KEY).orderBy("first_line")
    header_columns = {
        name: F.last(name, ignorenulls=True).over(log_window)
        for name in ("header_line", "frame", "box_count")
    }
    record_window = Window.partitionBy(*_RECORD_KEY)
    counts = {
        name: F.sum(name).over(record_window) for name in ("line_count", "good_lines")
    }
    line_offset = F.sum("line_count").over(record_window.orderBy("first_line")) - F.col(
        "line_count"
    )
    metadata = (
        fragments.drop("lines")
        .withColumns(header_columns)
        .withColumns({**counts, "earlier_lines": line_offset})
    )
    return metadata.join(
        fragments.select(*_LOG_KEY, "first_line", "lines"), [*_LOG_KEY, "first_line"]
    )


def parse_record_fragments(worker_logs: DataFrame) -> DataFrame:
    """Group the distinct non-blank log `lines` into fragments, each belonging to a single record.

    Each fragment has its record's `header_line`, `frame` and `box_count` (null before a log's first header) and
    `earlier_lines`, the number of lines between that header and the fragment. `fault` is null for valid records.
    """
    fragments = materialize(_parse_block_fragments(worker_logs))
    complete_records = fragments.filter(~F.col("at_border")).withColumn(
        "earlier_lines", F.lit(0)
    )
    resolved = complete_records.unionByName(
        materialize(_link_boundary_fragments(fragments.filter("at_border")))
    )
    fault = (
        F.when(F.col("header_line").isNull(), "stray_line")
        .when(F.col("line_count") != F.col("box_count"), "wrong_count")
        .when(F.col("good_lines") < F.col("line_count"), "bad_line")
        .when(F.col("frame") < 1, "bad_frame")
    )
    return resolved.select(
        *_RECORD_KEY,
        "frame",
        "box_count",
        fault.alias("fault"),
        "first_line",
        "earlier_lines",
        "lines",
    )


def _deduplicate_frame_records(fragments: DataFrame) -> DataFrame:
    """Keep the fragments of each frame's first record by worker, then line. Spark also ranks before the shuffle."""
    rank = F.rank().over(Window.partitionBy(*FRAME).orderBy("worker", "header_line"))
    return fragments.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")


def _find_invalid_lines(fragments: DataFrame) -> DataFrame:
    """Return lines that belong to invalid records or precede a log's first header."""
    return fragments.filter(F.col("fault").isNotNull()).select(
        *_RECORD_KEY, "fault", F.inline("lines")
    )


class MergedLogs(NamedTuple):
    """The merged `frames` (including empty ones), their `boxes`, and the invalid lines in `quarantine`."""

    frames: DataFrame
    boxes: DataFrame
    quarantine: DataFrame


def merge_logs(worker_logs: DataFrame, by_frame: bool = False) -> MergedLogs:
    """Keep the first valid record of each frame, even if it is empty. `obj_id` is a box's position in its record.

    With `by_frame`, the frames and boxes stay partitioned by frame, so downstream per-frame steps avoid a shuffle.
    """
    fragments = parse_record_fragments(worker_logs)
    box_lines = F.filter("lines", lambda line: line["is_box"])["line_text"]
    parsed = fragments.withColumn(
        "boxes", F.transform(box_lines, tokens).cast("array<array<int>>")
    )
    materialize_fn = materialize_partitioned if by_frame else materialize
    deduplicated = materialize_fn(
        _deduplicate_frame_records(
            parsed.filter(F.col("fault").isNull()).drop("lines", "fault")
        )
    )

    box_columns = {
        name: F.col("box")[index] for index, name in enumerate(BOX_LINE_FIELDS)
    }
    obj_id = (F.col("earlier_lines") + F.col("at") + 1).cast("int").alias("obj_id")
    boxes = deduplicated.select(
        "*", F.posexplode("boxes").alias("at", "box")
    ).withColumns(box_columns)
    return MergedLogs(
        frames=deduplicated.filter(_is_record_start()).select(*FRAME, "box_count"),
        boxes=boxes.select(*FRAME, obj_id, "worker", "y_class", "confidence", *CORNERS),
        quarantine=_find_invalid_lines(fragments).select(
            *_RECORD_KEY, "line_no", "line_text", F.col("fault").alias("reason")
        ),
    )


def _find_frame_gaps(
    records: DataFrame, logged_videos: DataFrame, videos: DataFrame
) -> DataFrame:
    """Find gaps in each video's header frame numbers. A sentinel frame just past the end detects a trailing gap."""
    frames = records.filter(F.col("frame") > 0).select("video_id", "frame").distinct()
    max_frames = (
        frames.unionByName(logged_videos.withColumn("frame", F.lit(0)))
        .groupBy("video_id")
        .agg(F.max("frame").alias("frame"))
    )
    end_sentinels = max_frames.join(videos, "video_id", "left").select(
        "video_id", (F.greatest("frame", "frame_count") + 1).alias("frame")
    )
    with_previous = with_lag_columns(
        frames.unionByName(end_sentinels), ["video_id"], "frame", "frame", ["before"]
    )
    gap_start = F.coalesce("before", F.lit(0)) + 1
    gap_end = F.col("frame") - 1
    return with_previous.filter(gap_start <= gap_end).select(
        "video_id", gap_start.alias("first_frame"), gap_end.alias("last_frame")
    )


def log_faults(
    worker_logs: DataFrame, logged_videos: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return one row per fault that would block merging or tracking; `kind` is one of `FAULT_KINDS`."""
    fragments = parse_record_fragments(worker_logs)
    records = materialize(
        fragments.filter(_is_record_start()).select(*_RECORD_KEY, "frame", "fault")
    )

    def build_record_faults(invalid_records: DataFrame, kind: str) -> DataFrame:
        return invalid_records.select(
            *_LOG_KEY,
            F.lit(kind).alias("kind"),
            F.col("header_line").alias("line_no"),
            F.col("frame").alias("first_frame"),
            F.col("frame").alias("last_frame"),
        )

    line_fault = F.when(~F.col("is_box"), "bad_line").when(
        F.col("header_line").isNull(), "stray_box"
    )
    invalid_lines = _find_invalid_lines(fragments).filter(
        ~F.col("is_header") & line_fault.isNotNull()
    )
    faults = invalid_lines.select(*_LOG_KEY, "line_no", line_fault.alias("kind"))
    for additional_faults in (
        build_record_faults(
            records.filter(F.col("fault") == "wrong_count"), "wrong_count"
        ),
        build_record_faults(
            records.join(_deduplicate_frame_records(records), _RECORD_KEY, "left_anti"),
            "repeated_frame",
        ),
        _find_frame_gaps(records, logged_videos, videos).withColumn(
            "kind", F.lit("missing_frames")
        ),
    ):
        faults = faults.unionByName(additional_faults, allowMissingColumns=True)
    return faults.select(
        "video_id", "kind", "worker", "line_no", "first_frame", "last_frame"
    )


def summarise_audit(faults: DataFrame, logged_videos: DataFrame) -> DataFrame:
    """Count faults by kind for each logged video, and flag whether its logs pass validation."""
    entries = faults.select("video_id", "kind").unionByName(
        logged_videos, allowMissingColumns=True
    )
    counts = (F.count_if(F.col("kind") == kind).alias(kind) for kind in FAULT_KINDS)
    return entries.groupBy("video_id").agg(
        (F.count("kind") == 0).alias("passes"), *counts
    )
