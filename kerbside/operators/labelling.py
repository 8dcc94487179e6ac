"""Labelling: convert the network's output cells to pixel bounding boxes for each frame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.boxes import CORNERS, Edges
from kerbside.functions.numbers import int_divide
from kerbside.operators.decoding import decode_frame_cells
from kerbside.operators.ordered import generate_frames
from kerbside.operators.suppression import nms_candidate, greedy_nms
from kerbside.sources.lists import Anchors

# A box is labelled if it scores above MIN_SCORE, its IoU with any higher-scoring box is at most MAX_IOU, and its
# width is at most MAX_RELATIVE_WIDTH of the frame.
MIN_SCORE = 0.24
MAX_IOU = 0.4
MAX_RELATIVE_WIDTH = 0.6


def collect_frame_candidates(
    cells: DataFrame, videos: DataFrame, anchors: Anchors, min_score: float = MIN_SCORE
) -> DataFrame:
    """Collect each frame's distinct candidate boxes from the cells that score above `min_score`."""
    confident_cells = decode_frame_cells(cells, videos, anchors).filter(
        F.col("score") > min_score
    )
    by_frame = confident_cells.groupBy("video_id", "frame", "width", "height")
    return by_frame.agg(
        F.collect_set(nms_candidate("y_class", "w")).alias("candidates")
    )


def suppress_frame_candidates(
    candidates: DataFrame, max_iou: float = MAX_IOU
) -> DataFrame:
    """Apply non-maximum suppression per frame and return the remaining `boxes`, numbered in ascending cell order."""
    width, height = F.col("width"), F.col("height")

    def to_labelled_box(entry: Column, idx: Column) -> Column:
        box = entry["box"]
        pixel_edges = (
            Edges.of(box).scaled(width, height).clipped(0, width - 1, height - 1)
        )
        return F.struct(
            (idx + 1).alias("obj_id"),
            box["y_class"].alias("y_class"),
            F.floor(100 * box["score"]).cast("int").alias("confidence"),
            *(
                edge.try_cast("int").alias(name)
                for edge, name in zip(pixel_edges, CORNERS)
            ),
        )

    # Filter by width after NMS, so that oversized boxes still suppress their neighbours.
    valid_boxes = F.filter(
        greedy_nms(F.col("candidates"), max_iou),
        lambda box: box["w"] <= MAX_RELATIVE_WIDTH,
    )
    sorted_boxes = F.sort_array(
        F.transform(valid_boxes, lambda box: F.struct(box["cell"], box.alias("box")))
    )
    return candidates.select(
        "video_id", "frame", F.transform(sorted_boxes, to_labelled_box).alias("boxes")
    )


def explode_frame_boxes(frames: DataFrame) -> DataFrame:
    """Explode the output of `suppress_frame_candidates` into one row per box."""
    return frames.select("video_id", "frame", F.inline("boxes"))


def get_labelled_extents(cells: DataFrame, videos: DataFrame) -> DataFrame:
    """Return `last_frame` per known video with cells: the greater of its `frame_count` and last observed frame."""
    observed = (
        cells.groupBy("video_id")
        .agg(F.max("frame").alias("last_seen"))
        .join(videos, "video_id")
    )
    return observed.select(
        "video_id", F.greatest("last_seen", "frame_count").alias("last_frame")
    )


def build_frame_headers(frames: DataFrame, extents: DataFrame) -> DataFrame:
    """Return the `box_count` of every frame up to each video's last, including frames with no detections."""
    box_counts = frames.select("video_id", "frame", F.size("boxes").alias("box_count"))
    return (
        generate_frames(extents)
        .join(box_counts, ["video_id", "frame"], "left")
        .fillna({"box_count": 0})
    )


def plan_frame_work(
    videos: DataFrame, num_nodes: int = 8, workers_per_node: int = 4
) -> DataFrame:
    """Assign each node a contiguous range of a video's frames, distributed round-robin across its workers.

    Assignments are computed arithmetically, so the cost does not depend on the number of frames.
    """
    workers = videos.filter(F.col("frame_count") > 0).select(
        "video_id",
        "frame_count",
        F.explode(F.sequence(F.lit(0), F.lit(num_nodes * workers_per_node - 1))).alias(
            "worker"
        ),
    )
    frames_per_node = int_divide(F.col("frame_count") + (num_nodes - 1), num_nodes)
    node = int_divide(F.col("worker"), workers_per_node)
    first_frame = node * frames_per_node + F.col("worker") % workers_per_node + 1
    range_end = F.least((node + 1) * frames_per_node, F.col("frame_count"))
    num_strides = int_divide(range_end - first_frame, workers_per_node)
    return workers.filter(first_frame <= range_end).select(
        "video_id",
        "worker",
        node.cast("int").alias("node"),
        first_frame.alias("first_frame"),
        (first_frame + num_strides * workers_per_node).alias("last_frame"),
        (num_strides + 1).alias("frames"),
    )
