"""Jobs that analyse bounding box overlap and proximity within a frame."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import overlaps
from kerbside.operators.cars import get_car_points
from kerbside.sources.tables import read_table


def neighbour_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum IoU and the number of overlapping neighbours for each vehicle detection."""
    return overlaps.compute_vehicle_crowding(read_table(spark, data_dir, "detections"))


def duplicate_boxes(
    spark: SparkSession, data_dir: str, min_iou: float = overlaps.DUPLICATE_IOU
) -> DataFrame:
    """Find likely duplicate detections: pairs in the same frame whose IoU exceeds `min_iou`."""
    return overlaps.find_duplicate_pairs(
        read_table(spark, data_dir, "detections"), min_iou
    )


def car_occlusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each car and frame, find the overlapping car with the highest IoU."""
    return overlaps.find_occlusions(
        get_car_points(read_table(spark, data_dir, "track_log"), by_frame=True)
    )


def split_box_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping box pairs that may be a split detection, and match their enclosing box to a tracked car."""
    return overlaps.find_split_boxes(read_table(spark, data_dir, "track_log"))


def nearest_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vehicle box nearest to each missing car's predicted position."""
    return overlaps.find_nearest_to_missing(read_table(spark, data_dir, "track_log"))
