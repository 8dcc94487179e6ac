"""Time series smoothing jobs."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import smoothing
from kerbside.sources.tables import read_table


def score_moving_average(
    spark: SparkSession, data_dir: str, frames: int = 3
) -> DataFrame:
    """Smooth noisy scene predictions with a moving average of each video's last `frames` score vectors."""
    return smoothing.average_scores(read_table(spark, data_dir, "frame_scores"), frames)


def metric_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages for each metric series, as is common for training loss."""
    return smoothing.smooth_metrics(read_table(spark, data_dir, "events"))
