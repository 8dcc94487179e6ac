"""Jobs that analyse car trajectories in the track archive."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import cars
from kerbside.sources.logs import format_turn_file, write_video_files
from kerbside.sources.tables import read_table, read_tables
from kerbside.workspace import materialize, resolve_output_folder


def car_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frame and position of each car's first and last appearance."""
    return cars.get_track_endpoints(read_table(spark, data_dir, "track_log"))


def car_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each car's trajectory to well-spaced trace points, with the displacements between them."""
    return cars.traces(read_table(spark, data_dir, "track_log"))


def car_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each car's smoothed velocity, in whole pixels, at every track point."""
    return cars.velocities(read_table(spark, data_dir, "track_log")).drop("run_no")


def turn_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each car's movement as straight, left, right or U-turn, and write each video's turn file."""
    track_log = read_table(spark, data_dir, "track_log")
    turns = materialize(cars.turns(track_log))
    write_video_files(
        resolve_output_folder(spark, output_dir), track_log, format_turn_file(turns)
    )
    return turns


def car_exit_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's exit frame and reason: it reached a frame edge, its box shrank, or the track was lost."""
    return cars.classify_exits(*read_tables(spark, data_dir, "track_log", "videos"))


def car_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each car's largest bounding box, and assign gallery slots to each video's most recent cars."""
    return cars.build_gallery(*read_tables(spark, data_dir, "track_log", "videos"))
