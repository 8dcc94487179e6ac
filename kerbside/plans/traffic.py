"""Traffic analysis jobs that run over the whole archive."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.draws import DEFAULT_SEED
from kerbside.operators import clustering, traffic
from kerbside.sources.sinks import write_table
from kerbside.sources.tables import read_table, read_tables
from kerbside.workspace import materialize, resolve_output_folder


def entry_point_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    at: str = "start",
    zones: int = clustering.ZONES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster car entry points into zones per video, and write each video's centroids and clustering cost.

    Set `at` to 'end' to cluster exit points instead, or to 'both' to cluster entry and exit points together.
    """
    positions = materialize(
        clustering.extract_car_positions(read_table(spark, data_dir, "track_log"), at)
    )
    models = clustering.fit_video_zones(positions, zones, seed)
    write_table(models, f"{resolve_output_folder(spark, output_dir)}/zones")
    return clustering.assign_video_zones(positions, models).orderBy(
        "video_id", "car_id", "frame"
    )


def origin_destination_zones(
    spark: SparkSession,
    data_dir: str,
    zones: int = clustering.ZONES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster entry and exit points into zones per camera, and count cars per origin-destination pair."""
    return clustering.compute_zone_flows(
        *read_tables(spark, data_dir, "track_log", "videos"), zones, seed
    )


def entry_zone_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    zones: int = clustering.ZONES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a single Spark ML k-means model to the car entry points of all videos and save it for reuse.

    Positions are normalised by each video's width and height. Returns every car with its `prediction`.
    """
    track_log, videos = read_tables(spark, data_dir, "track_log", "videos")
    positions = clustering.normalise_positions(
        clustering.extract_car_positions(track_log), videos
    )
    model, predictions = clustering.fit_global_kmeans(positions, zones, seed)
    if model is not None:
        model.write().overwrite().save(
            f"{resolve_output_folder(spark, output_dir)}/entry_zone_model"
        )
    return predictions


def turning_movement_counts(
    spark: SparkSession,
    data_dir: str,
    period_seconds: int = traffic.QUARTER_HOUR_SECONDS,
) -> DataFrame:
    """Count cars per camera, time period and turn direction, with heavy vehicle counts and mean time in view."""
    return traffic.count_turning_movements(
        *read_tables(spark, data_dir, "track_log", "videos"), period_seconds
    )


def traffic_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each camera's car count and box size distribution in a single pass."""
    return traffic.estimate_camera_profiles(
        *read_tables(spark, data_dir, "track_log", "videos")
    )
