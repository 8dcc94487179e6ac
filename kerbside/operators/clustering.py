"""K-means clustering of track start and end positions, with one model per video or camera.

Spark ML fits one model per job, which is too slow for many groups. Here all groups are fitted at once: each
is initialised from a coarse grid summary of bounded size, and Lloyd iterations then run over all positions as a
join and an aggregation, until no centre moves by more than a tolerance.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.boxes import squared_norm
from kerbside.functions.draws import DEFAULT_SEED
from kerbside.operators.cars import CAR, get_track_endpoints
from kerbside.operators.joins import fits_broadcast, join_skewed_groups
from kerbside.workspace import materialize, get_parallelism

ZONES = 4
GRID_CELLS = 128
SEEDING_STARTS, SEEDING_STEPS = 16, 100


def _fit_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centres of several vectorised, weighted k-means++ runs. Points are complex numbers."""
    if len(points) <= k:
        return points
    rng = np.random.default_rng(seed)
    centres = np.empty((SEEDING_STARTS, k), complex)
    min_distances = np.ones((SEEDING_STARTS, len(points)))
    for i in range(k):
        cum_weights = np.cumsum(min_distances * weights, axis=1)
        centres[:, i] = points[
            (cum_weights < rng.random((SEEDING_STARTS, 1)) * cum_weights[:, -1:]).sum(
                axis=1
            )
        ]
        min_distances = (np.abs(points - centres[:, : i + 1, None]) ** 2).min(axis=1)
    for _ in range(SEEDING_STEPS):
        distances = np.abs(points - centres[:, :, None]) ** 2
        member_weights = (
            distances.argmin(axis=1)[:, None] == np.arange(k)[:, None]
        ) * weights
        sizes = member_weights.sum(axis=2)
        means = np.divide(
            (member_weights * points).sum(axis=2),
            sizes,
            out=centres.copy(),
            where=sizes > 0,
        )
        if np.array_equal(means, centres):
            break
        centres = means
    return np.unique(centres[(distances.min(axis=1) * weights).sum(axis=1).argmin()])


def _deterministic_weighted_sum(value: Column) -> Column:
    """Compute a weighted sum in decimal so the result is reproducible regardless of row order."""
    return F.sum((value * F.col("weight")).cast("decimal(38, 12)")).cast("double")


def _weighted_mean() -> Column:
    return F.struct(
        *(
            (_deterministic_weighted_sum(F.col(axis)) / F.sum("weight")).alias(axis)
            for axis in "xy"
        )
    )


def _squared_distance(a: Column, b: Column) -> Column:
    return squared_norm(a["x"] - b["x"], a["y"] - b["y"])


def nearest_centre(position: Column) -> Column:
    """Return the `zone` and squared `distance` of the nearest of the row's `centres`. Ties go to the lowest zone."""

    def build_candidate(centre: Column, zone: Column) -> Column:
        return F.struct(
            _squared_distance(centre, position).alias("distance"), zone.alias("zone")
        )

    return F.array_min(F.transform("centres", build_candidate))


def _init_centres(points: DataFrame, group_col: str, k: int, seed: int) -> DataFrame:
    @F.arrow_udf("array<struct<x: double, y: double>>")
    def init_centres_udf(summaries: pa.Array) -> pa.Array:
        def fit_centres(cells: pa.StructArray) -> list[dict]:
            x, y, weights = (
                cells.field(name).to_numpy() for name in ("x", "y", "weight")
            )
            return [
                {"x": centre.real, "y": centre.imag}
                for centre in _fit_local_kmeans(x + 1j * y, weights, k, seed)
            ]

        return pa.array([fit_centres(summary.values) for summary in summaries])

    extent = F.greatest(*(F.max(axis) - F.min(axis) for axis in "xy"))
    cell_sizes = materialize(
        points.groupBy(group_col).agg((extent / GRID_CELLS).alias("cell_size"))
    )
    with_cell_size = join_skewed_groups(points, cell_sizes, [group_col])
    cell_indices = (F.floor(F.try_divide(axis, "cell_size")) for axis in "xy")
    cells = with_cell_size.groupBy(group_col, *cell_indices).agg(
        _weighted_mean().withField("weight", F.sum("weight")).alias("cell")
    )
    repartitioned = cells.repartition(get_parallelism(points.sparkSession), group_col)
    summaries = repartitioned.groupBy(group_col).agg(
        F.sort_array(F.collect_list("cell")).alias("cells")
    )
    return materialize(
        summaries.select(group_col, init_centres_udf("cells").alias("centres"))
    )


def _lloyd_step(
    points: DataFrame, group_col: str, k: int, tolerance: float
) -> DataFrame:
    """Run one Lloyd iteration on points joined with their `centres`.

    Return each model's `cost`, convergence flag (`settled`) and updated centres (`improved`).
    """
    point = F.struct("x", "y")
    assigned = points.withColumn("nearest", nearest_centre(point))
    zone_stats = assigned.groupBy(group_col, "nearest.zone").agg(
        _weighted_mean().alias("mean"),
        _deterministic_weighted_sum(F.col("nearest.distance")).alias("cost"),
        F.when(
            F.count("*") > 1, F.max(F.struct("nearest.distance", point.alias("site")))
        ).alias("outlier"),
        F.first("centres").alias("centres"),
    )
    model_stats = zone_stats.groupBy(group_col).agg(
        F.first("centres").alias("centres"),
        F.sum(F.col("cost").cast("decimal(38, 12)")).cast("double").alias("cost"),
        F.sort_array(F.collect_list("mean")).alias("means"),
        F.max(_squared_distance(F.col("mean"), F.get("centres", "zone"))).alias(
            "moved"
        ),
        F.max("outlier")["site"].alias("outlier"),
    )
    # If a model has fewer than k non-empty clusters, add the point farthest from its centre as a new centre.
    needs_centre = (F.size("means") < k) & F.col("outlier").isNotNull()
    converged = (
        ~needs_centre
        & (F.size("means") == F.size("centres"))
        & (F.col("moved") <= tolerance**2)
    )
    new_centres = F.when(needs_centre, F.concat("means", F.array("outlier"))).otherwise(
        F.col("means")
    )
    return model_stats.select(
        group_col,
        "centres",
        "cost",
        converged.alias("settled"),
        new_centres.alias("improved"),
    )


def fit_zones(
    positions: DataFrame,
    group_col: str,
    tolerance: float,
    k: int = ZONES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit `k` non-empty clusters to each group's (`x`, `y`) positions and return their `centres` and `cost`.

    A group with fewer than `k` distinct positions gets fewer centres. Each centre lies within `tolerance` of its
    cluster's mean.
    """
    points = materialize(
        positions.groupBy(group_col, "x", "y").agg(F.count("*").alias("weight"))
    )
    models = _init_centres(points, group_col, k, seed)
    converged_models = []
    # The number of models never grows, so check the broadcast size once, assuming k centres per model.
    can_broadcast = fits_broadcast(
        models.select(
            group_col, F.array_repeat(F.get("centres", 0), k).alias("centres")
        )
    )
    while True:
        with_centres = (
            points.join(F.broadcast(models), group_col)
            if can_broadcast
            else join_skewed_groups(points, models, [group_col])
        )
        step_result = materialize(_lloyd_step(with_centres, group_col, k, tolerance))
        converged_models.append(
            step_result.filter("settled").select(group_col, "centres", "cost")
        )
        models = step_result.filter(~F.col("settled")).select(
            group_col, F.col("improved").alias("centres")
        )
        if models.isEmpty():
            return reduce(DataFrame.unionByName, converged_models)


def extract_car_positions(track_log: DataFrame, at: str = "start") -> DataFrame:
    """Return each car's `frame` and centre at its track's 'start', 'end' or 'both' endpoints."""
    if at not in ("start", "end", "both"):
        raise ValueError(f"positions are taken at 'start', 'end' or 'both', not {at!r}")
    endpoints = [
        F.struct(
            *(F.col(f"{endpoint}_{name}").alias(name) for name in ("frame", "x", "y"))
        )
        for endpoint in (("start", "end") if at == "both" else (at,))
    ]
    return get_track_endpoints(track_log).select(*CAR, F.inline(F.array(*endpoints)))


def fit_video_zones(
    positions: DataFrame, k: int = ZONES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run `fit_zones` on each video's pixel positions."""
    return fit_zones(positions, "video_id", tolerance=0.5, k=k, seed=seed)


def assign_video_zones(positions: DataFrame, models: DataFrame) -> DataFrame:
    """Add each position's nearest cluster as `prediction`, along with its centre and the video model's cost."""
    nearest = nearest_centre(F.struct("x", "y"))
    assigned = join_skewed_groups(positions, models, ["video_id"]).withColumn(
        "prediction", nearest["zone"]
    )
    centre_cols = (
        F.get("centres", "prediction")[axis].alias(f"centre_{axis}") for axis in "xy"
    )
    return assigned.select(*positions.columns, "prediction", *centre_cols, "cost")


def compute_zone_flows(
    track_log: DataFrame, videos: DataFrame, k: int = ZONES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster each camera's track endpoints into zones and count the cars per origin-destination pair."""
    endpoints = {"origin": "start", "destination": "end"}
    normalised_points = (
        F.struct(
            (F.col(f"{endpoint}_x") / F.col("width")).alias("x"),
            (F.col(f"{endpoint}_y") / F.col("height")).alias("y"),
        )
        for endpoint in endpoints.values()
    )
    cars = get_track_endpoints(track_log).join(
        videos.filter(F.col("camera").isNotNull()), "video_id"
    )
    trips = materialize(
        cars.select(
            "camera",
            *(point.alias(name) for name, point in zip(endpoints, normalised_points)),
        )
    )
    positions = trips.select("camera", F.inline(F.array(*endpoints)))
    models = fit_zones(positions, "camera", tolerance=0.0005, k=k, seed=seed)

    zones = {f"{name}_zone": nearest_centre(F.col(name))["zone"] for name in endpoints}
    centres = [
        F.get("centres", f"{name}_zone")[axis].alias(f"{name}_{axis}")
        for name in endpoints
        for axis in "xy"
    ]
    flows = (
        join_skewed_groups(trips, models, ["camera"])
        .withColumns(zones)
        .groupBy("camera", *zones, *centres)
    )
    return flows.agg(F.count("*").alias("cars"))


def normalise_positions(positions: DataFrame, videos: DataFrame) -> DataFrame:
    """Normalise positions by frame width and height, dropping those from unknown videos."""
    with_dimensions = positions.join(
        videos.select("video_id", "width", "height"), "video_id"
    )
    normalised_cols = {
        "x": F.col("x") / F.col("width"),
        "y": F.col("y") / F.col("height"),
    }
    return with_dimensions.withColumns(normalised_cols).select(*positions.columns)


def fit_global_kmeans(
    positions: DataFrame, k: int = ZONES, seed: int = DEFAULT_SEED
) -> tuple[KMeansModel | None, DataFrame]:
    """Fit one Spark ML model to all positions. Return it (None for empty input) and the rows with `prediction`."""
    # Spark ML seeds its sampling per partition, so reproducibility requires deterministic partitioning and row order.
    repartitioned = positions.repartition(
        get_parallelism(positions.sparkSession), *CAR
    ).sortWithinPartitions(*CAR, "frame")
    features = materialize(
        VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
            repartitioned
        )
    )
    if features.isEmpty():
        return None, features.drop("features").withColumn("prediction", F.lit(0))
    model = KMeans(k=k, seed=seed).fit(features)
    return model, model.transform(features).drop("features")
