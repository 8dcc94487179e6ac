"""Test clustering and sketches against invariants and error bounds, since they have no single correct output."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from kerbside.operators import clustering
from kerbside.plans import cars_sql, traffic
from kerbside.plans.shared_sql import HAS_BOX
from kerbside.sources.tables import read_table
from tests.support import assert_same_rows, grouped, records, select


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, k: int = 4, n_init: int = 60) -> float:
    """Return the lowest cost over `n_init` randomly initialised k-means runs."""
    unique_points = np.unique(points, axis=0)
    rng = np.random.default_rng(0)
    best_cost = np.inf
    for _ in range(n_init):
        centres = rng.permutation(unique_points)[:k]
        for _ in range(20):
            assignments = squared_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        best_cost = min(best_cost, squared_distances(points, centres).min(axis=1).sum())
    return best_cost


def check_model(
    points: np.ndarray, centres: np.ndarray, tolerance: float
) -> np.ndarray:
    """Validate one group's centres; return their excess cost over the reference k-means, and the cost for k=1."""
    assignments = squared_distances(points, centres).argmin(axis=1)
    assert (
        len(set(assignments)) == len(centres) == min(4, len(np.unique(points, axis=0)))
    )
    for cluster, centre in enumerate(centres):
        assert (
            np.linalg.norm(points[assignments == cluster].mean(axis=0) - centre)
            <= tolerance
        )
    return np.array(
        [
            squared_distances(points, centres).min(axis=1).sum()
            - best_kmeans_cost(points),
            best_kmeans_cost(points, 1, 1),
        ]
    )


def test_entry_point_clustering_cost_is_near_optimal(spark, data_dir, tmp_path):
    result_df = traffic.entry_point_clusters(spark, data_dir, str(tmp_path))
    endpoints = select(data_dir, cars_sql.CAR_ENDPOINTS)
    entry_points = [
        (row.video_id, row.car_id, row.start_frame, row.start_x, row.start_y)
        for row in endpoints
    ]
    assert [tuple(row)[:5] for row in result_df.collect()] == sorted(entry_points)

    models_by_video = grouped(
        records(spark.read.parquet(f"{tmp_path}/zones")), "video_id"
    )
    costs = 0
    for video_id, rows in grouped(records(result_df), "video_id").items():
        (model,) = models_by_video[video_id]
        points, centres = np.array([(r.x, r.y) for r in rows]), np.array(
            [(c["x"], c["y"]) for c in model.centres]
        )
        assert [row.prediction for row in rows] == squared_distances(
            points, centres
        ).argmin(axis=1).tolist()
        assert all(
            [row.centre_x, row.centre_y] == centres[row.prediction].tolist()
            for row in rows
        )
        assert (
            rows[0].cost
            == model.cost
            == pytest.approx(squared_distances(points, centres).min(axis=1).sum())
        )
        costs += check_model(points, centres, tolerance=1)
    assert costs[0] <= 0.005 * costs[1]
    assert (
        result_df.collect() == traffic.entry_point_clusters(spark, data_dir).collect()
    )


def test_zone_flows_count_every_car_between_its_nearest_zones(spark, data_dir):
    result_df = traffic.origin_destination_zones(spark, data_dir)
    flows = grouped(records(result_df), "camera")
    costs = 0
    endpoints_sql = f"FROM ({cars_sql.CAR_ENDPOINTS}) JOIN videos USING (video_id) WHERE camera NOT NULL"
    cars_by_camera = grouped(select(data_dir, endpoints_sql), "camera")
    assert flows.keys() == cars_by_camera.keys()
    for camera, cars in cars_by_camera.items():
        centre_by_zone = {
            row.origin_zone: (row.origin_x, row.origin_y) for row in flows[camera]
        }
        centre_by_zone |= {
            row.destination_zone: (row.destination_x, row.destination_y)
            for row in flows[camera]
        }
        centres = np.array(
            [centre_by_zone[zone] for zone in range(len(centre_by_zone))]
        )
        endpoints = np.array(
            [[(car.start_x, car.start_y), (car.end_x, car.end_y)] for car in cars]
        )
        points = (endpoints / [[(car.width, car.height)] for car in cars]).reshape(
            -1, 2
        )
        trip_counts = Counter(
            map(
                tuple,
                squared_distances(points, centres)
                .argmin(axis=1)
                .reshape(-1, 2)
                .tolist(),
            )
        )
        assert {
            (row.origin_zone, row.destination_zone): row.cars for row in flows[camera]
        } == trip_counts
        costs += check_model(points, centres, tolerance=0.001)
    assert costs[0] <= 0.005 * costs[1]
    assert sorted(result_df.collect()) == sorted(
        traffic.origin_destination_zones(spark, data_dir).collect()
    )


def test_fits_all_zones_when_positions_share_a_seeding_cell(spark):
    groups = {
        "close": [(x / 2, 1.0) for x in (*range(9), 90_000)],
        "three": [(0.1, 0.1)] * 7 + [(0.2, 0.1), (0.3, 0.1)],
        "one": [(0.1, 0.7)] * 3,
    }
    groups["outside"] = [(-1000.0 * step, 1e6) for step in (1, 2, 9, 10, 30, 31, 70)]
    rows = [(name, *point) for name, points in groups.items() for point in points]
    positions_df = spark.createDataFrame(rows, "name string, x double, y double")
    models = records(clustering.fit_zones(positions_df, "name", tolerance=0.01))
    assert len(models) == len(groups)
    for model in models:
        check_model(
            np.array(groups[model.name]),
            np.array([(c["x"], c["y"]) for c in model.centres]),
            tolerance=0.01,
        )


def test_extract_car_positions_selects_requested_endpoints(spark, awkward_dir):
    log_df = read_table(spark, awkward_dir, "track_log")
    endpoints = select(awkward_dir, cars_sql.CAR_ENDPOINTS)
    exit_points = [
        (row.video_id, row.car_id, row.end_frame, row.end_x, row.end_y)
        for row in endpoints
    ]
    assert_same_rows(clustering.extract_car_positions(log_df, "end"), exit_points)
    assert clustering.extract_car_positions(log_df, "both").count() == 2 * len(
        endpoints
    )
    with pytest.raises(ValueError, match="middle"):
        clustering.extract_car_positions(log_df, "middle")


def test_saved_entry_zone_model_assigns_nearest_centres(spark, data_dir, tmp_path):
    result_df = traffic.entry_zone_model(spark, data_dir, str(tmp_path))
    cars = select(
        data_dir, f"FROM ({cars_sql.CAR_ENDPOINTS}) JOIN videos USING (video_id)"
    )
    entry_points = [
        (c.video_id, c.car_id, c.start_frame, c.start_x / c.width, c.start_y / c.height)
        for c in cars
    ]
    assert_same_rows(result_df.drop("prediction"), entry_points)

    rows = records(result_df)
    model = KMeansModel.load(f"{tmp_path}/entry_zone_model")
    points = np.array([(row.x, row.y) for row in rows])
    sq_distances = squared_distances(points, np.array(model.clusterCenters()))
    assert [row.prediction for row in rows] == sq_distances.argmin(axis=1).tolist()
    assert sq_distances.min(axis=1).sum() - best_kmeans_cost(
        points
    ) <= 0.1 * best_kmeans_cost(points, 1, 1)
    assert_same_rows(traffic.entry_zone_model(spark, data_dir), result_df)


def test_approximate_profile_is_within_error_bounds(spark, data_dir):
    exact_sql = f"""SELECT coalesce(camera, 'unknown') AS camera, count(DISTINCT (video_id, car_id)) AS cars,
                       list((x_max - x_min) * (y_max - y_min)) AS areas
                FROM track_log JOIN videos USING (video_id) WHERE car_id > 0 AND {HAS_BOX} GROUP BY ALL ORDER BY 1"""
    estimates = records(
        traffic.traffic_profile_approx(spark, data_dir).orderBy("camera")
    )
    for estimate, exact in zip(estimates, select(data_dir, exact_sql), strict=True):
        areas = np.array(exact.areas)
        assert (estimate.camera, estimate.boxes) == (exact.camera, len(areas))
        assert abs(estimate.cars - exact.cars) <= max(2, 0.05 * exact.cars)
        for quantile, area in ((0.5, estimate.area_p50), (0.95, estimate.area_p95)):
            assert (
                area in areas
                and (areas < area).mean() <= quantile + 0.01
                and (areas <= area).mean() >= quantile - 0.01
            )
