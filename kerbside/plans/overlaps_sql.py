"""DuckDB reference queries for the bounding box overlap jobs."""

from kerbside.plans.shared_sql import (
    HAS_BOX,
    CAR_POINTS_CTE,
    CAR_VELOCITIES_CTES,
    TRACKER_BOX_COLUMNS,
    IS_VEHICLE,
    intersection_area_sql,
    iou,
)

NEIGHBOUR_OVERLAP = f"""
    WITH boxes AS (SELECT DISTINCT video_id, frame, obj_id, {TRACKER_BOX_COLUMNS} FROM detections WHERE {IS_VEHICLE}),
    pairs AS (
        SELECT video_id, frame, a.obj_id, if(a.obj_id = b.obj_id, 0, {iou("a", "b")}) AS iou
        FROM boxes a JOIN boxes b USING (video_id, frame)
    )
    SELECT video_id, frame, obj_id, max(iou) AS max_iou, count(*) FILTER (iou > 0) AS neighbours FROM pairs GROUP BY ALL
"""

DUPLICATE_BOXES = f"""
    WITH boxes AS (SELECT DISTINCT video_id, frame, obj_id, y_class, {TRACKER_BOX_COLUMNS} FROM detections)
    SELECT video_id, frame, a.obj_id AS obj_a, b.obj_id AS obj_b, {iou("a", "b")} AS iou,
           a.y_class = b.y_class AS same_class
    FROM boxes a JOIN boxes b USING (video_id, frame) WHERE a.obj_id < b.obj_id AND iou > 0.6
"""

_OCCLUSION_CTES = f"""
    cars AS (SELECT video_id, car_id, frame, {TRACKER_BOX_COLUMNS} FROM points),
    occlusion AS (
        SELECT video_id, a.car_id, frame, if(a.car_id = b.car_id, 0, {iou("a", "b")}) AS max_iou,
               CASE WHEN max_iou > 0 THEN b.car_id END AS other_car_id
        FROM cars a JOIN cars b USING (video_id, frame)
        QUALIFY row_number() OVER (PARTITION BY video_id, frame, a.car_id ORDER BY max_iou DESC, b.car_id) = 1
    )"""

CAR_OCCLUSION = f"WITH {CAR_POINTS_CTE}, {_OCCLUSION_CTES} SELECT * FROM occlusion"

SPLIT_BOX_CANDIDATES = f"""
    WITH RECURSIVE {CAR_VELOCITIES_CTES}, {_OCCLUSION_CTES},
    boxes AS (SELECT DISTINCT *, {TRACKER_BOX_COLUMNS} FROM track_log WHERE y_class IN (2, 5, 7) AND {HAS_BOX}),
    halves AS (
        SELECT video_id, frame, a.obj_id AS obj_a, b.obj_id AS obj_b,
               least(a.x_min, b.x_min) AS x_min, least(a.y_min, b.y_min) AS y_min,
               greatest(a.x_max, b.x_max) AS x_max, greatest(a.y_max, b.y_max) AS y_max
        FROM boxes a JOIN boxes b USING (video_id, frame)
        WHERE a.obj_id < b.obj_id AND least(a.w, a.h, b.w, b.h) > 0
          AND {intersection_area_sql("a", "b")} * 20 > least(a.w * a.h, b.w * b.h)
    ),
    predicted AS (
        SELECT video_id, car_id, frame + 1 AS frame, x + vx AS x, y + vy AS y, w, h
        FROM velocities JOIN occlusion USING (video_id, car_id, frame) JOIN cars USING (video_id, car_id, frame)
        WHERE max_iou < 0.1
    )
    SELECT video_id, frame, obj_a, obj_b, x_min, y_min, x_max, y_max,
           min(car_id) FILTER ({iou("u", "p")} > 0.57) AS car_id
    FROM (SELECT *, {TRACKER_BOX_COLUMNS} FROM halves) u LEFT JOIN predicted p USING (video_id, frame) GROUP BY ALL
"""

NEAREST_VEHICLE = f"""
    WITH RECURSIVE {CAR_VELOCITIES_CTES},
    gone AS (
        SELECT * FROM (SELECT video_id, car_id, frame + 1 AS frame, px + vx AS x, py + vy AS y FROM velocities)
        ANTI JOIN points USING (video_id, car_id, frame)
    ),
    near AS (
        SELECT video_id, gone.car_id, frame, obj_id,
               (floor((x_min + x_max) / 2) - x) ** 2 + (floor((y_min + y_max) / 2) - y) ** 2 AS apart
        FROM gone JOIN track_log USING (video_id, frame) WHERE y_class IN (2, 5, 7) AND apart < 100000
        QUALIFY row_number() OVER (PARTITION BY video_id, gone.car_id, frame ORDER BY apart, obj_id) = 1
    )
    SELECT video_id, car_id, frame, coalesce(obj_id, -1) AS obj_id, apart::BIGINT AS distance_sq
    FROM gone LEFT JOIN near USING (video_id, car_id, frame)
"""
