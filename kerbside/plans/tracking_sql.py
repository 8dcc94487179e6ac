"""DuckDB equivalents of the tracking jobs that can be expressed in SQL."""

from kerbside.plans.shared_sql import IS_VEHICLE

_NOT_OVERSIZED = (
    "x_max - x_min < floor(0.5 * width) AND y_max - y_min < floor(0.6 * height)"
)

DETECTION_CLEANING = f"""
    SELECT video_id, frame, (row_number() OVER (PARTITION BY video_id, frame ORDER BY d.obj_id))::INT AS obj_id,
           d.obj_id AS source_obj_id, if(y_class = 28 AND {IS_VEHICLE}, 2, y_class) AS y_class,
           confidence, x_min, y_min, x_max, y_max, {IS_VEHICLE} AS is_vehicle,
           coalesce({IS_VEHICLE} AND is_moving = 1 AND confidence > 60 AND x_max - x_min > floor(0.07 * height)
                    AND y_max - y_min > floor(0.07 * height) AND x_max - x_min <= 0.4 * width, false) AS opens_track
    FROM (SELECT DISTINCT * FROM detections) d JOIN videos USING (video_id) WHERE {_NOT_OVERSIZED}
"""

BACKGROUND_LEARNING_RATE = f"""
    WITH known AS (SELECT * FROM (SELECT DISTINCT * FROM detections) JOIN videos USING (video_id)),
    frames AS (SELECT video_id, unnest(range(1, max(frame) + 1)) AS frame FROM known GROUP BY video_id),
    counts AS (SELECT video_id, frame, count(*) AS n FROM known WHERE {IS_VEHICLE} AND {_NOT_OVERSIZED} GROUP BY ALL)
    SELECT video_id, frame, coalesce(n, 0) AS vehicles,
           least(min(coalesce(n, 0)) OVER (PARTITION BY video_id ORDER BY frame), 1000) AS fewest,
           0.05 / (1 + 10 * (vehicles - fewest) ** 4) AS learning_rate, vehicles - fewest < 5 AS updates_background
    FROM frames LEFT JOIN counts USING (video_id, frame)
"""

FRAME_COUNTERS = """
    WITH frames AS (SELECT video_id, unnest(range(1, max(frame) + 1)) AS frame FROM track_log GROUP BY video_id),
    matched AS (
        SELECT video_id, frame, count(DISTINCT obj_id) AS boxes FROM track_log WHERE is_moving IN (0, 1) GROUP BY ALL
    ),
    debuts AS (
        SELECT video_id, frame, count(*) AS cars
        FROM (SELECT video_id, min(frame) AS frame FROM track_log WHERE car_id > 0 GROUP BY video_id, car_id)
        GROUP BY ALL
    )
    SELECT video_id, frame, (sum(coalesce(cars, 0)) OVER (PARTITION BY video_id ORDER BY frame))::BIGINT AS cars_total,
           coalesce(boxes, 0) AS cars_matched
    FROM frames LEFT JOIN matched USING (video_id, frame) LEFT JOIN debuts USING (video_id, frame)
"""
