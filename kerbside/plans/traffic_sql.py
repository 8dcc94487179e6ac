"""DuckDB SQL equivalent of the turning movement counts job."""

from kerbside.plans.shared_sql import CAR_TURNS_CTES

TURNING_MOVEMENT_COUNTS = f"""
    WITH RECURSIVE {CAR_TURNS_CTES},
    spans AS (
        SELECT video_id, car_id, min(frame) AS first_frame, max(frame) AS last_frame,
               count(*) FILTER (y_class IN (5, 7)) > count(*) / 2 AS heavy
        FROM points GROUP BY ALL
    )
    SELECT coalesce(camera, 'unknown') AS camera,
           make_timestamp((floor((epoch(started_at) + floor(first_frame / fps)) / 900) * 900)::BIGINT * 1000000)
               AS period_start,
           coalesce(direction, 'unknown') AS direction, count(*) AS cars, count(*) FILTER (heavy) AS heavy_cars,
           avg((last_frame - first_frame + 1) / fps) AS mean_seconds
    FROM spans LEFT JOIN turns USING (video_id, car_id) JOIN videos USING (video_id) GROUP BY ALL
"""
