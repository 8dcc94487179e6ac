"""DuckDB SQL equivalents of the car trajectory jobs."""

from kerbside.plans import shared_sql
from kerbside.plans.shared_sql import (
    CAR_POINTS_CTE,
    CAR_TURNS_CTES,
    CAR_VELOCITIES_CTES,
)

CAR_ENDPOINTS = f"""
    WITH {CAR_POINTS_CTE}
    SELECT video_id, car_id, count(*) AS points, min(frame) AS start_frame, max(frame) AS end_frame,
           arg_min(cx, n) AS start_x, arg_min(cy, n) AS start_y, arg_max(cx, n) AS end_x, arg_max(cy, n) AS end_y
    FROM points GROUP BY ALL
"""

CAR_TRACES = f"WITH RECURSIVE {shared_sql.CAR_TRACES_CTES} SELECT * FROM traces"

CAR_VELOCITY = f"WITH RECURSIVE {CAR_VELOCITIES_CTES} SELECT video_id, car_id, frame, vx, vy FROM velocities"

TURN_VECTORS = f"""
    WITH RECURSIVE {CAR_TURNS_CTES}
    SELECT video_id, car_id, round(dx1, 4) AS dx1, round(dy1, 4) AS dy1, round(dx2, 4) AS dx2, round(dy2, 4) AS dy2,
           round(dot_product, 4) AS dot_product, round(cross_product, 4) AS cross_product, direction
    FROM turns
"""

CAR_EXIT_REASONS = f"""
    WITH RECURSIVE {CAR_VELOCITIES_CTES},
    areas AS (
        SELECT video_id, car_id, n, area AS steady, false AS shrinks FROM points WHERE n = 1
        UNION ALL
        SELECT video_id, car_id, p.n, if(abs(area - steady) * 20 > steady, area, steady) AS renewed, renewed < steady
        FROM areas a JOIN points p USING (video_id, car_id) WHERE p.n = a.n + 1
    ),
    judged AS (
        SELECT video_id, car_id, frame,
               max(area) OVER (PARTITION BY video_id, car_id ORDER BY n
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS largest,
               CASE WHEN n = 1 OR area > largest THEN NULL
                    WHEN x_min < 22 AND (vx < 0 OR shrinks) THEN 'left'
                    WHEN x_max > width - 22 AND (vx > 0 OR shrinks) THEN 'right'
                    WHEN y_min < 22 AND (vy < 0 OR shrinks) THEN 'top'
                    WHEN y_max > height - 22 AND (vy > 0 OR shrinks) THEN 'bottom'
                    WHEN area * 10 < largest OR least(x_max - x_min, y_max - y_min) < floor(0.8 * floor(0.07 * height))
                    THEN 'shrunk' END AS why
        FROM velocities JOIN areas USING (video_id, car_id, n) JOIN videos USING (video_id)
    )
    SELECT video_id, car_id, frame, coalesce(why, 'lost') AS reason FROM judged
    QUALIFY row_number() OVER (PARTITION BY video_id, car_id ORDER BY why IS NULL, if(why IS NULL, -frame, frame)) = 1
"""

CAR_GALLERY = f"""
    WITH {CAR_POINTS_CTE},
    best AS (SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY video_id, car_id ORDER BY area DESC, n) = 1)
    SELECT video_id, car_id, frame, x_min, y_min, x_max, y_max, area,
           CASE WHEN max(car_id) OVER (PARTITION BY video_id) - car_id < width // 80
                THEN (car_id - 1) % (width // 80) END::INT AS gallery_slot
    FROM best JOIN videos USING (video_id)
"""
