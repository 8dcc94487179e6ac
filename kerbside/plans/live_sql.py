"""DuckDB reference queries for the final output tables of the streaming jobs."""

from kerbside.plans import labelling_sql, tracking_sql
from kerbside.plans.shared_sql import IS_VEHICLE, model_list_sql

LABEL_FRAMES_STREAM = labelling_sql.LABEL_FRAMES

FRAME_COUNTERS_STREAM = f"SELECT * FROM ({tracking_sql.FRAME_COUNTERS}) SEMI JOIN track_log USING (video_id, frame)"

CAR_INDEX_STREAM_UPSERT = """
    SELECT video_id, car_id, min(frame) AS start_frame, max(frame) AS last_frame, count(*) AS boxes,
           count(*) FILTER (is_moving = 1) AS moving_boxes, max(confidence) AS best_confidence
    FROM (SELECT DISTINCT * FROM track_log) WHERE car_id > 0 GROUP BY ALL
"""

CAR_SIGHTINGS_STREAM = """
    WITH seen AS (
        SELECT *, frame - lag(frame) OVER (PARTITION BY video_id, car_id ORDER BY frame) - 1 AS unseen,
               coalesce(unseen > floor(0.15 * fps), true) AS opens
        FROM (SELECT DISTINCT video_id, car_id, frame, fps FROM track_log JOIN videos USING (video_id) WHERE car_id > 0)
    )
    SELECT video_id, car_id, min(frame) AS first_frame, max(frame) AS last_frame, count(*) AS frames,
           (max(frame) - min(frame) + 1) / fps AS duration_seconds
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY video_id, car_id ORDER BY frame) AS sighting FROM seen)
    GROUP BY video_id, car_id, fps, sighting
"""

TRAFFIC_WINDOWS_STREAM = f"""
    SELECT coalesce(camera, 'unknown') AS camera,
           make_timestamp((floor((epoch(started_at) + floor(frame / fps)) / 60) * 60)::BIGINT * 1000000)
               AS window_start,
           sum(boxes)::BIGINT AS vehicle_boxes, sum(moving)::BIGINT AS moving_boxes, max(boxes) AS peak_vehicles
    FROM (SELECT video_id, frame, count(*) AS boxes, count(*) FILTER (is_moving = 1) AS moving
          FROM (SELECT DISTINCT * FROM detections) WHERE {IS_VEHICLE} GROUP BY ALL)
    JOIN videos USING (video_id) GROUP BY ALL
"""

ALARM_LEVELS_STREAM = """
    WITH RECURSIVE steps AS (
        SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY frame) AS n
        FROM (SELECT DISTINCT video_id, frame, 0.6 * scores[2]::DOUBLE + scores[3]::DOUBLE AS raw_score
              FROM frame_scores WHERE scores IS NOT NULL)
    ),
    alarms AS (
        SELECT *, 0.2 * raw_score AS alarm FROM steps WHERE n = 1
        UNION ALL
        SELECT s.*, 0.2 * s.raw_score + 0.8 * alarm
        FROM alarms a JOIN steps s ON s.video_id = a.video_id AND s.n = a.n + 1
    )
    SELECT video_id, frame, raw_score, alarm,
           CASE WHEN alarm > 0.97 THEN 2 WHEN alarm > 0.57 THEN 1 ELSE 0 END AS alarm_level
    FROM alarms
"""

WATCH_LIST_STREAM = f"""
    SELECT video_id, frame, list(line_text ORDER BY line_no) AS class_names,
           max(scores[line_no + 1])::DOUBLE AS top_score
    FROM (SELECT DISTINCT * FROM frame_scores) JOIN {model_list_sql("scenes")} ON scores[line_no + 1]::DOUBLE > 0.01
    WHERE line_no IN (SELECT line_text::INT FROM {model_list_sql("watch")}) GROUP BY ALL
"""
