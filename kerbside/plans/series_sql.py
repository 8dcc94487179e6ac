"""DuckDB reference queries for the smoothing jobs."""

SCORE_MOVING_AVERAGE = """
    WITH scored AS (SELECT DISTINCT video_id, frame, scores::DOUBLE[] AS s FROM frame_scores WHERE scores IS NOT NULL),
    linked AS (
        SELECT *, lag(s, 1) OVER video AS s1, lag(s, 2) OVER video AS s2
        FROM scored WINDOW video AS (PARTITION BY video_id ORDER BY frame)
    )
    SELECT video_id, frame, list_transform(s, lambda v, i: (v + coalesce(s1[i], 0) + coalesce(s2[i], 0)) / 3)
        AS smoothed,
           (list_position(smoothed, list_max(smoothed)) - 1)::INT AS best_class
    FROM linked
"""

METRIC_SMOOTHING = """
    WITH RECURSIVE steps AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, value) AS step_no
        FROM (SELECT DISTINCT user_id, ts, event_id, value FROM events
              WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value))
    ),
    smoothed AS (
        SELECT user_id, step_no, event_id, value AS smooth_90, value AS smooth_95 FROM steps WHERE step_no = 1
        UNION ALL
        SELECT user_id, s.step_no, s.event_id, 0.9 * smooth_90 + 0.1 * value, 0.95 * smooth_95 + 0.05 * value
        FROM smoothed m JOIN steps s USING (user_id) WHERE s.step_no = m.step_no + 1
    )
    SELECT * FROM smoothed
"""
