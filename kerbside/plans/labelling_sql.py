"""DuckDB SQL equivalents of the labelling jobs."""

from kerbside.plans.shared_sql import (
    INTEGER_PATTERN,
    IMAGE_BOX_COLUMNS,
    grid_boxes_sql,
    nms_ctes,
    tokens,
)

_DECODED_BOXES_CTE = f"""
    decoded AS (
        SELECT video_id, frame, cell, width, height, {IMAGE_BOX_COLUMNS},
               (list_position(class_probs, list_max(class_probs)) - 1)::INT AS y_class,
               objectness::DOUBLE * list_max(class_probs)::DOUBLE AS score
        FROM {grid_boxes_sql("frame_cells")} JOIN videos USING (video_id)
    )"""

FRAME_BOX_DECODE = f"WITH {_DECODED_BOXES_CTE} SELECT video_id, frame, cell, x, y, w, h, y_class, score FROM decoded"

LABEL_FRAMES = f"""
    WITH RECURSIVE {_DECODED_BOXES_CTE}, {nms_ctes("decoded WHERE score > 0.24", "video_id, frame", 0.4)}
    SELECT video_id, frame, (row_number() OVER (PARTITION BY video_id, frame ORDER BY cell))::INT AS obj_id,
           y_class, floor(100 * score)::INT AS confidence,
           greatest(trunc((x - w / 2) * width), 0)::INT AS x_min,
           greatest(trunc((y - h / 2) * height), 0)::INT AS y_min,
           least(trunc((x + w / 2) * width), width - 1)::INT AS x_max,
           least(trunc((y + h / 2) * height), height - 1)::INT AS y_max
    FROM survivors WHERE w <= 0.6
"""

FRAME_WORK_PLAN = """
    SELECT video_id, (4 * ((f - 1) // n) + (f - 1) % n % 4)::INT AS worker, ((f - 1) // n)::INT AS node,
           min(f) AS first_frame, max(f) AS last_frame, count(*) AS frames
    FROM (SELECT video_id, ceil(frame_count / 8)::BIGINT AS n, unnest(range(1, frame_count + 1)) AS f FROM videos)
    GROUP BY ALL
"""

_LOG_RECORDS_CTES = f"""
    split AS (
        SELECT DISTINCT video_id, worker, line_no, {tokens("line_text")} AS f,
               CASE WHEN list_bool_and(list_transform(f, lambda t: regexp_full_match(t, '{INTEGER_PATTERN}')))
                    THEN len(f) ELSE -1 END AS integers
        FROM worker_logs WHERE line_text IS NULL OR len(f) > 0
    ),
    placed AS (
        SELECT *, max(line_no) FILTER (integers = 2) OVER (PARTITION BY video_id, worker ORDER BY line_no) AS head
        FROM split
    ),
    records AS (
        SELECT video_id, worker, head, max(try_cast(f[1] AS BIGINT)) FILTER (integers = 2) AS frame,
               max(try_cast(f[2] AS INT)) FILTER (integers = 2) AS declared,
               count(*) - 1 AS held, count(*) FILTER (integers = 6) AS boxes
        FROM placed WHERE head IS NOT NULL GROUP BY ALL
    )"""

MERGE_WORKER_LOGS = f"""
    WITH {_LOG_RECORDS_CTES},
    chosen AS (
        SELECT * FROM records WHERE frame > 0 AND declared = held AND held = boxes
        QUALIFY row_number() OVER (PARTITION BY video_id, frame ORDER BY worker, head) = 1
    )
    SELECT video_id, frame, (row_number() OVER (PARTITION BY video_id, frame ORDER BY line_no))::INT AS obj_id, worker,
           f[1]::INT AS y_class, f[6]::INT AS confidence,
           f[2]::INT AS x_min, f[3]::INT AS y_min, f[4]::INT AS x_max, f[5]::INT AS y_max
    FROM placed JOIN chosen USING (video_id, worker, head) WHERE integers = 6
"""

WORKER_LOG_AUDIT = f"""
    WITH {_LOG_RECORDS_CTES},
    expected AS (
        SELECT video_id, unnest(range(1, greatest(max(frame), max(frame_count)) + 1)) AS frame
        FROM (SELECT DISTINCT video_id FROM worker_logs) LEFT JOIN records USING (video_id)
        LEFT JOIN videos USING (video_id)
        GROUP BY video_id
    ),
    absent AS (
        SELECT *, frame - row_number() OVER (PARTITION BY video_id ORDER BY frame) AS run
        FROM expected ANTI JOIN records USING (video_id, frame)
    )
    SELECT video_id, 'bad_line' AS kind, worker, line_no, NULL::BIGINT AS first_frame, NULL::BIGINT AS last_frame
    FROM placed WHERE integers NOT IN (2, 6)
    UNION ALL SELECT video_id, 'stray_box', worker, line_no, NULL, NULL FROM placed WHERE integers = 6 AND head IS NULL
    UNION ALL SELECT video_id, 'wrong_count', worker, head, frame, frame FROM records WHERE declared != held
    UNION ALL (SELECT video_id, 'repeated_frame', worker, head, frame, frame FROM records
               QUALIFY row_number() OVER (PARTITION BY video_id, frame ORDER BY worker, head) > 1)
    UNION ALL SELECT video_id, 'missing_frames', NULL, NULL, min(frame), max(frame) FROM absent GROUP BY video_id, run
"""
