"""DuckDB SQL equivalents of the archive jobs."""

from kerbside.plans.shared_sql import (
    INTEGER_PATTERN,
    WHITESPACE_PATTERN,
    non_blank_lines_sql,
)

_COLUMNS = "frame obj_id is_moving car_id y_class confidence x_min y_min x_max y_max dx dy".split()
_TYPES = {"frame": "BIGINT", "car_id": "BIGINT"}
_CAST_EXPRESSIONS = [
    f"f[{index}]::{_TYPES.get(name, 'INT')} AS {name}"
    for index, name in enumerate(_COLUMNS, 1)
]

TRACK_LOG_LOAD = rf"""
    SELECT video_name, {", ".join(_CAST_EXPRESSIONS)} FROM (
        SELECT video_name, regexp_extract_all(line, '{INTEGER_PATTERN}') AS f
        FROM (SELECT split_part(file_path, '/', 3) AS video_name, unnest({non_blank_lines_sql()}) AS line
              FROM raw_files WHERE regexp_full_match(file_path, '/videos/[^/]+/out\.log'))
        WHERE regexp_full_match(line, '{WHITESPACE_PATTERN}*{INTEGER_PATTERN}{WHITESPACE_PATTERN}*(,{WHITESPACE_PATTERN}*{INTEGER_PATTERN}{WHITESPACE_PATTERN}*){{11}}')
    )
"""

TRACK_LOG_EXPORT = f"""
    SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY frame, obj_id) AS line_no,
           '/videos/' || video_name || '/out.log' AS file_path,
           printf('%5d, %5d, %5d, %5d, %2d, %2d, %4d, %4d, %4d, %4d, %4d, %4d', {", ".join(_COLUMNS)}) AS line_text
    FROM (SELECT DISTINCT * FROM track_log) JOIN videos USING (video_id)
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in _COLUMNS)}
"""

ARCHIVE_ADD_VIDEOS = f"""
    WITH ids AS (SELECT video_name, min(video_id) AS video_id FROM videos GROUP BY video_name),
    held AS (
        SELECT video_id, frame, car_id, false AS added FROM (SELECT DISTINCT * FROM track_log)
        UNION ALL
        SELECT video_id, frame, car_id, true
        FROM (SELECT DISTINCT * FROM ({TRACK_LOG_LOAD})) JOIN ids USING (video_name)
        WHERE video_id NOT IN (SELECT video_id FROM track_log)
    )
    SELECT video_id, video_name, added, count(*) AS records, count(DISTINCT car_id) FILTER (car_id > 0) AS cars,
           min(frame) AS first_frame, max(frame) AS last_frame
    FROM held LEFT JOIN videos USING (video_id) GROUP BY ALL
"""

TRACK_LOG_DESCRIBE = " UNION ALL ".join(
    f"""SELECT video_id, '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean,
               stddev_samp({name}) AS stddev, min({name})::BIGINT AS min_value, max({name})::BIGINT AS max_value
        FROM track_log GROUP BY video_id"""
    for name in _COLUMNS
)

CAR_SEARCH = """
    SELECT video_id, car_id, coalesce(is_moving, -1) AS is_moving, min(frame) AS start_frame, max(frame) AS last_frame,
           min(frame) / any_value(fps) AS start_seconds
    FROM track_log LEFT JOIN videos USING (video_id) WHERE car_id > 0 GROUP BY ALL
"""

ADHOC_TOP_RESULTS = """
    WITH totals AS (
        SELECT video_id, y_class, count(*) AS total_records, count(DISTINCT car) AS cars
        FROM (SELECT *, [video_id, car_id] AS car FROM track_log WHERE car_id > 0 AND y_class IN (2, 5, 7))
        GROUP BY ROLLUP (video_id, y_class)
    )
    SELECT (row_number() OVER (ORDER BY total_records DESC, video_id NULLS FIRST, y_class NULLS FIRST))::INT
        AS result_no,
           '{' || concat_ws(',', '"video_id":' || video_id, '"y_class":' || y_class,
                            '"total_records":' || total_records, '"cars":' || cars) || '}' AS row_json
    FROM totals QUALIFY result_no <= 200
"""
