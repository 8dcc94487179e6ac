"""DuckDB reference queries for the annotation jobs that can be expressed in SQL."""

from kerbside.plans.shared_sql import (
    INTEGER_PATTERN,
    LABEL_BOXES_CTES,
    WHITESPACE_PATTERN,
    derived_path_sql,
    non_blank_lines_sql,
    model_list_sql,
    unnest_with_ordinality,
    tokens,
)

LABEL_FILE_LOAD = f"""
    WITH {LABEL_BOXES_CTES}
    SELECT *, x - w / 2 AS box_left, x + w / 2 AS box_right, y - h / 2 AS box_top, y + h / 2 AS box_bottom
    FROM label_boxes
"""

GRID_TRUTH = f"""
    WITH {LABEL_BOXES_CTES}
    SELECT image_id, floor(7 * y)::INT AS grid_row, floor(7 * x)::INT AS grid_col, box_no, y_class,
           7 * x - grid_col AS x_offset, 7 * y - grid_row AS y_offset, w, h, count(*) OVER place - 1 AS displaced
    FROM label_boxes
    WHERE w >= 0.005 AND h >= 0.005 AND x >= 0 AND x < 1 AND y >= 0 AND y < 1 AND (x != 0 OR y != 0)
    WINDOW place AS (PARTITION BY image_id, floor(7 * y), floor(7 * x)) QUALIFY box_no = min(box_no) OVER place
"""

ANCHOR_ENCODING = f"""
    WITH {LABEL_BOXES_CTES},
    choices AS (
        SELECT *, (floor(13 * x) + 0.5) / 13 AS ax, (floor(13 * y) + 0.5) / 13 AS ay,
               split_part(line_text, ' ', 1)::DOUBLE / 13 AS bw, split_part(line_text, ' ', 2)::DOUBLE / 13 AS bh
        FROM label_boxes JOIN {model_list_sql("anchors")} ON w > 0 AND h > 0
    )
    SELECT image_id, box_no, line_no AS anchor,
           sqrt((x - ax) ** 2 + (y - ay) ** 2 + (w - bw) ** 2 + (h - bh) ** 2) AS distance,
           (x - ax) / bw AS enc_x, (y - ay) / bh AS enc_y, log2(w / bw) AS enc_w, log2(h / bh) AS enc_h
    FROM choices QUALIFY row_number() OVER (PARTITION BY image_id, box_no ORDER BY distance, line_no) = 1
"""

FIRST_NAME_RELABEL = rf"""
    SELECT DISTINCT image_path,
           if(contains(body, '<name>'), regexp_split_to_array(body[instr(body, '<name>') + 6:], '<|\r?\n')[1], '')
               AS label_text,
           '/sets/labelled/' || regexp_replace(string_split(image_path, '/')[-1], '\.[^.]*$', '')
               || '.' || label_text || '.JPEG' AS new_path
    FROM images JOIN raw_files ON file_path = {derived_path_sql(("JPEGImages", "Annotations"), (".jpg", ".xml"))}
    WHERE task = 'xml' AND body IS NOT NULL
"""

_TAG_PATH_REPLACEMENTS = (("imgs", "labels"), ("_iconl.jpeg", ".txt"))

TAG_VECTORS = f"""
    WITH readable AS (SELECT * FROM raw_files WHERE body IS NOT NULL),
    found AS (
        SELECT image_id, coalesce(a.file_path, b.file_path) AS tag_path, coalesce(a.body, b.body) AS body
        FROM images LEFT JOIN readable a ON a.file_path = {derived_path_sql(*_TAG_PATH_REPLACEMENTS)}
        LEFT JOIN readable b ON b.file_path = {derived_path_sql(*_TAG_PATH_REPLACEMENTS, ("labels", "labels2"))} WHERE task = 'tags'
    ),
    tags AS (
        SELECT image_id, list(tag::INT) AS tags FROM (
            SELECT * FROM (SELECT image_id, {unnest_with_ordinality(tokens("body"), "tag", "n")} FROM found)
            QUALIFY bool_and(regexp_full_match(tag, '{INTEGER_PATTERN}')) OVER (PARTITION BY image_id ORDER BY n)
        ) GROUP BY ALL
    )
    SELECT image_id, tag_path, list_transform(range(40), lambda t: if(list_contains(tags, t), 1, 0)) AS tag_vector
    FROM found LEFT JOIN tags USING (image_id)
"""

_MASK_PATH = derived_path_sql(
    ("images", "mask"),
    ("JPEGImages", "mask"),
    (".jpg", ".txt"),
    (".JPG", ".txt"),
    (".JPEG", ".txt"),
)

_MASK_PIXELS_CTES = f"""
    masked AS (
        SELECT image_id, width::BIGINT * height AS size, body
        FROM images JOIN raw_files ON file_path = {_MASK_PATH} WHERE task = 'masks' AND body IS NOT NULL
    ),
    instances AS (
        SELECT image_id, size, n, try_cast({tokens("line")}[1] AS INT) AS y_class,
               try_cast(string_split({tokens("line")}[2], ',') AS BIGINT[]) || [size] AS runs
        FROM (SELECT image_id, size, {unnest_with_ordinality(non_blank_lines_sql(), "line", "n")} FROM masked)
        QUALIFY bool_and(regexp_full_match(line, '{WHITESPACE_PATTERN}*{INTEGER_PATTERN}{WHITESPACE_PATTERN}+[0-9]{{1,9}}(,[0-9]{{1,9}})*{WHITESPACE_PATTERN}*')
                         AND y_class BETWEEN 0 AND 31) OVER (PARTITION BY image_id ORDER BY n)
    ),
    runs AS (
        SELECT *, (sum(run) OVER (PARTITION BY image_id, n ORDER BY run_no))::BIGINT AS beyond
        FROM (SELECT image_id, size, n, y_class, {unnest_with_ordinality("runs", "run", "run_no")} FROM instances)
    ),
    pixels AS (
        SELECT DISTINCT image_id, y_class, unnest(range(beyond - run, least(beyond, size))) AS pixel
        FROM runs WHERE run_no % 2 = 0
    ),
    classes AS (SELECT image_id, y_class, count(*) AS instances FROM instances GROUP BY ALL)"""

MASK_AREAS = f"""
    WITH {_MASK_PIXELS_CTES}
    SELECT image_id, y_class, instances, count(pixel) AS area FROM classes LEFT JOIN pixels USING (image_id, y_class)
    GROUP BY ALL
    UNION ALL
    SELECT image_id, 32, 0, size - count(DISTINCT pixel) FROM masked LEFT JOIN pixels USING (image_id)
    GROUP BY image_id, size
"""

EXCLUSIVE_MASK_AREAS = f"""
    WITH {_MASK_PIXELS_CTES},
    owned AS (SELECT *, y_class = min(y_class) OVER (PARTITION BY image_id, pixel) AS owns FROM pixels)
    SELECT image_id, y_class, count(*) FILTER (owns) AS area, count(*) FILTER (NOT owns) AS hidden_area
    FROM classes LEFT JOIN owned USING (image_id, y_class) GROUP BY ALL
"""
